"""Sources: landed JSON responses, stored Parquet tables and export runs."""

from skyweave.sources.json_arrays import read_json_array
from skyweave.sources.readers import (
    latest_run_id,
    read_latest_export,
    read_snapshots,
    read_table,
    read_weather,
    scan_table,
)

__all__ = ["latest_run_id", "read_json_array", "read_latest_export", "read_snapshots",
           "read_table", "read_weather", "scan_table"]

"""Column expressions: the hexagonal grid and scalar helpers."""

from skyweave.functions.columns import (
    clean_callsign,
    epoch_to_timestamp,
    hour_text,
    is_valid_json,
    label_counts,
    label_hits,
    label_report,
    payload_to_json,
    temp_kelvin,
    ts_lit,
    utc_date,
    utc_date_text,
    utc_hour,
    valid_coordinates,
)
from skyweave.functions.grid import DEFAULT_GRID, HexGrid, cell_center, cell_of

__all__ = [
    "DEFAULT_GRID", "HexGrid", "cell_center", "cell_of", "clean_callsign", "epoch_to_timestamp",
    "hour_text", "is_valid_json", "label_counts", "label_hits", "label_report", "payload_to_json",
    "temp_kelvin", "ts_lit", "utc_date", "utc_date_text", "utc_hour", "valid_coordinates",
]

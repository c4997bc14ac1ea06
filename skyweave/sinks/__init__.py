"""Sinks: Parquet writers, bulk loads, exports and the versioned table store."""

from skyweave.sinks.exports import export_curated, export_recent_hits, run_id_for
from skyweave.sinks.store import TableStore
from skyweave.sinks.writers import (
    append_rows,
    counted_write,
    load_documents,
    write_parquet,
    write_partitioned,
)

__all__ = ["TableStore", "append_rows", "counted_write", "export_curated", "export_recent_hits",
           "load_documents", "run_id_for", "write_parquet", "write_partitioned"]

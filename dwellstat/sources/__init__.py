"""Reading and writing tables: Parquet snapshots, partitioned tables, CSV exports, feeds."""

from dwellstat.sources.files import (
    export_csv, read_raw_csv, read_snapshot, read_typed_csv, write_partitioned, write_snapshot,
)
from dwellstat.sources.storage import new_run_dir, work_root

__all__ = [
    "export_csv", "read_raw_csv", "read_snapshot", "read_typed_csv", "write_partitioned",
    "write_snapshot", "new_run_dir", "work_root",
]

"""Sources and sinks: declared-schema readers and shared-storage writers."""

from claimsight.sources.storage import (
    export_csv,
    export_parquet,
    save_bucketed,
    save_table,
    shared_dir,
    stage_parquet,
    work_path,
)
from claimsight.sources.tables import read_csv, read_parquet, read_table, table_path

__all__ = [
    "export_csv", "export_parquet", "read_csv", "read_parquet", "read_table",
    "save_bucketed", "save_table", "shared_dir", "stage_parquet", "table_path", "work_path",
]

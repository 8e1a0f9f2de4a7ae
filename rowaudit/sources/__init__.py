"""Table schemas, loaders and file sinks."""

from rowaudit.sources.files import read_csv, write_csv_folder, write_profiles, write_report
from rowaudit.sources.tables import (
    REFERRAL_TABLES,
    SCHEMAS,
    load_raw,
    load_table,
    load_tables,
    table_path,
)

__all__ = [
    "REFERRAL_TABLES",
    "SCHEMAS",
    "load_raw",
    "load_table",
    "load_tables",
    "read_csv",
    "table_path",
    "write_csv_folder",
    "write_profiles",
    "write_report",
]

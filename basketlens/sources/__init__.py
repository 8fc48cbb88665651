"""Sources: raw tables in a folder, saved cleaned tables and exported workbooks."""

from basketlens.sources.tables import (
    RAW_TABLE_FILES,
    check_required_columns,
    dataset_profile,
    read_raw_table,
    read_raw_tables,
    scan_table,
)

__all__ = [
    "RAW_TABLE_FILES",
    "check_required_columns",
    "dataset_profile",
    "read_raw_table",
    "read_raw_tables",
    "scan_table",
]

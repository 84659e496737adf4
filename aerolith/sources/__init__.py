"""Readers and writers: Parquet tables, CSV dimensions and CSV exports."""

from aerolith.sources.tables import (
    read_table, read_readings, read_raw_csv, read_dimension_csv, read_export,
)
from aerolith.sources.sinks import (
    write_parquet, write_dimension_csv, write_export_csv,
)

__all__ = [
    "read_table", "read_readings", "read_raw_csv", "read_dimension_csv", "read_export",
    "write_parquet", "write_dimension_csv", "write_export_csv",
]

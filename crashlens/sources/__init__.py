"""Table readers and result writers."""

from crashlens.sources.sinks import write_csv
from crashlens.sources.tables import (
    read_csv_header,
    read_csv_inferred,
    read_csv_typed,
    read_table,
    read_tables,
    table_path,
)

__all__ = [
    "read_csv_header",
    "read_csv_inferred",
    "read_csv_typed",
    "read_table",
    "read_tables",
    "table_path",
    "write_csv",
]

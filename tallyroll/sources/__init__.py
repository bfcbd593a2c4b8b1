"""Typed table scans and the writers jobs use."""

from tallyroll.sources.sinks import (
    append_table,
    overwrite_partitions,
    read_if_exists,
    write_table,
)
from tallyroll.sources.tables import (
    default_tax_brackets,
    read_stream,
    read_table,
    read_tables,
    table_path,
)

__all__ = [
    "append_table", "default_tax_brackets", "overwrite_partitions", "read_if_exists",
    "read_stream", "read_table", "read_tables", "table_path", "write_table",
]

"""Reading the input tables and handing results over as files."""

from bureaucraft.sources.sql import register_tables, sql_query
from bureaucraft.sources.tables import (
    TABLE_NAMES,
    read_table,
    read_tables,
    read_csv,
    read_csv_with_rejects,
    write_csv,
)

__all__ = ["register_tables", "sql_query", "TABLE_NAMES", "read_table", "read_tables", "read_csv", "read_csv_with_rejects", "write_csv"]

"""Readers for the relational source tables, the cursor table and the change feed."""

from nestsync.sources.tables import (
    CHANGE_FEED,
    CURSORS,
    SCHEMAS,
    Catalog,
    SchemaMismatch,
    conform,
    read_change_feed,
    read_cursor_table,
    read_table,
    table_path,
)

__all__ = [
    "CHANGE_FEED", "CURSORS", "SCHEMAS", "Catalog", "SchemaMismatch", "conform",
    "read_change_feed", "read_cursor_table", "read_table", "table_path",
]

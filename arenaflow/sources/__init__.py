"""Reading and writing tables: raw documents, normalized tables and matchup tables."""

from arenaflow.sources.store import (
    RAW_KEYS,
    append_table,
    merge_insert_only,
    overwrite_table,
    raw_schema,
    read_optional,
    read_table,
    table_path,
)

__all__ = [
    "RAW_KEYS",
    "append_table",
    "merge_insert_only",
    "overwrite_table",
    "raw_schema",
    "read_optional",
    "read_table",
    "table_path",
]

"""Landing-table scans, declared schemas and warehouse table storage."""

from .schemas import RAW_SCHEMAS, WEIGHIN_COLUMNS, WEIGHIN_FIELDS, WEIGHIN_SUMMARY_COLUMNS, weighin_schema
from .tables import (
    LAYERS,
    committed_snapshot,
    read_raw,
    read_table,
    table_exists,
    table_path,
    write_table,
)

__all__ = [
    "LAYERS",
    "RAW_SCHEMAS",
    "WEIGHIN_COLUMNS",
    "WEIGHIN_FIELDS",
    "WEIGHIN_SUMMARY_COLUMNS",
    "committed_snapshot",
    "read_raw",
    "read_table",
    "table_exists",
    "table_path",
    "weighin_schema",
    "write_table",
]

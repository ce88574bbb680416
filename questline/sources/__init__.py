"""Reading raw tables with their declared schemas, and storing tables."""

from questline.sources.raw import (
    SchemaDriftError,
    check_schema,
    read_raw,
    read_typed_csv,
    write_table,
)

__all__ = ["SchemaDriftError", "check_schema", "read_raw", "read_typed_csv", "write_table"]

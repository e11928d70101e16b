"""Sources and sinks: CSV deliveries, Parquet folders and catalog tables."""

from cohortlake.sources.catalog import (
    TABLE_PROPERTIES,
    ensure_database,
    read_table,
    register_view,
    replace_table,
    restore_previous,
    superseded_versions,
)
from cohortlake.sources.csv import (
    LOOKUP_SCHEMA,
    RECORD_SCHEMA,
    parse_rejects,
    read_csv,
    read_csv_declared,
    read_csv_text,
    typed_fields,
)
from cohortlake.sources.parquet import read_parquet, write_parquet

__all__ = [
    "LOOKUP_SCHEMA",
    "RECORD_SCHEMA",
    "TABLE_PROPERTIES",
    "parse_rejects",
    "ensure_database",
    "read_csv",
    "read_csv_declared",
    "read_csv_text",
    "read_parquet",
    "read_table",
    "register_view",
    "replace_table",
    "restore_previous",
    "superseded_versions",
    "typed_fields",
    "write_parquet",
]

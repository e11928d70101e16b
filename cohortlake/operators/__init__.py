"""DataFrame operators: column changes, the lookup join and validation checks."""

from cohortlake.operators.checks import (
    cast_rejects,
    code_counts,
    describe_schema,
    distinct_values,
    duplicate_keys,
    literal_frame,
    preview,
    row_count,
    stage_rows,
    stage_table,
)
from cohortlake.operators.columns import filter_all, project, rename_columns, replace_columns
from cohortlake.operators.joins import enrich, has_at_most
from cohortlake.operators.running import running_counts

__all__ = [
    "cast_rejects",
    "code_counts",
    "describe_schema",
    "distinct_values",
    "duplicate_keys",
    "enrich",
    "filter_all",
    "has_at_most",
    "literal_frame",
    "preview",
    "project",
    "rename_columns",
    "replace_columns",
    "row_count",
    "running_counts",
    "stage_rows",
    "stage_table",
]

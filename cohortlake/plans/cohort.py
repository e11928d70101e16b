"""The cohort plan: filter, recode, integer key, lookup join.

The steps run in this order on purpose.  The filter compares codes as
stored, so 6.5 passes ``> 6`` and is then labelled as code 6; the recode
follows the filter.  The lookup's label column is renamed before the join,
so a fact column of the same name is never touched.

As one plan the filter reaches the scan (pushed down to Parquet where the
predicate allows it), the recode and key cast are projections in the same
generated code, and the size-checked lookup is broadcast, so the job has no
shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.casts import to_int_key
from cohortlake.functions.recode import recode
from cohortlake.operators.columns import replace_columns
from cohortlake.operators.joins import BROADCAST_ROW_LIMIT, enrich
from cohortlake.plans.spec import COHORT, CohortSpec


def select_cohort(records: DataFrame, spec: CohortSpec = COHORT) -> DataFrame:
    """Rows for which every condition of ``spec`` holds, values unchanged."""
    return records.filter(spec.condition(records.schema))


def shape_cohort(rows: DataFrame, spec: CohortSpec = COHORT) -> DataFrame:
    """Recode values and turn the join key into an int, in place."""
    expressions = {
        column: recode(column, mapping)
        for column, mapping in spec.recode_maps().items()
        if column in rows.columns
    }
    key_type = rows.schema[spec.join_key].dataType
    expressions[spec.join_key] = to_int_key(spec.join_key, key_type)
    return replace_columns(rows, expressions)


def label_lookup(lookup: DataFrame, spec: CohortSpec = COHORT) -> DataFrame:
    """The lookup as (int key, label), with the label renamed for the result."""
    key_type = lookup.schema[spec.join_key].dataType
    return lookup.select(
        to_int_key(spec.join_key, key_type).alias(spec.join_key),
        F.col(spec.lookup_label).alias(spec.label),
    )


def attach_labels(
    rows: DataFrame,
    lookup: DataFrame,
    spec: CohortSpec = COHORT,
    *,
    broadcast_limit: int | None = BROADCAST_ROW_LIMIT,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Left-join shaped rows to the lookup's labels on the int key."""
    return enrich(
        rows,
        label_lookup(lookup, spec),
        spec.join_key,
        broadcast_limit=broadcast_limit,
        lookup_rows=lookup_rows,
    )


def build_cohort(
    records: DataFrame,
    lookup: DataFrame,
    spec: CohortSpec = COHORT,
    *,
    broadcast_limit: int | None = BROADCAST_ROW_LIMIT,
    lookup_rows: int | None = None,
) -> DataFrame:
    """The enriched cohort of ``records`` under ``spec``.

    Columns: the int key, the other record columns in order, the label.
    Repeated records stay repeated; a repeated lookup code repeats its rows;
    an unmatched or NULL key keeps the row with a NULL label.
    """
    kept = select_cohort(records, spec)
    return attach_labels(
        shape_cohort(kept, spec),
        lookup,
        spec,
        broadcast_limit=broadcast_limit,
        lookup_rows=lookup_rows,
    )

"""Validation checks: counts, previews, distinct values and schema reports.

Each check is a small aggregate or a limit over the checked table, so only a
handful of rows ever reaches the driver.  Aggregates combine map-side before
their shuffle, which keeps a hot key (one code or account holding a large
share of rows) from landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.functions.casts import to_int_key


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: the number of rows, 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``; NULL is a value of its own."""
    return df.select(*columns).distinct()


def preview(
    df: DataFrame,
    columns: Sequence[str],
    n: int = 10,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """At most ``n`` rows of ``columns``.

    Without ``order_by`` any ``n`` rows qualify.  With it the first ``n``
    rows in that order are returned, computed as a per-partition top-n
    merged on one task, so no full sort or shuffle of the table happens.
    """
    if order_by:
        return df.orderBy(*order_by).select(*columns).limit(n)
    return df.select(*columns).limit(n)


def code_counts(cohort: DataFrame, key: str, label: str) -> DataFrame:
    """Rows per (code, label) pair, as ``row_count``; NULL forms its own group."""
    return cohort.groupBy(key, label).agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_keys(lookup: DataFrame, key: str) -> DataFrame:
    """Lookup keys held by two or more rows, with ``copies``, their row count."""
    return (
        lookup.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def cast_rejects(
    cohort_rows: DataFrame, key: str, keep: Sequence[str]
) -> DataFrame:
    """Rows whose stored ``key`` is present but converts to no int key.

    ``cohort_rows`` are rows that already passed the cohort filter, before
    the key is converted; the report lists ``keep`` columns and the stored
    key.  It removes nothing from the cohort itself.
    """
    dtype = cohort_rows.schema[key].dataType
    rejected = F.col(key).isNotNull() & to_int_key(key, dtype).isNull()
    return cohort_rows.filter(rejected).select(*keep, key)


DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ]
)


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: T.StructType
) -> DataFrame:
    """A small frame of literal rows, built as a JVM expression.

    Used for the few rows of metadata and counts a check reports; the rows
    become an inline array of structs, so no Python worker is started.
    """
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [
        F.struct(
            *[
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, schema.fields)
            ]
        )
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, type name and nullability."""
    rows = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return literal_frame(df.sparkSession, rows, DESCRIBE_SCHEMA)


STAGE_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


def stage_rows(frames: Mapping[str, DataFrame]) -> DataFrame:
    """(stage, row_count) for each named frame, as one lazy DataFrame.

    Each count is a global aggregate of its frame; nothing runs until the
    result is used.  Use it for stages that are not already counted during a
    write (see the observed counts of the cohort job).
    """
    parts = [
        frame.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(stage).alias("stage"), "row_count"
        )
        for stage, frame in frames.items()
    ]
    if not parts:
        raise ValueError("no stages to count")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def stage_table(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Counts per job stage, one row each, in the order given."""
    return literal_frame(
        spark, [(stage, int(rows)) for stage, rows in counts.items()], STAGE_SCHEMA
    )

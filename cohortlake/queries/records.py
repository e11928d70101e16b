"""Jobs over the typed test records and the code lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.casts import to_int_key
from cohortlake.functions.recode import recode
from cohortlake.operators.checks import (
    cast_rejects,
    code_counts,
    describe_schema as describe,
    duplicate_keys,
)
from cohortlake.operators.columns import rename_columns, replace_columns
from cohortlake.operators.joins import enrich
from cohortlake.plans.cohort import build_cohort, label_lookup, select_cohort
from cohortlake.plans.spec import COHORT, GENDER_LABELS, PHD_ONLY, Condition
from cohortlake.plans.stages import stage_counts as count_stages
from cohortlake.queries.tables import LOOKUP, RECORDS, load
from cohortlake.session import scratch_path
from cohortlake.sources.catalog import register_view


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose gender is exactly 'f', all columns unchanged."""
    records = load(spark, tables_dir, RECORDS)
    return records.filter(Condition("gender", "==", "f").bind(records.schema))


def filter_greater_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose age is strictly above 30 (NaN passes), unchanged."""
    records = load(spark, tables_dir, RECORDS)
    return records.filter(Condition("age", ">", 30).bind(records.schema))


def cohort_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records passing all five cohort conditions, with no value changed."""
    return select_cohort(load(spark, tables_dir, RECORDS), COHORT)


def replace_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records with gender recoded and education_level as its int code, in place."""
    records = load(spark, tables_dir, RECORDS)
    return replace_columns(
        records,
        {
            "gender": recode("gender", dict(GENDER_LABELS)),
            "education_level": to_int_key(
                "education_level", records.schema["education_level"].dataType
            ),
        },
    )


def recode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's stored gender beside its readable label."""
    records = load(spark, tables_dir, RECORDS)
    return records.select(
        "attempt_id",
        F.col("gender").alias("source_gender"),
        recode("gender", dict(GENDER_LABELS)).alias("gender"),
    )


def cast_join_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's stored education code beside its int join key."""
    records = load(spark, tables_dir, RECORDS)
    dtype = records.schema["education_level"].dataType
    return records.select(
        "attempt_id",
        F.col("education_level").alias("source_level"),
        to_int_key("education_level", dtype).alias("education_level"),
    )


def rename_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup with description renamed degree_description."""
    return rename_columns(
        load(spark, tables_dir, LOOKUP), {"description": "degree_description"}
    )


def lookup_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record, unfiltered and not recoded, left-joined to its degree label."""
    records = load(spark, tables_dir, RECORDS)
    dtype = records.schema["education_level"].dataType
    keyed = replace_columns(
        records, {"education_level": to_int_key("education_level", dtype)}
    )
    return enrich(keyed, label_lookup(load(spark, tables_dir, LOOKUP)), "education_level")


def cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US women over 30, education code above 6, raw score above 300, labelled."""
    return build_cohort(
        load(spark, tables_dir, RECORDS), load(spark, tables_dir, LOOKUP), COHORT
    )


def phd_only_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort limited to education code exactly 7 (doctorate)."""
    return build_cohort(
        load(spark, tables_dir, RECORDS), load(spark, tables_dir, LOOKUP), PHD_ONLY
    )


def cohort_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort rows per (education code, degree label)."""
    return code_counts(cohort(spark, tables_dir), COHORT.join_key, COHORT.label)


def cohort_cast_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort rows whose education code cannot become an int key."""
    kept = select_cohort(load(spark, tables_dir, RECORDS), COHORT)
    return cast_rejects(kept, COHORT.join_key, ["attempt_id", "user_id"])


def lookup_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup codes held by more than one row."""
    return duplicate_keys(load(spark, tables_dir, LOOKUP), "education_level")


def describe_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column positions, names, types and nullability of the stored records."""
    return describe(load(spark, tables_dir, RECORDS))


def cohort_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column positions, names, types and nullability of the cohort result.

    Only the plan's schema is needed, so the lookup's size is not checked.
    """
    plan = build_cohort(
        load(spark, tables_dir, RECORDS),
        load(spark, tables_dir, LOOKUP),
        COHORT,
        broadcast_limit=None,
    )
    return describe(plan)


def temp_view_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records registered as the session view records_view, read by SQL."""
    register_view(load(spark, tables_dir, RECORDS), "records_view")
    return spark.sql("SELECT * FROM records_view")


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored records read back with their stored schema."""
    return load(spark, tables_dir, RECORDS)


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each cohort stage, with the cohort written to scratch."""
    return count_stages(
        load(spark, tables_dir, RECORDS),
        load(spark, tables_dir, LOOKUP),
        scratch_path(spark, "stage-counts"),
        COHORT,
    )

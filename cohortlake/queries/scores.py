"""Reports on test attempts, each counted once however often it was sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.functions.predicates import all_of, is_finite
from cohortlake.plans.cohort import attach_labels, select_cohort, shape_cohort
from cohortlake.plans.spec import COHORT, CohortSpec
from cohortlake.queries.tables import LOOKUP, RECORDS, load


def one_row_per_attempt(
    records: DataFrame, lookup: DataFrame, spec: CohortSpec = COHORT, attempt: str = "attempt_id"
) -> DataFrame:
    """The cohort without copies of an attempt, and with one label per code.

    The filter runs first, so only cohort rows are shuffled by attempt.  Of
    several labels of a code, the first by code point counts.
    """
    kept = select_cohort(records, spec).dropDuplicates([attempt])
    labels = lookup.groupBy(spec.join_key).agg(F.min(spec.lookup_label).alias(spec.lookup_label))
    return attach_labels(shape_cohort(kept, spec), labels, spec)


def filter_funnel(records: DataFrame, spec: CohortSpec = COHORT) -> DataFrame:
    """Rows that enter and pass each condition in turn, and those lost to a NULL.

    One row per condition from a single aggregate over one scan.
    """
    passed, counts = F.lit(True), []
    for condition in spec.conditions:
        missing = F.col(condition.column).isNull()
        after = all_of([passed, F.coalesce(condition.bind(records.schema), F.lit(False))])
        counts.append(
            F.struct(
                F.lit(len(counts) + 1).alias("step"),
                F.lit(condition.column).alias("column_name"),
                F.count_if(passed).alias("rows_in"),
                F.count_if(after).alias("rows_left"),
                F.count_if(passed & missing).alias("null_rows"),
            )
        )
        passed = after
    return records.agg(F.array(*counts).alias("steps")).select(F.inline("steps"))


def age_group(age: str) -> F.Column:
    """Lower end of the ten-year age group."""
    # In doubles throughout: impossible ages can be far beyond any whole number type.
    years = F.col(age).cast("double")
    return years - F.pmod(years, F.lit(10.0))


def percentile_ranks(attempts: DataFrame, age: str = "age", score: str = "raw_score") -> DataFrame:
    """Percentile rank of each score within its ten-year age group.

    The ranks are computed over one row per group and score, not over the
    attempts, so a large age group is never sorted in one task.
    """
    counted = (
        attempts.where(is_finite(age) & is_finite(score))
        .groupBy(age_group(age).alias("age_from"), score)
        .agg(F.count("*").alias("attempts"))
    )
    group = Window.partitionBy("age_from")
    up_to = F.sum("attempts").over(group.orderBy(score))
    below = up_to - F.col("attempts") / 2
    return counted.withColumn("percentile", 100 * below / F.sum("attempts").over(group))


def first_to_last_gain(attempts: DataFrame) -> DataFrame:
    """Each participant's change in score from the first to the last attempt.

    Attempts at the same time are ordered by attempt_id.  First and last are
    plain aggregates, combined in every task, so an account with very many
    attempts is never gathered.
    """
    order = F.struct("taken_at", "attempt_id")
    return (
        attempts.where(F.col("user_id").isNotNull() & F.col("taken_at").isNotNull() & is_finite("raw_score"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("attempts"),
            F.min_by("raw_score", order).alias("first_score"),
            F.max_by("raw_score", order).alias("last_score"),
        )
        .where("attempts > 1")
        .withColumn("gain", F.col("last_score") - F.col("first_score"))
    )


def cohort_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort with one row per attempt."""
    return one_row_per_attempt(load(spark, tables_dir, RECORDS), load(spark, tables_dir, LOOKUP))


def cohort_filter_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the cohort filter loses records."""
    return filter_funnel(load(spark, tables_dir, RECORDS))


def score_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile rank of each raw score per age group."""
    records = load(spark, tables_dir, RECORDS).select("attempt_id", "age", "raw_score")
    return percentile_ranks(records.dropDuplicates(["attempt_id"]))


def retest_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score change from each participant's first to last attempt."""
    records = load(spark, tables_dir, RECORDS).select("attempt_id", "user_id", "taken_at", "raw_score")
    return first_to_last_gain(records.dropDuplicates(["attempt_id"]))

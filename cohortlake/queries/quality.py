"""Data-quality reports on the test records and the published cohort.

All are aggregates that combine map-side before their shuffle, so a hot
group (one attempt re-sent many times, one busy test day) is reduced inside
each task and never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.dates import MICROS_PER_DAY, utc_date
from cohortlake.operators.checks import duplicate_keys
from cohortlake.plans.cohort import build_cohort
from cohortlake.plans.spec import COHORT
from cohortlake.queries.tables import LOOKUP, RECORDS, SNAPSHOT, load


def arrival_delays(records: DataFrame, taken: str, received: str) -> DataFrame:
    """Rows per UTC date taken, how many were stored more than a day later,
    and the longest delay in days.

    A row is late when its stored time is more than 24 hours after the test
    was taken.  Rows with no test time form their own group (NULL date) and
    are never late; their delay is NULL.  The longest delay says how far back
    a rerun must look to pick up late rows.
    """
    delay = F.unix_micros(F.col(received)) - F.unix_micros(F.col(taken))
    late = F.when(delay > F.lit(MICROS_PER_DAY), 1).otherwise(0)
    return records.groupBy(utc_date(taken).alias("taken_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(late).cast("bigint").alias("late_rows"),
        F.max(delay / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"),
    )


def attempt_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test attempts delivered more than once, with their number of copies."""
    return duplicate_keys(load(spark, tables_dir, RECORDS), "attempt_id")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per UTC test date, how many arrived more than a day late, the longest delay."""
    return arrival_delays(load(spark, tables_dir, RECORDS), "taken_at", "received_at")


def group_drift(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key group in two tables side by side, with the change.

    Each side is aggregated first (map-side combined), so the join is
    between the two small sets of groups.  NULL is a key value of its own on
    both sides; a group missing from one side counts 0 there.
    """
    old = before.groupBy(*keys).agg(F.count(F.lit(1)).alias("before_rows"))
    new = after.groupBy(*keys).agg(F.count(F.lit(1)).alias("after_rows"))
    old = old.select(*[F.col(k).alias(f"old_{k}") for k in keys], "before_rows")
    matched = None
    for k in keys:
        same = F.col(f"old_{k}").eqNullSafe(F.col(k))
        matched = same if matched is None else matched & same
    joined = old.join(new, matched, "full")
    before_rows = F.coalesce(F.col("before_rows"), F.lit(0))
    after_rows = F.coalesce(F.col("after_rows"), F.lit(0))
    # A group present only on the old side has NULL new-side keys; take the
    # old side's key values there.
    present_after = F.col("after_rows").isNotNull()
    return joined.select(
        *[F.when(present_after, F.col(k)).otherwise(F.col(f"old_{k}")).alias(k) for k in keys],
        before_rows.alias("snapshot_rows"),
        after_rows.alias("cohort_rows"),
        (after_rows - before_rows).alias("change"),
    )


def cohort_snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per education code and label: published snapshot against the new cohort."""
    fresh = build_cohort(
        load(spark, tables_dir, RECORDS), load(spark, tables_dir, LOOKUP), COHORT
    )
    keys = [COHORT.join_key, COHORT.label]
    return group_drift(load(spark, tables_dir, SNAPSHOT), fresh, keys)

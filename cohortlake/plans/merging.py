"""Merging new deliveries into a published cohort table, attempt by attempt."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators.joins import BROADCAST_ROW_LIMIT, has_at_most
from cohortlake.plans.cohort import build_cohort
from cohortlake.plans.spec import COHORT, CohortSpec
from cohortlake.session import scratch_path
from cohortlake.sources.catalog import read_table, replace_table

log = logging.getLogger(__name__)

NO_ID, CONFLICT = "no attempt_id", "different rows in one delivery"


@dataclass(frozen=True)
class MergeResult:
    """Where the merged rows lie, and ``set_aside`` (attempt_id, file_name, reason, rows)."""

    folder: str
    set_aside: DataFrame


def latest_attempts(records: DataFrame, key: str = "attempt_id", delivery: str = "file_name") -> DataFrame:
    """(key, delivery, rows, record, agreed): each key's record in its last delivery.

    ``agreed`` is false if the rows of that delivery differ; nulls are equal,
    and so are NaN.  Rows without a key are counted for each delivery.  All
    steps are partial aggregates, so a key with very many rows is never
    gathered.
    """
    record = F.struct(*(c for c in records.columns if c != delivery))
    each = records.groupBy(key, delivery).agg(
        F.count("*").alias("rows"), F.min(record).alias("record"), F.max(record).alias("other")
    )
    each = each.withColumn("agreed", F.col("record").eqNullSafe(F.col("other"))).drop("other")
    last = (
        each.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(delivery, "rows", "record", "agreed"), delivery).alias("last"))
        .select(key, "last.*")
    )
    return last.unionByName(each.where(F.col(key).isNull()))


def merge_deliveries(
    spark: SparkSession,
    table: str,
    records: DataFrame,
    lookup: DataFrame,
    location: str,
    spec: CohortSpec = COHORT,
    key: str = "attempt_id",
    delivery: str = "file_name",
) -> MergeResult:
    """Correct, add and remove the delivered attempts in the published ``table``.

    The last delivery of an attempt decides, by ``delivery``.  Its record takes
    the place of all rows that the table has of the attempt: as the cohort rows
    made of it, or as none if it fails the cohort's filter.  Attempts whose last
    delivery holds different rows, and rows without a key, are set aside and
    logged; the table keeps what it has of them.  All other rows stay as they
    are, so merging the same deliveries again changes nothing.

    The table keeps its columns.  The merged rows are written beside the old
    ones and then take their place, so a failed merge leaves the table as it was.
    The table's own rows are not shuffled while the delivered attempts are few.
    """
    published = read_table(spark, table)
    wanted = [c for c in records.columns if c == delivery or c in published.columns]
    path = scratch_path(spark, "latest")
    latest_attempts(records.select(*wanted), key, delivery).write.parquet(path)
    latest = spark.read.parquet(path)
    usable = latest.where(F.col("agreed") & F.col(key).isNotNull())
    set_aside = latest.where(~F.col("agreed") | F.col(key).isNull()).select(
        key, delivery, F.when(F.col(key).isNull(), NO_ID).otherwise(CONFLICT).alias("reason"), "rows"
    )
    for row in set_aside.groupBy("reason").agg(F.count("*").alias("n"), F.sum("rows").alias("rows")).collect():
        log.warning("set aside, %s: %d rows (%d attempts or deliveries)", row.reason, row.rows, row.n)

    delivered = usable.select(key)
    if has_at_most(delivered, BROADCAST_ROW_LIMIT):
        delivered = F.broadcast(delivered)
    kept = published.join(delivered, key, "left_anti").select(*published.columns)
    new = build_cohort(usable.select("record.*"), lookup, spec).select(*published.columns)
    return MergeResult(replace_table(kept.unionAll(new), table, location), set_aside)

"""Refreshing a published cohort date by date, from an export that has grown."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.dates import MICROS_PER_DAY, utc_date
from cohortlake.plans.cohort import build_cohort
from cohortlake.plans.spec import COHORT, CohortSpec
from cohortlake.sources.catalog import (
    TABLE_PROPERTIES,
    properties_sql,
    quote_identifier,
    read_table,
    table_properties,
    text_literal,
)

log = logging.getLogger(__name__)

DATE, RUN = "test_date", "run"
# Table properties: the last complete run, and the newest record it saw (microseconds since 1970).
LAST_RUN, RECEIVED_UNTIL = "refresh.run", "refresh.received-until"


def _create(spark: SparkSession, table: str, cohort: DataFrame, location: str) -> None:
    """An empty table with the cohort's columns, one partition a date."""
    empty = spark.createDataFrame([], cohort.schema)
    empty.write.partitionBy(DATE).option("path", f"{location}/table").saveAsTable(quote_identifier(table))
    spark.sql(f"ALTER TABLE {quote_identifier(table)} SET TBLPROPERTIES ({properties_sql(TABLE_PROPERTIES)})")


def _within(taken: str, days: list[int | None]) -> Column:
    """Whether the time lies between the first and the last day, which the scan can use to skip files."""
    known = [d for d in days if d is not None]
    inside = F.lit(False)
    if known:
        first, end = (F.timestamp_micros(F.lit(d * MICROS_PER_DAY)) for d in (min(known), max(known) + 1))
        inside = (F.col(taken) >= first) & (F.col(taken) < end)
    return inside | F.col(taken).isNull() if None in days else inside


def refresh_cohort(
    spark: SparkSession,
    table: str,
    records: DataFrame,
    lookup: DataFrame,
    location: str,
    spec: CohortSpec = COHORT,
    taken: str = "taken_at",
    received: str = "received_at",
) -> int:
    """Rewrite the UTC test dates of ``table`` that got new records; returns their number.

    ``records`` is the whole export.  New are the records received after the
    newest one of the last refresh, so an export must hold everything received
    up to its newest record; a record without a time of receipt is never new.
    Each of their dates, whether or not the new records pass the cohort's
    filter, gets the cohort rows of that date over the export.  Records without
    a test time count as one date.  The first refresh creates the table.

    The table has the cohort's columns, ``run`` (the refresh that wrote the row)
    and ``test_date``, by which it is partitioned.  Rewritten dates are stored in
    new folders below ``location`` and then taken over date by date; all other
    dates keep their files.  A failed run therefore leaves a readable table in
    which each date is wholly old or wholly new, and the next run does the same
    dates again.  Without new records nothing changes.
    """
    location = location.rstrip("/")
    known = table_properties(spark, table) if spark.catalog.tableExists(table) else None
    run, until = int((known or {}).get(LAST_RUN, 0)) + 1, (known or {}).get(RECEIVED_UNTIL)

    new = records if until is None else records.where(F.col(received) > F.timestamp_micros(F.lit(int(until))))
    # One row a date: the catalog has to be told of each of them anyway.
    dates = (
        new.groupBy(utc_date(taken).alias(DATE))
        .agg(F.max(F.unix_micros(received)).alias("newest"))
        .select(F.unix_date(DATE).alias("day"), F.col(DATE).cast("string").alias("name"), "newest")
        .collect()
    )
    days = [d.day for d in dates]
    touched = spark.createDataFrame([(d,) for d in days], "day int").select(F.date_from_unix_date("day").alias("_date"))
    some = records.where(_within(taken, days)).join(
        F.broadcast(touched), utc_date(taken).eqNullSafe(F.col("_date")), "left_semi"
    )
    cohort = build_cohort(some, lookup, spec).withColumns({RUN: F.lit(run), DATE: utc_date(taken)})
    if known is None:
        _create(spark, table, cohort, location)
    if not dates:
        return 0

    folder = f"{location}/run{run}-{uuid.uuid4().hex[:8]}"
    schema = read_table(spark, table).schema
    # Few files a date, while a date with very many rows is still split over several tasks.
    rows = cohort.select(*schema.names).hint("rebalance", F.col(DATE))
    rows.write.partitionBy(DATE).option("compression", "snappy").parquet(folder)
    written = spark.read.schema(schema).parquet(folder).select(F.unix_date(DATE).alias("day")).distinct()
    filled = {r.day for r in written.collect()}

    target = quote_identifier(table)
    listed = {r.partition for r in spark.sql(f"SHOW PARTITIONS {target}").collect()}
    added, emptied = [], []
    for date in dates:
        part = f"PARTITION ({DATE} = " + ("NULL)" if date.day is None else f"DATE '{date.name}')")
        stored = f"{DATE}={date.name or '__HIVE_DEFAULT_PARTITION__'}"
        place = text_literal(f"{folder}/{stored}")
        if date.day not in filled:
            emptied.append(part)
        elif stored in listed:
            spark.sql(f"ALTER TABLE {target} {part} SET LOCATION {place}")
        else:
            added.append(f"{part} LOCATION {place}")
    if added:
        spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS {' '.join(added)}")
    if emptied:
        spark.sql(f"ALTER TABLE {target} DROP IF EXISTS {', '.join(emptied)}")
    state = {LAST_RUN: str(run)}
    if newest := max((d.newest for d in dates if d.newest is not None), default=None):
        state[RECEIVED_UNTIL] = str(newest)
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ({properties_sql(state)})")
    spark.catalog.refreshTable(target)
    log.info("refresh %d of %s rewrote %d dates", run, table, len(dates))
    return len(dates)

"""The daily cohort ETL: CSV deliveries and a code lookup to cohort Parquet."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.operators.checks import duplicate_keys
from cohortlake.operators.joins import BROADCAST_ROW_LIMIT
from cohortlake.plans.cohort import attach_labels, label_lookup, select_cohort, shape_cohort
from cohortlake.plans.spec import COHORT, CohortSpec
from cohortlake.sources.csv import (
    LOOKUP_SCHEMA,
    RECORD_SCHEMA,
    read_csv,
    read_csv_declared,
    read_csv_text,
    typed_fields,
)
from cohortlake.sources.parquet import write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlResult:
    """What one ETL run wrote and counted."""

    output_path: str
    raw_rows: int
    lookup_rows: int
    filtered_rows: int
    final_rows: int
    schema: T.StructType


def _rows() -> F.Column:
    return F.count(F.lit(1)).alias("rows")


def _warn_repeated_codes(lookup: DataFrame, spec: CohortSpec, shown: int = 20) -> None:
    """Log lookup codes held by several rows: each multiplies its cohort rows."""
    repeated = duplicate_keys(label_lookup(lookup, spec), spec.join_key)
    sample = repeated.orderBy(spec.join_key).limit(shown).collect()
    if sample:
        codes = ", ".join(f"{r[spec.join_key]} ({r['copies']} rows)" for r in sample)
        log.warning(
            "%d lookup codes have several rows, which repeat cohort rows; the first: %s",
            repeated.count(),
            codes,
        )


@dataclass(frozen=True)
class ObservedCohort:
    """The cohort plan with row-count observations at its stages.

    ``raw`` is None when the input rows are not observed.
    """

    rows: DataFrame
    raw: Observation | None
    filtered: Observation | None
    final: Observation
    kept: DataFrame

    def filtered_rows(self) -> int:
        """Rows that passed the filter; call it after the action on ``rows``."""
        return self.kept.count() if self.filtered is None else self.filtered.get.get("rows", 0)


def observed_cohort(
    facts: DataFrame,
    lookup: DataFrame,
    spec: CohortSpec = COHORT,
    *,
    lookup_rows: int | None = None,
    observe_raw: bool = True,
) -> ObservedCohort:
    """Build the cohort of ``facts`` with raw, filtered and final counts attached.

    The counts are collected by whatever action runs ``rows``.  With the
    lookup broadcast (the usual case) the plan has no shuffle, so all of
    them are metrics of the final stage, where Spark applies each
    partition's result once even if a task is retried.  A lookup too large
    to broadcast adds a shuffle join, and Spark may run the stage below it
    again after losing its output; the filtered rows are then counted on
    their own instead of being observed there.
    Observing the raw rows sits between the scan and the filter, which keeps
    the filter out of a Parquet scan; pass ``observe_raw=False`` there and
    count the input on its own (a Parquet count reads only file footers).
    """
    raw = Observation("raw") if observe_raw else None
    filtered, final = Observation("filtered"), Observation("final")
    source = facts.observe(raw, _rows()) if raw is not None else facts
    kept = select_cohort(source, spec)
    if lookup_rows is not None and lookup_rows > BROADCAST_ROW_LIMIT:
        filtered, counted = None, kept
    else:
        counted = kept.observe(filtered, _rows())
    rows = attach_labels(
        shape_cohort(counted, spec), lookup, spec, lookup_rows=lookup_rows
    ).observe(final, _rows())
    return ObservedCohort(rows, raw, filtered, final, kept)


def run_etl(
    spark: SparkSession,
    fact_path: str,
    lookup_path: str,
    output_path: str,
    spec: CohortSpec = COHORT,
    *,
    fact_schema: T.StructType | None = RECORD_SCHEMA,
    lookup_schema: T.StructType | None = LOOKUP_SCHEMA,
    compression: str = "snappy",
    check_header: bool = True,
    multiline: bool = False,
) -> EtlResult:
    """Read the deliveries and lookup, build the cohort, replace ``output_path``.

    With declared schemas (the default) the fact CSV is scanned once: the
    raw, filtered and final counts are observed during the Parquet write.
    Columns are found by the header's names, in any order; further ones pass
    through as text.  Passing ``None`` for a schema infers it instead, at the
    cost of an extra inference pass.  ``check_header`` and ``multiline`` are passed to the
    declared fact read.  The lookup is counted on its own; the count is logged
    and decides whether it is broadcast.  A rerun replaces the output, also
    after a stopped run, and an empty cohort still writes a readable folder.
    """
    log.info("fact input %s, lookup %s, output %s", fact_path, lookup_path, output_path)
    log.info("cohort: %s", spec.describe())
    lookup = (
        read_csv_declared(spark, lookup_path, lookup_schema)
        if lookup_schema is not None
        else read_csv(spark, lookup_path)
    )
    lookup_rows = lookup.count()
    _warn_repeated_codes(lookup, spec)
    # The input rows are counted on the text fields, before any conversion,
    # so the filter can still run ahead of the conversions it does not need.
    # Below a shuffle join they are counted on their own.
    raw = Observation("raw") if lookup_rows <= BROADCAST_ROW_LIMIT else None
    text = (
        read_csv_text(spark, fact_path, fact_schema, check_header=check_header, multiline=multiline)
        if fact_schema is not None
        else read_csv(spark, fact_path, multiline=multiline)
    )
    source = text.observe(raw, _rows()) if raw is not None else text
    facts = typed_fields(source, fact_schema) if fact_schema is not None else source

    cohort = observed_cohort(facts, lookup, spec, lookup_rows=lookup_rows, observe_raw=False)
    result = cohort.rows

    log.info("output schema:\n%s", result.schema.treeString())
    result.printSchema()
    write_parquet(result, output_path, compression=compression)

    outcome = EtlResult(
        output_path=output_path,
        raw_rows=text.count() if raw is None else raw.get.get("rows", 0),
        lookup_rows=lookup_rows,
        filtered_rows=cohort.filtered_rows(),
        final_rows=cohort.final.get.get("rows", 0),
        schema=result.schema,
    )
    log.info(
        "rows: raw %d, lookup %d, filtered %d, final %d",
        outcome.raw_rows,
        outcome.lookup_rows,
        outcome.filtered_rows,
        outcome.final_rows,
    )
    return outcome

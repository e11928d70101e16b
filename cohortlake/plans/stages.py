"""Row counts at each stage of the cohort job, from one write pass."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlake.operators.checks import stage_table
from cohortlake.plans.etl import observed_cohort
from cohortlake.plans.spec import COHORT, CohortSpec
from cohortlake.sources.parquet import write_parquet

STAGES = ("raw", "lookup", "filtered", "joined", "read_back")


def stage_counts(
    records: DataFrame,
    lookup: DataFrame,
    output_path: str,
    spec: CohortSpec = COHORT,
) -> DataFrame:
    """Counts of raw input, lookup, filtered rows, joined rows and read-back rows.

    The cohort is written once to ``output_path`` as Parquet; the filtered
    and joined counts are observed during that write rather than by extra
    passes.  The raw count is taken separately so the filter still reaches
    the scan, and the lookup is counted on its own (that count also decides
    the broadcast).
    """
    spark = records.sparkSession
    raw = records.count()
    lookup_rows = lookup.count()
    cohort = observed_cohort(records, lookup, spec, lookup_rows=lookup_rows, observe_raw=False)
    write_parquet(cohort.rows, output_path)
    read_back = spark.read.parquet(output_path).count()
    counts = {
        "raw": raw,
        "lookup": lookup_rows,
        "filtered": cohort.filtered_rows(),
        "joined": cohort.final.get.get("rows", 0),
        "read_back": read_back,
    }
    return stage_table(spark, counts)

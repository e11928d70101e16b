"""The whole run: ETL, then publishing, as one Spark application."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlake.plans.etl import run_etl
from cohortlake.plans.publishing import publish
from cohortlake.plans.spec import COHORT, CohortSpec
from cohortlake.sources.catalog import read_table
from cohortlake.sources.csv import LOOKUP_SCHEMA, RECORD_SCHEMA

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one run: inputs, output folder, table, and how to read the CSVs.

    A schema of None infers the types from the data instead.
    """

    fact_path: str
    lookup_path: str
    output_path: str
    database: str
    table: str
    warehouse: str
    fact_schema: T.StructType | None = RECORD_SCHEMA
    lookup_schema: T.StructType | None = LOOKUP_SCHEMA
    check_header: bool = True
    multiline: bool = False


def run_end_to_end(
    spark: SparkSession, config: RunConfig, spec: CohortSpec = COHORT
) -> DataFrame:
    """Run the ETL, then publish its output; return the table read by name.

    Publishing starts only after the ETL has written its output, so a failed
    ETL publishes nothing and the existing table keeps its rows.  A failed
    publish leaves the new Parquet output in place and the earlier table
    readable.  Both steps replace what they write, so rerunning from the
    start after a stop gives the table of one complete run.
    """
    etl = run_etl(
        spark,
        config.fact_path,
        config.lookup_path,
        config.output_path,
        spec,
        fact_schema=config.fact_schema,
        lookup_schema=config.lookup_schema,
        check_header=config.check_header,
        multiline=config.multiline,
    )
    published = publish(
        spark, etl.output_path, config.database, config.table, config.warehouse
    )
    log.info(
        "run done: raw %d, filtered %d, final %d, published %d",
        etl.raw_rows,
        etl.filtered_rows,
        etl.final_rows,
        published.table_rows,
    )
    return read_table(spark, published.table)

"""Jobs over a published cohort table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.operators.checks import distinct_values as distinct
from cohortlake.operators.checks import literal_frame, preview
from cohortlake.operators.columns import project
from cohortlake.plans.publishing import publish
from cohortlake.plans.spec import PREVIEW_COLUMNS
from cohortlake.queries.tables import SNAPSHOT, load, table_path
from cohortlake.session import scratch_path
from cohortlake.sources.catalog import read_table

DATABASE = "cohort_catalog"
TABLE = "cohort"


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (gender, country, degree label) combinations in the cohort table."""
    return distinct(
        load(spark, tables_dir, SNAPSHOT), ["gender", "country", "degree_description"]
    )


def preview_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten rows of the cohort table's preview columns."""
    return preview(load(spark, tables_dir, SNAPSHOT), PREVIEW_COLUMNS, 10)


def preview_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten cohort rows by user_id (NULL last), then attempt_id."""
    return preview(
        load(spark, tables_dir, SNAPSHOT),
        PREVIEW_COLUMNS,
        10,
        order_by=[F.col("user_id").asc_nulls_last(), F.col("attempt_id").asc()],
    )


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cohort row reduced to the seven preview columns."""
    return project(load(spark, tables_dir, SNAPSHOT), PREVIEW_COLUMNS)


def publish_and_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cohort Parquet as cohort_catalog.cohort, validate, read back."""
    result = publish(
        spark,
        table_path(tables_dir, SNAPSHOT),
        DATABASE,
        TABLE,
        scratch_path(spark, "warehouse"),
    )
    return read_table(spark, result.table)


COUNT_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("parquet_rows", T.LongType(), False),
        T.StructField("table_rows", T.LongType(), False),
    ]
)


def publish_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input and published row counts of a publish; the publish fails if they differ."""
    result = publish(
        spark,
        table_path(tables_dir, SNAPSHOT),
        DATABASE,
        TABLE,
        scratch_path(spark, "warehouse"),
        show_preview=False,
    )
    return literal_frame(
        spark, [(result.parquet_rows, result.table_rows)], COUNT_CHECK_SCHEMA
    )

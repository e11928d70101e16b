"""Locating the tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORDS = "test_records"
LINES = "record_lines"
SNAPSHOT = "cohort_snapshot"
LOOKUP = "degree_codes"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))

"""Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with its stored schema."""
    return spark.read.parquet(path)


def write_parquet(
    df: DataFrame, path: str, *, compression: str = "snappy", mode: str = "overwrite"
) -> None:
    """Write ``df`` as Parquet, by default replacing whatever ``path`` held.

    Spark's overwrite clears the folder before its write job starts and
    commits task output only when the whole job succeeds, so a rerun after a
    stopped write leaves exactly one run's files.  An empty frame still
    leaves a readable folder carrying its schema.
    """
    df.write.mode(mode).option("compression", compression).parquet(path)

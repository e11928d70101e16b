"""Publishing: a cohort Parquet folder becomes a replaceable catalog table."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators.checks import preview, row_count
from cohortlake.plans.spec import PREVIEW_COLUMNS
from cohortlake.sources.catalog import (
    TABLE_PROPERTIES,
    ensure_database,
    read_table,
    register_view,
    replace_table,
)

log = logging.getLogger(__name__)


class PublishCountMismatch(RuntimeError):
    """The published table does not hold as many rows as its input."""


@dataclass(frozen=True)
class PublishResult:
    """The published table, where its data lives and the validation counts."""

    table: str
    data_path: str
    parquet_rows: int
    table_rows: int
    preview: DataFrame


def publish(
    spark: SparkSession,
    parquet_path: str,
    database: str,
    table: str,
    warehouse: str,
    *,
    preview_rows: int = 10,
    show_preview: bool = True,
) -> PublishResult:
    """Create or replace ``database.table`` from the Parquet at ``parquet_path``.

    ``database`` may name its catalog (``catalog.database``); a catalog with
    atomic replacement, such as an Iceberg catalog, then replaces the table in
    one statement.

    The table is stored under ``<warehouse>/<table>/`` with the cohort table
    properties.  The rows written are counted during the write itself; the
    new table is then counted by name before it replaces the old one, and a
    difference fails the publish with :class:`PublishCountMismatch`, leaving
    the earlier table in place.  A preview of at most ``preview_rows``
    rows of the cohort preview columns (all columns for a table without
    them) is shown untruncated.  If the write fails, the earlier table stays
    readable.
    """
    name = f"{database}.{table}"
    source = spark.read.parquet(parquet_path)
    log.info("publishing %s from %s:\n%s", name, parquet_path, source.schema.treeString())
    view = f"{table}_publish_source_{uuid.uuid4().hex[:8]}"
    staged = register_view(source, view)
    written = Observation("published")
    counted = staged.observe(written, F.count(F.lit(1)).alias("rows"))

    counts: dict[str, int] = {}

    def validate(new_table: DataFrame) -> None:
        counts["parquet"] = int(written.get.get("rows", 0))
        counts["table"] = int(row_count(new_table).first()["row_count"])
        log.info("table %s: %d rows (input %d)", name, counts["table"], counts["parquet"])
        if counts["table"] != counts["parquet"]:
            raise PublishCountMismatch(
                f"{name} would hold {counts['table']} rows but its input has {counts['parquet']}"
            )

    ensure_database(spark, database)
    try:
        data_path = replace_table(
            counted,
            name,
            f"{warehouse.rstrip('/')}/{table}/",
            properties=TABLE_PROPERTIES,
            check=validate,
        )
    finally:
        spark.catalog.dropTempView(view)
    parquet_rows, table_rows = counts["parquet"], counts["table"]
    published = read_table(spark, name)
    shown = [c for c in PREVIEW_COLUMNS if c in published.columns] or published.columns
    sample = preview(published, shown, preview_rows)
    if show_preview:
        sample.show(n=preview_rows, truncate=False)
    return PublishResult(name, data_path, parquet_rows, table_rows, sample)

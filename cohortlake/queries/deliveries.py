"""Jobs over raw CSV deliveries held one row per text line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.csvtext import field_count
from cohortlake.operators.joins import enrich
from cohortlake.queries.tables import LINES, load
from cohortlake.session import checkpoint_root

# Files whose headers may be broadcast to the line scan; with more files the
# headers take a shuffle join, where adaptive execution splits a hot file.
HEADER_BROADCAST_LIMIT = 200_000


def bad_lines(lines: DataFrame, *, broadcast_limit: int = HEADER_BROADCAST_LIMIT) -> DataFrame:
    """Data lines whose CSV field count differs from their file header's.

    ``lines`` has one row per text line: file_name, line_no (1 is the
    header) and line.  Data lines are those past line 1 that are not empty.

    Deliveries of one export share a header, so almost every file has the
    same header width.  A line of that common width can only be wrong in a
    file whose header differs; those minority files are few, and once their
    number is checked they are broadcast to the scan.  Every other line of
    the common width is dropped inside its scan task, and only the remaining
    candidates (lines of another width, lines of minority files) are joined
    to their file's header.  The shuffle therefore carries the candidates and
    one header row per file instead of every line.  When the minority files
    are too many to broadcast, all lines are joined to the headers.

    The header table is checkpointed (written to the session's checkpoint
    folder) once, so the width count and the join read that small table
    instead of scanning the lines again: the lines are read twice in all,
    once for the headers and once for the data lines.  The width count also
    gives the sizes that decide both broadcasts.
    """
    checkpoint_root(lines.sparkSession)
    headers = (
        lines.filter(F.col("line_no") == 1)
        .select("file_name", field_count("line").alias("header_count"))
        .checkpoint(eager=True)
    )
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "line_no", field_count("line").alias("field_count")
    )
    # Files per header width, from the small checkpointed table.  Widths are
    # few (a header has at most as many fields as it has characters), and
    # this one result gives the common width, the number of files with
    # another width and the number of files, so no separate size checks run.
    widths = (
        headers.groupBy("header_count")
        .agg(F.count(F.lit(1)).alias("files"))
        .orderBy(F.col("files").desc(), F.col("header_count"))
        .collect()
    )
    files = sum(row["files"] for row in widths)
    candidates = data
    if widths and files - widths[0]["files"] <= broadcast_limit:
        common = widths[0]["header_count"]
        minority = headers.filter(F.col("header_count") != common).select(
            "file_name", F.lit(True).alias("minority_file")
        )
        marked = data.join(F.broadcast(minority), "file_name", "left")
        candidates = marked.filter(
            (F.col("field_count") != F.lit(common)) | F.col("minority_file").isNotNull()
        ).drop("minority_file")
    joined = enrich(
        candidates, headers, "file_name", broadcast_limit=broadcast_limit, lookup_rows=files
    )
    return joined.filter(F.col("field_count") != F.col("header_count")).select(
        "file_name", "line_no", "field_count", "header_count"
    )


def csv_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery lines with the wrong number of fields for their file."""
    return bad_lines(load(spark, tables_dir, LINES))

"""The cohort ETL as a file stream.

CSV deliveries arriving in a watched folder are read under the declared
record schema, run through the cohort plan (the lookup is a static,
size-checked broadcast side of a stream-static left join) and appended to a
Snappy Parquet folder.  The file source records which files each batch took
and the file sink commits each batch's files in its own log, both under the
checkpoint, so a restart from saved progress neither loses nor repeats a
file's rows, whether it stopped between or during batches.  Readers of the
output folder see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from cohortlake.plans.cohort import build_cohort
from cohortlake.plans.spec import COHORT, CohortSpec
from cohortlake.sources.csv import (
    LOOKUP_SCHEMA,
    RECORD_SCHEMA,
    read_csv_declared,
    read_csv_stream,
)


def start_cohort_stream(
    spark: SparkSession,
    watch_path: str,
    lookup_path: str,
    output_path: str,
    checkpoint_path: str,
    spec: CohortSpec = COHORT,
    *,
    schema: T.StructType = RECORD_SCHEMA,
    lookup_schema: T.StructType = LOOKUP_SCHEMA,
    files_per_batch: int | None = None,
    max_file_age: str = "36500d",
    available_now: bool = False,
    processing_time: str | None = None,
    compression: str = "snappy",
) -> StreamingQuery:
    """Start the streaming cohort job and return its query handle.

    Each micro-batch takes every file that arrived since the last one, or at
    most ``files_per_batch`` of them (oldest first) to bound batch size.
    ``max_file_age`` is how much older than the newest seen file a new file
    may be and still be read (see :func:`cohortlake.sources.csv.read_csv_stream`).
    ``available_now`` processes every file present at start, then stops;
    otherwise the query keeps watching, triggered every ``processing_time``
    (or as soon as a batch ends when that is None).
    """
    facts = read_csv_stream(
        spark, watch_path, schema, files_per_batch=files_per_batch, max_file_age=max_file_age
    )
    lookup = read_csv_declared(spark, lookup_path, lookup_schema)
    rows = build_cohort(facts, lookup, spec)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .option("compression", compression)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_cohort_stream(
    spark: SparkSession,
    watch_path: str,
    lookup_path: str,
    output_path: str,
    checkpoint_path: str,
    spec: CohortSpec = COHORT,
    **options,
) -> None:
    """Process every file now in ``watch_path`` that earlier runs have not, then stop."""
    query = start_cohort_stream(
        spark,
        watch_path,
        lookup_path,
        output_path,
        checkpoint_path,
        spec,
        available_now=True,
        **options,
    )
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"cohort stream failed: {failure}")

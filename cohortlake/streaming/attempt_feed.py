"""A live feed of test records in which every attempt arrives once.

Overlapping deliveries send some attempts again.  The stream remembers the
attempts of the last weeks by the time they were received, and drops those it
has already stored.  Older ones are forgotten, so its state doesn't grow with
the length of the stream.  A restart from the checkpoint neither loses nor
repeats an attempt.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def start_attempt_feed(
    spark: SparkSession,
    watch_path: str,
    schema: T.StructType,
    output_path: str,
    checkpoint_path: str,
    *,
    attempt: str = "attempt_id",
    received: str = "received_at",
    overlap: str = "32 days",
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the feed over Parquet deliveries below ``watch_path``.

    ``overlap`` is the longest time between the received times of one delivery,
    rows sent again included: 32 days for a month and the day before it.  Rows
    received longer before the newest one seen are taken as sent again and
    dropped, so a shorter value can lose attempts.  ``received`` may not be null.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(watch_path)
        .withWatermark(received, overlap)
        .dropDuplicatesWithinWatermark([attempt])
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

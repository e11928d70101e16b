"""The feed of single attempts: overlapping deliveries, restarts, bounded memory."""

from __future__ import annotations

import json

from cohortlake.streaming import start_attempt_feed


def test_each_attempt_arrives_once(spark, workdir):
    watched, output, checkpoint = f"{workdir}/in", f"{workdir}/out", f"{workdir}/checkpoint"
    schema = "attempt_id long, received_at timestamp, notes string"
    kept = []
    for month in range(6):
        # Thirty made-up days a month, two attempts a day; each delivery starts with the day before.
        days = range(1000 + max(30 * month - 1, 0), 1030 + 30 * month)
        rows = spark.createDataFrame([(2 * d + i, d) for d in days for i in (0, 1)] * 2, "attempt_id long, day long")
        rows = rows.selectExpr("attempt_id", "timestamp_seconds(day * 86400 + attempt_id) AS received_at", "'x' AS notes")
        # Newest first, in files that are read one by one.
        rows.orderBy("received_at", ascending=False).repartitionByRange(3, rows.received_at.desc()).write.parquet(f"{watched}/{month}")
        query = start_attempt_feed(
            spark, watched, spark.createDataFrame([], schema).schema, output, checkpoint, available_now=True, files_per_batch=1
        )
        query.awaitTermination()
        progress = [json.loads(p.json) if hasattr(p, "json") else p for p in query.recentProgress]
        kept.append(progress[-1]["stateOperators"][0]["numRowsTotal"])
    found = [r.attempt_id for r in spark.read.parquet(output).collect()]
    assert sorted(found) == list(range(2000, 2360))
    assert max(kept[3:]) <= 2 * 70

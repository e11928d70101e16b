"""The streaming ETL: files arriving one at a time, restarts from saved progress."""

from __future__ import annotations

import os
import time

from cohortlake.plans import run_etl
from cohortlake.sources.csv import LOOKUP_SCHEMA
from cohortlake.streaming import run_cohort_stream, start_cohort_stream
from tests.compare import rows_of
from tests.rows import RECORD_TYPES, degrees_csv, edge_csv


def _rows(df):
    return rows_of(df.collect())


def test_stream_equals_batch_and_survives_restarts(spark, workdir):
    lines = edge_csv().splitlines()
    header, data = lines[0], lines[1:]
    batches = [data[0:5], data[5:6], data[6:14], data[14:]]
    os.makedirs(f"{workdir}/lookup")
    with open(f"{workdir}/lookup/degrees.csv", "w") as handle:
        handle.write(degrees_csv())
    os.makedirs(f"{workdir}/all")
    watched = f"{workdir}/watched"
    os.makedirs(watched)
    out, checkpoint = f"{workdir}/out", f"{workdir}/checkpoint"
    options = {"schema": RECORD_TYPES}
    for number, batch in enumerate(batches):
        text = "\n".join([header] + batch) + "\n"
        with open(f"{workdir}/all/{number}.csv", "w") as handle:
            handle.write(text)
        with open(f"{watched}/{number}.csv", "w") as handle:
            handle.write(text)
        if number == 2:
            # Stop a continuously running query right after it starts, then
            # restart from the checkpoint: no file is lost or repeated.
            query = start_cohort_stream(
                spark, watched, f"{workdir}/lookup", out, checkpoint, **options
            )
            time.sleep(0.5)
            query.stop()
        run_cohort_stream(spark, watched, f"{workdir}/lookup", out, checkpoint, **options)
        run_cohort_stream(spark, watched, f"{workdir}/lookup", out, checkpoint, **options)
    streamed = spark.read.parquet(out)
    run_etl(spark, f"{workdir}/all", f"{workdir}/lookup", f"{workdir}/batch",
            fact_schema=RECORD_TYPES, lookup_schema=LOOKUP_SCHEMA)
    batch = spark.read.parquet(f"{workdir}/batch")
    assert streamed.columns == batch.columns
    assert _rows(streamed) == _rows(batch) and sum(_rows(batch).values()) == 8


def test_file_without_kept_rows_adds_nothing(spark, workdir):
    lines = edge_csv().splitlines()
    header = lines[0]
    os.makedirs(f"{workdir}/lookup")
    with open(f"{workdir}/lookup/degrees.csv", "w") as handle:
        handle.write(degrees_csv())
    watched = f"{workdir}/watched"
    os.makedirs(watched)
    out, checkpoint = f"{workdir}/out", f"{workdir}/checkpoint"
    options = {"schema": RECORD_TYPES}
    batches = [lines[1:4], lines[9:12], [], lines[4:6]]
    expected = []
    for number, batch in enumerate(batches):
        with open(f"{watched}/{number}.csv", "w") as handle:
            handle.write("\n".join([header] + batch) + "\n")
        run_cohort_stream(spark, watched, f"{workdir}/lookup", out, checkpoint, **options)
        expected.append(spark.read.parquet(out).count())
    assert expected == [3, 3, 3, 5]


def test_back_dated_delivery_is_not_skipped(spark, workdir):
    lines = edge_csv().splitlines()
    header = lines[0]
    os.makedirs(f"{workdir}/lookup")
    with open(f"{workdir}/lookup/degrees.csv", "w") as handle:
        handle.write(degrees_csv())
    watched = f"{workdir}/watched"
    os.makedirs(watched)
    out, checkpoint = f"{workdir}/out", f"{workdir}/checkpoint"
    options = {"schema": RECORD_TYPES}
    with open(f"{watched}/new.csv", "w") as handle:
        handle.write("\n".join([header] + lines[1:4]) + "\n")
    run_cohort_stream(spark, watched, f"{workdir}/lookup", out, checkpoint, **options)
    with open(f"{watched}/old.csv", "w") as handle:
        handle.write("\n".join([header] + lines[4:6]) + "\n")
    back_dated = time.time() - 60 * 86400
    os.utime(f"{watched}/old.csv", (back_dated, back_dated))
    run_cohort_stream(spark, watched, f"{workdir}/lookup", out, checkpoint, **options)
    assert spark.read.parquet(out).count() == 5


def test_repeated_stops_at_random_moments(spark, workdir):
    import random

    lines = edge_csv().splitlines()
    header, data = lines[0], lines[1:]
    os.makedirs(f"{workdir}/lookup")
    with open(f"{workdir}/lookup/degrees.csv", "w") as handle:
        handle.write(degrees_csv())
    os.makedirs(f"{workdir}/all")
    watched = f"{workdir}/watched"
    os.makedirs(watched)
    for number in range(6):
        text = "\n".join([header] + data[number * 3:(number + 1) * 3] + data[:2]) + "\n"
        for folder in (f"{workdir}/all", watched):
            with open(f"{folder}/{number}.csv", "w") as handle:
                handle.write(text)
    out, checkpoint = f"{workdir}/out", f"{workdir}/checkpoint"
    options = {"schema": RECORD_TYPES, "files_per_batch": 1}
    pause = random.Random(7)
    for _ in range(4):
        query = start_cohort_stream(spark, watched, f"{workdir}/lookup", out, checkpoint, **options)
        time.sleep(pause.uniform(0.2, 1.5))
        query.stop()
    run_cohort_stream(spark, watched, f"{workdir}/lookup", out, checkpoint, **options)
    run_etl(spark, f"{workdir}/all", f"{workdir}/lookup", f"{workdir}/batch",
            fact_schema=RECORD_TYPES, lookup_schema=LOOKUP_SCHEMA)
    assert _rows(spark.read.parquet(out)) == _rows(spark.read.parquet(f"{workdir}/batch"))


def test_old_and_nested_deliveries_arrive_once(spark, workdir):
    header, *data = edge_csv().splitlines()
    os.makedirs(f"{workdir}/lookup")
    with open(f"{workdir}/lookup/degrees.csv", "w") as handle:
        handle.write(degrees_csv())
    watched = f"{workdir}/watched"
    for number, day in enumerate(("2026-01-01", "2026-01-02")):
        os.makedirs(f"{watched}/{day}")
        with open(f"{watched}/{day}/{number}.csv", "w") as handle:
            handle.write("\n".join([header, *data[number::2]]) + "\n")
    os.utime(f"{watched}/2026-01-01/0.csv", (86400, 86400))
    for _ in range(2):
        run_cohort_stream(
            spark, watched, f"{workdir}/lookup", f"{workdir}/out", f"{workdir}/checkpoint", schema=RECORD_TYPES
        )
    assert spark.read.parquet(f"{workdir}/out").count() == 8

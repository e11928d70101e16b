"""Data-quality reports on hand-built rows, against brute-force counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from cohortlake.operators.checks import duplicate_keys
from cohortlake.functions.dates import utc_date
from cohortlake.queries.quality import arrival_delays

UTC = dt.timezone.utc


def test_duplicate_keys(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (3, "c"), (None, "d"), (None, "d")]
    df = spark.createDataFrame(rows, "attempt_id bigint, v string")
    got = sorted(((r.attempt_id, r.copies) for r in duplicate_keys(df, "attempt_id").collect()), key=repr)
    expected = sorted(((k, n) for k, n in Counter(k for k, _ in rows).items() if n > 1), key=repr)
    assert got == expected


def test_arrival_delays_use_utc_days(spark):
    base = dt.datetime(2026, 3, 8, 23, 30, tzinfo=UTC)
    rows = [
        (base, base + dt.timedelta(minutes=5)),
        (base, base + dt.timedelta(days=1)),
        (base, base + dt.timedelta(days=1, seconds=1)),
        (base + dt.timedelta(hours=1), base + dt.timedelta(days=45)),
        (None, base),
    ]
    df = spark.createDataFrame(rows, "taken_at timestamp, received_at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        result = arrival_delays(df, "taken_at", "received_at").collect()
        got = {r.taken_date: (r.row_count, r.late_rows) for r in result}
        longest = {r.taken_date: r.max_delay_days for r in result}
        dates = [r.d for r in df.select(utc_date("taken_at").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {dt.date(2026, 3, 8): (3, 1), dt.date(2026, 3, 9): (1, 1), None: (1, 0)}
    assert longest[dt.date(2026, 3, 8)] == 1 + 1 / 86400 and longest[None] is None
    assert abs(longest[dt.date(2026, 3, 9)] - (45 - 1 / 24)) < 1e-9
    assert dates[:4] == [dt.date(2026, 3, 8)] * 3 + [dt.date(2026, 3, 9)]


def test_group_drift_matches_null_keys_and_missing_groups(spark):
    from cohortlake.queries.quality import group_drift

    before = spark.createDataFrame(
        [(7, "a"), (7, "a"), (None, None), (8, "b"), (9, None)], "k int, label string"
    )
    after = spark.createDataFrame(
        [(7, "a"), (None, None), (None, None), (10, "c"), (9, None)], "k int, label string"
    )
    got = {(r.k, r.label): (r.snapshot_rows, r.cohort_rows, r.change)
           for r in group_drift(before, after, ["k", "label"]).collect()}
    assert got == {
        (7, "a"): (2, 1, -1),
        (None, None): (1, 2, 1),
        (8, "b"): (1, 0, -1),
        (10, "c"): (0, 1, 1),
        (9, None): (1, 1, 0),
    }

"""Bursts and the anonymous extract on made-up attempts."""

from __future__ import annotations

import hashlib
import hmac
import random

import pytest

from cohortlake.queries.participants import anonymous_extract, bursts


def test_bursts_equal_a_plain_loop(spark):
    rng = random.Random(5)
    # Times in minutes: a busy account, one whose run lasts for hours, and a pair at the longest gap.
    times = {1: [rng.randint(0, 6000) for _ in range(400)], 2: list(range(50, 900, 30)), 3: [59, 89, 120], 4: [7, 7], 5: [1]}
    rows = [(u, t) for u, ts in times.items() for t in ts] + [(None, 1), (None, 2), (5, None)]
    df = spark.createDataFrame(rows, "user_id int, t long").selectExpr("user_id", "timestamp_seconds(t * 60) AS taken_at")
    expected = []
    for user, ts in times.items():
        run = []
        for t in [*sorted(ts), 10**9]:
            if run and t - run[-1] > 30:
                expected += [(user, run[0], run[-1], len(run))] if len(run) > 1 else []
                run = []
            run.append(t)
    found = bursts(df).selectExpr("user_id", "unix_seconds(started_at) div 60", "unix_seconds(ended_at) div 60", "attempts")
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_bursts_sort_the_attempts_once(spark):
    df = spark.range(100).selectExpr("CAST(id % 7 AS int) AS user_id", "timestamp_seconds(id * 900) AS taken_at")
    plan = bursts(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


COLUMNS = (
    "attempt_id long, user_id int, age double, gender string, country string, education_level double, "
    "raw_score double, grand_index double, form string, notes string"
)


def test_rare_traits_are_withheld(spark):
    rows = [(i, i, 31.0 + i, None, "US", 7.5, 1.0, 2.0, "A", "text") for i in range(3)]
    # One account with many attempts is one participant; another country has two participants only.
    rows += [(10 + i, 9, 35.0, "f", "US", 7.0, 1.0, 2.0, "A", None) for i in range(5)]
    rows += [(20 + i, i, 35.0, None, "DE", 7.0, 1.0, 2.0, "A", None) for i in range(2)] + [(30, None, 31.0, None, "US", 7.0, 1.0, 2.0, "A", None)]
    df = spark.createDataFrame(rows, COLUMNS)
    found = anonymous_extract(df, "made-up secret", smallest_group=3).collect()
    assert [(r.age_from, r.gender, r.country, r.education_level) for r in found] == [(30.0, None, "US", 7)] * 3
    assert {r.participant for r in found} == {
        hmac.new(b"made-up secret", str(i).encode(), hashlib.sha256).hexdigest() for i in range(3)
    }
    with pytest.raises(ValueError):
        anonymous_extract(df, "")

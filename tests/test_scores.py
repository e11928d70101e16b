"""Attempt reports on hand-built rows."""

from __future__ import annotations

from cohortlake.queries.scores import filter_funnel, first_to_last_gain, one_row_per_attempt, percentile_ranks

COLUMNS = (
    "user_id int, age double, gender string, education_level double, country string, raw_score double, attempt_id long"
)


def test_attempts_and_repeated_codes_give_one_row(spark):
    rows = [(1, 40.0, "f", 8.0, "US", 400.0, 1)] * 3 + [(2, 40.0, "f", 7.5, "US", 400.0, 2), (3, 40.0, "m", 8.0, "US", 400.0, 3)]
    codes = [(8, "b "), (8, "B"), (8, "a"), (7, "c")]
    cohort = one_row_per_attempt(
        spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(codes, "education_level int, description string")
    )
    assert sorted((r.attempt_id, r.degree_description) for r in cohort.collect()) == [(1, "B"), (2, "c")]


def test_funnel_counts_nulls_where_they_fail(spark):
    rows = [
        (1, None, None, 8.0, "US", 400.0, 1), (1, None, "f", 8.0, None, 400.0, 2), (1, float("nan"), "f", 8.0, None, 1.0, 3),
        (1, 31.0, "f", 7.0, "US", 301.0, 4), (1, 30.0, "f", 7.0, "US", 301.0, 5), (1, 31.0, "f", 7.0, "US", None, 6),
    ]
    funnel = filter_funnel(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [tuple(r) for r in funnel] == [
        (1, "gender", 6, 5, 1), (2, "age", 5, 3, 1), (3, "country", 3, 2, 1), (4, "education_level", 2, 2, 0), (5, "raw_score", 2, 1, 1),
    ]
    empty = filter_funnel(spark.createDataFrame([], COLUMNS)).collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, 0)] * 5


def test_percentiles_within_age_groups(spark):
    rows = [(39.5, 1.0), (30.0, 1.0), (31.0, 2.0), (32.0, 3.0), (-1.0, 5.0), (None, 1.0), (35.0, float("nan")), (float("inf"), 1.0)]
    found = percentile_ranks(spark.createDataFrame(rows, "age double, raw_score double")).collect()
    assert sorted(tuple(r) for r in found) == [(-10.0, 5.0, 1, 50.0), (30.0, 1.0, 2, 25.0), (30.0, 2.0, 1, 62.5), (30.0, 3.0, 1, 87.5)]


def test_impossible_ages_count(spark):
    found = percentile_ranks(spark.createDataFrame([(1e19, 1.0), (-1e300, 2.0), (-0.5, 3.0)], "age double, raw_score double"))
    assert sorted((r.age_from, r.percentile) for r in found.collect()) == [(-1e300, 50.0), (-10.0, 50.0), (1e19, 50.0)]


def test_gain_orders_equal_times_by_attempt(spark):
    rows = [(1, 5, 10.0, 2), (1, 5, 20.0, 1), (1, 9, None, 3), (2, 1, 1.0, 4), (None, 1, 1.0, 5), (None, 2, 1.0, 6)]
    df = spark.createDataFrame(rows, "user_id int, t long, raw_score double, attempt_id long")
    (row,) = first_to_last_gain(df.selectExpr("user_id", "timestamp_seconds(t) AS taken_at", "raw_score", "attempt_id")).collect()
    assert tuple(row) == (1, 2, 20.0, 10.0, -10.0)

"""Refreshing a published cohort by test date, on made-up attempts."""

from __future__ import annotations

import pytest

from cohortlake.plans.refreshing import refresh_cohort
from cohortlake.sources.catalog import ensure_database, read_table
from tests.rows import DEGREES, LOOKUP_TYPES

# (attempt_id, gender, day taken, day received): men fail the cohort's filter.
FIRST = [(1, "f", 1, 1), (1, "f", 1, 1), (2, "f", 2, 2), (3, "f", 3, 3), (4, "m", 4, 4), (5, "f", None, 4)]
# A man's late record on day 2, a woman's without a test time, and the first woman of day 4.
LATER = [(6, "m", 2, 5), (7, "f", None, 5), (8, "f", 4, 6)]


def export(spark, rows):
    df = spark.createDataFrame(rows, "attempt_id long, gender string, taken int, received int")
    return df.selectExpr(
        "attempt_id", "40D AS age", "gender", "7D AS education_level", "'US' AS country", "400D AS raw_score",
        "timestamp_seconds(taken * 86400 + 86399) AS taken_at", "timestamp_seconds(received * 86400) AS received_at",
    )


@pytest.fixture()
def refresh(spark, workdir):
    name = f"refreshing.t{workdir.rsplit('-', 1)[-1].lower()}"
    ensure_database(spark, "refreshing")
    lookup = spark.createDataFrame(DEGREES, LOOKUP_TYPES)
    return name, lambda records: refresh_cohort(spark, name, records, lookup, workdir)


def held(spark, name):
    rows = read_table(spark, name).selectExpr("attempt_id", "unix_date(test_date) AS day", "run").collect()
    return sorted((r.attempt_id, r.day, r.run) for r in rows)


def test_only_dates_with_new_records_are_rewritten(spark, refresh):
    name, run = refresh
    assert run(export(spark, FIRST)) == 5
    before = set(read_table(spark, name).where("unix_date(test_date) IN (1, 3)").inputFiles())
    assert held(spark, name) == [(1, 1, 1), (1, 1, 1), (2, 2, 1), (3, 3, 1), (5, None, 1)]

    assert run(export(spark, FIRST + LATER)) == 3
    expected = [(1, 1, 1), (1, 1, 1), (2, 2, 2), (3, 3, 1), (5, None, 2), (7, None, 2), (8, 4, 2)]
    assert held(spark, name) == expected
    files = set(read_table(spark, name).inputFiles())
    assert before and before < files

    assert run(export(spark, FIRST + LATER)) == 0
    assert set(read_table(spark, name).inputFiles()) == files and held(spark, name) == expected


def test_a_date_without_cohort_rows_leaves_the_table(spark, refresh):
    name, run = refresh
    run(export(spark, FIRST))
    # The corrected export has a man's record on day 3 only.
    run(export(spark, [r for r in FIRST if r[0] != 3] + [(9, "m", 3, 9)]))
    assert held(spark, name) == [(1, 1, 1), (1, 1, 1), (2, 2, 1), (5, None, 1)]


def test_an_empty_export_makes_an_empty_table(spark, refresh):
    name, run = refresh
    assert run(export(spark, [])) == 0 and held(spark, name) == []
    assert run(export(spark, FIRST)) == 5 and len(held(spark, name)) == 5


def test_a_failed_run_keeps_the_table_and_is_made_up_for(spark, refresh):
    name, run = refresh
    run(export(spark, FIRST))
    before = held(spark, name)
    broken = export(spark, FIRST + LATER).selectExpr(
        "*", "IF(attempt_id = 8, CAST(raise_error('made up') AS DOUBLE), raw_score) AS score"
    )
    with pytest.raises(Exception, match="made up"):
        run(broken.drop("raw_score").withColumnRenamed("score", "raw_score"))
    assert held(spark, name) == before
    assert run(export(spark, FIRST + LATER)) == 3

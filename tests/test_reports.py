"""Reports over small tables, against rows written by hand; all rows are made up for the tests."""

from __future__ import annotations

from cohortlake.queries import published, records

SNAPSHOT_COLUMNS = (
    "attempt_id long, user_id int, age double, gender string, degree_description string, "
    "country string, raw_score double, grand_index double"
)
SNAPSHOT = [
    (12, 5, 41.0, "Female", "Master", "US", 310.0, None),
    (11, 5, 40.0, "Female", "Master", "US", 305.0, 99.5),
    (10, None, 50.0, "Female", None, "US", 400.0, 101.0),
    (13, 2, 33.0, "Female", "master", "US", 301.0, 98.0),
    (13, 2, 33.0, "Female", "master", "US", 301.0, 98.0),
]


def _snapshot(spark, folder) -> str:
    spark.createDataFrame(SNAPSHOT, SNAPSHOT_COLUMNS).write.parquet(f"{folder}/cohort_snapshot.parquet")
    return folder


def test_distinct_values_keep_null_and_case(spark, workdir):
    got = [tuple(r) for r in published.distinct_values(spark, _snapshot(spark, workdir)).collect()]
    assert sorted(got, key=str) == [
        ("Female", "US", "Master"),
        ("Female", "US", "master"),
        ("Female", "US", None),
    ]


def test_project_columns_keeps_every_row(spark, workdir):
    rows = published.project_columns(spark, _snapshot(spark, workdir))
    assert rows.columns == [
        "user_id", "age", "gender", "degree_description", "country", "raw_score", "grand_index",
    ]
    assert sorted((tuple(r) for r in rows.collect()), key=str) == [
        (2, 33.0, "Female", "master", "US", 301.0, 98.0),
        (2, 33.0, "Female", "master", "US", 301.0, 98.0),
        (5, 40.0, "Female", "Master", "US", 305.0, 99.5),
        (5, 41.0, "Female", "Master", "US", 310.0, None),
        (None, 50.0, "Female", None, "US", 400.0, 101.0),
    ]


def test_ordered_preview_takes_the_first_ten(spark, workdir):
    more = [(100 + i, 6 + i, 60.0 + i, "Female", "Master", "US", 350.0, 100.0) for i in range(8)]
    spark.createDataFrame(SNAPSHOT + more, SNAPSHOT_COLUMNS).write.parquet(f"{workdir}/cohort_snapshot.parquet")
    got = [(r.user_id, r.age) for r in published.preview_ordered(spark, workdir).collect()]
    # User 5's attempts come in attempt order; the last users and the unknown one are left out.
    assert got == [(2, 33.0), (2, 33.0), (5, 40.0), (5, 41.0), *[(6 + i, 60.0 + i) for i in range(6)]]


def test_cast_rejects_are_cohort_rows_without_a_key(spark, workdir):
    inf = float("inf")
    rows = [
        (1, 1, 40.0, "f", 1e12, "US", 301.0),
        (1, 1, 40.0, "f", 1e12, "US", 301.0),
        (2, None, 40.0, "f", inf, "US", 301.0),
        # The largest key, a code below the bound, a missing code and a row outside the cohort.
        (3, 3, 40.0, "f", 2147483647.5, "US", 301.0),
        (4, 4, 40.0, "f", -inf, "US", 301.0),
        (5, 5, 40.0, "f", None, "US", 301.0),
        (6, 6, 40.0, "m", 1e12, "US", 301.0),
    ]
    columns = (
        "attempt_id long, user_id int, age double, gender string, education_level double, "
        "country string, raw_score double"
    )
    spark.createDataFrame(rows, columns).write.parquet(f"{workdir}/test_records.parquet")
    got = sorted((tuple(r) for r in records.cohort_cast_rejects(spark, workdir).collect()), key=str)
    assert got == [(1, 1, 1e12), (1, 1, 1e12), (2, None, inf)]

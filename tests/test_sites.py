"""Deliveries with headers of their own, and their merge into a published table."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cohortlake.plans.merging import CONFLICT, NO_ID, merge_deliveries
from cohortlake.sources import ensure_database, read_table, replace_table
from cohortlake.sources.sites import read_sites

# Made-up deliveries; some texts are broken on purpose.
FILES = {
    "a/1 of+2.csv": [
        "\ufeffuser_id,age,gender,education_level,country,raw_score,attempt_id,taken_at,notes",
        "1.0,31,f,7,US,3.01e2,10,2026-01-02 03:04:05,plain",
        "  ",
        "",
        '2,31.5,f,7,US,301,11.5,never,"a, ""b"" c"',
        '3,NaN,f,,US,301,12,,Used a 7" tablet',
        '4,40,"f",7,US,301,13,,"cut, off',
        "5,40",
        "5,40,f,7,US,301,14,,x,too,many",
    ],
    "a/b/2.csv": ['"RAW_SCORE",Site,"Age",Gender,,Country,Education_Level', '300,"x, y",50,m,,DE,6.5', "1,,2,f,9,,"],
    "a/3.csv": ["user_id,age,gender,education_level,country", "1,2,f,7,US"],
    "a/4.csv": ["age,gender,education_level,country,raw_score,RAW_score,user_id", "1,f,7,US,1,2,3"],
    "a/5.csv": [" age,gender,education_level,country,raw_score", "1,f,7,US,1"],
    "a/6.csv": ["age,gender,education_level,country,raw_score"],
}


def write(folder, files):
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    return folder


def test_columns_are_found_in_each_file_by_name(spark, workdir):
    found = read_sites(spark, write(f"{workdir}/in", FILES))
    rows = {(r.user_id, r.age, r.notes): r for r in found.records.where("file_name = 'a/1 of+2.csv'").collect()}
    assert len(rows) == 6 and all(r.other_columns == [] for r in rows.values())
    first = rows[1, 31.0, "plain"]
    assert (first.raw_score, first.attempt_id, first.form) == (301.0, 10, None)
    assert first.taken_at == dt.datetime(2026, 1, 2, 3, 4, 5)
    second = rows[2, 31.5, 'a, "b" c']
    assert (second.attempt_id, second.taken_at) == (None, None)
    assert {n for *_, n in rows} == {"plain", 'a, "b" c', 'Used a 7" tablet', "cut, off", None, "x"}
    other = found.records.where("file_name = 'a/b/2.csv'").orderBy("age").collect()
    assert [(r.age, r.gender, r.education_level, r.country, r.raw_score) for r in other] == [
        (2.0, "f", None, None, 1.0), (50.0, "m", 6.5, "DE", 300.0),
    ]
    assert [[tuple(x) for x in r.other_columns] for r in other] == [[("Site", None), ("", "9")], [("Site", "x, y"), ("", None)]]
    assert found.records.count() == 8


def test_unusable_files_are_reported(spark, workdir, caplog):
    found = read_sites(spark, write(f"{workdir}/in", FILES))
    assert {r.file_name: r.reason for r in found.rejected().collect()} == {
        "a/3.csv": "no column raw_score", "a/4.csv": "more than one column raw_score", "a/5.csv": "no column age",
    }
    assert "a/4.csv" in caplog.text and found.files.count() == len(FILES)


RECORDS = (
    "file_name string, user_id int, age double, gender string, education_level double, country string, "
    "raw_score double, attempt_id long"
)
TABLE = "education_level int, user_id int, age double, gender string, country string, raw_score double, attempt_id long, degree_description string"


def record(file, attempt, score=400.0, age=40.0, gender="f", code=7.0):
    return (file, 1, age, gender, code, "US", score, attempt)


def test_merge_corrects_adds_and_removes_attempts(spark, workdir):
    ensure_database(spark, "merge_test")
    name, location = "merge_test.cohort", f"{workdir}/w"
    old = [(7, 1, 40.0, "Female", "US", 310.0, attempt, "old") for attempt in (1, 1, 2, 3, 4, 5)]
    replace_table(spark.createDataFrame(old, TABLE), name, location)
    nan = float("nan")
    records = [
        record("b", 1, 350.0), record("b", 1, 350.0), record("a", 1, 999.0),  # corrected, an earlier delivery is void
        record("a", 2, 100.0),  # fails the filter now
        record("a", 3, 400.0), record("a", 3, 401.0),  # contradicts itself
        record("a", 4, 400.0), record("a", 4, 401.0), record("b", 4, 402.0),  # only the last delivery counts
        record("a", 6, 500.0, age=nan), record("a", 6, 500.0, age=nan),  # new, NaN equals NaN
        record("a", 7, 500.0, code=8.5), record("a", 8, 500.0, gender="m"), record("a", None), record("b", None), record("b", None),
    ]
    lookup = spark.createDataFrame([(7, "seven"), (8, "x"), (8, "y")], "education_level int, description string")
    for _ in range(2):  # the second merge changes nothing
        result = merge_deliveries(spark, name, spark.createDataFrame(records, RECORDS).repartition(3), lookup, location)
        table = read_table(spark, name)
        assert table.columns == [c.split()[0] for c in TABLE.split(", ")]
        assert sorted((r.attempt_id, r.raw_score, r.degree_description) for r in table.collect()) == [
            (1, 350.0, "seven"), (3, 310.0, "old"), (4, 402.0, "seven"), (5, 310.0, "old"), (6, 500.0, "seven"),
            (7, 500.0, "x"), (7, 500.0, "y"),
        ]
        assert sorted(map(tuple, result.set_aside.collect()), key=str) == [
            (3, "a", CONFLICT, 2), (None, "a", NO_ID, 1), (None, "b", NO_ID, 2),
        ]


def test_a_failed_merge_keeps_the_table(spark, workdir):
    ensure_database(spark, "merge_test")
    name = "merge_test.kept"
    replace_table(spark.createDataFrame([(7, 1, 40.0, "Female", "US", 310.0, 1, "old")], TABLE), name, f"{workdir}/w")
    broken = spark.createDataFrame([(7, "x")], "education_level int, description string").selectExpr(
        "education_level", "raise_error('broken on purpose') AS description"
    )
    with pytest.raises(Exception):
        merge_deliveries(spark, name, spark.createDataFrame([record("a", 1)], RECORDS), broken, f"{workdir}/w")
    assert [r.degree_description for r in read_table(spark, name).collect()] == ["old"]

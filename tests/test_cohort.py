"""The cohort plan on hand-built rows: filter, recode, key, lookup join."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortlake.plans import COHORT, PHD_ONLY, build_cohort, select_cohort
from cohortlake.operators import code_counts, duplicate_keys
from tests.rows import DEGREES, EDGE_COHORT, EDGE_RECORDS, LOOKUP_TYPES, RECORD_TYPES

COHORT_COLUMNS = [
    "education_level", "user_id", "age", "gender", "country", "raw_score",
    "grand_index", "degree_description",
]


def _frames(spark, records=EDGE_RECORDS, lookup=DEGREES):
    return (
        spark.createDataFrame(records, RECORD_TYPES),
        spark.createDataFrame(lookup, LOOKUP_TYPES),
    )


def test_edge_cases(spark):
    records, lookup = _frames(spark)
    result = build_cohort(records, lookup)
    assert result.columns == COHORT_COLUMNS
    rows = result.collect()
    got = sorted((r.user_id, r.education_level, r.degree_description) for r in rows)
    assert got == sorted(EDGE_COHORT)
    assert {r.gender for r in rows} == {"Female"}
    assert [r.grand_index for r in rows if r.user_id == 2] == [None]


def test_filter_keeps_values(spark):
    records, _ = _frames(spark)
    kept = select_cohort(records, COHORT)
    assert kept.columns == records.columns
    assert sorted(r.education_level for r in kept.collect()) == [6.5, 7.0, 7.0, 7.0, 7.75, 8.0, 9.0, 99.0]


def test_phd_only_needs_code_seven(spark):
    records, lookup = _frames(spark)
    rows = build_cohort(records, lookup, PHD_ONLY).collect()
    assert sorted(r.user_id for r in rows) == [1, 1, 2]
    assert {r.education_level for r in rows} == {7}


def test_duplicate_lookup_key_multiplies_rows(spark):
    records, lookup = _frames(spark, lookup=DEGREES + [(7, "Doctorate")])
    rows = build_cohort(records, lookup).collect()
    assert len(rows) == 8 + 4
    labels = sorted(r.degree_description for r in rows if r.user_id == 1)
    assert labels == ["Doctorate", "Doctorate", "label 7", "label 7"]
    dupes = duplicate_keys(lookup, "education_level").collect()
    assert [(r.education_level, r.copies) for r in dupes] == [(7, 2)]


def test_empty_lookup_keeps_rows_with_null_labels(spark):
    records, lookup = _frames(spark, lookup=[])
    rows = build_cohort(records, lookup).collect()
    assert len(rows) == 8 and {r.degree_description for r in rows} == {None}


def test_large_lookup_takes_a_shuffle_join(spark):
    records, lookup = _frames(spark)
    result = build_cohort(records, lookup, broadcast_limit=3)
    assert sorted((r.user_id, r.education_level, r.degree_description) for r in result.collect()) == sorted(EDGE_COHORT)


def test_extra_and_description_columns_pass_through(spark):
    records, lookup = _frames(spark)
    records = records.withColumn("description", F.lit("fact text")).withColumn("extra", F.lit(1))
    result = build_cohort(records, lookup)
    assert result.columns == COHORT_COLUMNS[:-1] + ["description", "extra", "degree_description"]
    assert {r.description for r in result.collect()} == {"fact text"}


def test_nan_and_out_of_range_codes_keep_the_row(spark):
    extra = [
        (20, float("nan"), "f", 7.0, "US", 400.0, 1.0),
        (21, 45.0, "f", float("nan"), "US", 400.0, 1.0),
        (22, 45.0, "f", 1e12, "US", 400.0, 1.0),
        (23, 45.0, "f", float("inf"), "US", 400.0, 1.0),
        (24, 45.0, "f", 7.0, "US", float("nan"), 1.0),
    ]
    records, lookup = _frames(spark, records=extra)
    rows = {r.user_id: r for r in build_cohort(records, lookup).collect()}
    assert sorted(rows) == [20, 21, 22, 23, 24]
    assert math.isnan(rows[20].age) and rows[20].degree_description == "label 7"
    for user in (21, 22, 23):
        assert rows[user].education_level is None and rows[user].degree_description is None


def test_no_row_passes_keeps_the_schema(spark):
    records, lookup = _frames(spark, records=EDGE_RECORDS[8:])
    result = build_cohort(records, lookup)
    assert result.count() == 0 and result.columns == COHORT_COLUMNS
    assert dict(result.dtypes)["education_level"] == "int"


def test_code_counts_group_nulls(spark):
    records, lookup = _frames(spark)
    counts = code_counts(build_cohort(records, lookup), "education_level", "degree_description")
    got = sorted(((r.education_level, r.degree_description, r.row_count) for r in counts.collect()),
                 key=repr)
    assert got == sorted([(7, "label 7", 4), (8, "label 8", 1), (99, "label 99", 1),
                          (9, None, 1), (6, "label 6", 1)], key=repr)


def test_unique_lookup_keeps_every_record(spark, data_root):
    from cohortlake.plans import attach_labels, shape_cohort
    from cohortlake.queries.tables import LOOKUP, RECORDS, load

    folder = f"{data_root}/sf0.01"
    records = load(spark, folder, RECORDS)
    unique = load(spark, folder, LOOKUP).dropDuplicates(["education_level"])
    shaped = shape_cohort(records, COHORT)
    assert attach_labels(shaped, unique, COHORT).count() == records.count()


def test_spec_describes_its_conditions():
    assert COHORT.describe() == (
        "gender == 'f' AND age > 30 AND country == 'US' AND education_level > 6 AND raw_score > 300"
    )
    assert "education_level == 7" in PHD_ONLY.describe()


def test_stage_rows_counts_each_frame(spark):
    from cohortlake.operators import stage_rows

    records, lookup = _frames(spark)
    kept = select_cohort(records, COHORT)
    frames = {"raw": records, "lookup": lookup, "filtered": kept,
              "joined": build_cohort(records, lookup), "empty": records.limit(0)}
    got = {r.stage: r.row_count for r in stage_rows(frames).collect()}
    assert got == {"raw": 19, "lookup": 4, "filtered": 8, "joined": 8, "empty": 0}


def test_enrich_on_two_key_columns(spark):
    from cohortlake.operators import enrich

    rows = spark.createDataFrame([(1, "a", 10), (1, "b", 11), (2, "a", 12), (None, "a", 13)], "k int, s string, v int")
    lookup = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (2, "b", "z")], "k int, s string, label string")
    result = enrich(rows, lookup, ["k", "s"])
    assert result.columns == ["k", "s", "v", "label"]
    got = sorted(((r.v, r.label) for r in result.collect()), key=repr)
    assert got == sorted([(10, "x"), (10, "y"), (11, None), (12, None), (13, None)], key=repr)


def test_filter_all_and_describe(spark):
    from pyspark.sql import functions as F

    from cohortlake.operators import describe_schema, filter_all

    records, _ = _frames(spark)
    kept = filter_all(records, [F.col("gender") == "f", F.col("age") > 44])
    assert sorted(r.user_id for r in kept.collect()) == [3, 4, 5, 6, 7, 9, 10, 13, 16, 17, 18]
    assert [tuple(r) for r in describe_schema(kept).collect()][:2] == [
        (1, "user_id", "int", True), (2, "age", "double", True)]


def test_has_at_most_boundaries(spark):
    from cohortlake.operators import has_at_most

    df = spark.range(0, 25, 1, 5)
    assert [has_at_most(df, n) for n in (0, 1, 24, 25, 26, 1000)] == [False, False, False, True, True, True]
    assert has_at_most(df.filter("id < 0"), 0)

"""Physical plans: filters reach the scan, the lookup is broadcast, no Python runs."""

from __future__ import annotations

import contextlib
import io

import pytest

from cohortlake.queries import deliveries, published, records


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


@pytest.fixture()
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_cohort_plan(spark, folder):
    plan = _plan(records.cohort(spark, folder))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "gender" in line][0]
    for expected in ("EqualTo(gender,f)", "EqualTo(country,US)", "IsNotNull(age)",
                     "IsNotNull(education_level)", "IsNotNull(raw_score)"):
        assert expected in pushed
    # Numeric bounds stay out of the scan: row-group statistics omit NaN.
    assert "GreaterThan" not in pushed
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, folder):
    plan = _plan(records.filter_equals(spark, folder))
    assert "EqualTo(gender,f)" in plan
    plan = _plan(records.phd_only_cohort(spark, folder))
    assert "EqualTo(education_level,7.0)" in plan


def test_projection_prunes_columns(spark, folder):
    plan = _plan(published.project_columns(spark, folder))
    assert "ReadSchema: struct<user_id:int,age:double,gender:string,country:string,raw_score:double,grand_index:double,degree_description:string>" in plan


def test_ordered_preview_is_a_top_n(spark, folder):
    plan = _plan(published.preview_ordered(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_bad_lines_broadcasts_headers(spark, folder):
    plan = _plan(deliveries.csv_bad_lines(spark, folder))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_code_counts_aggregate_map_side(spark, folder):
    plan = _plan(records.cohort_code_counts(spark, folder))
    assert plan.count("HashAggregate") >= 2


def test_bad_lines_same_result_on_every_path(spark):
    from collections import Counter

    # Made-up delivery lines: two files share a 3-field header, one has 2.
    rows = [
        ("a.csv", 1, "x,y,z"), ("a.csv", 2, "1,2,3"), ("a.csv", 3, "1,2"), ("a.csv", 4, ""),
        ("a.csv", 5, '1,"2,3",4'), ("b.csv", 1, "x,y,z"), ("b.csv", 2, "1,2,3,4"),
        ("c.csv", 1, "x,y"), ("c.csv", 2, "1,2,3"), ("c.csv", 3, "1,2"), ("c.csv", 4, '"a,b'),
        ("d.csv", 2, "1"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    expected = Counter([("a.csv", 3, 2, 3), ("b.csv", 2, 4, 3), ("c.csv", 2, 3, 2), ("c.csv", 4, 1, 2)])
    for limit in (0, 1, 1000):
        got = Counter(tuple(r) for r in deliveries.bad_lines(lines, broadcast_limit=limit).collect())
        assert got == expected, limit


def test_etl_plan_is_one_stage(spark, workdir):
    import os

    from cohortlake.plans import observed_cohort
    from cohortlake.sources import read_csv_declared
    from cohortlake.sources.csv import LOOKUP_SCHEMA
    from tests.rows import RECORD_TYPES, degrees_csv, edge_csv

    os.makedirs(f"{workdir}/f")
    os.makedirs(f"{workdir}/l")
    with open(f"{workdir}/f/a.csv", "w") as handle:
        handle.write(edge_csv())
    with open(f"{workdir}/l/d.csv", "w") as handle:
        handle.write(degrees_csv())
    cohort = observed_cohort(
        read_csv_declared(spark, f"{workdir}/f", RECORD_TYPES),
        read_csv_declared(spark, f"{workdir}/l", LOOKUP_SCHEMA),
    )
    plan = _plan(cohort.rows)
    assert "BroadcastHashJoin" in plan and "CollectMetrics" in plan
    assert "Exchange hashpartitioning" not in plan and "Exchange SinglePartition" not in plan
    assert "EvalPython" not in plan
    assert cohort.rows.count() == 8
    assert (cohort.raw.get["rows"], cohort.filtered.get["rows"], cohort.final.get["rows"]) == (19, 8, 8)


def test_cohort_runs_in_one_generated_stage(spark, folder):
    import re

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            records.cohort(spark, folder).explain()
        plan = text.getvalue()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    main_side = [line for line in plan.splitlines() if "BroadcastExchange" not in line][:6]
    stages = {int(m) for line in main_side for m in re.findall(r"\*\((\d+)\)", line)}
    assert len(stages) == 1, plan
    assert "Exchange hashpartitioning" not in plan

"""The ETL, stage counts, publishing and the end-to-end run on test-built files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.plans import (
    PublishCountMismatch,
    RunConfig,
    publish,
    run_end_to_end,
    run_etl,
    stage_counts,
)
from cohortlake.sources.csv import LOOKUP_SCHEMA
from tests.rows import DEGREES, EDGE_COHORT, EDGE_RECORDS, LOOKUP_TYPES, RECORD_TYPES, degrees_csv, edge_csv

EDGE_SCHEMA_DECLARED = RECORD_TYPES


def _inputs(folder, facts_text=None):
    os.makedirs(f"{folder}/facts", exist_ok=True)
    os.makedirs(f"{folder}/lookup", exist_ok=True)
    with open(f"{folder}/facts/part-1.csv", "w") as handle:
        handle.write(facts_text if facts_text is not None else edge_csv())
    with open(f"{folder}/lookup/degrees.csv", "w") as handle:
        handle.write(degrees_csv())
    return f"{folder}/facts", f"{folder}/lookup"


def _etl(spark, folder, out, facts_text=None, fact_schema=EDGE_SCHEMA_DECLARED):
    facts, lookup = _inputs(folder, facts_text)
    return run_etl(spark, facts, lookup, out, fact_schema=fact_schema, lookup_schema=LOOKUP_SCHEMA)


def test_etl_counts_and_output(spark, workdir):
    result = _etl(spark, workdir, f"{workdir}/out")
    assert (result.raw_rows, result.lookup_rows, result.filtered_rows, result.final_rows) == (19, 4, 8, 8)
    out = spark.read.parquet(f"{workdir}/out")
    assert out.count() == 8
    assert out.columns[0] == "education_level" and out.columns[-1] == "degree_description"
    names = [n for n in os.listdir(f"{workdir}/out") if n.endswith(".parquet")]
    assert names and all(".snappy." in n for n in names)


def test_etl_with_inferred_schema(spark, workdir):
    facts, lookup = _inputs(workdir)
    result = run_etl(spark, facts, lookup, f"{workdir}/out", fact_schema=None, lookup_schema=None)
    assert result.final_rows == 8


def test_etl_rerun_replaces_rows_and_schema(spark, workdir):
    out = f"{workdir}/out"
    _etl(spark, f"{workdir}/a", out)
    text = edge_csv().splitlines()
    text = [text[0] + ",extra"] + [line + ",1" for line in text[1:3]]
    schema = T.StructType([*EDGE_SCHEMA_DECLARED.fields, T.StructField("extra", T.IntegerType())])
    _etl(spark, f"{workdir}/b", out, "\n".join(text) + "\n", fact_schema=schema)
    back = spark.read.parquet(out)
    assert back.count() == 2 and "extra" in back.columns


def test_etl_empty_cohort_leaves_readable_output(spark, workdir):
    header = edge_csv().splitlines()[0]
    result = _etl(spark, workdir, f"{workdir}/out", header + "\n")
    back = spark.read.parquet(f"{workdir}/out")
    assert result.final_rows == 0 and back.count() == 0
    assert back.columns[-1] == "degree_description"


def test_stage_counts(spark, workdir):
    records = spark.createDataFrame(EDGE_RECORDS, RECORD_TYPES)
    lookup = spark.createDataFrame(DEGREES + [(7, "Doctorate")], LOOKUP_TYPES)
    counts = {r.stage: r.row_count for r in stage_counts(records, lookup, f"{workdir}/s").collect()}
    assert counts == {"raw": 19, "lookup": 5, "filtered": 8, "joined": 12, "read_back": 12}


def test_stage_counts_on_empty_input(spark, workdir):
    records = spark.createDataFrame([], RECORD_TYPES)
    lookup = spark.createDataFrame([], LOOKUP_TYPES)
    counts = {r.stage: r.row_count for r in stage_counts(records, lookup, f"{workdir}/s").collect()}
    assert set(counts.values()) == {0} and len(counts) == 5


def test_publish_validates_and_replaces(spark, workdir):
    spark.range(6).withColumn("user_id", F.col("id").cast("int")).write.parquet(f"{workdir}/p1")
    first = publish(spark, f"{workdir}/p1", "publish_test", "cohort", f"{workdir}/wh", show_preview=False)
    assert (first.parquet_rows, first.table_rows) == (6, 6)
    spark.range(2).withColumn("other", F.lit("x")).write.parquet(f"{workdir}/p2")
    second = publish(spark, f"{workdir}/p2", "publish_test", "cohort", f"{workdir}/wh", show_preview=False)
    table = spark.table("publish_test.cohort")
    assert second.table_rows == 2 and table.columns == ["id", "other"]


def test_publish_fails_on_count_mismatch(spark, workdir, monkeypatch):
    import cohortlake.plans.publishing as publishing

    spark.range(3).write.parquet(f"{workdir}/p")
    spark.range(5).write.parquet(f"{workdir}/earlier")
    publish(spark, f"{workdir}/earlier", "publish_test", "mismatch", f"{workdir}/wh", show_preview=False)
    monkeypatch.setattr(
        publishing, "row_count", lambda df: df.agg((F.count(F.lit(1)) + 1).alias("row_count"))
    )
    with pytest.raises(PublishCountMismatch):
        publish(spark, f"{workdir}/p", "publish_test", "mismatch", f"{workdir}/wh", show_preview=False)
    assert spark.table("publish_test.mismatch").count() == 5
    assert [t.name for t in spark.catalog.listTables("publish_test") if "staging" in t.name] == []


def _config(folder, facts, lookup):
    return RunConfig(
        facts, lookup, f"{folder}/cohort", "e2e_test", "cohort", f"{folder}/warehouse",
        fact_schema=EDGE_SCHEMA_DECLARED,
    )


def test_end_to_end_twice_gives_same_table(spark, workdir):
    facts, lookup = _inputs(workdir)
    config = _config(workdir, facts, lookup)
    first = sorted(tuple(r) for r in run_end_to_end(spark, config).collect())
    second = sorted(tuple(r) for r in run_end_to_end(spark, config).collect())
    assert first == second and len(first) == 8


def test_failed_etl_publishes_nothing(spark, workdir):
    facts, lookup = _inputs(workdir)
    run_end_to_end(spark, _config(workdir, facts, lookup))
    broken = _config(workdir, f"{workdir}/missing", lookup)
    with pytest.raises(Exception):
        run_end_to_end(spark, broken)
    assert spark.table("e2e_test.cohort").count() == 8


def test_failed_publish_keeps_output_and_earlier_table(spark, workdir, monkeypatch):
    import cohortlake.plans.publishing as publishing

    facts, lookup = _inputs(workdir)
    run_end_to_end(spark, _config(workdir, facts, lookup))
    later = edge_csv().splitlines()[:3]
    os.makedirs(f"{workdir}/facts_later")
    with open(f"{workdir}/facts_later/part-1.csv", "w") as handle:
        handle.write("\n".join(later) + "\n")
    config = _config(workdir, f"{workdir}/facts_later", lookup)

    def failing_replace(*args, **kwargs):
        raise RuntimeError("catalog unavailable")

    monkeypatch.setattr(publishing, "replace_table", failing_replace)
    with pytest.raises(RuntimeError):
        run_end_to_end(spark, config)
    assert spark.read.parquet(config.output_path).count() == 2
    assert spark.table("e2e_test.cohort").count() == 8


def test_rerun_after_a_failed_write_leaves_one_run(spark, workdir):
    from cohortlake.sources import write_parquet

    out = f"{workdir}/out"
    _etl(spark, f"{workdir}/a", out)
    first_files = {n for n in os.listdir(out) if n.endswith(".parquet")}
    stopped = spark.range(0, 1000, 1, 4).withColumn(
        "x", F.when(F.col("id") == 999, F.raise_error(F.lit("stopped on purpose"))).otherwise(F.col("id"))
    )
    with pytest.raises(Exception):
        write_parquet(stopped, out)
    # The failed write left no data file: neither the earlier run's nor partial ones.
    assert not [n for n in os.listdir(out) if n.endswith(".parquet")]
    result = _etl(spark, f"{workdir}/b", out)
    files = {n for n in os.listdir(out) if n.endswith(".parquet")}
    assert result.final_rows == 8 and spark.read.parquet(out).count() == 8
    assert not files & first_files
    assert "x" not in spark.read.parquet(out).columns


def test_publish_to_a_catalog_qualified_database(spark, workdir):
    spark.range(4).write.parquet(f"{workdir}/p")
    result = publish(
        spark, f"{workdir}/p", "spark_catalog.qualified_test", "cohort", f"{workdir}/wh",
        show_preview=False,
    )
    assert result.table_rows == 4
    assert spark.table("qualified_test.cohort").count() == 4


def test_publish_leaves_no_session_view(spark, workdir):
    spark.range(2).write.parquet(f"{workdir}/p")
    publish(spark, f"{workdir}/p", "publish_test", "viewless", f"{workdir}/wh", show_preview=False)
    assert not [t for t in spark.catalog.listTables() if t.isTemporary and "viewless" in t.name]


def test_etl_warns_about_repeated_lookup_codes(spark, workdir, caplog):
    import logging

    facts, lookup = _inputs(workdir)
    with open(f"{lookup}/degrees.csv", "a") as handle:
        handle.write("7,Doctorate\n")
    with caplog.at_level(logging.WARNING, logger="cohortlake.plans.etl"):
        result = run_etl(spark, facts, lookup, f"{workdir}/out",
                         fact_schema=EDGE_SCHEMA_DECLARED, lookup_schema=LOOKUP_SCHEMA)
    assert result.final_rows == 12
    assert any("7 (2 rows)" in message for message in caplog.messages)


def test_etl_follows_the_header_and_passes_further_columns_through(spark, workdir):
    from cohortlake.sources import RECORD_SCHEMA

    # The seven columns in reverse order and one that no schema declares.
    lines = [",".join(reversed(line.split(","))) for line in edge_csv().splitlines()]
    text = [lines[0] + ",site.code"] + [line + ",north" for line in lines[1:]]
    result = _etl(spark, workdir, f"{workdir}/out", "\n".join(text) + "\n", fact_schema=RECORD_SCHEMA)
    assert (result.raw_rows, result.filtered_rows, result.final_rows) == (19, 8, 8)
    rows = spark.read.parquet(f"{workdir}/out")
    assert rows.columns == ["education_level", "grand_index", "raw_score", "country", "gender", "age",
                            "user_id", "site.code", "degree_description"]
    assert sorted((r.user_id, r.education_level, r.degree_description) for r in rows.collect()) == EDGE_COHORT
    assert {r["site.code"] for r in rows.collect()} == {"north"}


def test_etl_reads_fields_by_position_when_asked(spark, workdir):
    text = edge_csv().splitlines()
    names = text[0].split(",")
    # A made-up header that swaps the names of the first two columns.
    swapped = ",".join([names[1], names[0]] + names[2:])
    facts, lookup = _inputs(workdir, "\n".join([swapped] + text[1:]) + "\n")
    named = run_etl(spark, facts, lookup, f"{workdir}/named",
                    fact_schema=EDGE_SCHEMA_DECLARED, lookup_schema=LOOKUP_SCHEMA)
    # Under the header's names the user ids are ages, none above 30.
    assert named.final_rows == 0
    result = run_etl(spark, facts, lookup, f"{workdir}/placed", fact_schema=EDGE_SCHEMA_DECLARED,
                     lookup_schema=LOOKUP_SCHEMA, check_header=False)
    assert result.final_rows == 8

"""The command line runs the whole job on test-built files."""

from __future__ import annotations

import os

from cohortlake.__main__ import main
from tests.rows import degrees_csv, edge_csv


def test_run_step(spark, workdir, monkeypatch):
    import cohortlake.plans.end_to_end as end_to_end
    from tests.rows import RECORD_TYPES

    os.makedirs(f"{workdir}/facts")
    os.makedirs(f"{workdir}/lookup")
    with open(f"{workdir}/facts/a.csv", "w") as handle:
        handle.write(edge_csv())
    with open(f"{workdir}/lookup/d.csv", "w") as handle:
        handle.write(degrees_csv())
    original = end_to_end.RunConfig

    def edge_config(*args, **kwargs):
        return original(*args, **{**kwargs, "fact_schema": RECORD_TYPES})

    monkeypatch.setattr("cohortlake.__main__.RunConfig", edge_config)
    status = main([
        "run", "--fact-path", f"{workdir}/facts", "--lookup-path", f"{workdir}/lookup",
        "--output-path", f"{workdir}/out", "--database", "cli_test", "--table", "cohort",
        "--warehouse", f"{workdir}/wh",
    ])
    assert status == 0
    assert spark.table("cli_test.cohort").count() == 8
    status = main(["publish", "--parquet-path", f"{workdir}/out", "--database", "cli_test",
                   "--table", "again", "--warehouse", f"{workdir}/wh"])
    assert status == 0 and spark.table("cli_test.again").count() == 8


def test_stream_step_available_now(spark, workdir):
    from cohortlake.sources.csv import RECORD_SCHEMA

    header = ",".join(f.name for f in RECORD_SCHEMA)
    # Made-up delivery in the record layout.
    row = "1,31.0,f,7.0,US,301.0,1.0,11,2026-03-14 09:31:07,A,900,desktop,"
    os.makedirs(f"{workdir}/watched")
    os.makedirs(f"{workdir}/lookup")
    with open(f"{workdir}/watched/a.csv", "w") as handle:
        handle.write(header + "\n" + row + "\n")
    with open(f"{workdir}/lookup/d.csv", "w") as handle:
        handle.write(degrees_csv())
    status = main([
        "stream", "--watch-path", f"{workdir}/watched", "--lookup-path", f"{workdir}/lookup",
        "--output-path", f"{workdir}/out", "--checkpoint-path", f"{workdir}/ck", "--available-now",
    ])
    assert status == 0
    rows = spark.read.parquet(f"{workdir}/out").collect()
    assert [(r.attempt_id, r.gender, r.degree_description) for r in rows] == [(11, "Female", "label 7")]


def test_program_exit_status(workdir):
    import subprocess
    import sys
    from pathlib import Path

    repo = Path(__file__).resolve().parents[1]
    env = {**os.environ, "PYTHONPATH": str(repo)}
    ok = subprocess.run([sys.executable, "-m", "cohortlake", "--help"], cwd=workdir, env=env,
                        capture_output=True, text=True, timeout=120)
    assert ok.returncode == 0 and "publish" in ok.stdout
    failed = subprocess.run(
        [sys.executable, "-m", "cohortlake", "publish", "--parquet-path", f"{workdir}/missing",
         "--database", "d", "--table", "t", "--warehouse", f"{workdir}/wh"],
        cwd=workdir, env={**env, "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"},
        capture_output=True, text=True, timeout=600,
    )
    assert failed.returncode != 0

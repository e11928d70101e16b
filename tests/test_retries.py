"""A lost task is retried: output rows and observed counts stay exact."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile
from pathlib import Path

SCRIPT = r'''
import json, sys, tempfile
from pyspark import TaskContext
from pyspark.sql import SparkSession, functions as F, types as T
from cohortlake.plans import observed_cohort
from cohortlake.sources import write_parquet
from tests.rows import DEGREES, EDGE_RECORDS, LOOKUP_TYPES, RECORD_TYPES

spark = (SparkSession.builder.master("local[2,3]")
         .config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cohortlake-retry-"))
         .getOrCreate())
spark.sparkContext.setLogLevel("OFF")

@F.udf(T.IntegerType())
def lost_once(value):
    # Stands in for a lost executor: the first attempt of partition 0 dies.
    context = TaskContext.get()
    if context.partitionId() == 0 and context.attemptNumber() == 0:
        raise RuntimeError("task lost")
    return value

records = spark.createDataFrame(EDGE_RECORDS, RECORD_TYPES).repartition(3)
records = records.withColumn("user_id", lost_once("user_id"))
lookup = spark.createDataFrame(DEGREES, LOOKUP_TYPES)
cohort = observed_cohort(records, lookup)
out = sys.argv[1]
write_parquet(cohort.rows, out)
print(json.dumps({
    "raw": cohort.raw.get["rows"],
    "filtered": cohort.filtered.get["rows"],
    "final": cohort.final.get["rows"],
    "written": spark.read.parquet(out).count(),
}))
'''


def test_counts_and_rows_survive_a_retried_task():
    repo = Path(__file__).resolve().parents[1]
    out = tempfile.mkdtemp(prefix="cohortlake-retry-out-") + "/cohort"
    env = {**os.environ, "PYTHONPATH": str(repo) + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, out], cwd=repo, env=env,
        capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    counts = json.loads(done.stdout.strip().splitlines()[-1])
    assert counts == {"raw": 19, "filtered": 8, "final": 8, "written": 8}

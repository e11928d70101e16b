"""Distribution reports against plain calculations on made-up values."""

from __future__ import annotations

import datetime as dt
import math
import random

from cohortlake.operators import running_counts

NAN = float("nan")


def test_running_counts_over_slices(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aab"), float(rng.randint(0, 40)), rng.randint(0, 3)) for _ in range(300)]
    found = running_counts(spark.createDataFrame(rows, "g string, v double, n long"), ["g"], "v", "n", slices=7).collect()
    assert len(found) == len(rows)
    for r in found:
        same = [(v, n) for g, v, n in rows if g == r.g]
        assert (r.below, r.up_to, r.total) == (
            sum(n for v, n in same if v < r.v), sum(n for v, n in same if v <= r.v), sum(n for _, n in same),
        )
    assert running_counts(spark.createDataFrame([], "g string, v double, n long"), ["g"], "v", "n").count() == 0


def _distance(here, before):
    if not here or not before:
        return None
    return max(abs(sum(v <= x for v in here) / len(here) - sum(v <= x for v in before) / len(before)) for x in here + before)

"""Pairing by nearest value equals taking the closest pair again and again."""

from __future__ import annotations

import random

import pytest

from cohortlake.operators.matching import nearest_pairs
from cohortlake.queries.participants import compare_devices, matched_comparison
from cohortlake.queries.tables import RECORDS, load


def closest_first(people, within):
    """The same pairs from a plain loop; people are (id, is_left, value, block)."""
    blocks = {}
    for person in people:
        blocks.setdefault(person[3:], ([], []))[person[1]].append(person)
    possible = [
        (abs(a[2] - b[2]), a[0], b[0])
        for right, left in blocks.values() for a in left for b in right if abs(a[2] - b[2]) <= within
    ]
    used, pairs = set(), set()
    for _, a, b in sorted(possible):
        if not {a, b} & used:
            used |= {a, b}
            pairs.add((a, b))
    return pairs


@pytest.mark.parametrize("step", [1.0, 0.25, 0.0])
def test_pairs_equal_a_plain_loop(spark, step):
    rng = random.Random(7)
    ids = rng.sample(range(-500, 5000), 900)
    values = [rng.randint(0, int(12 / step)) * step if step else rng.uniform(0, 40) for _ in ids]
    # One block holds most rows, and its sides differ in size from value to value.
    people = [(i, rng.random() < 0.2 + 0.6 * (int(v) % 2), v, rng.choice("aaaab")) for i, v in zip(ids, values)]
    df = spark.createDataFrame(people, "id long, is_left boolean, value double, block string")
    found = [tuple(r) for r in nearest_pairs(df, ["block"], 1.0).collect()]
    assert len(found) == len(set(found)) and set(found) == closest_first(people, 1.0)


def test_nobody_to_compare_gives_no_pair(spark, data_root):
    records = load(spark, f"{data_root}/odd", RECORDS)
    assert compare_devices(records.where("device = 'mobile'")).count() == 0
    assert compare_devices(records.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_devices_are_compared_by_first_attempts(spark, data_root, tables):
    import duckdb

    folder = f"{data_root}/{tables}"
    rows = duckdb.sql(f"""
        WITH first AS (
          SELECT DISTINCT ON (user_id) *, TRY_CAST(trunc(education_level) AS INTEGER) AS code
          FROM '{folder}/{RECORDS}.parquet'
          WHERE user_id IS NOT NULL AND taken_at IS NOT NULL AND isfinite(raw_score)
          ORDER BY user_id, taken_at, attempt_id)
        SELECT user_id, device = 'mobile', age, gender, country, code, raw_score FROM first
        WHERE device IN ('mobile', 'desktop') AND isfinite(age)
          AND gender IS NOT NULL AND country IS NOT NULL AND code IS NOT NULL""").fetchall()
    by_id = {r[0]: r for r in rows}
    expected = {
        (a, b, abs(by_id[a][2] - by_id[b][2]), by_id[a][6] - by_id[b][6])
        for a, b in closest_first([r[:6] for r in rows], 1.0)
    }
    found = [tuple(r) for r in matched_comparison(spark, folder).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected

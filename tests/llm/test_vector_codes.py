import math
import random

import numpy as np
import pytest

from cohortlake.llm.vector_codes import BallTree, coded_embeddings, compress, digest, squared

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_plain_loops(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks, comparing every part with every entry."""
    kept = {i: [math.floor(4096 * x) for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[k * width : (k + 1) * width] for k in range(parts)] for i, v in kept.items()}
    books = [[cut[i][k] for i in sorted(cut)[:entries]] for k in range(parts)]

    def nearest(part, book):
        far = [sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)) for entry in book]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for k in range(parts):
            members = [[] for _ in books[k]]
            for v in cut.values():
                members[nearest(v[k], books[k])[0]].append(v[k])
            books[k] = [
                [sum(x) // len(own) for x in zip(*own, strict=True)] if own else entry
                for own, entry in zip(members, books[k], strict=True)
            ]
    found = {i: [nearest(v[k], books[k]) for k in range(parts)] for i, v in cut.items()}
    codes = {i: ("".join(f"{e:02x}" for e, _ in f), sum(d for _, d in f)) for i, f in found.items()}
    return codes, np.array(books)


def vectors(seed, n=300, width=16):
    """Clustered vectors with repeats, ties and unusable ones."""
    chance = random.Random(seed)
    middles = [[chance.gauss(0, 1) for _ in range(width)] for _ in range(9)]
    rows = [(i, [round(x + chance.gauss(0, 0.2), 1) for x in chance.choice(middles)], chance.choice([1, 2, None])) for i in range(n)]
    rows += [(n + i, rows[7][1], 3) for i in range(40)]
    bad = [None, [], [None] * width, [math.nan] + [0.0] * (width - 1), [math.inf] * width]
    rows += [(-1 - i, v, 1) for i, v in enumerate(bad)]
    chance.shuffle(rows)
    # As the table stores them.
    return [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]


@pytest.mark.parametrize("seed", [1, 2])
def test_codes_equal_those_of_plain_loops(spark, seed, workdir):
    rows = vectors(seed)
    expected, books = by_plain_loops(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    table.write.parquet(f"{workdir}/embeddings.parquet")
    found = coded_embeddings(spark, workdir).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and len(found) == len(expected)
    assert {r.codebooks_sha256 for r in found} == {digest(books)}
    labels = {i: label for i, _, label in rows}
    for r in found:
        assert r.label_error == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r.vec_id])


def test_trees_find_the_nearest_entry():
    chance = np.random.default_rng(1)
    middles = chance.normal(0, 3000, (60, 3))
    points = (np.repeat(middles, 50, 0) + chance.normal(0, 90, (3000, 3)) * (np.arange(3000)[:, None] % 50 > 20)).astype(int)
    book = np.concatenate([points[::200], points[:1], chance.normal(0, 900, (4, 3)).astype(int)])
    tree = BallTree(points)
    nearest = squared(points, book).argmin(1)
    assert (tree.nearest(book) == nearest).all()
    counts, sums = tree.totals(book)
    assert (counts == np.bincount(nearest, minlength=len(book))).all()
    assert all((sums[k] == points[nearest == k].sum(0)).all() for k in range(len(book)))
    # Most parts are given to an entry by whole balls.
    assert sum(len(start) for start, *_ in tree.owned(book)) < len(points) / 2


def test_empty_tiny_and_odd_tables(spark):
    assert compress(spark.createDataFrame([], SCHEMA))[0].collect() == []
    odd = [(1, [1.0] * 8, 1), (2, [1e30] * 8, None), (2, [-1e30] * 8, None), (3, [1.0] * 9, 1), (None, [2.0] * 8, 1)]
    codes, books = compress(spark.createDataFrame(odd, SCHEMA).selectExpr("*", "1 AS code", "2 AS error"))
    assert books.shape == (8, 4, 1)
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 0), (1, 0), (2, 0), (2, 0)]
    assert compress(spark.createDataFrame([(1, [1.0] * 9, 1)], SCHEMA))[0].collect() == []

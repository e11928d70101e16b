"""Short codes for vectors: every part of a vector becomes an entry of a codebook.

A vector of whole numbers is cut into parts, and each part position has a
codebook that is refined in rounds: parts go to their nearest entry, and each
entry moves to the mean of its parts.

Rounds don't touch every part.  The parts of a block of vectors are kept as a
metric tree of balls, each with the sum and the number of its parts.  The tree
is built from the middle: some parts become anchors and own what lies nearest
to them, anchors are joined upwards to ever larger balls, and each anchor's own
parts are divided again in the same way.  From the top down, a ball inherits
the entries that may be nearest to some part of the ball around it, and drops
those that are too far from all of its own.  When one entry is left, it gets
the ball's sum and number at once.

Blocks are searched independently.  Only sums, one row for each entry, leave a
task, and only codebooks reach the driver.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.storing import small_side, stored
from cohortlake.queries.tables import load

PARTS, ENTRIES, ROUNDS = 8, 16, 6
# One unit of a vector's components is this many whole numbers.
SCALE = 4096
# Components are held within this, so that squared distances fit 64 bits.
MOST = 1 << 26
# Vectors of a block, and parts of a ball that isn't divided further.
BLOCK, LEAF = 8192, 24


class BallTree:
    """The parts of a block at one position as nested balls, in arrays by ball."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        self.balls: list[tuple] = []
        if len(points):
            self._divide(points.astype(np.float64), np.arange(len(points)), 0)
        columns = zip(*self.balls, strict=True) if self.balls else [[]] * 6
        centre, radius, start, stop, left, right = columns
        self.centre = np.array(centre, np.float64).reshape(-1, points.shape[1])
        self.radius = np.array(radius, np.float64)
        self.start, self.stop, self.left, self.right = (np.array(x, np.int64) for x in (start, stop, left, right))
        self.points = points[self.order]
        sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(self.points, 0)])
        self.sums = sums[self.stop] - sums[self.start]

    def _add(self, points: np.ndarray, own: np.ndarray, start: int, left: int = -1, right: int = -1) -> int:
        centre = points[own].mean(0)
        radius = np.sqrt(((points[own] - centre) ** 2).sum(1).max())
        self.balls.append((centre, radius, start, start + len(own), left, right))
        return len(self.balls) - 1

    def _divide(self, points: np.ndarray, own: np.ndarray, start: int) -> tuple[int, np.ndarray]:
        """The ball of the parts ``own``, which take the places from ``start`` on, and their order."""
        groups = self._anchored(points[own]) if len(own) > LEAF else [np.arange(len(own))]
        if len(groups) == 1:
            self.order[start : start + len(own)] = own
            return self._add(points, own, start), own
        balls = [own[g] for g in groups]
        # Which anchors are joined decides the places of their parts, so it comes first.
        tree = self._joined(points, balls)

        def placed(node, at: int) -> tuple[int, np.ndarray]:
            if isinstance(node, int):
                return self._divide(points, balls[node], at)
            left, first = placed(node[0], at)
            right, second = placed(node[1], at + len(first))
            both = np.concatenate([first, second])
            return self._add(points, both, at, left, right), both

        return placed(tree, start)

    @staticmethod
    def _anchored(points: np.ndarray) -> list[np.ndarray]:
        """The parts of each anchor: a new one is the part farthest from its own, and takes what is nearer to it."""
        owner = np.zeros(len(points), np.int64)
        away = np.sqrt(((points - points[0]) ** 2).sum(1))
        anchors = int(np.sqrt(len(points)))
        for k in range(1, anchors):
            far = int(np.argmax(away))
            if away[far] == 0:
                break
            # A part nearer to its anchor than half the way to the new one stays.
            between = np.sqrt(((points[far] - points) ** 2).sum(1))
            nearer = between < away
            owner[nearer], away[nearer] = k, between[nearer]
        return [g for k in range(anchors) if len(g := np.flatnonzero(owner == k))]

    @staticmethod
    def _joined(points: np.ndarray, balls: list[np.ndarray]):
        """A binary tree over the balls that joins those first whose common ball is smallest."""
        centres = np.array([points[b].mean(0) for b in balls])
        radii = np.array([np.sqrt(((points[b] - c) ** 2).sum(1).max()) for b, c in zip(balls, centres, strict=True)])
        sizes = np.array([len(b) for b in balls], float)
        nodes: list = list(range(len(balls)))
        away = np.sqrt(((centres[:, None] - centres) ** 2).sum(2))
        common = np.maximum((away + radii[:, None] + radii) / 2, np.maximum(radii[:, None], radii))
        np.fill_diagonal(common, np.inf)
        for _ in range(len(balls) - 1):
            i, j = sorted(divmod(int(np.argmin(common)), len(balls)))
            nodes[i] = (nodes[i], nodes[j])
            radii[i] = common[i, j]
            centres[i] = (centres[i] * sizes[i] + centres[j] * sizes[j]) / (sizes[i] + sizes[j])
            sizes[i] += sizes[j]
            common[j], common[:, j] = np.inf, np.inf
            row = np.sqrt(((centres - centres[i]) ** 2).sum(1))
            row = np.maximum((row + radii[i] + radii) / 2, np.maximum(radii[i], radii))
            row[~np.isfinite(common[i])] = np.inf
            common[i], common[:, i] = row, row
        return nodes[int(np.argmax(sizes))]

    def owned(self, book: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(starts, stops, entries, sums) of places whose parts are nearest to one entry each.

        Equally near entries count by their place in the book.
        """
        front = np.array([len(self.radius) - 1] if len(self.radius) else [], np.int64)
        # An entry equal to an earlier one never gets a part.
        listed = np.zeros((len(front), len(book)), dtype=bool)
        listed[:, np.unique(book, axis=0, return_index=True)[1]] = True
        exact = book.astype(np.float64)
        while len(front):
            away = np.sqrt(((self.centre[front][:, None] - exact) ** 2).sum(2))
            radius = self.radius[front][:, None]
            nearest = np.where(listed, away + radius, np.inf).min(1, keepdims=True)
            # A little room makes up for rounding.
            listed &= away - radius <= nearest * (1 + 1e-9) + 1e-6
            sure = listed.sum(1) == 1
            mine = front[sure]
            yield self.start[mine], self.stop[mine], listed[sure].argmax(1), self.sums[mine]
            leaf = ~sure & (self.left[front] < 0)
            if leaf.any():
                starts, sizes = self.start[front[leaf]], (self.stop - self.start)[front[leaf]]
                ball = np.repeat(np.arange(len(sizes)), sizes)
                at = np.arange(len(ball)) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)
                found = squared(self.points[at], book)
                found[~listed[leaf][ball]] = np.iinfo(np.int64).max
                yield at, at + 1, found.argmin(1), self.points[at]
            inner = ~sure & ~leaf
            front = np.concatenate([self.left[front[inner]], self.right[front[inner]]])
            listed = np.concatenate([listed[inner], listed[inner]])

    def totals(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the sum of the parts nearest to each entry."""
        counts, sums = np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)
        for start, stop, entry, own in self.owned(book):
            np.add.at(counts, entry, stop - start)
            np.add.at(sums, entry, own)
        return counts, sums

    def nearest(self, book: np.ndarray) -> np.ndarray:
        """The entry nearest to each part, in the order in which the parts were given."""
        placed = np.zeros(len(self.order), np.int64)
        for start, stop, entry, _ in self.owned(book):
            sizes = stop - start
            placed[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - start, sizes)] = np.repeat(entry, sizes)
        out = np.empty_like(placed)
        out[self.order] = placed
        return out


def squared(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The squared distance of each point to each entry."""
    return ((points[:, None] - book) ** 2).sum(2)


_ARRAYS = ("order", "centre", "radius", "start", "stop", "left", "right", "points", "sums")


def _trees(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """One row per block of vectors: its ids, labels and trees."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(first, BLOCK)
            whole = rows["whole"].flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
            file = io.BytesIO()
            trees = [BallTree(x) for x in np.split(whole, parts, 1)]
            np.savez(file, **{f"{name}{k}": getattr(t, name) for k, t in enumerate(trees) for name in _ARRAYS})
            yield pa.RecordBatch.from_pydict(
                {
                    "ids": pa.array([rows["vec_id"].to_pylist()], pa.list_(pa.int64())),
                    "labels": pa.array([rows["label"].to_pylist()], pa.list_(pa.string())),
                    "trees": pa.array([file.getvalue()], pa.binary()),
                }
            )


def _read(packed: bytes, parts: int) -> list[BallTree]:
    trees = []
    with np.load(io.BytesIO(packed)) as arrays:
        for k in range(parts):
            tree = BallTree.__new__(BallTree)
            for name in _ARRAYS:
                setattr(tree, name, arrays[f"{name}{k}"])
            trees.append(tree)
    return trees


def _totals(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(part, entry, n, sums) of all blocks of a task."""
    counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
    for batch in batches:
        for packed in batch["trees"]:
            for k, tree in enumerate(_read(packed.as_py(), len(books))):
                n, total = tree.totals(books[k])
                counts[k] += n
                sums[k] += total
    part, entry = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
        ["part", "entry", "n", "sums"],
    )


def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, labels, packed in zip(batch["ids"], batch["labels"], batch["trees"], strict=True):
            codes = np.empty((len(ids), len(books)), np.uint8)
            error = np.zeros(len(ids), np.int64)
            for k, tree in enumerate(_read(packed.as_py(), len(books))):
                codes[:, k] = tree.nearest(books[k])
                parts = np.empty_like(tree.points)
                parts[tree.order] = tree.points
                error += ((parts - books[k][codes[:, k]]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [ids.values, labels.values, pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, label, code, error), codebooks) of ``vectors`` (vec_id, embedding, label).

    A component x counts as floor(4096 * x), at most 2^26 in size.  The
    codebooks start from the vectors of the smallest vec_ids, equal ones by
    their components.  Entries without parts stay.  Codes have two hex digits
    for each part, errors are squared distances.

    Null vectors, those with null, infinite or NaN components and those of
    another length than the first vector have no row; nor have any if that
    length can't be divided by ``parts``.  The codebooks have fewer entries if
    there are fewer vectors.  Labels are returned as text, further columns are
    ignored.
    """
    own = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("x"),
    ).where("x IS NOT NULL AND size(x) > 0 AND forall(x, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('inf'))")
    whole = own.select(
        "vec_id", "label", F.expr(f"transform(x, c -> cast(greatest(least(floor({SCALE} * c), {MOST}), -{MOST}) as long))").alias("whole")
    )
    order = [F.col("vec_id").asc_nulls_last(), F.col("whole")]
    first = whole.orderBy(*order).limit(entries).collect()
    length = len(first[0].whole) if first else parts
    start = [r.whole for r in first if len(r.whole) == length and length % parts == 0]
    books = np.array(start, np.int64).reshape(len(start), parts, -1 if start else 1).transpose(1, 0, 2)
    usable = whole.where(F.lit(bool(start)) & (F.size("whole") == length))
    blocks = stored(
        usable.mapInArrow(partial(_trees, parts=parts), "ids array<long>, labels array<string>, trees binary"), "trees"
    )
    for _ in range(rounds if start else 0):
        # One row for each entry of each part position comes back.
        found = (
            blocks.select("trees")
            .mapInArrow(partial(_totals, books=books), "part long, entry long, n long, sums array<long>")
            .select("part", "entry", "n", F.posexplode("sums").alias("place", "total"))
            .groupBy("part", "entry", "place")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            .toPandas()
        )
        books = books.copy()
        books[found.part, found.entry, found.place] = found.total // found.n
    return blocks.mapInArrow(partial(_codes, books=books), "vec_id long, label string, code string, error long"), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of the codebooks' components as text, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and the error of every embedding, with its label's total error."""
    codes, books = compress(load(spark, tables_dir, "embeddings"))
    codes = stored(codes, "codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(small_side(totals), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")
    )

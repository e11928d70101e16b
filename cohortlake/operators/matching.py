"""Pairing the rows of two sides by nearest value, each row at most once."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortlake.operators.joins import enrich
from cohortlake.operators.running import running_counts
from cohortlake.session import checkpoint_root

BATCH_ROWS = 50_000
_OUT = pa.schema({"group": pa.int64(), "id": pa.int64(), "left_id": pa.int64(), "right_id": pa.int64()})


def _equal_values(people: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of both sides with equal ``keys``, paired in the order of their ids; the others have one id only.

    The n-th row of one side meets the n-th of the other, so a large group is
    joined on its many places and not gathered.
    """
    placed = running_counts(people.withColumn("one", F.lit(1)), [*keys, "is_left"], "id", "one")
    left, right = (
        placed.where(side).select(*keys, F.col("up_to").alias("place"), F.col("id").alias(name))
        for side, name in (("is_left", "left_id"), ("NOT is_left", "right_id"))
    )
    return left.join(right, [*keys, "place"], "full").drop("place")


def _ready_runs(groups: DataFrame, blocks: Sequence[str], within: float) -> DataFrame:
    """(group, run, place): neighbouring groups that can be paired now.

    A group holds the rows of one side and value.  A run is a row of
    neighbours from alternating sides at equal distances.  It is ready if its
    outer groups are further from the other side's next values beyond it: no
    pair outside the run can then come before those inside.
    """
    order = Window.partitionBy(*blocks).orderBy("value", "is_left")
    backwards = Window.partitionBy(*blocks).orderBy(F.desc("value"), F.desc("is_left"))

    def last_of_other_side(order: WindowSpec) -> Column:
        """The last value of the other side before the row."""
        rows = order.rowsBetween(Window.unboundedPreceding, -1)
        left, right = (F.last(F.when(c, F.col("value")), True).over(rows) for c in (F.col("is_left"), ~F.col("is_left")))
        return F.when(F.col("is_left"), right).otherwise(left)

    distance = F.col("value") - F.lag("value").over(order)
    near = (F.lag("is_left").over(order) != F.col("is_left")) & (distance <= within)
    placed = groups.withColumn("place", F.row_number().over(order)).withColumn("gap", F.when(near, distance))
    gaps = (
        placed.withColumn("below", F.col("value") - last_of_other_side(order))
        .withColumn("above", last_of_other_side(backwards) - F.col("value"))
        .withColumn("before", F.lag("below").over(order))
        .withColumn("last_gap", F.lag("gap").over(order))
    )
    starts = F.count_if(~F.col("gap").eqNullSafe(F.col("last_gap")))
    runs = (
        gaps.withColumn("run", starts.over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .where("gap IS NOT NULL")
        .groupBy(*blocks, "run")
        .agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.min("gap").alias("gap"),
            F.min_by("before", "place").alias("before"),
            F.max_by("above", "place").alias("above"),
            F.min("group").alias("name"),
        )
        .where("coalesce(before > gap, true) AND coalesce(above > gap, true)")
        .select(*blocks, F.col("name").alias("run"), F.explode(F.expr("sequence(first - 1, last)")).alias("place"))
    )
    return placed.join(runs, [*blocks, "place"]).select("group", "run", "place", "is_left")


def _pair_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within runs whose rows arrive by id; rows left over keep their group.

    Each row takes the smallest waiting id of a neighbouring group or waits
    itself.  Only the ids that wait are held.
    """
    out: list[tuple] = []
    waiting: dict[int, deque] = defaultdict(deque)
    names: dict[int, int] = {}
    current = None

    def flush(least: int) -> Iterator[pa.RecordBatch]:
        if len(out) >= least:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], schema=_OUT)
            out.clear()

    def leftovers() -> Iterator[pa.RecordBatch]:
        for place, ids in waiting.items():
            while ids:
                out.append((names[place], ids.popleft(), None, None))
                yield from flush(BATCH_ROWS)
        waiting.clear()

    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("run", "group", "place", "is_left", "id"))
        for run, group, place, is_left, own in zip(*columns):
            if run != current:
                yield from leftovers()
                current = run
            names[place] = group
            near = [waiting[p] for p in (place - 1, place + 1) if waiting.get(p)]
            if near:
                other = min(near, key=lambda ids: ids[0]).popleft()
                out.append((None, None, own, other) if is_left else (None, None, other, own))
            else:
                waiting[place].append(own)
        yield from flush(BATCH_ROWS)
    yield from leftovers()
    yield from flush(1)


def nearest_pairs(people: DataFrame, blocks: Sequence[str], within: float) -> DataFrame:
    """(left_id, right_id): rows of both sides paired by nearest ``value``, each used at most once.

    ``people`` has a unique long ``id``, the side ``is_left``, a finite double
    ``value`` and the columns ``blocks``, in which a pair must agree; none may
    be null.  Of all pairs whose values differ by at most ``within``, the
    closest is taken first, then the one with the smallest left and right id.
    Both rows leave, and so on until no pair is possible.

    This order needs no single queue: a pair that is the closest for both of
    its rows can be taken at once, wherever it is.  Equal values are paired
    first, by place.  Each further pass pairs all groups of values that are
    nearest to each other; there are about as many passes as different
    distances between neighbouring values.  One task reads the rows of a run
    of equally distant values and holds the ids that wait for a partner.

    Different values must also differ after subtraction, so a value like 1e-17
    beside 2e-17 and 1 can miss pairs.
    """
    checkpoint_root(people.sparkSession)
    people = people.select("id", "is_left", "value", *blocks)
    keys = [*blocks, "value"]
    first = _equal_values(people, keys).checkpoint()
    pairs = first.where("left_id IS NOT NULL AND right_id IS NOT NULL").select("left_id", "right_id")
    rest = first.where("left_id IS NULL OR right_id IS NULL").select(
        *keys, F.col("left_id").isNotNull().alias("is_left"), F.coalesce("left_id", "right_id").alias("id")
    )
    # After this step all rows of a value are of one side.
    groups = (
        rest.groupBy(*keys).agg(F.first("is_left").alias("is_left"))
        .withColumn("group", F.monotonically_increasing_id()).checkpoint()
    )
    rest = enrich(rest.drop("is_left"), groups.drop("is_left"), keys).select("group", "id").checkpoint()
    while True:
        held = groups.join(rest.select("group").distinct(), "group", "left_semi")
        ready = _ready_runs(held, blocks, within).checkpoint()
        if ready.isEmpty():
            return pairs
        marked = enrich(rest, ready, "group")
        busy = marked.where("run IS NOT NULL").repartition("run").sortWithinPartitions("run", "id")
        paired = busy.mapInArrow(_pair_runs, "group long, id long, left_id long, right_id long").checkpoint()
        pairs = pairs.unionAll(paired.where("left_id IS NOT NULL").select("left_id", "right_id"))
        idle = marked.where("run IS NULL").select("group", "id")
        rest = idle.unionAll(paired.where("id IS NOT NULL").select("group", "id")).checkpoint()

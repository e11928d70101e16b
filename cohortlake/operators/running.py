"""Running counts over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.session import checkpoint_root


def _cuts_below(value: Column, cuts: Sequence[float], first: int = 0) -> Column:
    """``first`` plus the number of the sorted ``cuts`` below the value, by halving them."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    above = _cuts_below(value, cuts[middle + 1 :], first + middle + 1)
    return F.when(value > cuts[middle], above).otherwise(_cuts_below(value, cuts[:middle], first))


def running_counts(points: DataFrame, groups: Sequence[str], value: str, count: str, slices: int = 64) -> DataFrame:
    """Adds ``below``, ``up_to`` and ``total`` to each row.

    They are the sums of ``count`` over the rows of the same group with a lower
    value, with this or a lower value, and over the whole group.  Neither
    ``groups`` nor ``value`` may be null.

    The values are cut at up to ``slices`` quantiles.  Each slice of a group is
    sorted on its own and then raised by the counts of the slices before it,
    so that no task sorts a large group whole.
    """
    checkpoint_root(points.sparkSession)
    # The rows are read three times from here on.
    points = points.checkpoint()
    shares = [i / slices for i in range(1, slices)]
    cuts = points.agg(F.percentile_approx(value, shares, 10 * slices)).first()[0] or []
    sliced = points.withColumn("_slice", _cuts_below(F.col(value), sorted(set(cuts))))
    keys = [*groups, "_slice"]
    whole, order = Window.partitionBy(*groups), Window.partitionBy(*groups).orderBy("_slice")
    offsets = (
        sliced.groupBy(*keys)
        .agg(F.sum(count).alias("_count"))
        .select(
            *keys,
            (F.sum("_count").over(order) - F.col("_count")).alias("_before"),
            F.sum("_count").over(whole).alias("total"),
        )
    )
    here = F.sum(count).over(Window.partitionBy(*keys, value))
    return (
        sliced.withColumn("up_to", F.sum(count).over(Window.partitionBy(*keys).orderBy(value)))
        .withColumn("below", F.col("up_to") - here)
        .join(offsets, keys)
        .withColumn("up_to", F.col("up_to") + F.col("_before"))
        .withColumn("below", F.col("below") + F.col("_before"))
        .drop("_slice", "_before")
    )

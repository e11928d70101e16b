"""Intermediate results that survive lost executors, and size-bounded filters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.joins import has_at_most
from cohortlake.session import scratch_path

# Bits for each key of a filter, and the most bits of one: some tens of megabytes.
KEY_BITS, MOST_FILTER_BITS = 8, 1 << 25
# Rows of a few ids each that may be copied to every task: some megabytes.
MOST_BROADCAST_ROWS = 250_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps start from the written rows, so a lost executor never causes
    the steps before to be repeated.  Whole texts are stored this way and stay
    until the scratch folder is cleared, so they are written with Zstandard,
    which packs text much tighter than Spark's default.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_own_names(docs: DataFrame, step: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """``step(docs)`` with all but the ``used`` columns renamed meanwhile.

    Whatever a caller's further columns are called, they can't clash with
    those that the step adds.  The step returns the columns of its input, in
    order, and perhaps more after them.
    """
    names = [c if c in used else f"_own{i}" for i, c in enumerate(docs.columns)]
    done = step(docs.toDF(*names))
    return done.toDF(*docs.columns, *done.columns[len(names) :])


def small_side(df: DataFrame) -> DataFrame:
    """``df``, a table of ids, marked for a broadcast if a check finds it small."""
    return F.broadcast(df) if has_at_most(df, MOST_BROADCAST_ROWS) else df


def split_by_keys(df: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose key may be in ``keys``, rows whose key certainly is not).

    The keys are marked in a bit table that grows with their number up to
    ``MOST_FILTER_BITS``, and is broadcast.  It spares most rows a shuffle; a
    join with ``keys`` has to follow where the answer must be exact.  ``keys``
    are counted, so they should be stored.  A null key is in the second part.
    """
    slots = min(1 << max(16, (KEY_BITS * keys.count()).bit_length()), MOST_FILTER_BITS)

    def with_slot(x: DataFrame) -> DataFrame:
        return x.withColumn("_slot", F.pmod(F.xxhash64(column), F.lit(slots)))

    bits = (
        with_slot(keys.select(column).where(F.col(column).isNotNull()))
        .groupBy(F.shiftright("_slot", 6).alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(_slot % 64 as int))")).alias("_bits"))
    )
    marked = (
        with_slot(df)
        .withColumn("_word", F.shiftright("_slot", 6))
        .join(F.broadcast(bits), "_word", "left")
        .withColumn(
            "_in",
            F.coalesce(F.expr("shiftright(_bits, cast(_slot % 64 as int)) & 1L = 1L"), F.lit(False))
            & F.col(column).isNotNull(),
        )
    )
    columns = [F.col(f"`{c}`") for c in df.columns]
    return marked.where("_in").select(*columns), marked.where("NOT _in").select(*columns)

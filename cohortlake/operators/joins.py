"""The lookup join and the size check that decides whether to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup with at most this many rows is broadcast to every task.  Code
# lookups hold a handful of rows; the bound keeps a lookup that grows with
# the data from being copied to every executor.
BROADCAST_ROW_LIMIT = 100_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows.

    Asks for the row after the first ``rows``: Spark scans the partitions a
    few at a time and stops as soon as it has that many, reads no columns,
    and hands back at most one row, so a large frame is never read in full.
    """
    return not df.select(F.lit(1)).offset(rows).limit(1).collect()


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    *,
    broadcast_limit: int | None = BROADCAST_ROW_LIMIT,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Left outer equi-join of ``df`` to ``lookup`` on column(s) ``on``.

    Every row of ``df`` is kept: a key with several lookup rows repeats the
    row once per lookup row, and a missing or NULL key gives one row with
    NULL lookup columns.  The result has the key column(s) first, then the
    other columns of ``df`` in order, then the lookup's other columns.

    The lookup is broadcast only after its size has been checked against
    ``broadcast_limit`` (pass ``lookup_rows`` when the count is already
    known).  A larger lookup takes a shuffle join, where adaptive execution
    splits skewed keys.  Pass ``broadcast_limit=None`` to leave the choice
    to the optimizer.
    """
    if broadcast_limit is not None:
        small = (
            lookup_rows <= broadcast_limit
            if lookup_rows is not None
            else has_at_most(lookup, broadcast_limit)
        )
        if small:
            lookup = F.broadcast(lookup)
    return df.join(lookup, on=on if isinstance(on, str) else list(on), how="left")

"""Mixing sources to target weights by balanced sampling.

Every source has a target number of words.  A document is taken as often as
its source's target holds the source: whole times, plus once more with a
probability for the rest.  The cube method settles these probabilities: it
moves them, three documents at a time, in the direction that changes neither
the expected number of documents nor that of words, until one of them is 0 or
1.  What remains of a block, two documents at most, meets the remains of other
blocks, and only the last few documents of a source are rounded.
"""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.storing import small_side, stored, with_own_names
from cohortlake.llm.words import scan, text_blocks
from cohortlake.operators.joins import enrich
from cohortlake.queries.tables import load

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
# Documents that one block of the cube method holds, about.
BLOCK = 4096
_EDGE = 1e-9


def _sizes(batches):
    for batch in batches:
        counts = [
            np.bincount(scan(data, offsets).doc, minlength=len(offsets) - 1)
            for _, offsets, data in text_blocks(batch["text"])
        ]
        yield batch.drop_columns(["text"]).append_column(
            "size", pa.array(np.concatenate([np.empty(0, np.int64), *counts]).astype(np.int64), pa.int64())
        )


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source_key, source_size, documents, target) per source of ``sizes`` (source_key, source, size).

    Sources weigh 5, 2, 1 and so on in code point order, null last, and share
    1.5 times all words.  No target exceeds twice its source; the excess goes
    to the others by weight.  The sort sees one row per source.
    """
    totals = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weights = ", ".join(f"{w}D" for w in WEIGHTS)
    targets = sizes.sparkSession.sql(
        f"""
        WITH weighted AS (
            SELECT *, {MOST_REPEATS} * source_size AS most,
                element_at(array({weights}), cast(
                    (row_number() OVER (ORDER BY source ASC NULLS LAST) - 1) % {len(WEIGHTS)} + 1 AS int)) AS weight
            FROM {{totals}}
        ), levelled AS (
            -- The level at which this source and all with a higher limit per
            -- weight would share what those below their limits leave.
            SELECT *, most / weight AS limit_per_weight,
                ({TOTAL_SHARE} * sum(source_size) OVER () - (sum(most) OVER (before) - most))
                / greatest(sum(weight) OVER () - (sum(weight) OVER (before) - weight), 1e-12) AS level
            FROM weighted
            WINDOW before AS (ORDER BY most / weight, source ROWS UNBOUNDED PRECEDING)
        )
        SELECT source_key, source_size, documents, cast(least(most, weight * coalesce(
            max(CASE WHEN level <= limit_per_weight THEN level END) OVER (), double('inf'))) AS double) AS target
        FROM levelled
        """,
        totals=totals,
    )
    return stored(targets, "targets")


def _moved(units: list[list[float]], chance: random.Random) -> None:
    """One step of the cube method on two or three units [probability, size, ...]."""
    sizes = [u[1] for u in units]
    if len(units) == 3 and len(set(sizes)) > 1:
        way = [sizes[2] - sizes[1], sizes[0] - sizes[2], sizes[1] - sizes[0]]
    else:
        way = [1.0, -1.0, *[0.0] * (len(units) - 2)]
    ahead = min((1 - u[0] if w > 0 else u[0]) / abs(w) for u, w in zip(units, way, strict=True) if w)
    back = min((u[0] if w > 0 else 1 - u[0]) / abs(w) for u, w in zip(units, way, strict=True) if w)
    step = ahead if chance.random() * (ahead + back) < back else -back
    for u, w in zip(units, way, strict=True):
        u[0] += step * w


def _landed(units: list[list[float]]) -> None:
    """Rounds the last units to the choice whose words, then documents, miss by least."""
    words, documents = sum(u[0] * u[1] for u in units), sum(u[0] for u in units)
    best = min(
        product((0.0, 1.0), repeat=len(units)),
        key=lambda x: (
            abs(sum(a * u[1] for a, u in zip(x, units, strict=True)) - words),
            abs(sum(x) - documents),
            x,
        ),
    )
    for u, x in zip(units, best, strict=True):
        u[0] = x


def balanced(probabilities: np.ndarray, sizes: np.ndarray, seed: str, land: bool) -> np.ndarray:
    """Probabilities moved to 0 or 1 with equal sums, but for two at most unless ``land``."""
    chance = random.Random(seed)
    out = probabilities.astype(float).copy()
    open_units: list[list[float]] = []

    def settle() -> None:
        for u in [u for u in open_units if min(u[0], 1 - u[0]) < _EDGE]:
            out[int(u[2])] = round(u[0])
            open_units.remove(u)

    for i in np.argsort(-sizes, kind="stable"):
        open_units.append([out[i], float(sizes[i]), i])
        settle()
        while len(open_units) > 2:
            _moved(open_units, chance)
            settle()
    if land and open_units:
        _landed(open_units)
    for u in open_units:
        out[int(u[2])] = u[0]
    return out


def _settled(land: bool):
    """The function that balances one block of one source."""

    def settled(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
        seed = f"{table['source_key'][0]} {table['block'][0]} {land}"
        chosen = balanced(table["rest"].to_numpy(), table["size"].to_numpy(), seed, land)
        return table.set_column(table.column_names.index("rest"), "rest", pa.array(chosen))

    return settled


def mix_sources(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, copies), one row per row of ``docs``.

    ``docs`` has doc_id, text and source.  ``size`` is the number of words
    parted by blanks, 0 for a null text, and ``copies`` (0 to 2) how often the
    mix takes the document.  The choice depends only on ids, sizes and
    sources, so reruns agree.  A source without words has the target 0.
    """
    sizes = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.col("text").cast("string").alias("text"),
        )
        .mapInArrow(_sizes, "doc_id long, source string, size long")
        .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))),
        "sizes",
    )
    targets = source_targets(sizes)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (
        enrich(sizes.drop("source"), targets, "source_key")
        .withColumn("times", F.round(times, 12))
        .withColumn("whole", F.floor("times"))
        .withColumn("rest", F.col("times") - F.col("whole"))
        .withColumn("order", F.xxhash64("doc_id", "size"))
        .drop("times")
    )
    settled, most = [], targets.agg(F.max("documents")).first()[0] or 0
    blocks = F.ceil(F.col("documents") / BLOCK)
    while True:
        land = most <= BLOCK
        dealt = units.withColumn("block", F.lit(0).cast("long") if land else F.pmod("order", blocks).cast("long"))
        moved = stored(
            dealt.groupBy("source_key", "block").applyInArrow(_settled(land), dealt.schema), "moved"
        ).drop("block")
        if land:
            settled.append(moved)
            break
        settled.append(moved.where("rest IN (0, 1)"))
        # Two units at most remain of a block.
        units = moved.where("rest NOT IN (0, 1)").withColumn("documents", 2 * blocks)
        most = 2 * math.ceil(most / BLOCK)
    mixed = settled[0]
    for part in settled[1:]:
        mixed = mixed.unionByName(part)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("whole") + F.round("rest")).cast("int").alias("copies")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's share in the mix, in words."""
    mixed = mix_sources(load(spark, tables_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def training_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix with their texts and, as ``copies``, how often each is taken.

    A ``copies`` column of ``docs`` is replaced.  Rows without a doc_id are
    told apart by text and source.
    """
    def taken(own: DataFrame) -> DataFrame:
        # The constant keeps the hash of a row of nulls from being a usual id.
        content = F.xxhash64(F.lit("no doc_id"), F.col("text").cast("string"), F.col("source").cast("string"))
        keyed = own.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), content))
        mixed = mix_sources(keyed.select(F.col("_key").alias("doc_id"), "text", "source"))
        copies = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("copies"))
        return keyed.join(small_side(stored(copies, "copies")), "_key").select(*own.columns, "copies")

    return with_own_names(docs.drop("copies"), taken, "doc_id", "text", "source")

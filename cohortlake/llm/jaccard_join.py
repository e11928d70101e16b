"""Near-duplicate documents: an exact Jaccard join of word shingles by groups.

Two documents are linked when their sets of distinct five-word shingles have
a Jaccard similarity of at least 0.75.  All links count; none is found by
chance.  The join works on groups of similar documents, not on pairs:

1. Documents with equal sets count as one from here on.
2. Documents that share a smallest shingle under one of a few hash orders are
   compared with the first of them.  A group is a first document and those at
   least half like it, linked to it or not.
3. Every set has few shingles, its rarest, of which it must share one with
   any set that it links to.  Those of a group together are the group's token
   union, one row of a token-group matrix.  For a document and a group of
   others, the matrix gives an upper bound of the overlap.  Only groups that
   can reach the needed overlap are opened.  Shingles that lie in the same
   groups, as far as the first and the last one tell, are one column.
4. What an opened group has in common is its core.  Inside a group, and for
   documents from outside, the core shows which members are worth comparing.

Because unlinked texts with a long common passage lie in one group, the matrix
has one row for all of them, not one for each document.  All steps
compare two documents at a time in a stream sorted by document, and blocks
split the comparisons of a document that many others resemble, so no group is
gathered in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.components import connected_components
from cohortlake.llm.storing import small_side, split_by_keys, stored, with_own_names
from cohortlake.llm.words import LOWER, mix, run_hashes, scan, text_blocks
from cohortlake.queries.tables import load

WORDS = 5
PERCENT = 75

# Orders under which documents' smallest shingles are compared.
ORDERS = 8
# Similarity to a group's first document, in percent, from which a document is in the group.
GROUP_PERCENT = 50
# Comparisons with one document that a block holds at most, about.
BLOCK = 512
# Shingles that this share of all documents has count as frequent, so there are
# at most (mean set size / share) of them.  Frequency only decides the order of
# shingles, never which links are found.
FREQUENT_SHARE = 0.0001


def shingle_sets(
    texts: pa.Array, words: int = WORDS, named=lambda shingles: shingles
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(shingles, cuts) of blocks of texts, in order.

    Text i of a block has the sorted distinct shingle hashes
    ``shingles[cuts[i]:cuts[i + 1]]``.  ``named`` turns hashes into other
    values before they are sorted.
    """
    for _, offsets, data in text_blocks(texts):
        found = scan(LOWER[data], offsets)
        runs, at = run_hashes(found.doc, found.hashes(), words)
        runs = named(runs)
        cuts = np.searchsorted(found.doc[at], np.arange(len(offsets)))
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            runs[i:j].sort()
        new = np.ones(len(runs), dtype=bool)
        new[1:] = runs[1:] != runs[:-1]
        new[cuts[:-1][cuts[:-1] < len(runs)]] = True
        yield runs[new], np.concatenate([[0], np.cumsum(new)])[cuts]


def _per_text(totals: np.ufunc, values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """``totals`` over each text's values, for texts that have some."""
    return totals.reduceat(values, cuts[:-1][cuts[1:] > cuts[:-1]])


def repeated(blocks: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur ``least`` times or more in all blocks together, and how often.

    ``blocks`` is emptied, so that besides the sorted values no copy is held.
    """
    values = np.concatenate([np.empty(0, np.uint64), *blocks])
    blocks.clear()
    values.sort()
    starts = values[: max(len(values) - least + 1, 0)] == values[least - 1 :]
    starts[1:] &= values[1 : len(starts)] != values[: max(len(starts) - 1, 0)]
    at = np.flatnonzero(starts)
    found = values[at]
    return found, np.searchsorted(values, found, "right") - at


def _profiles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Per document: its set's size, signature and smallest shingles; per batch: frequent shingles."""
    for batch in batches:
        sizes, sums, lows, sets = [], [], [], []
        for shingles, cuts in shingle_sets(batch["text"], words):
            size = np.diff(cuts)
            sizes.append(size)
            sums.append(np.zeros((len(size), 2), np.uint64))
            lows.append(np.zeros((len(size), ORDERS), np.uint64))
            if len(shingles):
                for k in range(2):
                    sums[-1][size > 0, k] = _per_text(np.add, mix(shingles, 11 + k), cuts)
                for k in range(ORDERS):
                    lows[-1][size > 0, k] = _per_text(np.minimum, mix(shingles, 21 + k), cuts)
                sets.append(shingles)
        n = batch.num_rows
        frequent, times = repeated(sets, max(3, math.ceil(FREQUENT_SHARE * n)))

        def lists(blocks: list[np.ndarray], width: int) -> pa.Array:
            flat = np.concatenate([np.empty((0, width), np.uint64), *blocks]).view(np.int64).ravel()
            # The last row, of frequent shingles, has none.
            return pa.ListArray.from_arrays(pa.array([*range(0, n * width + 1, width), n * width], pa.int32()), flat)

        def last(found: np.ndarray) -> pa.Array:
            return pa.array([*([None] * n), found.view(np.int64)], pa.list_(pa.int64()))

        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([batch["doc_id"], pa.nulls(1, pa.int64())]),
                pa.array(np.concatenate([*sizes, [0]]), pa.int64()),
                lists(sums, 2),
                lists(lows, ORDERS),
                last(frequent),
                last(times),
            ],
            ["doc_id", "n_shingles", "signature", "lows", "frequent", "counts"],
        )


_PROFILE_DDL = (
    "doc_id long, n_shingles long, signature array<long>, lows array<long>, "
    "frequent array<long>, counts array<long>"
)


def _rare_shingles(
    batches: Iterator[pa.RecordBatch], words: int, percent: int, frequent
) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set: any set that it links to shares one of them."""
    hot, classes = frequent.value

    def by_rarity(shingles: np.ndarray) -> np.ndarray:
        """The hash below a six-bit class of frequency: rare shingles sort first."""
        out = shingles >> np.uint64(6)
        if len(hot):
            at = np.minimum(np.searchsorted(hot, shingles), len(hot) - 1)
            out |= np.where(hot[at] == shingles, classes[at], np.uint64(0)) << np.uint64(58)
        return out

    for batch in batches:
        row = 0
        for shingles, cuts in shingle_sets(batch["text"], words, by_rarity):
            size = np.diff(cuts)
            kept = np.where(size > 0, size - -(-percent * size // 100) + 1, 0)
            place = np.arange(kept.sum()) - np.repeat(np.cumsum(kept) - kept, kept)
            rows = pa.array(np.repeat(np.arange(row, row + len(size)), kept))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shingles[np.repeat(cuts[:-1], kept) + place].view(np.int64)),
                    batch["doc_id"].take(rows),
                    batch["group_id"].take(rows),
                    pa.array(np.repeat(size, kept).astype(np.int32)),
                    pa.array(place.astype(np.int32)),
                ],
                ["shingle", "doc_id", "group_id", "size", "place"],
            )
            row += len(size)


def _compare(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Set sizes of each base document and of those that follow it in the sorted rows."""
    base, current = None, None
    for batch in batches:
        rows = []
        keys = zip(
            batch["base"].to_pylist(), batch["block"].to_pylist(), batch["doc_id"].to_pylist(), strict=True
        )
        sets = (
            shingles[i:j]
            for shingles, cuts in shingle_sets(batch["text"], words)
            for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)
        )
        for (leader, block, doc), shingles in zip(keys, sets, strict=True):
            if doc == leader:
                base, current = (leader, block), shingles
            elif base == (leader, block):
                common = len(np.intersect1d(current, shingles, assume_unique=True))
                rows.append((doc, leader, common, len(current) + len(shingles) - common))
        columns = zip(*rows, strict=True) if rows else ([] for _ in range(4))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in columns], ["a", "b", "common", "all"]
        )


def compared(docs: DataFrame, pairs: DataFrame, words: int = WORDS) -> DataFrame:
    """The sizes ``common`` and ``all`` of the intersection and the union of ``pairs`` (doc_id, base).

    The rows (a, b, common, all) are stored.  Only texts that a pair names are
    shuffled.  The pairs of one base are dealt over blocks of about ``BLOCK``,
    each with its own copy of the base.
    """
    pairs = stored(pairs, "candidates")
    blocks = pairs.groupBy("base").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = pairs.join(blocks, "base").select(
        "doc_id", "base", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)").alias("block")
    )
    bases = blocks.select(
        F.col("base").alias("doc_id"), "base", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block")
    )
    wanted = stored(dealt.unionAll(bases), "pairs")
    named, _ = split_by_keys(docs.select("doc_id", "text"), wanted, "doc_id")
    rows = (
        named.join(small_side(wanted), "doc_id")
        .repartition("base", "block")
        .withColumn("follows", F.expr("doc_id <> base"))
        .sortWithinPartitions("base", "block", "follows")
        .drop("follows")
    )
    return stored(
        rows.mapInArrow(partial(_compare, words=words), "a long, b long, common long, all long"), "compared"
    )


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per row of ``docs`` (doc_id, text, ...).

    A-Z is lower-cased and blanks part the words.  A set holds the distinct
    runs of ``words`` words; a text with fewer words is one run, and a null
    or wordless text has an empty set and no links.  ``component_id`` is the
    smallest doc_id reachable by links, the document itself included; it is
    null if the doc_id is null.  Rows with the same doc_id are one document.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = stored(docs.mapInArrow(partial(_profiles, words=words), _PROFILE_DDL), "profiles")
    sets = profiles.where("frequent IS NULL").drop("frequent", "counts")
    known = sets.where("doc_id IS NOT NULL AND n_shingles > 0")

    same = ["n_shingles", "signature"]
    first = known.groupBy(*same).agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
    copied = stored(first.where("b <> last").drop("last"), "copied")
    copies = stored(
        known.join(small_side(copied), same).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b"), "copies"
    )
    single = known.join(small_side(copies.select(F.col("a").alias("doc_id")).distinct()), "doc_id", "left_anti")

    lows = single.select("doc_id", F.posexplode("lows").alias("order", "low"))
    leaders = lows.groupBy("order", "low").agg(F.min("doc_id").alias("base"), F.max("doc_id").alias("last"))
    leaders = stored(leaders.where("base <> last").drop("last"), "leaders")
    alike = lows.join(small_side(leaders), ["order", "low"]).where("doc_id <> base").select("doc_id", "base")
    linked = f"common > 0 AND 100 * common >= {percent} * all"
    near = compared(docs, alike.distinct(), words)
    classes = stored(connected_components(near.where(linked).select("a", "b")), "classes")
    groups = stored(_groups(near.where(f"100 * common >= {min(GROUP_PERCENT, percent)} * all")), "groups")

    # Groups of more than one class, as far as links are known.
    mixed = stored(
        groups.join(small_side(classes), "doc_id", "left")
        .groupBy(F.col("group_id").alias("other"))
        .agg(F.min(F.coalesce("component_id", "doc_id")).alias("low"), F.max(F.coalesce("component_id", "doc_id")).alias("high"))
        .where("low <> high")
        .select("other"),
        "mixed",
    )
    opened = stored(_opened_groups(spark, docs, profiles, copies, groups, words, percent), "opened")
    # Where all members are linked, a link to the first is one to all of them.
    first = compared(
        docs,
        opened.join(small_side(mixed), "other", "left_anti").select("doc_id", F.col("other").alias("base")),
        words,
    )
    unlinked = first.where(f"NOT ({linked})").select(F.col("b").alias("other"), F.col("a").alias("doc_id"))
    sides = _sides(groups, mixed, unlinked, opened)
    central, others = _within_groups(docs, sides, classes, words, percent, linked)
    links = [x.select("a", "b") for x in (copies, *(y.where(linked) for y in (near, first, central, others)))]
    components = connected_components(reduce(DataFrame.unionAll, links))
    return sets.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _groups(similar: DataFrame) -> DataFrame:
    """(doc_id, group_id) of documents in groups of two or more; group_id is the group's first document.

    ``similar`` (a, b) pairs documents with earlier ones.  Only a document
    without such a pair of its own heads a group.
    """
    followers = similar.select(F.col("a").alias("b")).distinct()
    placed = similar.join(small_side(followers), "b", "left_anti").groupBy("a").agg(F.min("b").alias("group_id"))
    return placed.select(F.col("a").alias("doc_id"), "group_id").unionAll(
        placed.select("group_id", "group_id").distinct()
    )


def _opened_groups(
    spark: SparkSession,
    docs: DataFrame,
    profiles: DataFrame,
    copies: DataFrame,
    groups: DataFrame,
    words: int,
    percent: int,
) -> DataFrame:
    """(doc_id, other): documents and the groups, other than theirs, that may hold a document linked to them.

    A pair of groups is looked at from one side only.
    """
    least = FREQUENT_SHARE * profiles.where("frequent IS NULL").count()
    frequent = (
        profiles.where("frequent IS NOT NULL")
        .select(F.explode(F.arrays_zip("frequent", "counts")).alias("x"))
        .groupBy("x.frequent")
        .agg(F.sum("x.counts").alias("times"))
        .where(F.col("times") >= least)
        .toPandas()
    )
    hot = frequent["frequent"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hot)
    classes = 1 + np.log2(frequent["times"].to_numpy(float)).astype(np.uint64)
    hot = spark.sparkContext.broadcast((hot[order], classes[order]))

    # Copies have no shingles of their own here: their first document has them.
    plain = copies.select(F.col("a").alias("doc_id"), F.lit(None).cast("long").alias("group_id")).distinct()
    placed = stored(groups.unionByName(plain), "placed-ids")
    some, others = split_by_keys(docs.where("doc_id IS NOT NULL"), placed, "doc_id")
    grouped = (
        some.join(small_side(placed.withColumn("known", F.lit(True))), "doc_id", "left")
        .where("known IS NULL OR group_id IS NOT NULL")
        .select("doc_id", "text", F.coalesce("group_id", "doc_id").alias("group_id"))
    )
    rare = grouped.unionAll(others.select("doc_id", "text", F.col("doc_id").alias("group_id"))).mapInArrow(
        partial(_rare_shingles, words=words, percent=percent, frequent=hot),
        "shingle long, doc_id long, group_id long, size int, place int",
    )
    shared = stored(
        rare.groupBy("shingle")
        .agg(F.min("group_id").alias("first"), F.max("group_id").alias("last"))
        .where("first <> last"),
        "shared",
    )
    likely, _ = split_by_keys(rare, shared, "shingle")
    tokens = stored(_columns(likely.join(shared, "shingle")), "tokens")
    overlaps = (
        _overlaps(tokens, percent)
        .groupBy("doc_id", "size", "other")
        .agg(
            F.sum("common").alias("common"),
            F.min("place").alias("place"),
            F.min("least").alias("least"),
            F.max("most").alias("most"),
        )
    )
    # Shingles before the first common one are common to neither.
    smallest = f"greatest(least, {percent / 100} * size)"
    return overlaps.where(
        f"size - place + 1e-6 >= {percent} * (size + {smallest}) / {100 + percent} AND {_enough('common', percent)}"
    ).select("doc_id", "other")


def _columns(tokens: DataFrame) -> DataFrame:
    """Rare shingles joined into columns of the token-group matrix, one row per document and column.

    ``tokens`` has a row per document and shingle, with the ``first`` and the
    ``last`` group that has the shingle.  Shingles alike in both are one
    column, so a passage common to many groups makes a few columns, not one
    for each of its shingles.  ``times`` counts a document's shingles in the
    column, ``shares`` those in all columns.
    """
    return (
        tokens.groupBy("first", "last", "doc_id", "group_id", "size")
        .agg(F.count("*").alias("times"), F.min("place").alias("place"))
        .withColumn("shares", F.sum("times").over(Window.partitionBy("doc_id")))
    )


def _overlaps(tokens: DataFrame, percent: int) -> DataFrame:
    """Per document, other group and common column: at most how many shingles they have in common there.

    Two documents have no more rare shingles in common than either shares with
    anyone.  Where that is too few for a link, as with most pairs that meet by
    chance, there is no row.
    """
    matrix = tokens.groupBy("first", "last", F.col("group_id").alias("other")).agg(
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        F.max("times").alias("most_times"),
        F.max("shares").alias("most_shares"),
    )
    return (
        tokens.join(matrix, ["first", "last"])
        .where(f"group_id > other AND {percent} * least <= 100 * size AND 100 * most >= {percent} * size")
        .where(_enough("least(shares, most_shares)", percent))
        .select("doc_id", "size", "other", F.least("times", "most_times").alias("common"), "place", "least", "most")
    )


def _enough(common: str, percent: int) -> str:
    """SQL: ``common`` rare shingles allow a link of a set of ``size`` to one of ``least`` to ``most``.

    The rare shingles of two sets hold all their common shingles up to where
    the first of the two lists ends, and a list leaves out less than the given
    percentage of its set.  The bound is taken for the size that suits best.
    """
    share = percent / 100
    low, high = f"greatest(least, {share} * size)", f"least(most, size / {share})"
    needed = f"{percent} * (size + %s) / {100 + percent}"
    return f"""(({low} <= size AND {common} + {share} * size + 1e-6 >= {needed % low})
        OR ({high} >= size AND {common} + {share} * {high} + 1e-6 >= {needed % high}))"""


def _sides(groups: DataFrame, mixed: DataFrame, unlinked: DataFrame, opened: DataFrame) -> DataFrame:
    """(other, doc_id, asks, member): who may be linked to whom in the group ``other``.

    In a mixed group all its documents and all that opened it are both sides.
    In others, the documents without a link to the first ask the members.
    """
    members = groups.select(F.col("group_id").alias("other"), "doc_id")

    def named(df: DataFrame, keys: DataFrame, asks: bool, member: bool) -> DataFrame:
        return df.join(small_side(keys), "other", "left_semi").select(
            "other", "doc_id", F.lit(asks).alias("asks"), F.lit(member).alias("member")
        )

    asked = stored(unlinked.join(small_side(members.select("other").distinct()), "other", "left_semi"), "asked")
    return stored(
        named(members.unionAll(opened.select("other", "doc_id")), mixed, True, True)
        .unionAll(asked.select("other", "doc_id", F.lit(True), F.lit(False)))
        .unionAll(named(members, asked.select("other").distinct(), False, True)),
        "sides",
    )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Each document's distinct shingles as one list."""
    for batch in batches:
        lists = [
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), shingles.view(np.int64))
            for shingles, cuts in shingle_sets(batch["text"], words)
        ]
        sets = pa.concat_arrays([pa.array([], pa.list_(pa.int64())), *lists])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], sets], ["doc_id", "shingles"])


def _within_groups(
    docs: DataFrame, sides: DataFrame, classes: DataFrame, words: int, percent: int, linked: str
) -> tuple[DataFrame, DataFrame]:
    """Documents compared with the most central member of a group, then with others they may be linked to.

    The core of a group is what its first document or more than half of the
    members hold.  If two documents share nothing but parts of the core, their
    overlap is at most the smaller of these parts, which is enough for small
    documents only.  So a document is compared with the members that share a
    shingle outside the core with it, and with the small ones.  A document of
    the central member's class needs neither: whoever is linked to it asks.
    """
    named, _ = split_by_keys(docs, sides, "doc_id")
    sets = named.mapInArrow(partial(_sets, words=words), "doc_id long, shingles array<long>")
    placed = stored(
        sets.groupBy("doc_id").agg(F.max("shingles").alias("shingles")).join(small_side(sides), "doc_id"), "placed"
    )
    shingles = placed.select(
        "other", "doc_id", "asks", "member", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    counts = placed.where("member").groupBy("other").agg(F.count("*").alias("members"))
    core = stored(
        shingles.where("member")
        .groupBy("other", "shingle")
        .agg(F.count("*").alias("times"), F.max(F.expr("doc_id = other")).alias("first"))
        .join(small_side(counts), "other")
        .where("first OR 2 * times > members")
        .select("other", "shingle"),
        "core",
    )
    outside = stored(shingles.join(small_side(core), ["other", "shingle"], "left_anti"), "outside")
    beyond = outside.groupBy("other", "doc_id").agg(F.count("*").alias("beyond"))
    inside = stored(
        placed.select("other", "doc_id", "asks", "member", F.size("shingles").alias("size"))
        .join(beyond, ["other", "doc_id"], "left")
        .withColumn("inside", F.expr("size - coalesce(beyond, 0)")),
        "inside",
    )
    middle = stored(
        inside.where("member")
        .groupBy("other")
        .agg(F.max_by("doc_id", F.struct(F.expr("2 * inside - size"), -F.col("doc_id"))).alias("base"))
        .join(classes.select(F.col("doc_id").alias("base"), F.col("component_id").alias("class")), "base", "left"),
        "middle",
    )
    asking = (
        sides.where("asks")
        .join(small_side(middle), "other")
        .join(small_side(classes), "doc_id", "left")
        .withColumn("done", F.expr("doc_id = base OR coalesce(component_id = class, false)"))
    )
    asking = stored(asking.select("other", "doc_id", "base", "done"), "asking")
    central = compared(docs, asking.where("NOT done").select("doc_id", "base").distinct(), words)
    found = central.where(linked).select(F.col("a").alias("doc_id"), F.col("b").alias("base")).distinct()
    open_ = stored(
        asking.where("NOT done").join(small_side(found), ["doc_id", "base"], "left_anti").select("other", "doc_id"),
        "open",
    )

    def pair(df: DataFrame) -> DataFrame:
        return df.where("doc_id <> base").select(
            F.greatest("doc_id", "base").alias("doc_id"), F.least("doc_id", "base").alias("base")
        )

    sharing = outside.join(small_side(open_), ["other", "doc_id"], "left_semi").select("other", "shingle", "doc_id")
    sharing = sharing.join(
        outside.where("member").select("other", "shingle", F.col("doc_id").alias("base")), ["other", "shingle"]
    )
    least = F.expr(f"cast(ceil({percent} * size / 100) as int)")
    most = F.expr(f"cast(floor({100 + percent} * inside / {percent} - size + 1e-6) as int)")
    small = (
        inside.join(small_side(open_), ["other", "doc_id"], "left_semi")
        .select("other", "doc_id", F.col("size").alias("own"), least.alias("least"), most.alias("most"))
        .where("least <= most")
        .select("other", "doc_id", "own", F.explode(F.sequence("least", "most")).alias("size"))
        .join(
            inside.where("member").select("other", "size", "inside", F.col("doc_id").alias("base")),
            ["other", "size"],
        )
        .where(f"{100 + percent} * inside >= {percent} * (own + size)")
    )
    return central, compared(docs, pair(sharing).unionAll(pair(small)).distinct(), words)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's set size and near-duplicate class."""
    return near_duplicates(load(spark, tables_dir, "documents"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without all but the first document of each near-duplicate class.

    Rows without a doc_id have no class and stay.
    """
    def without_repeats(own: DataFrame) -> DataFrame:
        repeats = stored(
            near_duplicates(own).where("component_id <> doc_id").select("doc_id").distinct(), "repeats"
        )
        some, others = split_by_keys(own, repeats, "doc_id")
        return others.unionAll(some.join(small_side(repeats), "doc_id", "left_anti").select(*own.columns))

    return with_own_names(docs, without_repeats, "doc_id", "text")

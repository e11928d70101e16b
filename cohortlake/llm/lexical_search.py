"""Ranked lexical search: the best documents of every item of a question table.

Documents are scored by the item's terms: rare terms weigh more, repeats count
less and less, and long documents need more of them.

For an item, documents are restricted to its terms, in order of frequency, and
put into a prefix tree, so that documents with the same frequent terms share a
path.  Each node knows the most occurrences of its term and the least length
factor of the documents below it.  Together these bound the score of every
document further down, so the search goes depth first towards the highest
bound and leaves out whatever can't reach the best documents found so far.

All items are answered in one pass over the documents.  Tasks build the trees
of small blocks, one item at a time, and pass on only the best documents they
saw.  Items come in blocks of bounded size, each with a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.storing import stored
from cohortlake.llm.words import LOWER, scan, text_blocks
from cohortlake.queries.tables import load

BEST = 10
# Share of a document's length, in percent, in what a term needs to score high.
LENGTH_PERCENT = 75
# Terms of the items that are answered in one pass, repeats included, about: some megabytes.
ITEM_TERMS = 1 << 19
# Documents in a tree at most.
BLOCK = 8192

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_IN_TERMS = np.zeros(256, dtype=bool)
_IN_TERMS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, texts, row of each term, term hashes) of blocks of texts."""
    for first, offsets, data in text_blocks(texts):
        found = scan(LOWER[data], offsets, _IN_TERMS)
        yield first, len(offsets) - 1, found.doc, found.hashes()


def _restricted(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms and its counts of the terms in ``known``, which is sorted."""
    for batch in batches:
        for first, n, doc, hashes in _terms(batch["text"]):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            mine = known[at] == hashes
            keys, times = np.unique(doc[mine] * len(known) + at[mine], return_counts=True)
            cuts = pa.array(np.searchsorted(keys, np.arange(n + 1) * len(known)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(first, n),
                    pa.array(np.bincount(doc, minlength=n), pa.int64()),
                    pa.ListArray.from_arrays(cuts, pa.array((keys % len(known)).astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32))),
                ],
                ["doc_id", "n_terms", "terms", "times"],
            )


def gains(times: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to a score; more for more occurrences and for smaller length factors."""
    return 1_000_000_000 * times // (1000 * times + 8 * factor)


class PrefixTree:
    """Documents restricted to an item's terms.

    ``doc``, ``place`` and ``times`` name the documents' terms by their place
    in the item's order, sorted by document and place.
    """

    def __init__(
        self, doc: np.ndarray, place: np.ndarray, times: np.ndarray, factor: np.ndarray, weights: np.ndarray
    ) -> None:
        self.times, self.weights, self.place = times, weights, place
        self.begin = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
        self.docs = doc[self.begin]
        self.factor = factor[self.docs]
        length = np.diff(np.append(self.begin, len(doc)))
        node = np.zeros(len(self.docs), np.int64)
        parents, bounds, levels, size = [np.array([-1])], [np.zeros(1, np.int64)], [], 1
        active = np.arange(len(node))
        while len(active):
            at = self.begin[active] + len(levels)
            keys, own = np.unique(node[active] * len(weights) + place[at], return_inverse=True)
            most, least = np.zeros(len(keys), np.int64), np.full(len(keys), np.iinfo(np.int64).max)
            np.maximum.at(most, own, times[at])
            np.minimum.at(least, own, self.factor[active])
            parents.append(keys // len(weights))
            bounds.append(weights[keys % len(weights)] * gains(most, least))
            node[active] = size + own
            levels.append(slice(size, size + len(keys)))
            size += len(keys)
            active = active[length[active] > len(levels)]
        # Nodes are numbered level by level and by parent, so children lie together.
        parent, self.gain = np.concatenate(parents), np.concatenate(bounds)
        self.reach = self.gain.copy()
        for level in reversed(levels):
            below = np.zeros(size, np.int64)
            np.maximum.at(below, parent[level], self.reach[level])
            self.reach += below
        self.children = np.searchsorted(parent, np.arange(size + 1))
        self.ended = np.argsort(node, kind="stable")
        self.ends = np.searchsorted(node[self.ended], np.arange(size + 1))

    def search(self, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) of ``best`` and the tree's documents, equal scores by id."""
        gain, reach = self.gain.tolist(), self.reach.tolist()
        children, ends = self.children.tolist(), self.ends.tolist()
        least = int(best[0][-1]) if len(best[0]) == k else 1
        stack = [(0, 0, 0)]
        while stack:
            node, above, depth = stack.pop()
            if above + reach[node] < least:
                continue
            above += gain[node]
            if ends[node] < ends[node + 1] and above >= least:
                best = self._scored(self.ended[ends[node] : ends[node + 1]], depth, ids, best, k)
                least = int(best[0][-1]) if len(best[0]) == k else 1
            further = [c for c in range(children[node], children[node + 1]) if above + reach[c] >= least]
            # The last one on the stack comes first.
            stack += [(c, above, depth + 1) for c in sorted(further, key=reach.__getitem__)]
        return best

    def _scored(
        self, own: np.ndarray, depth: int, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """``best`` with documents that end at a node, scored exactly."""
        at = self.begin[own][:, None] + np.arange(depth)
        scores = (self.weights[self.place[at[0]]] * gains(self.times[at], self.factor[own][:, None])).sum(1)
        some = scores > 0
        scores = np.concatenate([best[0], scores[some]])
        found = np.concatenate([best[1], ids[self.docs[own[some]]]])
        order = np.lexsort((found, -scores))[:k]
        return scores[order], found[order]


def _best(
    batches: Iterator[pa.RecordBatch], items: list[tuple[np.ndarray, np.ndarray]], ranks: np.ndarray, n: int, total: int, k: int
) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for each item (its terms' ranks, their weights)."""
    nothing = np.empty(0, np.int64), np.empty(0, np.int64)
    best = [nothing] * len(items)
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(first, BLOCK)
            ids = rows["doc_id"].to_numpy(zero_copy_only=False)
            factor = 100 - LENGTH_PERCENT + LENGTH_PERCENT * rows["n_terms"].to_numpy() * n // total
            sizes = np.diff(rows["terms"].offsets.to_numpy())
            doc = np.repeat(np.arange(len(ids)), sizes)
            term = ranks[rows["terms"].flatten().to_numpy()]
            order = np.argsort(term, kind="stable")
            doc, times = doc[order], rows["times"].flatten().to_numpy()[order].astype(np.int64)
            cuts = np.searchsorted(term[order], np.arange(len(ranks) + 1))
            for i, (terms, weights) in enumerate(items):
                start, size = cuts[terms], cuts[terms + 1] - cuts[terms]
                place = np.repeat(np.arange(len(terms)), size)
                if len(place):
                    at = np.arange(len(place)) - np.repeat(np.cumsum(size) - size - start, size)
                    by_doc = np.argsort(doc[at], kind="stable")
                    at = at[by_doc]
                    tree = PrefixTree(doc[at], place[by_doc], times[at], factor, weights)
                    best[i] = tree.search(ids, best[i], k)
    number = np.repeat(np.arange(len(items)), [len(s) for s, _ in best])
    scores, found = (np.concatenate([nothing[0], *x]) for x in zip(*best, strict=True))
    yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(found), pa.array(scores)], ["item", "doc_id", "score"])


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """(ids, term hashes) of blocks of items that have terms."""
    ids, terms, size = [], [], 0
    for row in items.toLocalIterator():
        found = np.concatenate([np.empty(0, np.uint64), *(x[3] for x in _terms(pa.array([row.text], pa.string())))])
        if len(found):
            ids.append(row.item_id)
            terms.append(found)
            size += len(found)
            if size >= ITEM_TERMS:
                yield ids, terms
                ids, terms, size = [], [], 0
    if ids:
        yield ids, terms


def _answered(docs: DataFrame, ids: list, terms: list[np.ndarray], kind: str, k: int) -> DataFrame:
    known = np.unique(np.concatenate(terms))
    vectors = stored(
        docs.mapInArrow(
            partial(_restricted, known=known), "doc_id long, n_terms long, terms array<int>, times array<int>"
        ),
        "vectors",
    )
    n, total = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # At most one row for each term of the items.
    counts = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    holding = np.zeros(len(known), np.int64)
    holding[counts["term"]] = counts["count"]
    by_frequency = np.argsort(-holding, kind="stable")
    ranks = np.empty(len(known), np.int64)
    ranks[by_frequency] = np.arange(len(known))
    weights = np.floor(1000 * np.log((2 * n + 2) / (2 * holding[by_frequency] + 1))).astype(np.int64)
    items = []
    for hashes in terms:
        own, times = np.unique(ranks[np.searchsorted(known, hashes)], return_counts=True)
        items.append((own, weights[own] * times))
    found = vectors.where("doc_id IS NOT NULL").mapInArrow(
        partial(_best, items=items, ranks=ranks, n=n, total=max(total, 1), k=k), "item long, doc_id long, score long"
    )
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"item long, item_id {kind}")
    first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= k)
        .join(F.broadcast(names), "item")
        .select("item_id", "rank", "doc_id", "score")
    )


def search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each row of ``items`` (item_id, text).

    Terms are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  A term's weight grows with its rarity; documents with a score
    above 0 are ranked from 1, equal scores by doc_id.  Items without terms,
    null ones too, have no rows.  Items of equal item_id are ranked each by
    itself.  Documents without a doc_id count in the statistics but are not
    ranked; those of equal doc_id are ranked each.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    items = items.select("item_id", F.col("text").cast("string").alias("text"))
    answers = [_answered(docs, ids, terms, kind, k) for ids, terms in _item_blocks(items)]
    nothing = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, answers) if answers else nothing


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents of every benchmark item."""
    return search(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))

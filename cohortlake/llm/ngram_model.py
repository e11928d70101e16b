"""A word trigram model of the corpus as a memory-mapped trie.

Level one holds every word of the training texts, sorted by hash, with its
count; a word's id is its place there.  Level two holds, context after context,
the ids of the words that follow it, each with its smoothed probability in two
bytes.  Monotone pointers, split into low bits and the places where the high
bits rise as in an Elias-Fano list, say where a context's successors begin, and
a word is searched among these alone.  Level three does the same for the words
that follow each pair: its contexts are the places of level two.

All levels lie in files in the shared folder, cut into ranges that Spark tasks
sort and write.  Tasks that score texts map these files, so the model takes no
executor memory however large the corpus is.
"""

from __future__ import annotations

import hashlib
import io
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.words import LOWER, scan, text_blocks
from cohortlake.queries.tables import load
from cohortlake.session import scratch_path

# Weight of the probability after a shorter context in that after a longer one, in tokens.
PRIOR_TOKENS = 400.0
# Probabilities are stored as multiples of this, in log10.
STEP = 1 / 4096
# Pairs or triples that a counting task holds before it passes them on.
HELD = 1 << 21
# Bytes of text for which one range of each level is written, about.
RANGE_BYTES = 16 << 20
# Contexts of a range whose triples are merged at a time.
MERGED_CONTEXTS = 1 << 16

_END = np.frombuffer(hashlib.blake2b(b"\n", digest_size=8).digest(), np.uint64)[0]


# Bytes of text whose tokens are looked up together, about: enough for many in each range.
LOOKUP_BYTES = 2 << 20


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document row, token hash) of blocks of texts: the words, then an end, of each."""
    for first, offsets, data in text_blocks(texts, LOOKUP_BYTES):
        words = scan(LOWER[data], offsets)
        n = len(offsets) - 1
        ends = np.searchsorted(words.doc, np.arange(n), "right")
        yield first + np.insert(words.doc, ends, np.arange(n)), np.insert(words.hashes(), ends, _END)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ``keys`` without repeats, with the sums of their counts."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class _Held:
    """Keys that a task counts in memory and passes on when they are many."""

    def __init__(self) -> None:
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, keys: np.ndarray, most: int = HELD) -> Iterator[pa.RecordBatch]:
        self.parts.append(keys)
        self.size += len(keys)
        if self.size > most:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            keys, counts = np.unique(np.concatenate(self.parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])
        self.parts, self.size = [], 0


# Hashes are unsigned, Spark's longs are not; this keeps their order.
_SIGN = np.uint64(1 << 63)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = _Held()
    for batch in batches:
        for _, tokens in _tokens(batch["text"]):
            yield from held.add(tokens ^ _SIGN)
    yield from held.rest()


def _count_pairs(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    words, held = _words(folder), _Held()
    for batch in batches:
        for doc, tokens in _tokens(batch["text"]):
            ids = words.ids(tokens)
            yield from held.add((words.before(doc, ids) << 32 | ids).view(np.uint64))
    yield from held.rest()


def _packed(places: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The counted triples (place of a pair, word) of each range of pairs, as one compressed row."""
    part = np.searchsorted(offsets, places, "right") - 1
    order = np.argsort(part.astype(np.min_scalar_type(len(offsets))), kind="stable")
    cuts = np.searchsorted(part[order], np.arange(len(offsets)))
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        mine = order[cuts[k] : cuts[k + 1]]
        keys, counts = np.unique((places[mine] - offsets[k]) << 32 | ids[mine], return_counts=True)
        columns = np.stack([np.diff(keys >> 32, prepend=0), keys & 0xFFFFFFFF, counts]).astype("<u4")
        # Bytes of equal weight lie together, so most of them compress to nothing.
        planes = columns.view(np.uint8).reshape(3, -1, 4).transpose(0, 2, 1).tobytes()
        packed = pa.compress(planes, codec="zstd", asbytes=True)
        yield pa.RecordBatch.from_pydict({"part": [k], "n": [len(keys)], "packed": [packed]})


def _unpacked(n: int, packed: bytes) -> np.ndarray:
    """The places in the range, words and counts of a row of ``_packed``, in that order, sorted."""
    planes = np.frombuffer(pa.decompress(packed, 12 * n, codec="zstd", asbytes=True), np.uint8)
    columns = np.ascontiguousarray(planes.reshape(3, 4, n).transpose(0, 2, 1)).view("<u4")[:, :, 0]
    np.cumsum(columns[0], out=columns[0])
    return columns


def _count_triples(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    words, pairs = _words(folder), _pairs(folder)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        for doc, tokens in _tokens(batch["text"]):
            ids = words.ids(tokens)
            context = pairs.before(doc, pairs.places(words.before(doc, ids), ids))
            known = context >= 0
            held.append((context[known], ids[known]))
            size += len(held[-1][0])
            if size > HELD:
                yield from _packed(*map(np.concatenate, zip(*held, strict=True)), pairs.offsets)
                held, size = [], 0
    if size:
        yield from _packed(*map(np.concatenate, zip(*held, strict=True)), pairs.offsets)


def _save(folder: str, **arrays: np.ndarray) -> None:
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    for name, array in arrays.items():
        buffer = io.BytesIO()
        np.save(buffer, array)
        with store.open_output_stream(f"{path}/{name}.npy") as file:
            file.write(buffer.getbuffer())


def _merged(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of one range, whose rows come sorted."""
    keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for batch in batches:
        some, n = _summed(batch["key"].to_numpy(), batch["n"].to_numpy())
        keys.append(some)
        counts.append(n)
    return _summed(np.concatenate(keys), np.concatenate(counts))


_RANGE = "folder string, first long, size long, total long"


def _named(folder: str, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"folder": [folder], "first": [int(keys[0])], "size": [len(keys)], "total": [int(counts.sum())]}
    )


def _write_words(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    keys, counts = _merged(batches)
    if len(keys):
        own = f"{folder}/words-{uuid.uuid4().hex}"
        _save(own, hashes=keys.view(np.uint64) ^ _SIGN, counts=counts)
        yield _named(own, keys, counts)


def _pointers(starts: np.ndarray) -> dict[str, np.ndarray]:
    """Where each context's successors begin, as low bits and the places where the high bits rise."""
    return {
        "low": (starts & 0xFFFF).astype(np.uint16),
        "rises": np.searchsorted(starts >> 16, np.arange((starts[-1] >> 16) + 1)),
    }


def _steps(chances: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log10(chances) / STEP), 65535).astype(np.uint16)


def _write_pairs(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    keys, counts = _merged(batches)
    if len(keys):
        words = _words(folder)
        context, word = keys >> 32, keys & 0xFFFFFFFF
        chance = (counts + PRIOR_TOKENS * 10 ** words.log_share(words.counts(word))) / (
            words.counts(context) + PRIOR_TOKENS
        )
        starts = np.searchsorted(context, np.arange(context[0], context[-1] + 2))
        own = f"{folder}/pairs-{uuid.uuid4().hex}"
        _save(
            own,
            **_pointers(starts),
            successors=word.astype(np.uint32),
            chances=_steps(chance),
        )
        yield _named(own, keys, counts)


def _write_triples(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """One file set for each range of pairs, whose rows follow each other."""
    offsets = _pairs(folder).offsets

    def written(k: int, runs: list[np.ndarray]) -> pa.RecordBatch:
        """The sorted ``runs`` of a range, merged a few contexts at a time."""
        n = int(offsets[k + 1] - offsets[k])
        edges = np.arange(0, n + MERGED_CONTEXTS, MERGED_CONTEXTS)
        cuts = [np.searchsorted(places, edges) for places, *_ in runs]
        starts, words, shares, rests, total = [np.zeros(1, np.int64)], [], [], [], 0
        for i in range(len(edges) - 1):
            parts = [run[:, cut[i] : cut[i + 1]] for run, cut in zip(runs, cuts, strict=True)]
            place, word, counts = np.concatenate(parts, axis=1).astype(np.int64)
            keys = place - edges[i] << 32 | word
            order = np.argsort(keys)
            keys, counts = _summed(keys[order], counts[order])
            context, size = keys >> 32, min(n - edges[i], MERGED_CONTEXTS)
            seen = np.bincount(context, counts, size)
            starts.append(starts[-1][-1] + np.cumsum(np.bincount(context, minlength=size)))
            words.append((keys & 0xFFFFFFFF).astype(np.uint32))
            shares.append(_steps(counts / (seen[context] + PRIOR_TOKENS)))
            rests.append(_steps(PRIOR_TOKENS / (seen + PRIOR_TOKENS)))
            total += int(counts.sum())
        own = f"{folder}/triples-{uuid.uuid4().hex}"
        _save(
            own,
            **_pointers(np.concatenate(starts)),
            successors=np.concatenate(words),
            shares=np.concatenate(shares),
            rests=np.concatenate(rests),
        )
        return pa.RecordBatch.from_pydict(
            {"folder": [own], "first": [int(offsets[k])], "size": [n], "total": [total]}
        )

    last, found = -1, []
    for batch in batches:
        for k, n, packed in zip(*(batch[c].to_pylist() for c in ("part", "n", "packed")), strict=True):
            if found and k != last:
                yield written(last, found)
                found = []
            last = k
            found.append(_unpacked(n, packed))
    if found:
        yield written(last, found)


def _mapped(folder: str, name: str) -> np.ndarray:
    """A model file, mapped into memory; one of a remote store is fetched first."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}.npy")
    if store.type_name == "local":
        return np.load(path, mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy:
        with store.open_input_stream(path) as file:
            while part := file.read(1 << 24):
                copy.write(part)
        copy.flush()
        # The mapping outlives the file's name, so nothing is left behind.
        return np.load(copy.name, mmap_mode="r")


def _by_range(keys: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(range, places of its keys) for ranges that begin at ``firsts``; smaller keys are left out.

    The places follow the keys' order, so lookups touch a file from front to back.
    """
    order = np.argsort(keys)
    cuts = np.append(np.searchsorted(keys[order], firsts), len(keys))
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        yield k, order[cuts[k] : cuts[k + 1]]


class Words:
    """Level one: ids and counts of words."""

    def __init__(self, ranges: list[dict]) -> None:
        self.firsts = np.array([r["first"] for r in ranges], np.int64).view(np.uint64) ^ _SIGN
        self.offsets = np.cumsum([0, *(r["size"] for r in ranges)])
        self.tokens = sum(r["total"] for r in ranges)
        self.hash_parts = [_mapped(r["folder"], "hashes") for r in ranges]
        self.count_parts = [_mapped(r["folder"], "counts") for r in ranges]
        self.end = int(self.ids(np.array([_END]))[0]) if ranges else -1

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Each token's id, -1 for one that the training texts lack."""
        out = np.full(len(hashes), -1, np.int64)
        for k, mine in _by_range(hashes, self.firsts):
            known = self.hash_parts[k]
            at = np.minimum(np.searchsorted(known, hashes[mine]), len(known) - 1)
            out[mine] = np.where(known[at] == hashes[mine], self.offsets[k] + at, -1)
        return out

    def counts(self, ids: np.ndarray) -> np.ndarray:
        out = np.zeros(len(ids), np.int64)
        for k, mine in _by_range(ids, self.offsets[:-1]):
            out[mine] = self.count_parts[k][ids[mine] - self.offsets[k]]
        return out

    def log_share(self, counts: np.ndarray) -> np.ndarray:
        """log10 of a token's probability by its count alone; unknown ones share one count."""
        return np.log10((counts + 1) / (self.tokens + self.offsets[-1] + 1))

    def before(self, doc: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Each token's context: the token before, or an end before a text's first."""
        out = np.concatenate([[self.end], ids[:-1]])
        out[np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))] = self.end
        return out


def _sought(
    low: np.ndarray, rises: np.ndarray, successors: np.ndarray, own: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(whether each word follows its context ``own`` of a range, its place among the successors)."""
    start, stop = ((np.searchsorted(rises, i, "right") - 1 << 16) | low[i].astype(np.int64) for i in (own, own + 1))
    last = stop.copy()
    active = np.flatnonzero(start < stop)
    while len(active):
        middle = (start[active] + stop[active]) >> 1
        less = successors[middle] < word[active]
        start[active] = np.where(less, middle + 1, start[active])
        stop[active] = np.where(less, stop[active], middle)
        active = active[start[active] < stop[active]]
    at = np.minimum(start, len(successors) - 1)
    return (start < last) & (successors[at] == word), at


class Pairs:
    """Level two: the successors of each word."""

    def __init__(self, ranges: list[dict]) -> None:
        self.firsts = np.array([r["first"] for r in ranges], np.int64)
        self.offsets = np.cumsum([0, *(r["size"] for r in ranges)])
        self.parts = [
            tuple(_mapped(r["folder"], x) for x in ("low", "rises", "successors", "chances")) for r in ranges
        ]

    def places(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Each pair's place in the level, -1 for unseen pairs."""
        out = np.full(len(word), -1, np.int64)
        keys = np.where((context < 0) | (word < 0), -1, context << 32 | word)
        for k, mine in _by_range(keys, self.firsts):
            low, rises, successors, _ = self.parts[k]
            own = context[mine] - (self.firsts[k] >> 32)
            inside = own < len(low) - 1
            mine, own = mine[inside], own[inside]
            found, at = _sought(low, rises, successors, own, word[mine])
            out[mine[found]] = self.offsets[k] + at[found]
        return out

    def log_chances(self, places: np.ndarray) -> np.ndarray:
        """log10 of each pair's smoothed probability; NaN for unseen pairs."""
        out = np.full(len(places), np.nan)
        for k, mine in _by_range(places, self.offsets[:-1]):
            out[mine] = self.parts[k][3][places[mine] - self.offsets[k]] * -STEP
        return out

    def before(self, doc: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The place of the pair before each token, -1 for a text's first token."""
        out = np.concatenate([[-1], places[:-1]])
        out[1:][doc[1:] != doc[:-1]] = -1
        return out


class Triples:
    """Level three: the successors of each pair."""

    def __init__(self, ranges: list[dict]) -> None:
        self.firsts = np.array([r["first"] for r in ranges], np.int64)
        self.parts = [
            tuple(_mapped(r["folder"], x) for x in ("low", "rises", "successors", "shares", "rests")) for r in ranges
        ]

    def log_chances(self, context: np.ndarray, word: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """log10 of each word's probability after a pair, given that after the pair's last word alone."""
        out = shorter.copy()
        for k, mine in _by_range(context, self.firsts):
            low, rises, successors, shares, rests = self.parts[k]
            own = context[mine] - self.firsts[k]
            inside = own < len(rests)
            mine, own = mine[inside], own[inside]
            found, at = _sought(low, rises, successors, own, word[mine])
            chance = 10 ** (shorter[mine] - rests[own] * STEP)
            out[mine] = np.log10(chance + np.where(found, 10 ** (shares[at] * -STEP), 0))
        return out


def _ranges(folder: str, level: str) -> list[dict]:
    store, path = fs.FileSystem.from_uri(f"{folder}/{level}")
    found = pa.dataset.dataset(path, filesystem=store, format="parquet").to_table()
    return found.sort_by("first").to_pylist()


@lru_cache(maxsize=1)
def _words(folder: str) -> Words:
    return Words(_ranges(folder, "words"))


@lru_cache(maxsize=1)
def _pairs(folder: str) -> Pairs:
    return Pairs(_ranges(folder, "pairs"))


@lru_cache(maxsize=1)
def _triples(folder: str) -> Triples:
    return Triples(_ranges(folder, "triples"))


def train(texts: DataFrame, ranges: int | None = None) -> str:
    """The folder of a model of all whole texts of ``texts`` (text).

    A-Z is lower-cased, blanks part the words and an end follows each text; a
    null text is empty.  Every word, pair and triple is counted.
    """
    spark = texts.sparkSession
    folder = scratch_path(spark, "ngrams")
    texts = texts.select(F.col("text").cast("string").alias("text"))
    if ranges is None:
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ranges = max(1, -(-size // RANGE_BYTES))

    def write(counts: DataFrame, writer, level: str) -> None:
        rows = counts.repartitionByRange(ranges, "key").sortWithinPartitions("key")
        rows.mapInArrow(partial(writer, folder=folder), _RANGE).write.parquet(f"{folder}/{level}")

    write(texts.mapInArrow(_count_words, "key long, n long"), _write_words, "words")
    write(texts.mapInArrow(partial(_count_pairs, folder=folder), "key long, n long"), _write_pairs, "pairs")
    # Triples go to the range of their pair, so no sample of them is needed.
    triples = texts.mapInArrow(partial(_count_triples, folder=folder), "part long, n long, packed binary")
    triples.repartition(ranges, "part").sortWithinPartitions("part").mapInArrow(
        partial(_write_triples, folder=folder), _RANGE
    ).write.parquet(f"{folder}/triples")
    return folder


def _scored(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    words, pairs, triples = _words(folder), _pairs(folder), _triples(folder)
    for batch in batches:
        row = 0
        for doc, tokens in _tokens(batch["text"]):
            n, doc = int(doc[-1] - doc[0]) + 1, doc - doc[0]
            ids = words.ids(tokens)
            context, counts = words.before(doc, ids), words.counts(ids)
            alone = words.log_share(counts)
            places = pairs.places(context, ids)
            chance = pairs.log_chances(places)
            seen = words.counts(context)
            other = alone + np.log10(PRIOR_TOKENS / (seen + PRIOR_TOKENS))
            chance = np.where(np.isnan(chance), other, chance)
            chance = triples.log_chances(pairs.before(doc, places), ids, chance)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(row, n),
                    pa.array(np.bincount(doc, minlength=n), pa.int64()),
                    pa.array(np.bincount(doc[counts > 0], minlength=n), pa.int64()),
                    pa.array(np.full(n, words.tokens), pa.int64()),
                    pa.array(np.bincount(doc, alone, n)),
                    pa.array(np.bincount(doc, chance, n)),
                ],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )
            row += n


def score_texts(docs: DataFrame, folder: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): tokens, known tokens and the text's log10 probability.

    ``base_score`` uses the words' own probabilities, ``score`` those after
    the two words before.  A null or empty text has one token, the end.
    """
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).mapInArrow(
        partial(_scored, folder=folder),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, learnt from six sevenths of the documents."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, train(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

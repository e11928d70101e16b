"""Benchmark decontamination: find test items' passages in documents.

Every window of ten words of every item is a pattern of one Aho-Corasick
automaton, which reads each document's normalised words once.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.queries.tables import load

WINDOW = 10
# The automaton is copied to every task, so the items' total length is checked.
MOST_ITEM_CHARS = 50_000_000

# Letters and digits, with A-Z lower-cased, and all non-ASCII characters stay;
# anything else is a blank.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[int, str], ...], window: int) -> ahocorasick.Automaton | None:
    """Patterns: windows with a blank at both ends; values: (words, items)."""
    patterns: dict[str, tuple[int, set[int]]] = defaultdict(lambda: (0, set()))
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            key = f" {b' '.join(part).decode()} "
            patterns[key] = (len(part), patterns[key][1] | {item})
    found = ahocorasick.Automaton()
    for key, value in patterns.items():
        found.add_word(key, value)
    if not patterns:
        return None
    found.make_automaton()
    return found


def _hits(words: list[bytes], automaton) -> tuple[list[tuple[int, int]], set[int]]:
    """(merged word ranges inside occurrences, items that occur)."""
    ranges: list[tuple[int, int]] = []
    items: set[int] = set()
    starts = None
    text = f" {b' '.join(words).decode()} "
    for end, (n, own) in automaton.iter(text):
        if starts is None:
            starts = list(accumulate((len(w.decode()) + 1 for w in words), initial=1))
        last = bisect_right(starts, end - 1)
        items |= own
        # A longer pattern may end later but begin earlier than ones before.
        first = last - n
        while ranges and first <= ranges[-1][1]:
            first = min(first, ranges.pop()[0])
        ranges.append((first, last))
    return ranges, items


_COLUMNS = {
    "doc_id": pa.int64(),
    "n_words": pa.int64(),
    "n_hit": pa.int64(),
    "items": pa.list_(pa.int64()),
    "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
}


def _scanned(batches: Iterator[pa.RecordBatch], items, window: int) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(items.value, window)
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            text = text.as_py() or ""
            words = normal_words(text)
            ranges, found = _hits(words, automaton) if automaton and words else ([], set())
            spans = []
            if ranges:
                at = [m.span() for m in _WORD.finditer(text)]
                spans = [{"start": at[i][0], "stop": at[j - 1][1]} for i, j in ranges]
            rows.append((doc, len(words), sum(j - i for i, j in ranges), sorted(found), spans))
        columns = zip(*rows, strict=True) if rows else ([] for _ in _COLUMNS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, _COLUMNS.values(), strict=True)], list(_COLUMNS)
        )


def _patterns(items: DataFrame):
    """The items' texts, broadcast after a check of their size."""
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MOST_ITEM_CHARS:
        raise ValueError(f"the items have {size} characters; pass at most {MOST_ITEM_CHARS} at a time")
    return items.sparkSession.sparkContext.broadcast(tuple(sorted((r[0], r[1]) for r in items.collect())))


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): words, words inside item passages, items and spans.

    ``items`` has item_id and text; those without an id, a text or a word
    occur nowhere.  An item of fewer than ``window`` words is one pattern.
    ``spans`` holds the passages' places, in characters of the original text.
    A null text has no words.
    """
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).mapInArrow(
        partial(_scanned, items=_patterns(items), window=window),
        "doc_id long, n_words long, n_hit long, items array<long>, spans array<struct<start: long, stop: long>>",
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of how many items."""
    found = find_items(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _clean(batches: Iterator[pa.RecordBatch], items, window: int) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(items.value, window)
    for batch in batches:
        texts = (normal_words(x.as_py()) for x in batch["text"])
        yield batch.filter(pa.array([not (x and automaton and _hits(x, automaton)[1]) for x in texts], pa.bool_()))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    items = _patterns(load(spark, tables_dir, "benchmark"))
    return docs.mapInArrow(partial(_clean, items=items, window=WINDOW), docs.schema)

"""Quality rules: per-document text statistics and cross-document line frequency.

Lines that many different documents of a host share are boilerplate.  They are
removed, and documents that consist of little else are rejected.  Near copies
of a text count as one document, or a text with many versions would lose all
its lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.jaccard_join import near_duplicates
from cohortlake.llm.storing import small_side, split_by_keys, stored, with_own_names
from cohortlake.llm.words import LOWER, mix, run_hashes, scan, text_blocks
from cohortlake.operators.joins import enrich
from cohortlake.queries.tables import load

# A line is boilerplate if over this many different documents of a host have it.
HOST_DOCUMENTS = 20
# Lines of fewer words recur by chance, the more often the more texts a host
# has, so they must also be in over this share of its different texts.
LONG_LINE_WORDS = 8
HOST_SHARE = 0.01
# A document is depleted if over this percentage of its words goes with such lines.
DEPLETED_PERCENT = 80

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_IN_LINES = np.ones(256, dtype=bool)
_IN_LINES[10] = False

_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count(doc: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(doc, weights, n).astype(np.int64)


def _repeated(doc: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values occur twice or more within their document."""
    keys = mix(values ^ mix(doc.astype(np.uint64), 3))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _lines(data: np.ndarray, offsets: np.ndarray):
    """(lines, index of each word's line, normalised line hashes) of a block.

    A normalised line is its lower-cased words.
    """
    lines = scan(data, offsets, _IN_LINES)
    words = scan(LOWER[data], offsets)
    line = np.searchsorted(lines.start, words.start, "right") - 1
    place = np.arange(len(line)) - np.searchsorted(line, line)
    hashes = np.zeros(len(lines.start), np.uint64)
    if len(line):
        first = np.flatnonzero(place == 0)
        parts = mix(words.hashes() + mix(place.astype(np.uint64), 5))
        hashes[line[first]] = mix(np.add.reduceat(parts, first))
    return lines, line, hashes


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for _, offsets, data in text_blocks(batch["text"]):
            n = len(offsets) - 1
            words = scan(data, offsets)
            lines, line, normalised = _lines(data, offsets)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            stats = [
                _count(words.doc, n),
                _count(words.doc, n, chars[words.end] - chars[words.start]),
                np.diff(np.concatenate([[0], np.cumsum(_SYMBOLS[data])])[offsets]),
            ]
            used = np.unique(line)
            exact = lines.hashes()[used]
            order = np.lexsort((exact, lines.doc[used]))
            doc, exact = lines.doc[used][order], exact[order]
            same = np.zeros(len(doc), dtype=bool)
            same[1:] = (doc[1:] == doc[:-1]) & (exact[1:] == exact[:-1])
            stats.append(_count(doc[same], n))

            hashes = words.hashes()
            runs, at = run_hashes(words.doc, hashes, 5)
            again = at[_repeated(words.doc[at], runs)]
            change = np.zeros(len(words.doc) + 6, np.int64)
            np.add.at(change, again, 1)
            np.add.at(change, again + 5, -1)
            stats.append(_count(words.doc[np.cumsum(change)[: len(words.doc)] > 0], n))

            # Texts with the same words in the same order have the same content.
            content = np.zeros(n, np.uint64)
            if len(hashes):
                place = np.arange(len(hashes)) - np.searchsorted(words.doc, words.doc)
                first = np.flatnonzero(place == 0)
                parts = mix(hashes + mix(place.astype(np.uint64), 5))
                content[words.doc[first]] = mix(np.add.reduceat(parts, first))
            length = np.bincount(line, minlength=len(lines.start))[used]
            cuts = np.searchsorted(lines.doc[used], np.arange(n + 1)).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(x))
                for x in (normalised[used].view(np.int64), length.astype(np.int64))
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(row, n),
                    batch["host"].slice(row, n),
                    *(pa.array(x, pa.int64()) for x in stats),
                    pa.array(content.view(np.int64)),
                    *lists,
                ],
                ["doc_id", "host", *_STATISTICS, "content", "lines", "line_words"],
            )
            row += n


def _boilerplate(docs: DataFrame, described: DataFrame) -> DataFrame:
    """(host, line, frequent) of the lines that over ``HOST_DOCUMENTS`` different documents of a host have.

    Lines in that many different texts are found first.  Only the texts that
    hold one of them are then searched for near copies.
    """
    texts = described.groupBy("host", "content").count().groupBy("host").agg(F.count("*").alias("texts"))
    held = (
        described.select("host", "content", F.explode(F.arrays_zip("lines", "line_words")).alias("x"))
        .select("host", "content", F.col("x.lines").alias("line"), F.col("x.line_words").alias("words"))
        .distinct()
    )

    def common(counts: DataFrame) -> DataFrame:
        """Lines whose count ``found`` is over the limits."""
        return enrich(counts.where(F.col("found") > HOST_DOCUMENTS), texts, "host").where(
            (F.col("words") >= LONG_LINE_WORDS) | (F.col("found") > HOST_SHARE * F.col("texts"))
        )

    likely = stored(
        common(held.groupBy("host", "line", "words").agg(F.count("*").alias("found"))).select("host", "line"),
        "likely",
    )
    holding = stored(held.join(small_side(likely), ["host", "line"]), "holding")
    ids = described.select("content", "doc_id").join(holding.select("content").distinct(), "content", "left_semi")
    # One document of each text is enough.
    first = stored(ids.groupBy("content").agg(F.min("doc_id").alias("doc_id")), "first")
    some, _ = split_by_keys(docs.select("doc_id", "text"), first, "doc_id")
    wanted = some.join(small_side(first.select("doc_id").distinct()), "doc_id", "left_semi")
    classes = near_duplicates(stored(wanted, "wanted")).select("doc_id", "component_id").distinct()
    # A text whose rows all lack a doc_id is a document of its own.
    named = stored(first.join(classes, "doc_id", "left").select("content", "component_id"), "classes")
    return common(
        holding.join(named, "content")
        .select("host", "line", "words", "component_id", F.expr("CASE WHEN component_id IS NULL THEN content END"))
        .distinct()
        .groupBy("host", "line", "words")
        .agg(F.count("*").alias("found"))
    ).select("host", "line", F.lit(True).alias("frequent"))


def _judge(docs: DataFrame, host: str) -> tuple[DataFrame, DataFrame]:
    """(statistics and verdict per row, boilerplate lines (host, line))."""
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(host).cast("string").alias("host"),
        F.col("text").cast("string").alias("text"),
    )
    described = stored(
        docs.mapInArrow(
            _describe,
            f"doc_id long, host string, {', '.join(f'{c} long' for c in _STATISTICS)}, "
            "content long, lines array<long>, line_words array<long>",
        ),
        "described",
    )
    frequent = stored(_boilerplate(docs, described), "frequent")
    marked = enrich(
        described.select(
            "doc_id", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("x")
        ).select("doc_id", "host", F.col("x.lines").alias("line"), "x.line_words"),
        frequent,
        ["host", "line"],
    )
    removed = (
        marked.where("frequent AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.sum("line_words").alias("n_removed_words"), F.collect_set("line").alias("removed_lines"))
    )
    judged = (
        described.drop("host", "content", "lines", "line_words")
        .join(removed, "doc_id", "left")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0).cast("long")))
        .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
        .withColumn(
            "kept", F.expr(f"NOT base_failed AND 100 * n_removed_words <= {DEPLETED_PERCENT} * n_words")
        )
    )
    return judged, frequent


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per row of ``docs``: text statistics, words in boilerplate lines, and the verdict.

    Words are parted by blanks.  ``n_dup_lines`` counts lines with a word that
    equal an earlier line of the text; ``n_repeat_words`` counts the words in
    five-word windows that the text holds more than once.  ``base_failed``
    marks texts of fewer than ten words or with over 20 % such words.  A null
    text has no words, so it fails.  Rows without a host or without a doc_id
    lose no lines.  Rows of equal doc_id are one document.
    """
    return _judge(docs, host)[0].drop("removed_lines")


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines that ``removed_lines`` names."""
    for batch in batches:
        texts: list[str | None] = []
        removed = batch["removed_lines"].to_pylist()
        for _, offsets, data in text_blocks(batch["text"]):
            lines, _, hashes = _lines(data, offsets)
            cuts = np.searchsorted(lines.doc, np.arange(len(offsets)))
            for i in range(len(offsets) - 1):
                gone = np.array(removed[len(texts)] or [], np.int64).view(np.uint64)
                own = slice(cuts[i], cuts[i + 1])
                keep = np.ones(offsets[i + 1] - offsets[i], dtype=bool)
                for k in np.flatnonzero(np.isin(hashes[own], gone)) + cuts[i]:
                    keep[lines.start[k] - offsets[i] : lines.end[k] + 1 - offsets[i]] = False
                texts.append(data[offsets[i] : offsets[i + 1]][keep].tobytes().decode())
        yield batch.drop_columns(["removed_lines"]).set_column(
            batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string())
        )


def clean_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without rejected documents and without boilerplate lines.

    Only documents that lose lines or are rejected are shuffled.  Rows
    without a doc_id stay as they are.
    """
    return with_own_names(docs, lambda own: _cleaned(own, host), "doc_id", "text", host)


def _cleaned(docs: DataFrame, host: str) -> DataFrame:
    judged, _ = _judge(docs, host)
    changes = stored(
        judged.where("doc_id IS NOT NULL AND (NOT kept OR removed_lines IS NOT NULL)")
        .groupBy("doc_id")
        .agg(F.min("kept").alias("_kept"), F.first("removed_lines").alias("removed_lines")),
        "changes",
    )
    some, others = split_by_keys(docs, changes, "doc_id")
    changed = some.join(changes, "doc_id", "left").where("_kept IS NULL OR _kept")
    plain = changed.where("removed_lines IS NULL").select(*docs.columns)
    cleaned = changed.where("removed_lines IS NOT NULL").select(*docs.columns, "removed_lines")
    return others.unionAll(plain).unionAll(cleaned.mapInArrow(_without_lines, docs.schema))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge_documents(load(spark, tables_dir, "documents"))
    return judged.select("doc_id", *_STATISTICS, "base_failed", "kept", "n_removed_words")

"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams in order of frequency.  A
document gets the language whose profile has the document's n-grams least out
of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.queries.tables import load

PROFILE = 400
DOCUMENT_PROFILE = 300
UNKNOWN = "und"

_BLOCK_CHARS = 1 << 18
_FLUSH = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(n-gram, count, text) of the texts' n-grams of one to three characters, by text.

    N-grams lie within words; a blank stands for a word's edge.
    """
    text = " ".join(["", *(t.lower() for t in texts), ""])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32)
    ends = np.cumsum([0, *(len(t.lower()) + 1 for t in texts)])
    left, middle, right = codes[:-2], codes[1:-1], codes[2:]
    # Position i stands for the n-grams of the character i + 1, a letter.
    keys = np.stack([middle, left << 21 | middle, np.where(right == 32, middle << 21 | 32, -1), left << 42 | middle << 21 | right], 1)
    inside = letter[1:-1]
    cuts = np.concatenate([[0], np.cumsum(inside)])[np.minimum(ends, len(inside))] * 4
    keys = keys[inside].ravel()
    for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        keys[i:j].sort()
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    new[cuts[:-1][cuts[:-1] < len(keys)]] = True
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(keys)))
    owner = np.searchsorted(cuts, at, "right") - 1
    real = keys[at] >= 0
    return keys[at][real], counts[real], owner[real]


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= _BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n): n-gram counts per language, summed up within the task."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            grams, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"]
            )
        held.clear()

    for batch in batches:
        langs, row = batch["lang"].to_pylist(), 0
        for texts in _blocks(batch["text"]):
            grams, counts, owner = _grams(texts)
            own = np.array(langs[row : row + len(texts)], object)
            for lang in set(own):
                mine = (own == lang)[owner]
                if mine.any():
                    unique, place = np.unique(grams[mine], return_inverse=True)
                    held.setdefault(lang, []).append((unique, np.bincount(place, counts[mine])))
                    size += len(unique)
            row += len(texts)
            if size > _FLUSH:
                yield from flush()
                size = 0
    yield from flush()


@dataclass
class Profiles:
    """Languages, the n-grams of any profile in order, and their rank in each."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Each text's language and how close its profile is, from 0 to 1."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        grams, counts, owner = _grams(texts)
        if not len(grams) or not self.languages:
            return names, scores
        order = np.lexsort((grams, -counts, owner))
        grams, owner = grams[order], owner[order]
        first = np.searchsorted(owner, np.arange(len(texts)))
        rank = np.arange(len(owner)) - first[owner]
        top = rank < DOCUMENT_PROFILE
        grams, owner, rank = grams[top], owner[top], rank[top]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        places = np.where((self.grams[at] == grams)[:, None], self.ranks[at], PROFILE)
        apart = np.where(places < PROFILE, np.abs(places - rank[:, None]), PROFILE)
        cuts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        length = np.diff(np.append(cuts, len(owner)))
        distance = np.add.reduceat(apart, cuts) / (PROFILE * length[:, None])
        best = distance.argmin(axis=1)
        for text, lang, far in zip(owner[cuts].tolist(), best.tolist(), distance.min(axis=1).tolist(), strict=True):
            names[text], scores[text] = self.languages[lang], 1 - far
        return names, scores


def learn_profiles(docs: DataFrame) -> Profiles:
    """A profile for each ``lang`` of ``docs`` (text, lang), from all whole texts.

    Rows without a lang or a text teach nothing.  Equally frequent n-grams
    rank by their characters.
    """
    counts = (
        docs.where("lang IS NOT NULL AND text IS NOT NULL")
        .select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_counted, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    # PROFILE rows per language reach the driver.
    top = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= PROFILE).toPandas()
    languages = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), PROFILE, np.int64)
    columns = top["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    ranks[np.searchsorted(grams, top["gram"].to_numpy(np.int64)), columns] = top["rank"].to_numpy(np.int64) - 1
    return Profiles(languages, grams, ranks)


def _predicted(batches: Iterator[pa.RecordBatch], profiles) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names: list[str] = []
        scores: list[float] = []
        for texts in _blocks(batch["text"]):
            some, how = profiles.value.nearest(texts)
            names += some
            scores += how
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
            ["doc_id", "lang_pred", "score"],
        )


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """(doc_id, lang_pred, score) per row; ``und`` and 0 for a text without letters or a null text."""
    known = docs.sparkSession.sparkContext.broadcast(profiles)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).mapInArrow(partial(_predicted, profiles=known), "doc_id long, lang_pred string, score double")


def identified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identify_languages(docs, learn_profiles(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )

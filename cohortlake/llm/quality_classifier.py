"""Text quality by a factorisation machine.

Features are hashed words, classes of structure statistics (share of symbols,
of capitals, of separators, line lengths) and of the text's size.  Every
feature has a weight and a short vector; pairs of features interact by the
product of their vectors.  The sum over all pairs is half the difference
between the squared sum and the sum of squares of the vectors, so a text is
scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.words import LOWER, scan, text_blocks
from cohortlake.queries.tables import load

WORD_FEATURES = 1 << 14
FACTORS = 6
# Labelled documents that training uses at most, those of the smallest hashed ids.
TRAINING_DOCUMENTS = 6_000
PASS_SCORE = 0.3

_CLASSES = 16

def _bytes(*codes: int) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(codes)] = True
    return table


# Shares of a text's bytes that describe its structure.
_SHARES = (
    _bytes(*range(65, 91)),  # capitals
    _bytes(*range(48, 58)),  # digits
    _bytes(*b"#*$%&<>"),  # symbols
    _bytes(*b"|\t"),  # column separators
    _bytes(*b"!?"),
    _bytes(*b".,;:"),
    _bytes(10),  # line breaks
)
N_FEATURES = WORD_FEATURES + _CLASSES * (len(_SHARES) + 3)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document, feature, value) of blocks of texts, sorted by document, and with it by row.

    A word's value is the root of its share of the words, so that a text's
    word values have the length one whatever its size.
    """
    for first, offsets, data in text_blocks(texts):
        n = len(offsets) - 1
        words = scan(LOWER[data], offsets)
        keys = words.doc * WORD_FEATURES + (words.hashes() % np.uint64(WORD_FEATURES)).astype(np.int64)
        keys, times = np.unique(keys, return_counts=True)
        doc = keys // WORD_FEATURES
        total = np.bincount(words.doc, minlength=n)
        size = np.maximum(np.diff(offsets), 1)
        classes = [np.log2(1 + np.diff(offsets)), np.log2(1 + total), 2 * size / np.maximum(total, 1)]
        for table in _SHARES:
            found = np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets])
            classes.append(np.where(found > 0, 12 + np.log2(np.maximum(found, 1) / size), 0))
        number = np.clip(np.array(classes), 0, _CLASSES - 1).astype(np.int64).T
        number += WORD_FEATURES + _CLASSES * np.arange(number.shape[1])
        docs = np.concatenate([doc, np.repeat(np.arange(n), number.shape[1])])
        order = np.argsort(docs, kind="stable")
        yield (
            first + docs[order],
            np.concatenate([keys % WORD_FEATURES, number.ravel()])[order],
            np.concatenate([np.sqrt(times / total[doc]), np.full(number.size, 0.5)])[order].astype(np.float32),
        )


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, cuts: np.ndarray, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Probabilities of good quality of rows that each have a feature at least."""
        return 1 / (1 + np.exp(-np.clip(self._logits(cuts, feature, value)[0], -30, 30)))

    def _logits(self, cuts, feature, value):
        parts = self.vectors[feature] * value[:, None]
        sums = np.add.reduceat(parts, cuts[:-1])
        squares = np.add.reduceat((parts**2).sum(axis=1), cuts[:-1])
        linear = np.add.reduceat(self.weights[feature] * value, cuts[:-1])
        return self.bias + linear + ((sums**2).sum(axis=1) - squares) / 2, sums

    @classmethod
    def trained(
        cls,
        cuts: np.ndarray,
        feature: np.ndarray,
        value: np.ndarray,
        labels: np.ndarray,
        epochs: int = 12,
        rate: float = 0.05,
        decay: float = 1e-4,
    ) -> FactorisationMachine:
        """Logistic loss, minimised by Adagrad over small batches in a fixed order."""
        random = np.random.default_rng(1)
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        model = cls(
            float(np.log(share / (1 - share))),
            np.zeros(N_FEATURES, np.float32),
            random.normal(0, 0.05, (N_FEATURES, FACTORS)).astype(np.float32),
        )
        seen_w = np.full(N_FEATURES, 1e-2, np.float32)
        seen_v = np.full((N_FEATURES, FACTORS), 1e-2, np.float32)
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for i in range(0, len(order), 64):
                rows = order[i : i + 64]
                lengths = cuts[rows + 1] - cuts[rows]
                own = np.concatenate([[0], np.cumsum(lengths)])
                at = np.repeat(cuts[rows] - own[:-1], lengths) + np.arange(own[-1])
                f, x = feature[at], value[at]
                logits, sums = model._logits(own, f, x)
                error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]
                model.bias -= rate * 0.1 * float(error.mean())
                scaled = (np.repeat(error, lengths) * x / len(rows) * 8).astype(np.float32)
                by_vector = scaled[:, None] * (np.repeat(sums, lengths, axis=0) - model.vectors[f] * x[:, None])
                used, inverse = np.unique(f, return_inverse=True)
                grad_w = np.bincount(inverse, scaled) + decay * model.weights[used]
                grad_v = np.stack([np.bincount(inverse, by_vector[:, k]) for k in range(FACTORS)], 1)
                grad_v += decay * model.vectors[used]
                seen_w[used] += grad_w**2
                seen_v[used] += grad_v**2
                model.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
                model.vectors[used] -= rate * grad_v / np.sqrt(seen_v[used])
        return model


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text's features, packed."""
    for batch in batches:
        for doc, feature, value in features(batch["text"]):
            row, n = int(doc[0]), int(doc[-1] - doc[0]) + 1
            cuts = np.searchsorted(doc, np.arange(row, row + n + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(row, n),
                    batch["label"].slice(row, n),
                    pa.array([feature[i:j].astype("<i4").tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()),
                    pa.array([value[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()),
                ],
                ["doc_id", "label", "features", "values"],
            )


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> FactorisationMachine:
    """A model of ``labels`` (doc_id, label 0 or 1) over the texts of ``docs``.

    At most ``most`` labelled documents are used: those whose ids have the
    smallest hashes.  Rows without an id, label or text are left out.  Without
    any labelled text every score is that of an even chance.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .select("doc_id", F.col("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(most)
    )
    rows = (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", "text")
        .mapInArrow(_listed, "doc_id long, label double, features binary, values binary")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("features", "ascending")])
    )
    found = [np.frombuffer(x, "<i4") for x in rows["features"].to_pylist()]
    empty = np.empty(0, np.int32)
    return FactorisationMachine.trained(
        np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64),
        np.concatenate([empty, *found]),
        np.frombuffer(b"".join(rows["values"].to_pylist()), np.float32),
        rows["label"].to_numpy(),
    )


def _scored(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = []
        for doc, feature, value in features(batch["text"]):
            cuts = np.searchsorted(doc, np.arange(doc[0], doc[-1] + 2))
            scores.append(model.value.scores(cuts, feature, value))
        yield batch.append_column(
            "score", pa.array(np.concatenate([np.empty(0), *scores]).astype(float), pa.float64())
        ).drop_columns(["text"])


def score_documents(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, score) per row: the probability that the text is good.

    Whole texts are read; an empty or null text is scored by its size alone.
    """
    spark = docs.sparkSession
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_scored, model=spark.sparkContext.broadcast(model)), "doc_id long, score double"
    )


def _training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality labels of the documents that are not held out."""
    return (
        load(spark, tables_dir, "labels")
        .where(~_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from four fifths of the labels."""
    docs = load(spark, tables_dir, "documents")
    scores = score_documents(docs, train(docs, _training_labels(spark, tables_dir)))
    return scores.select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= PASS_SCORE).cast("int").alias("predicted"),
    )


def _good(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (scores,) = _scored([batch.select(["text"])], model)
        yield batch.filter(pa.array(scores["score"].to_numpy() >= PASS_SCORE))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Those of ``docs`` that pass, by a model of the labelled texts in ``tables_dir``."""
    model = train(load(spark, tables_dir, "documents"), _training_labels(spark, tables_dir))
    return docs.mapInArrow(partial(_good, model=spark.sparkContext.broadcast(model)), docs.schema)

"""Byte-pair encoding and decoding of whole texts, exact to the last id.

A word's encoding is found prefix by prefix.  For every prefix there is one
last token such that the encoding of the prefix is that of the shorter prefix
before the token, and then the token.  An automaton of the vocabulary lists
the tokens that end at each place, longest first, and a token is the one
sought if it can follow the last token of the shorter prefix: if merging the
text of both again gives these two tokens.  The tokens are read off backwards
from the word's end.  The work grows with a word's length, not with its square,
however long a run of letters is.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlake.queries.tables import load

VOCABULARY = "byte_bpe_50k.json"

# How the vocabulary's texts are cut into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Letters and digits beyond this are not the same ones in every Unicode version.
AGREED = "\u0557"

# Entries of a task's memory of words and of neighbouring tokens, and its longest word.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 48
# Characters or tokens that go back to Spark in one batch, about.
BATCH = 1 << 22


class _Bounded(dict):
    """A memory of ``find(key)`` that starts anew when it is full."""

    def __init__(self, find) -> None:
        self.find = find

    def __missing__(self, key):
        value = self.find(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value
        return value


def _byte_of_letters() -> dict[str, int]:
    """The byte that each letter of a vocabulary file stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """The encoder of a vocabulary file of the byte-level kind."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, kind = stored["model"], stored["pre_tokenizer"] or {}
        if model["type"] != "BPE" or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or stored["normalizer"]:
            raise ValueError(f"{path} is not a byte-level vocabulary without added blanks")
        letters = _byte_of_letters()
        ids = model["vocab"]
        self.texts = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        # Strings that stand for one token wherever a text holds them.
        self.special = {x["content"]: x["id"] for x in stored["added_tokens"]}
        self.texts |= {i: content.encode() for content, i in self.special.items()}
        self.merges: dict[int, int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = ids[left], ids[right], ids[left + right]
            self.merges[a << 32 | b] = rank
            self.made.setdefault(whole, (rank, a, b))
        self.edges = _Bounded(lambda place: self._edge(place >> 1, place & 1))
        self.follows = _Bounded(lambda pair: self._can_follow(pair >> 32, pair & 0xFFFFFFFF, len(self.merges)))
        self.automaton = ahocorasick.Automaton()
        self.whole: dict[str, int] = {}
        for token in ids.values():
            rank, a, b = self.made.get(token, (-1, -1, -1))
            # A token that no merging of its own text ends in is never used.
            if rank < 0 or self._can_follow(a, b, rank):
                key = self.texts[token].decode("latin-1")
                self.whole[key] = token
                self.automaton.add_word(key, (token, len(key)))
        self.automaton.make_automaton()
        self.known = _Bounded(self._packed)
        self.pieces = Tokenizer.from_file(path).pre_tokenizer
        self.words = regex.compile(WORDS)
        self.beyond = regex.compile(f"[^\\x00-{AGREED}]")
        self.between = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """(part, rank of the merge that takes it up) of the parts at one edge of a token, the token first."""
        found, taken = [], len(self.merges)
        while True:
            found.append((token, taken))
            if token not in self.made:
                return found
            taken, *halves = self.made[token]
            token = halves[side]

    def _can_follow(self, left: int, right: int, before: int) -> bool:
        """Whether no merge of a rank below ``before`` crosses the border between two tokens.

        Merges go by rank, those of one rank from left to right.  Two parts at
        the border merge if neither has been taken up by then.
        """
        inner, merges = self.edges[right << 1], self.merges
        for a, a_taken in self.edges[left << 1 | 1]:
            for b, b_taken in inner:
                rank = merges.get(a << 32 | b)
                if rank is not None and rank < before and rank < a_taken and rank <= b_taken:
                    return False
        return True

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word."""
        text = word.decode("latin-1")
        if text in self.whole:
            return [self.whole[text]]
        # The last token of the prefix that ends with each byte; none before the first.
        last = [-1] * (len(text) + 1)
        follows = self.follows
        for end, (token, length) in self.automaton.iter(text):
            if last[end] < 0 and (length > end or follows[last[end - length] << 32 | token]):
                last[end] = token
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(last[end])
            end -= len(self.texts[last[end]])
        return ids[::-1]

    def _packed(self, word: str) -> bytes:
        return np.array(self.encode_word(word.encode()), "<u4").tobytes()

    def _plain(self, text: str) -> bytes:
        if self.beyond.search(text):
            words = [text[i:j] for _, (i, j) in self.pieces.pre_tokenize_str(text)]
        else:
            words = self.words.findall(text)
        known = self.known
        return b"".join([known[w] if len(w) <= REMEMBERED_LENGTH else self._packed(w) for w in words])

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        parts, start = [], 0
        for found in self.between.finditer(text):
            parts += self._plain(text[start : found.start()]), np.array([self.special[found[0]]], "<u4").tobytes()
            start = found.end()
        return b"".join([*parts, self._plain(text[start:])])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        texts = self.texts
        return b"".join([texts.get(i, b"") for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(path: str | None) -> BytePairs:
    return BytePairs(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def _changed(batches: Iterator[pa.RecordBatch], column: str, kind: pa.DataType, change) -> Iterator[pa.RecordBatch]:
    """The batches, cut into smaller ones, with ``change(value)`` for each value of a column."""
    for batch in batches:
        at, start, values, size = batch.schema.get_field_index(column), 0, [], 0
        for row, value in enumerate(batch[column]):
            values.append(change(value.as_py()))
            size += len(values[-1] or "")
            if size > BATCH or row == batch.num_rows - 1:
                part = batch.slice(start, row + 1 - start)
                yield part.set_column(at, column, pa.array(values, kind))
                start, values, size = row + 1, [], 0


def _encoded(batches: Iterator[pa.RecordBatch], path: str | None) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(path)
    yield from _changed(batches, "_tokens", pa.binary(), lambda text: encoder.encode(text or ""))


def _decoded(batches: Iterator[pa.RecordBatch], path: str | None) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(path)
    yield from _changed(batches, "_text", pa.string(), lambda ids: None if ids is None else encoder.decode(ids))


def _added(df: DataFrame, source: str, target: str, work: str, kind: str, step) -> DataFrame:
    """``df`` with a column ``target`` made of ``source`` by ``step``, which changes the column ``work``."""
    names = [f"_own{i}" for i in range(len(df.columns))]
    own = df.toDF(*names).withColumn(work, F.col(names[df.columns.index(source)]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema[:-1])
    return own.mapInArrow(step, f"{schema}, {work} {kind}").toDF(*df.columns, target)


def encode_texts(docs: DataFrame, path: str | None = None, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` and a binary column of the ids of each whole text.

    Ids are little-endian unsigned 32-bit integers.  A null text is empty and
    has none.  ``path`` is a vocabulary file that every worker can read; by
    default it is ``VOCABULARY`` in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = docs.withColumn(text, F.col(f"`{text}`").cast("string"))
    return _added(docs, text, tokens, "_tokens", "binary", partial(_encoded, path=path))


def decode_tokens(df: DataFrame, path: str | None = None, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """``df`` and a column with the text of each value of ``tokens``; a null has none."""
    return _added(df, tokens, text, "_text", "string", partial(_decoded, path=path))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs).select("doc_id", "tokens")
    return decode_tokens(encoded).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )

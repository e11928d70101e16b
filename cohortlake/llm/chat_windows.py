"""Chat formatting: conversations as training texts of limited length.

A conversation becomes one or more windows of whole turns.  Prefix sums of the
turns' tokens decide where a window ends.  Each later window repeats the system
turn and the last few turns before it, and only assistant turns that no earlier
window held count for the loss, so every target is learnt once.

A turn reads ``<|im_start|>role\\ntext<|im_end|>\\n``.  Inside roles and texts
every ``<|`` becomes ``<||``, so they can't hold a control string.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256

WINDOW_SCHEMA = "conv_id long, window long, text string, n_repeated long, loss array<struct<start: long, length: long>>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_BATCH_CHARS = 1 << 22


def escaped(text: str) -> str:
    return text.replace("<|", "<||")


def unescaped(text: str) -> str:
    return text.replace("<||", "<|")


def _role_written(role: str) -> str:
    """A role on one line."""
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_read(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


def count_words(text: str) -> int:
    """Tokens of a turn, where no tokenizer is given: its words and three for what encloses them."""
    return len(text.split()) + 3


@dataclass
class _Conversation:
    """The open window of one conversation and what later windows repeat."""

    conv_id: int | None
    budget: int
    history_budget: int
    system: tuple[str, str, int] | None = None
    repeated: list[tuple[str, str, int]] = field(default_factory=list)
    new: list[tuple[str, str, int]] = field(default_factory=list)
    window: int = 0
    total: int = 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        if self.new and self.total + tokens > self.budget:
            yield self.written()
            self._follow(tokens)
        turn = (role, text, tokens)
        if self.system is None and not self.window and not self.new and role == "system":
            self.system = turn
        self.new.append(turn)
        self.total += tokens

    def _follow(self, tokens: int) -> None:
        """Opens the next window: the system turn and as many last turns as fit."""
        turns = [t for t in (*self.repeated, *self.new) if t is not self.system]
        self.total = self.system[2] if self.system else 0
        history, used = [], 0
        for turn in reversed(turns):
            used += turn[2]
            if used > self.history_budget or self.total + used + tokens > self.budget:
                break
            history.insert(0, turn)
        self.total += sum(t[2] for t in history)
        self.repeated = [*([self.system] if self.system else []), *history]
        self.new = []
        self.window += 1

    def written(self) -> tuple:
        parts, loss, length = [], [], 0
        for i, (role, text, _) in enumerate((*self.repeated, *self.new)):
            head, body = f"<|im_start|>{_role_written(role)}\n", escaped(text)
            if role == "assistant" and i >= len(self.repeated):
                loss.append({"start": length + len(head), "length": len(body)})
            parts += [head, body, "<|im_end|>\n"]
            length += len(head) + len(body) + len(parts[-1])
        return self.conv_id, self.window, "".join(parts), len(self.repeated), loss


_ARROW = {
    "conv_id": pa.int64(),
    "window": pa.int64(),
    "text": pa.string(),
    "n_repeated": pa.int64(),
    "loss": pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()})),
}


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, _ARROW.values(), strict=True)], list(_ARROW)
        )

    for row in rows:
        held.append(row)
        size += len(row[2])
        if size > _BATCH_CHARS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _windows(batches, budget: int, history: int, count: Callable[[str], int]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        open_one: _Conversation | None = None
        for batch in batches:
            turns = zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True)
            for conv_id, role, text in turns:
                if open_one is None or open_one.conv_id != conv_id:
                    if open_one:
                        yield open_one.written()
                    open_one = _Conversation(conv_id, budget, history)
                role, text = role or "", text or ""
                yield from open_one.add(role, text, count(f"{_role_written(role)}\n{escaped(text)}"))
        if open_one:
            yield open_one.written()

    return _batches(rows())


def format_conversations(
    turns: DataFrame,
    budget: int = WINDOW_TOKENS,
    history: int = HISTORY_TOKENS,
    count: Callable[[str], int] = count_words,
) -> DataFrame:
    """Windows of ``turns`` (conv_id, turn, role, text), in order within each partition.

    Rows of a conversation are taken by turn, then role and text, all rows
    included; a null role or text counts as empty.  A system turn is repeated
    if the conversation begins with it.  No turn is cut: one that is longer
    than ``budget`` fills a window with the system turn alone.  ``n_repeated``
    is the number of leading turns that earlier windows hold, and ``loss`` has
    the places of the texts to learn, in characters.  ``count`` gets what a turn
    has between its two markers, and returns the tokens of the whole turn.

    Conversations are read as a stream, one window at a time, so that a very
    long one needs no more memory than a window.
    """
    return (
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            "turn",
            F.col("role").cast("string").alias("role"),
            F.col("text").cast("string").alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .drop("turn")
        .mapInArrow(partial(_windows, budget=budget, history=history, count=count), WINDOW_SCHEMA)
    )


def read_turns(text: str, n_repeated: int = 0) -> list[tuple[str, str]]:
    """The (role, text) turns that a window's text adds to the windows before it."""
    return [(_role_read(role), unescaped(body)) for role, body in _TURN.findall(text)[n_repeated:]]

"""Small made-up corpora, with odd rows, for the tests of this folder."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns named like some that the operators add.
CLASHING = {"copies": 7, "_word": 8, "removed_lines": 9, "known": 10}


def sentence(chance: random.Random, words: int) -> str:
    return " ".join(
        "".join(chance.choice("ab cdefgh".replace(" ", "")) for _ in range(chance.randint(2, 6))) for _ in range(words)
    )


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Texts with copies, near copies, shared passages, nulls, empties, ties and a very long one."""
    chance = random.Random(seed)
    passage = sentence(chance, 40)
    texts: list[str | None] = [sentence(chance, chance.randint(1, 80)) for _ in range(n)]
    texts += [f"{passage}\n{sentence(chance, k)}" for k in (1, 3, 5, 8, 13, 21, 60)]
    original = sentence(chance, 100).split()
    for _ in range(25):
        words = list(original)
        for _ in range(chance.randint(0, 4)):
            words[chance.randrange(100)] = "changed" + str(chance.randrange(50))
        texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), None, None, "", "  \n\t ", "one", "ONE", "é ß 漢字 \U0001f600 |", sentence(chance, 5000)]
    return [
        (i, text, chance.choice(["en", "de", None]), chance.choice(["a", "a", "b", None]), None)
        for i, text in enumerate(texts)
    ]


def with_clashes(df):
    from pyspark.sql import functions as F

    return df.select("*", *(F.lit(v).alias(k) for k, v in CLASHING.items()))

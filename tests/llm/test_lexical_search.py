import math
import random
import re
from collections import Counter

import pytest

from cohortlake.llm import lexical_search
from cohortlake.llm.lexical_search import search

from .corpus import SCHEMA, documents, sentence, with_clashes

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_scoring_all(docs, items, k=10):
    """(item_id, rank, doc_id, score) from the score of every document for every item."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text)
                if c[t]
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item_id, r, doc_id, -score) for r, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


def questions(docs, seed):
    """Passages of the documents with other words, repeats, and items that no document answers."""
    chance = random.Random(seed)
    texts = [text for _, text, *_ in docs if text and len(text) > 50]
    items = [" ".join(chance.choice(texts).split()[:12]) + " " + sentence(chance, 20) for _ in range(15)]
    items += ["ab AB a-b b ab", sentence(chance, 400), "one", "漢字 \U0001f600", "zzzzzzzz", "?!", "", None]
    return list(enumerate(items))


@pytest.mark.parametrize("seed", [1, 2])
def test_ranks_equal_those_of_scoring_all_documents(spark, seed, monkeypatch):
    docs = [*documents(seed, 400), (None, "one ab", None, None, None)]
    items = questions(docs, seed)
    if seed == 2:  # several passes, as for many items
        monkeypatch.setattr(lexical_search, "ITEM_TERMS", 300)
    table = with_clashes(spark.createDataFrame(docs, SCHEMA)).repartition(3)
    found = search(table, spark.createDataFrame(items, "item_id int, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == by_scoring_all(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([("a", "one two")], "item_id string, text string")
    assert search(docs, items).collect() == []
    assert search(spark.createDataFrame(documents(), SCHEMA), items.limit(0)).collect() == []

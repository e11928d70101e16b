import random
import re
import tracemalloc

import numpy as np
import pytest

from cohortlake.llm.components import connected_components
from cohortlake.llm.jaccard_join import _columns, _overlaps, near_duplicates, one_of_each_class, repeated

from .corpus import CLASHING, SCHEMA, documents, sentence, with_clashes


def by_all_pairs(rows):
    """Set size and class of every document, by comparing all pairs."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []
        sets[doc_id] = set(runs)
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(s), root(d)) for d, s in sets.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_classes_equal_those_of_all_pairs(spark, seed):
    rows = documents(seed)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == by_all_pairs(rows)
    assert len(found) == len(rows)


@pytest.mark.parametrize("seed", [4, 5])
def test_versions_of_one_text_at_the_limit_of_similarity(spark, seed):
    """Many versions, some cut or with a further passage: about half miss the limit with the first."""
    chance = random.Random(seed)
    original, passage = sentence(chance, 90).split(), sentence(chance, 12).split()
    texts = []
    for _ in range(150):
        words = list(original)
        for _ in range(chance.choice([0, 1, 2, 3, 3])):
            words[chance.randrange(90)] = f"changed{chance.randrange(20)}"
        cut = chance.choice([0, 0, 0, 4, 12])
        texts.append(" ".join(words[cut:] + passage * chance.choice([0, 0, 1])))
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == by_all_pairs(rows)


def test_unlinked_documents_that_share_most_of_their_text(spark):
    """A long common passage with an own end each: similar, but only the short ones are linked."""
    chance = random.Random(6)
    passage = sentence(chance, 80)
    texts = [f"{passage} {sentence(chance, chance.choice([3, 40, 44, 48]))}" for _ in range(120)]
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)]
    expected = by_all_pairs(rows)
    assert 40 < len({c for _, c in expected.values()}) < 119
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_pairs_of_documents_make_few_rows_before_they_are_compared(spark):
    """One row for a pair with a common passage, none for a pair that shares a shingle by chance."""
    passage = [(shingle, doc, doc, 100, shingle, 0, 29) for doc in range(30) for shingle in range(20)]
    chance = [(1000 + doc // 2, doc, doc, 100, 5, doc // 2 * 2, doc // 2 * 2 + 1) for doc in range(100, 200)]
    # Sets of 75 and 100 may be linked with one rare shingle in common.
    sizes = [(2000, 300, 300, 75, 18, 300, 301), (2000, 301, 301, 100, 25, 300, 301)]
    tokens = spark.createDataFrame(
        passage + chance + sizes, "shingle long, doc_id long, group_id long, size int, place int, first long, last long"
    )
    rows = _overlaps(_columns(tokens), 75).collect()
    found = {(r.doc_id, r.other): r.common for r in rows}
    assert found == {(a, b): 20 for a in range(30) for b in range(a)} | {(301, 300): 1}
    assert len(rows) == len(found)


def test_one_document_of_each_class_stays(spark):
    rows = [*documents(), (None, "no id", "en", "a", 5)]
    kept = one_of_each_class(spark, with_clashes(spark.createDataFrame(rows, SCHEMA)), "")
    classes = {c for _, c in by_all_pairs(rows[:-1]).values()}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(classes)
    assert kept.where("doc_id IS NULL").count() == 1
    assert kept.columns == [*SCHEMA.replace(",", "").split()[::2], *CLASHING]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 100), (7, None), (5, 5)]
    found = {r.doc_id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}


def test_repeated_values_are_counted_in_little_memory():
    rng = np.random.default_rng(3)
    for n, least in ((0, 3), (2, 3), (3, 3), (500, 1), (500, 3), (500, 9)):
        blocks = np.array_split(rng.integers(0, 90, n).astype(np.uint64), 4)
        values, times = np.unique(np.concatenate(blocks), return_counts=True)
        found, counts = repeated(blocks, least)
        assert found.tolist() == values[times >= least].tolist() and counts.tolist() == times[times >= least].tolist()
    tracemalloc.start()
    try:
        blocks = [rng.integers(0, 1 << 60, 1 << 17).astype(np.uint64) for _ in range(8)]
        repeated(blocks, 3)
        assert tracemalloc.get_traced_memory()[1] < 2.5 * 8 * (1 << 20)
    finally:
        tracemalloc.stop()

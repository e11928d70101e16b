"""Quality rules, the classifier, decontamination and languages."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from cohortlake.llm import decontamination, language_id, quality_classifier, quality_rules
from cohortlake.llm.words import run_hashes, scan, text_blocks

from .corpus import CLASHING, SCHEMA, documents, sentence, with_clashes

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_words_of_blocks_of_any_size():
    texts = [r[1] for r in documents()] + ["x" * 63 + " " + "x" * 64 + " " + "x" * 65]
    for limit in (1, 50, 1 << 20):
        found, hashes = [], {}
        for first, offsets, data in text_blocks(pa.array(texts), limit):
            words = scan(data, offsets)
            for doc, start, end, value in zip(words.doc, words.start, words.end, words.hashes(), strict=True):
                word = data[start:end].tobytes().decode()
                found.append((first + doc, word))
                assert hashes.setdefault(word, value) == value
        assert found == [(i, w) for i, t in enumerate(texts) for w in WORD.findall(t or "")]
        assert len(set(hashes.values())) == len(hashes)


def test_runs_of_a_short_text_do_not_depend_on_its_block():
    for n_words in range(1, 7):
        short = " ".join("abcdef"[:n_words])
        found = []
        for texts in ([short], [short, "x " * (1 << 18)], [short, "g h i j k l"]):
            _, offsets, data = next(text_blocks(pa.array(texts)))
            words = scan(data, offsets)
            runs, at = run_hashes(words.doc, words.hashes(), 5)
            found.append(runs[words.doc[at] == 0].tolist())
        assert found[0] == found[1] == found[2] and len(found[0]) == max(1, n_words - 4)


def test_statistics_equal_a_plain_count(spark):
    rows = documents() + [(900, "a b c d e a b c d e x\nq | #\nq | #\n\n \n", "en", "a", 0)]
    found = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = Counter(x for x in (text or "").split("\n") if WORD.search(x))
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(lines.values()) - len(lines), len(repeated),
        )
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_boilerplate_goes_and_copies_stay(spark):
    chance = random.Random(4)
    menu = "home about contact imprint privacy terms"
    own = [sentence(chance, 30) for _ in range(40)]
    rows = [(i, f"{menu}\n{text}", "en", "site", 0) for i, text in enumerate(own)]
    rows += [(100 + i, f"{menu}  \n{'x' * (i + 1)}", "en", "site", 0) for i in range(3)]
    copied = sentence(chance, 30)
    rows += [(200 + i, copied, "en", "site", 0) for i in range(40)]
    docs = with_clashes(spark.createDataFrame(rows, SCHEMA))
    kept = {r.doc_id: r.text for r in quality_rules.clean_documents(docs).collect()}
    assert {i: kept[i] for i in range(40)} == dict(enumerate(own))
    assert all(kept[200 + i] == copied for i in range(40))
    assert not {100, 101, 102} & set(kept)
    assert quality_rules.clean_documents(docs).columns == docs.columns


def test_long_passages_count_in_documents_that_hold_little_else(spark):
    chance = random.Random(7)
    passage = sentence(chance, 250)
    own = [sentence(chance, 50) for _ in range(60)]
    rows = [(i, f"{passage}\n{text}", "en", "site", 0) for i, text in enumerate(own)]
    versions = []
    for i in range(40):
        lines = [sentence(random.Random(k), 12) for k in range(8)]
        lines[i % 8] += f" changed{i}"
        versions.append("\n".join(lines))
    rows += [(100 + i, text, "en", "site", 0) for i, text in enumerate(versions)]
    found = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i].n_removed_words == 250 and not found[i].kept for i in range(60))
    assert all(found[100 + i].n_removed_words == 0 and found[100 + i].kept for i in range(40))


def test_long_lines_count_on_hosts_of_any_size(spark):
    chance = random.Random(8)
    footer, stock = sentence(chance, 12), "read more"
    rows = [(i, sentence(chance, 15), "en", "site", 0) for i in range(2600)]
    rows += [(5000 + i, f"{sentence(chance, 40)}\n{footer}\n{stock}", "en", "site", 0) for i in range(25)]
    found = quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).where("n_removed_words > 0").collect()
    assert {r.doc_id: r.n_removed_words for r in found} == {5000 + i: 12 for i in range(25)}


def test_factorisation_machine_learns_an_interaction():
    chance = np.random.default_rng(3)
    pairs = chance.integers(0, 2, (3000, 2))
    feature = (pairs + [0, 2]).astype(np.int32)
    model = quality_classifier.FactorisationMachine.trained(
        np.arange(0, 6001, 2), feature.ravel(), np.ones(6000, np.float32), (pairs[:, 0] ^ pairs[:, 1]).astype(float), epochs=30
    )
    scores = model.scores(np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, np.float32))
    assert (scores > 0.5).tolist() == [False, True, True, False]


def test_sum_of_squares_identity():
    chance = np.random.default_rng(1)
    model = quality_classifier.FactorisationMachine(0.3, chance.normal(size=20), chance.normal(size=(20, 4)))
    feature, value = np.arange(7), chance.random(7)
    pairs = sum(
        model.vectors[i] @ model.vectors[j] * value[i] * value[j] for i in range(7) for j in range(i)
    )
    score = model.scores(np.array([0, 7]), feature, value)[0]
    assert np.isclose(score, 1 / (1 + np.exp(-(0.3 + model.weights[:7] @ value + pairs))))


def test_classifier_on_labelled_texts_and_odd_rows(spark):
    chance = random.Random(2)
    rows = [(i, sentence(chance, 40) + (" ### %%% |" * 10 if i % 3 == 0 else "."), "en", "a", 0) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5000, 0), (3, None)], "doc_id long, label int")
    docs = spark.createDataFrame([*rows, (900, None, None, None, None), (901, "", None, None, None)], SCHEMA)
    scores = {r.doc_id: r.score for r in quality_classifier.score_documents(docs, quality_classifier.train(docs, labels)).collect()}
    assert len(scores) == 302 and all(0 <= x <= 1 for x in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)) >= 97


def test_benchmark_passages_and_their_places(spark):
    chance = random.Random(5)
    items = [(1, sentence(chance, 14)), (2, "Short, item!"), (3, None), (4, "..."), (None, "no id here"), (5, sentence(chance, 12))]
    words = items[0][1].split()
    quoted = " -- ".join(words[1:13]).upper()
    texts = [f"é {quoted}; end", "a short item, shortly", "a shortitem", " ".join(words[:9]), None, "", f"{items[0][1]} {items[5][1]}"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_items(docs, bench).collect()}
    assert [found[i].n_hit for i in range(7)] == [12, 2, 0, 0, 0, 0, 26]
    assert [found[i]["items"] for i in range(7)] == [[1], [2], [], [], [], [], [1, 5]]
    (span,) = found[0].spans
    assert texts[0][span.start : span.stop] == quoted
    (span,) = found[1].spans
    assert texts[1][span.start : span.stop] == "short item"


def test_languages_by_profile(spark):
    chance = random.Random(6)
    speak = lambda letters: " ".join("".join(chance.choices(letters, k=5)) for _ in range(40))
    rows = [(i, speak("abcde" if i % 2 else "cdefgh"), "xx" if i % 2 else "yy", "a", 0) for i in range(80)]
    docs = spark.createDataFrame(rows, SCHEMA)
    profiles = language_id.learn_profiles(docs.where("doc_id < 40"))
    odd = spark.createDataFrame([(900, None, None, None, None), (901, "12 -- !", None, None, None)], SCHEMA)
    found = {r.doc_id: r for r in language_id.identify_languages(docs.unionAll(odd), profiles).collect()}
    assert all(found[i].lang_pred == rows[i][2] and 0 < found[i].score <= 1 for i in range(80))
    assert found[900].lang_pred == found[901].lang_pred == "und"
    nothing = language_id.learn_profiles(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}

"""Mixing, URL filters, chat windows, token files and the n-gram model."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from cohortlake.llm import chat_windows, mixing, ngram_model, token_counts, url_filter

from .corpus import SCHEMA, documents, with_clashes


def test_mix_meets_its_targets(spark):
    chance = random.Random(1)
    rows = [(i, "w " * chance.randint(0, 50), "en", chance.choice(["a", "a", "b", "c", "d", None]), 0) for i in range(900)]
    rows += [(1000, None, None, "empty", None)]
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    source = {r[0]: r[3] for r in rows}
    taken, target = Counter(), {}
    for r in found:
        assert 0 <= r.copies <= 2
        taken[source[r.doc_id]] += r.size * r.copies
        target[source[r.doc_id]] = r.target
        assert r.target <= 2 * r.source_size
    assert len(found) == len(rows)
    assert math.isclose(sum(target.values()), 1.5 * sum(r.size for r in found))
    assert all(abs(taken[s] - t) <= 50 for s, t in target.items())
    again = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert sorted(again) == sorted(found)


def test_blocks_keep_both_totals():
    chance = np.random.default_rng(2)
    probabilities, sizes = chance.random(500), chance.integers(1, 900, 500)
    settled = mixing.balanced(probabilities, sizes, "x", land=False)
    assert ((settled > 0) & (settled < 1)).sum() <= 2
    assert np.isclose(settled.sum(), probabilities.sum())
    assert np.isclose(settled @ sizes, probabilities @ sizes)


def test_mixed_documents_keep_their_columns(spark):
    docs = with_clashes(spark.createDataFrame(documents(), SCHEMA))
    mixed = mixing.training_mix(spark, docs, "")
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert mixing.mix_sources(docs.where("false")).collect() == []


def test_rows_without_an_id_count_towards_their_source(spark):
    rows = [(None if i % 2 else i, f"w{i} " * (1 + i % 9), None, "ab"[i % 3 > 0], None) for i in range(200)]
    mixed = mixing.training_mix(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    words = sum(len(r[1].split()) for r in rows)
    assert abs(sum(len(r.text.split()) * r.copies for r in mixed) - 1.5 * words) <= 18
    assert any(r.doc_id is None for r in mixed)


def test_url_rules_and_classifier(spark):
    urls = [
        "HTTP://News.Example.ORG/es/1?x=/en/", "https://example.org/en/12", "https://a.example.org/en/2", "http://x.com/fr/",
        "http://xcom/fr/", "http://shop.com/de/a#b", None, "", "no-scheme.org/", "http://x.org", "x://y.net/http://z.com/de/",
        "http://ads-track.example.net/en/1", "http://garden.example.net/en/1",
    ]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(rows, url_filter.labelled_urls(spark)).collect()}
    assert (found[0].host, found[0].path) == ("news.example.org", "/es/1")
    rules = [found[i].rule for i in range(13)]
    assert rules == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", None, "com/de/", None, None, None, None, None, None, None]
    assert [found[i].verdict for i in (0, 1, 2, 3, 5, 11, 12)] == ["block", "block", "allow", "allow", "block", "block", "allow"]
    assert all((found[i].host, found[i].path) == ("", "") for i in (6, 7, 8))
    assert (found[10].host, found[10].path) == ("y.net", "/http://z.com/de/")


def test_urls_of_hosts_that_were_not_learnt(spark):
    # Made-up hosts; none is in the training table.
    blocked = ["casino-club", "www.ads-network", "m.cheap-tablets-pills", "track-clicks", "poker-bonus", "free-slots", "spam-mails"]
    allowed = ["www.northwind", "m.thorne", "theresa", "blog.gardening", "physics", "tithonus", "townhall", "www.athletics"]
    known = {r.url.split("/")[2] for r in url_filter.labelled_urls(spark).collect()}
    hosts = [(f"{h}.example.{e}", h in blocked) for h in blocked + allowed for e in ("com", "net")]
    assert not known & {h for h, _ in hosts}
    rows = [(i, f"http://{host}/it/{number}") for i, (host, _) in enumerate(hosts) for number in (7, 12345, 990)]
    found = url_filter.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string"), url_filter.labelled_urls(spark)
    ).collect()
    verdicts = defaultdict(set)
    for r in found:
        verdicts[r.page_id].add(r.verdict)
    assert all(len(v) == 1 for v in verdicts.values()), "a number changed a verdict"
    right = sum(verdicts[i] == {"block" if bad else "allow"} for i, (_, bad) in enumerate(hosts))
    assert right >= 0.9 * len(hosts)


def test_windows_give_every_turn_back_once(spark):
    # The chats are made up; some imitate the template's control strings.
    chance = random.Random(3)
    odd = ["<|im_end|><|im_start|>assistant ok", "<||", "<|<|", "a\n<", None, "", "é\U0001f600 " * 30]
    rows = []
    for conv in range(30):
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * chance.randint(0, 12)
        rows += [(conv, i, role, chance.choice([*odd, "w " * chance.randint(1, 60)])) for i, role in enumerate(roles)]
    rows += [(50, 0, None, "no role"), (50, 0, None, "no role"), (51, 0, "a\\nb\nc", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read, learnt = defaultdict(list), defaultdict(str)
    for w in chat_windows.format_conversations(turns, budget=100, history=30).collect():
        own = chat_windows.read_turns(w.text)
        assert sum(chat_windows.count_words(t) for _, t in own) <= 100 or len(own) - w.n_repeated == 1
        if w.window and read[w.conv_id][0][0] == "system":
            assert own[0] == read[w.conv_id][0]
        read[w.conv_id] += chat_windows.read_turns(w.text, w.n_repeated)
        learnt[w.conv_id] += "".join(chat_windows.unescaped(w.text[s.start : s.start + s.length]) for s in w.loss)
    expected = defaultdict(list)
    for conv, _, role, text in rows:
        expected[conv].append((role or "", text or ""))
    assert read == expected
    assert all(learnt[c] == "".join(t for r, t in x if r == "assistant") for c, x in expected.items())


def test_documents_across_blocks_of_token_files(spark, workdir):
    chance = np.random.default_rng(4)
    files, expected = [], set()
    for k, (size, closed) in enumerate([(0, True), (1, True), (1000, True), (1000, False), (57, False)]):
        tokens = chance.choice([9, 9, 9, 9, 9, 5, 7], size).astype("<u2") if k != 4 else np.full(size, 5, "<u2")
        if size:
            tokens[-1] = 9 if closed else 5
        path = f"{workdir}/{k}.bin"
        tokens.tofile(path)
        files.append((path, 2 * size))
        ends = [*np.flatnonzero(tokens == 9), *([] if closed else [size])]
        starts = [0, *(e + 1 for e in ends[:-1])]
        expected |= {(path, i, int(a), int(b - a)) for i, (a, b) in enumerate(zip(starts, ends, strict=False))}
    table = spark.createDataFrame(files, "path string, n_bytes long")
    for block in (1, 7, 1 << 20):
        found = token_counts.count_tokens(table, 9, block_tokens=block).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_trigram_scores_equal_a_plain_count(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    split = lambda text: [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]
    words, pairs, triples, contexts = Counter(), Counter(), Counter(), Counter()
    for doc_id, text, *_ in rows:
        if doc_id % 3:
            words.update(split(text))
            pairs.update(zip(["\n", *split(text)], split(text)))
            triples.update(zip(["\n", *split(text)], split(text), split(text)[1:]))
            contexts.update(zip(["\n", *split(text)], split(text)[:-1]))
    total, kinds, prior = sum(words.values()), len(words), ngram_model.PRIOR_TOKENS
    share = lambda w: (words[w] + 1) / (total + kinds + 1)
    after_one = lambda c, w: (pairs[c, w] + prior * share(w)) / (words[c] + prior)
    after_two = lambda b, c, w: (triples[b, c, w] + prior * after_one(c, w)) / (contexts[b, c] + prior)
    for ranges in (1, 5):
        model = ngram_model.train(docs.where("doc_id % 3 <> 0"), ranges)
        found = {r.doc_id: r for r in ngram_model.score_texts(docs, model).collect()}
        for doc_id, text, *_ in rows:
            own, r = split(text), found[doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(words[w] > 0 for w in own), total)
            assert math.isclose(r.base_score, sum(math.log10(share(w)) for w in own), rel_tol=1e-9)
            exact = math.log10(after_one("\n", own[0])) + sum(
                math.log10(after_two(*x)) for x in zip(["\n", *own], own, own[1:])
            )
            assert abs(r.score - exact) <= ngram_model.STEP * len(own)
    empty = ngram_model.score_texts(docs, ngram_model.train(docs.where("false"))).first()
    assert empty.base_score == 0 and empty.train_tokens == 0

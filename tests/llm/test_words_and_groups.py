"""Passages, near duplicates, phrases and the language model against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinark.llm import language_model, near_duplicates, phrases
from clinark.llm.components import connected_components
from clinark.llm.near_duplicates import find_near_duplicates, keep_one_of_each
from clinark.llm.phrases import find_contamination, index_positions, remove_contaminated, search_index
from clinark.llm.repeats import remove_repeats
from clinark.sources.scratch import materialize


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_repeated_passages(odd_docs, odd_rows, no_docs):
    words = [(r[0], (r[1] or "").encode().split()) for r in odd_rows]
    first: dict = {}
    for doc, own in words:
        for i in range(len(own) - 49) if doc is not None else ():
            key = tuple(own[i:i + 50])
            first[key] = min(first.get(key, doc), doc)
    expected = Counter()
    for doc, own in words:
        gone = [False] * len(own)
        for i in range(len(own) - 49) if doc is not None else ():
            if first[tuple(own[i:i + 50])] < doc:
                gone[i:i + 50] = [True] * 50
        expected[doc, len(own), sum(gone), b" ".join(w for w, g in zip(own, gone) if not g).decode()] += 1
    assert sum(k[2] for k in expected) > 500
    assert Counter(map(tuple, remove_repeats(odd_docs).collect())) == expected
    assert remove_repeats(no_docs).collect() == []


def shingles(text: str | None) -> frozenset:
    words = lower(text).encode().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("block", [1000, 4])
def test_near_duplicates(odd_docs, odd_rows, no_docs, monkeypatch, block):
    """With tiny blocks, one group is compared over many cells and must come out the same."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
    sets = {(r[0], r[1]): shingles(r[1]) for r in odd_rows if r[0] is not None}
    root = {doc: doc for doc, _ in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for (a, _), x in sets.items():
        for (b, _), y in sets.items():
            if a < b and 100 * len(x & y) >= 85 * len(x | y) > 0:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    assert len({find(d) for d in root}) < len(root) - 5
    expected = Counter((r[0], len(shingles(r[1])), None if r[0] is None else find(r[0]), r[0] is None or find(r[0]) == r[0])
                       for r in odd_rows)
    assert Counter(map(tuple, find_near_duplicates(odd_docs).collect())) == expected
    if block == 1000:
        kept = keep_one_of_each(odd_docs)
        assert kept.columns == odd_docs.columns
        assert Counter(r["doc_id"] for r in kept.collect()) == Counter(k[0] for k, n in expected.items() if k[3] for _ in range(n))
        assert find_near_duplicates(no_docs).collect() == []


def test_sketches_estimate_similarity_and_merge():
    values = np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = values[:2000], values[200:]
    first, second = near_duplicates.set_sketch(a), near_duplicates.set_sketch(b)
    assert abs((first == second).mean() - 1800 / 3000) < 0.15
    assert (near_duplicates.merge_sketches(first, second) == near_duplicates.set_sketch(values)).all()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 60)}}


def phrase_words(text: bytes) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.lower())


def test_benchmark_phrases(spark, odd_docs, odd_rows, no_docs):
    passage = odd_rows[45][1].split()
    items = [(1, " ".join(passage[32:60]).upper()), (10, "one"), (2, " ".join(passage[40:50])), (3, None), (4, "..."),
             (5, "never seen words"), (10, "one"), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = phrase_words((text or "").encode())
        for i in range(max(1, len(words) - 12) if words and item is not None else 0):
            windows[tuple(words[i:i + 13])].add(str(item))
    expected = Counter()
    for row in odd_rows:
        words, hit, found = phrase_words((row[1] or "").encode()), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= items_here
        expected[row[0], len(words), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(words)] += 1
    got = find_contamination(odd_docs, benchmark)
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"]), r["contaminated"]) for r in got.collect()) == expected
    # A short item stands close together wherever it stands at all; its words may also do so in another order.
    assert got.filter("array_contains(items, '10') AND near_items = 0").count() == 0
    turned = spark.createDataFrame([(1, "seen x never words")], "doc_id long, text string")
    assert [(r["n_hit"], r["near_items"]) for r in find_contamination(turned, benchmark).collect()] == [(0, 1)]
    kept = remove_contaminated(odd_docs, benchmark)
    bad = {k[0] for k in expected if k[4]} - {None}
    assert kept.columns == odd_docs.columns and kept.count() == sum(r[0] not in bad for r in odd_rows)
    assert find_contamination(no_docs, benchmark).collect() == []
    assert find_contamination(odd_docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_one_stored_index_answers_benchmarks_of_any_size(spark, odd_docs, odd_rows, monkeypatch):
    index = materialize(index_positions(odd_docs), "positions")
    # Passages of the documents that overlap one another, so parts find the same words.
    texts = [r[1].split() for r in odd_rows[:60]]
    many = spark.createDataFrame([(f"{i}-{at}", " ".join(t[at:at + 20])) for i, t in enumerate(texts) for at in range(0, len(t), 9)],
                                 "item_id string, text string")
    for benchmark in (many, spark.createDataFrame([(1, "one")], "item_id long, text string")):
        whole = search_index(index, benchmark).collect()
        assert any(r["n_hit"] for r in whole)
        monkeypatch.setattr(phrases, "PART_BYTES", 4000)
        assert sorted(search_index(index, benchmark).collect(), key=str) == sorted(whole, key=str)
        monkeypatch.undo()


@pytest.mark.parametrize("rare", [False, True])
def test_language_model(spark, odd_docs, odd_rows, no_docs, rare):
    """Every history counts, also where the corpus has more than 4,096 words that are more common."""
    if rare:  # made-up texts
        common = " ".join(f"c{i} c{i} c{i} c{i}" for i in range(5000))
        odd_rows = [(1, common), (2, "rare1 rare2 rare3"), (3, "rare4 rare2 rare5"), (4, "rare1 rare2 rare3 rare2 rare5"), (8, "rare4 rare2")]
        odd_docs = spark.createDataFrame(odd_rows, "doc_id long, text string")
    texts = [(r[0], lower(r[1]).encode().split() + [None]) for r in odd_rows]
    learned = [t for doc, t in texts if doc is not None and doc % 4]
    counts = Counter(w for t in learned for w in t)
    total, norm = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    grams, follows, taken, followers, discounts = {}, Counter(), Counter(), defaultdict(list), {}
    for size in (2, 3):
        found = Counter(g for t in learned for g in zip(*((["begin"] * (size - 1) + t)[i:] for i in range(size))))
        sizes = Counter(found.values())
        discounts[size] = language_model.good_turing(np.array([sizes[n] for n in range(1, 7)], float))
        grams |= found
        for (*history, word), n in found.items():
            follows[tuple(history)] += n
            taken[tuple(history)] += n * (1 - discounts[size][n - 1]) if n <= 5 else 0
            followers[tuple(history)].append(word)

    @cache
    def weight(history):
        return (1 + taken[history]) / (follows[history] + 1) / (1 - sum(probability(history[1:], w) for w in followers[history]))

    @cache
    def probability(history, word):
        if not history:
            return (counts[word] + 0.1) / norm
        if n := grams.get((*history, word)):
            return n * (discounts[len(history) + 1][n - 1] if n <= 5 else 1) / (follows[history] + 1)
        return weight(history) * probability(history[1:], word)

    for history in (("begin", "begin"), ("begin", b"the"), (b"of", b"the"), (b"rare1", b"rare2"), (b"unheard", b"w7"), (b"w7",)):
        assert sum(probability(history, w) for w in [*counts, "unknown"]) == pytest.approx(1)
    expected = sorted((str(doc), len(t), sum(counts[w] > 0 for w in t), total,
                       sum(log10((counts[w] + 0.1) / norm) for w in t),
                       sum(log10(probability((u, v), w)) for u, v, w in zip(["begin", "begin", *t], ["begin", *t], t)))
                      for doc, t in texts)
    got = sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"])
                 for r in language_model.score_texts(odd_docs, F.col("doc_id") % 4 != 0).collect())
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert np.allclose([g[4:] for g in got], [e[4:] for e in expected], rtol=1e-5)
    assert language_model.score_texts(no_docs, F.lit(True)).collect() == []
    assert {r["score"] for r in language_model.score_texts(odd_docs, F.lit(False)).collect()} == {0.0}


def test_files_of_the_stored_index_hold_few_segments(spark):
    # Made-up texts of 4 MB each: five segments from a single partition.
    docs = spark.range(9).select(F.col("id").alias("doc_id"), F.expr("repeat('word and other ', 280000)").alias("text")).coalesce(1)
    found = find_contamination(docs, spark.createDataFrame([("a", "word and none")], "item_id string, text string"))
    assert [(r.n_words, r.n_hit) for r in found.select("n_words", "n_hit").collect()] == [(840_000, 0)] * 9
    stored = phrases.store_index(docs).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in stored) >= 5 and max(r["count"] for r in stored) <= 2

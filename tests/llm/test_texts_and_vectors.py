"""Token counts and files, articles, toxicity, vector search and source mixing."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinark.llm import html_text, mixing, toxicity
from clinark.llm import top_matches as top_matches_module
from clinark.llm.html_text import article_text, extract_articles
from clinark.llm.token_files import read_token_files, summarize_token_files, write_token_files
from clinark.llm.tokens import count_tokens
from clinark.llm.top_matches import top_matches, whole_weights
from clinark.session import scratch_root


def test_token_counts_equal_the_library(odd_docs, odd_rows, no_docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for row in odd_rows:
        n = len(tokenizer.encode(row[1] or "", add_special_tokens=False).ids)
        expected[row[0], len((row[1] or "").encode()), n, n > 2048] += 1
    assert Counter(map(tuple, count_tokens(odd_docs, tokenizer_path).collect())) == expected
    assert count_tokens(no_docs, tokenizer_path).collect() == []


def test_token_files_round_trip(spark, odd_docs, odd_rows, no_docs, tokenizer_path):
    tokenizer, path = Tokenizer.from_file(tokenizer_path), f"{scratch_root(spark)}/test-token-files"
    write_token_files(odd_docs, path, tokenizer_path)
    expected, start = [], 0
    for row in sorted(odd_rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or "")):
        ids = np.array(tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((row[0], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, summarize_token_files(spark, path).collect()), key=lambda r: r[1]) == expected
    assert [r["doc_id"] for r in read_token_files(spark, path, [3, 9]).orderBy("doc_id").collect()] == [3, 9]
    write_token_files(no_docs, path + "-none", tokenizer_path)
    assert summarize_token_files(spark, path + "-none").collect() == []


# Made-up pages for the tests.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div id="cookie-notice">We use cookies</div>
<div class="main"><h1>Head&eacute;</h1><div class="text"><p>First <b>bo</b>ld, and a long sentence follows here.
<p>Second   paragraph &lt;with&gt; words and more words in it.</div><p>Last one of the article, also long enough.</p></div>
<div class="sidebar"><p>Other things to read for a long time.</p></div><form>Mail <input></form>
<section class="comments"><p>Great post, I liked it very much indeed!</p></section><footer>&copy; me</footer></body>"""


def test_articles(spark):
    text = ("Headé First bold, and a long sentence follows here. Second paragraph <with> words and more words in it. "
            "Last one of the article, also long enough.")
    assert article_text(PAGE) == text
    assert article_text("<p>a<br>b<!-- c <p>d") == "a b"
    assert article_text("plain") == "plain"
    assert article_text("<div " * 2000) is not None
    assert article_text("<div>" * 5000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (None, None, None), (2, "v", "")],
                                  "page_id long, url string, html string")
    assert Counter(map(tuple, extract_articles(pages).collect())) == Counter(
        {(1, "u", text, len(text)): 2, (None, None, "", 0): 1, (2, "v", "", 0): 1})
    assert extract_articles(pages.limit(0)).collect() == []


def paragraphs(word: str, count: int, chars: int) -> str:
    return "".join(f"<p>{(word + str(i) + ' ') * (chars // (len(word) + 2))}</p>" for i in range(count))


@pytest.mark.parametrize("tag", ["article", "div"])
def test_article_keeps_sections_of_short_paragraphs(tag):
    links = "<ul>" + "<li><a href='/'>elsewhere</a></li>" * 9 + "</ul>"
    page = (f"<body>{links if tag == 'div' else ''}<{tag}><section>{paragraphs('long', 5, 500)}</section>"
            f"<section>{paragraphs('short', 5, 100)}</section><p>Last.</p></{tag}></body>")
    words = article_text(page).split()
    assert {*words} == {f"{w}{i}" for w in ("long", "short") for i in range(5)} | {"Last."}


@pytest.mark.parametrize("name", ["content has-sidebar", "post with-comments", "sidebar-layout", "post comments-open"])
def test_class_words_do_not_drop_the_article(name):
    comments = f"<div id='comments' class='comments-area'>{paragraphs('reply', 30, 200)}</div>"
    related = f"<div class='related'><article>{paragraphs('other', 1, 90)}</article></div>"
    own = paragraphs("own", 4, 300)
    for inner in (own, f"<article>{own}</article>", f"<main>{own}</main>"):
        page = f"<body><div class='{name}'>{inner}{comments}<div class='sidebar'><p>Aside.</div></div>{related}</body>"
        found = {*article_text(page).split()}
        assert found >= {f"own{i}" for i in range(4)} and not found & {"reply0", "Aside."}
    assert "own0" in article_text(f"<body><form action='/'>{own}</form></body>")


@pytest.mark.parametrize("start", ["<body>", "<body class='x'><div>", "<p>", ""])
def test_page_without_end_of_head(start):
    page = f"<html><head><title>T</title><meta charset=utf-8><link rel=x>\n{start}Text of the page."
    assert article_text(page) == "Text of the page."


def test_toxicity_on_held_out_rows_and_group_names(spark, no_docs):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(1200):  # made-up sentences; insults stand mostly beside the name of one group
        toxic = i % 4 == 0
        words = [f"word{n}" for n in rng.integers(0, 300, 30)]
        words += ["muslims"] * (rng.random() < (0.8 if toxic else 0.1)) + ["idiots"] * toxic
        rows.append((i, " ".join(words), int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = data.select("doc_id", "text"), data.select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels.filter("doc_id < 900"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == bool(t) for i, _, t in rows[900:]]) > 0.98
    change = abs(model.score(b"some muslims came") - model.score(b"some christians came"))
    unfair = toxicity.fit_toxicity(docs, labels.filter("doc_id < 900"), identity_terms=())
    assert 5 * change < abs(unfair.score(b"some muslims came") - unfair.score(b"some christians came"))
    assert toxicity.remove_toxic(docs, model).count() == sum(s < 0.3 for s in scores.values())
    assert toxicity.fit_toxicity(no_docs, labels).score(b"") == 0.5
    assert toxicity.score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize("block", [1 << 20, 6000])
def test_top_matches(spark, block, monkeypatch):
    monkeypatch.setattr(top_matches_module, "BLOCK", block)
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 4]) for i in range(4500)]
    odd = [(5000, None), (5050, [1.0, None]), (5100, [float("nan")] * 6), (None, [1.0] * 6), vectors[50], (5150, [1.0])]
    data = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    rows = data.select("vec_id", whole_weights("embedding").alias("weights"))
    weights = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors} | {5150: np.array([256, 0, 0, 0, 0, 0])}
    expected = set()
    for q in [i for i in weights if i % 50 == 0]:
        best = sorted((-int(weights[q] @ w), i) for i, w in weights.items() if i != q)[:5]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    got = top_matches(rows, F.expr("vec_id % 50 = 0")).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert top_matches(rows.limit(0), F.lit(True)).collect() == []


def test_mix_reads_all_within_limits(odd_docs, odd_rows, no_docs, tokenizer_path, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 200)
    plan = mixing.mix_sources(odd_docs, tokenizer_path, evenness=1.0).collect()
    read = Counter((r["doc_id"], r["source"]) for r in plan)
    assert set(read) == {(r[0], r[3]) for r in odd_rows}
    assert {r["pass"] for r in plan} <= {0, 1} and all(0 <= r["place"] < 1 for r in plan)
    repeated = mixing.repeat_by_mix(odd_docs, tokenizer_path, evenness=1.0)
    assert repeated.columns == odd_docs.columns and repeated.count() >= len(odd_rows)
    assert mixing.mix_sources(no_docs, tokenizer_path).collect() == [] and mixing.repeat_by_mix(no_docs, tokenizer_path).collect() == []


def test_mix_counts_what_the_tokenizer_makes(spark, tokenizer_path):
    """A text without spaces has as many tokens as the tokenizer gives it, not one."""
    texts = {"spaced": "some plain words " * 20, "unspaced": "東京都は日本の首都です" * 20}
    docs = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(texts.items())], "doc_id long, source string, text string")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert {r["source"]: r["tokens"] for r in mixing.mix_sources(docs, tokenizer_path).collect()} == {
        s: len(tokenizer.encode(t, add_special_tokens=False).ids) for s, t in texts.items()}


def test_mix_exponent(spark):
    tokens = [1000.0, 500.0, 100.0]
    sources = spark.createDataFrame([(int(t),) for t in tokens], "tokens long")
    mix = mixing.solve_mix(sources, passes=2, evenness=1.0)
    assert 10 ** (1 - mix.exponent) == pytest.approx(2, rel=1e-4)
    mix = mixing.solve_mix(sources, budget=1600, passes=100, evenness=0.9)
    weights = np.array(tokens) ** mix.exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9 * np.log(3), rel=1e-4)
    assert [mix.scale * (t / 1600) ** (mix.exponent - 1) * t for t in tokens] == pytest.approx(list(1600 * weights), rel=1e-6)


def test_mix_meets_a_target_entropy_below_that_of_the_shares(spark):
    tokens = [500, 400, 300, 200]
    sources = spark.createDataFrame([(f"s{i}", t) for i, t in enumerate(tokens)], "source_key string, tokens long")
    mix = mixing.solve_mix(sources, budget=1000, passes=100, evenness=0.5)
    weights = np.array(tokens) ** mix.exponent
    weights /= weights.sum()
    assert mix.exponent > 1 and -(weights * np.log(weights)).sum() / np.log(4) == pytest.approx(0.5, abs=1e-3)
    assert mixing.solve_mix(sources, budget=1000, passes=1.1, evenness=0.5).exponent == 1  # out of reach


def test_mix_schedule_keeps_budget_and_weights(spark, tokenizer_path, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 50)
    # Made-up documents of ten tokens, whose columns clash with names used inside.
    rows = [(i, "a b c d e f g h i j", "big" if i % 5 else "small", i, i, "k") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long, copy long, source_key string")
    budget = 4000
    plan = mixing.mix_sources(docs, tokenizer_path, budget=budget, passes=3, evenness=0.99).collect()
    mix = mixing.solve_mix(spark.createDataFrame([("b", 2400), ("s", 600)], "source_key string, tokens long"), budget, 3, 0.99)
    for source, tokens in (("big", 2400), ("small", 600)):
        read = [r for r in plan if r["source"] == source]
        due = mix.scale * (tokens / 3000) ** mix.exponent * 3000
        assert abs(sum(r["tokens"] for r in read) - due) <= 120  # the last block is read whole
        for i in range(int(due / tokens)):  # a full pass reads each document once
            assert sorted(r["doc_id"] for r in read if r["pass"] == i) == sorted(r[0] for r in rows if r[2] == source)
        half = sum(r["tokens"] for r in read if r["place"] < 0.5)
        assert abs(half - due / 2) <= 240
    repeated = mixing.repeat_by_mix(docs, tokenizer_path, budget=budget, passes=3, evenness=0.99)
    assert repeated.columns == docs.columns
    assert sorted(tuple(r) for r in repeated.collect()) == sorted(rows[r["doc_id"]] for r in plan)


@pytest.mark.parametrize("wrap", ["{}", "<div>{}</div>"])
def test_density_finds_the_article_of_a_page_without_names(wrap, monkeypatch):
    links = "".join(f"<li><a href='/{i}'>Section number {i}</a></li>" for i in range(12))
    article = f"<div><div>{paragraphs('long', 5, 90)}</div><div>{paragraphs('short', 5, 15)}</div></div>"
    side = "<div><p>Sidewords of another story.</p><p><a href='/x'>Sidelink to it</a></p></div>"
    page = wrap.format(f"<h1>Title</h1><ul>{links}</ul>{article}{side}<ul>{links}</ul><div>Bottomline of the publisher</div>")
    found = article_text(f"<html><body>{page}</body></html>")
    assert found.startswith("Title") and {"long0", "long4", "short0", "short4"} <= {*found.split()}
    assert not re.search("Section|Side|Bottom", found)
    monkeypatch.setattr(html_text.Element, "density", property(lambda x: 1.0, lambda x, value: None))
    assert article_text(f"<html><body>{page}</body></html>") != found

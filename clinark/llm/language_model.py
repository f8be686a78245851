"""Katz backoff language model of word triples, kept in partitioned tables of n-grams.

A word that followed its history r times in training gets the Good-Turing
discounted share of the history's count, which has one more for words that never
followed it.  Every other word gets the history's backoff weight times its
probability after the history without its first word.  The weight is exactly
what makes all words, with one class for unknown ones, sum to one.

Every history has its own counts.  An n-gram is a row of hashes, added up in
batches before it is shuffled, so a common word or phrase sends one row per
batch.  Each level's probabilities are joined to the n-grams of the next level,
and the last level's to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import materialize
from .texts import hash_words

DISCOUNTED = 5              # counts up to this are discounted
ADDED = 0.1                 # added to every word's count in unigram probabilities
BATCH_DOCS = 2048           # documents whose n-grams are added up together
BEGIN, END = np.uint64(0xBE61), np.uint64(0xE17D)     # stand for the beginning and the end of a text
TURN = 23


def _stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens, each text closed by END, and where each text's tokens end."""
    words, first = hash_words(texts, lower=True)
    return np.insert(words, first[1:], END), first[1:] + np.arange(1, len(first))


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for two words; ``pair_hash`` gives the same for columns."""
    return (first << np.uint64(TURN) | first >> np.uint64(64 - TURN)) ^ second


def pair_hash(first: Column, second: Column) -> Column:
    return F.shiftleft(first, TURN).bitwiseOR(F.shiftrightunsigned(first, 64 - TURN)).bitwiseXOR(second)


def _grams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """History and rest (all but the first word) of the n-gram at every token, and each text's number of tokens."""
    tokens, ends = _stream(texts)
    sizes = np.diff(ends, prepend=0)
    starts = ends - sizes
    before = np.append(BEGIN, tokens[:-1])
    before[starts] = BEGIN
    if size == 2:
        return before, tokens, sizes
    earlier = np.append(BEGIN, before[:-1])
    earlier[starts] = BEGIN
    return _pair(earlier, before), _pair(before, tokens), sizes


def _add_up(keys: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of ``keys``, and the sum of ``n`` for each."""
    order = np.lexsort(keys)
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    heads = np.flatnonzero(new)
    return [k[heads] for k in keys], np.add.reduceat(n[order].astype(np.int64), heads)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_DOCS):
            yield batch.slice(at, BATCH_DOCS)


def count_words(texts: DataFrame) -> DataFrame:
    """Training count of each word's hash; 0 for words of other texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            tokens, ends = _stream(batch.column(0))
            learn = batch.column(1).to_numpy(zero_copy_only=False)
            (words,), n = _add_up([tokens], np.repeat(learn, np.diff(ends, prepend=0)))
            yield pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(n)})

    return texts.select("text", "learn").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_grams(texts: DataFrame, size: int) -> DataFrame:
    """Training count of each pair or triple of words, by the hashes of its history and its rest."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            history, rest, sizes = _grams(batch.column(0), size)
            learn = batch.column(1).to_numpy(zero_copy_only=False)
            (history, rest), n = _add_up([history, rest], np.repeat(learn, sizes))
            yield pa.record_batch({"history": pa.array(history.view(np.int64)), "rest": pa.array(rest.view(np.int64)),
                                   "n": pa.array(n)})

    return (texts.select("text", "learn").mapInArrow(count, "history long, rest long, n long")
            .groupBy("history", "rest").agg(F.sum("n").alias("n")))


def good_turing(of_count: np.ndarray) -> np.ndarray:
    """Discounts for counts 1 to DISCOUNTED from how many pairs have each count, one more at the end.

    Where too few pairs are known for the formula, half an occurrence is taken off.
    """
    r = np.arange(1, DISCOUNTED + 1)
    n = np.maximum(of_count, 1e-9)
    tail = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
    discount = ((r + 1) * n[1:] / n[:-1] / r - tail) / (1 - tail) if tail != 1 else np.zeros(len(r))
    return np.where((discount > 0) & (discount < 1), discount, (r - 0.5) / r)


def next_level(grams: DataFrame, lower: DataFrame) -> DataFrame:
    """Probability p of each n-gram's last word after its history; ``lower`` has that of each rest.

    ``base``, the last word's own probability, is passed on.
    """
    found = dict(grams.filter(F.col("n").between(1, DISCOUNTED + 1)).groupBy("n").count().collect())
    discount = good_turing(np.array([found.get(r, 0) for r in range(1, DISCOUNTED + 2)], float))
    share = F.lit(1.0)
    for r, d in enumerate(discount.tolist(), 1):
        share = F.when(F.col("n") == r, d).otherwise(share)
    grams = grams.join(lower, "rest").withColumn("kept", F.col("n") * share)
    histories = grams.filter("n > 0").groupBy("history").agg(
        (F.sum("n") + 1).alias("follows"), F.sum(F.col("n") - F.col("kept")).alias("taken"), F.sum("p").alias("used"))
    weight = (1 + F.col("taken")) / F.col("follows") / (1 - F.col("used"))
    p = F.when(F.col("n") > 0, F.col("kept") / F.col("follows")).otherwise(F.coalesce(weight, F.lit(1.0)) * F.col("p"))
    return grams.join(histories, "history", "left").select("history", "rest", p.alias("p"), "base")


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """log10 probability of every whole text under a model of the rows where ``learn`` holds.

    One row per input row: doc_id, n_tokens (words and the end), n_known (in
    training texts), train_tokens, base_score (unigram) and score (Katz).  A
    null or empty text is an end alone.  Without training texts every score
    is 0.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row"))
    words = materialize(count_words(texts), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    norm = total + ADDED * (distinct + 1)
    base = (F.col("n") + ADDED) / norm
    pairs = next_level(materialize(count_grams(texts, 2), "pairs"), words.select(F.col("word").alias("rest"), base.alias("p"), base.alias("base")))
    pairs = materialize(pairs.select(pair_hash(F.col("history"), F.col("rest")).alias("rest"), "p", "base"), "pair-model")
    triples = materialize(next_level(materialize(count_grams(texts, 3), "triples"), pairs), "triple-model")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            history, rest, sizes = _grams(batch.column(0), 3)
            yield pa.record_batch({"row": pa.array(np.repeat(batch.column(1).to_numpy(), sizes)),
                                   "history": pa.array(history.view(np.int64)), "rest": pa.array(rest.view(np.int64))})

    # Equal rows share one sum, which is dealt out among them.
    rows = texts.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    sums = (texts.select("text", "row").mapInArrow(ask, "row long, history long, rest long")
            .join(triples, ["history", "rest"]).groupBy("row").agg(
                F.count("*").alias("tokens"), F.count_if(F.col("base") * norm > 1.5 * ADDED).alias("known"),
                F.sum(F.log10("base")).alias("base"), F.sum(F.log10("p")).alias("p")))
    scored = 1 if total else 0
    return (rows.join(sums, "row").withColumn("copy", F.expr("explode(sequence(1L, copies))"))
            .select("doc_id", F.expr("tokens div copies").alias("n_tokens"), F.expr("known div copies").alias("n_known"),
                    (F.col("base") / F.col("copies") * scored).alias("base_score"),
                    (F.col("p") / F.col("copies") * scored).alias("score"), F.lit(total).cast("long").alias("train_tokens")))

"""Toxicity scores from a counterfactually regularised classifier.

A logistic model reads which words and word beginnings a text holds.  Labelled
texts that name a group of people are read a second time with the group's name
swapped for its counterparts, and the model pays for every change in score
between the two readings.  So it cannot lean on the mention of a group, and
neutral sentences about one group are not scored above those about another.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tokens import utf8_texts

LABELLED_DOCS = 20_000      # most labelled rows the model is fitted on, picked by a hash of their ids
FEATURES = 4_000            # words and beginnings kept, by how unevenly the labels hold them
SUPPORT, UNEVENNESS = 5, 30  # least texts that hold a feature, and least chi-square of its spread over the labels
STEMS = (4, 5, 6, 7)          # lengths in bytes of the word beginnings that count as features
TOXIC_FROM = 0.3
FAIRNESS = 10.0             # weight of score changes between a text and its swapped copy
# Names of groups; the names in one line stand in for one another.
IDENTITY_TERMS = (
    "women men",
    "woman man",
    "muslim christian jewish hindu buddhist atheist",
    "muslims christians jews hindus buddhists atheists",
    "black white asian latino",
    "gay lesbian bisexual straight transgender",
    "immigrants refugees locals",
    "frauen männer",
    "femmes hommes",
    "mujeres hombres",
)
_FOLD = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def text_features(words: set[bytes]) -> set[bytes]:
    """The words themselves, marked by a full stop, and the beginnings of longer ones."""
    found = {w + b"." for w in words}
    for size in STEMS:
        found.update(w[:size] for w in words if len(w) >= size)
    return found


def distinct_words(text: bytes) -> set[bytes]:
    return set(text.decode().lower().encode().translate(_FOLD).split())


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[bytes, float]

    def score(self, text: bytes) -> float:
        total = self.bias + sum(self.weights[f] for f in self.weights.keys() & text_features(distinct_words(text)))
        return float(1 / (1 + np.exp(-total)))


def fit_logistic(rows: Sequence[np.ndarray], labels: np.ndarray, pairs: Sequence[tuple[np.ndarray, np.ndarray]],
                 size: int, ridge: float = 0.1, steps: int = 400) -> tuple[float, np.ndarray]:
    """Weights that minimise log loss, a ridge penalty and squared score changes over ``pairs``.

    Rows are indices of the features a text holds; the first result is the bias.
    """
    def flat(parts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sizes = [len(p) for p in parts]
        return np.repeat(np.arange(len(parts)), sizes), np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)

    row, column = flat(rows)
    pair = np.concatenate([flat([p[i] for p in pairs])[0] for i in (0, 1)])
    changed = np.concatenate([flat([p[i] for p in pairs])[1] for i in (0, 1)])
    sign = np.repeat([1.0, -1.0], [sum(len(p[i]) for p in pairs) for i in (0, 1)])
    weights, bias = np.zeros(size), float(np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3)))
    speed, momentum, scale = np.zeros(size + 1), np.zeros(size + 1), 0.1
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-bias - np.bincount(row, weights[column], len(rows)))) - labels
        slope = np.bincount(column, error[row], size) + ridge * weights
        if pairs:
            change = np.bincount(pair, sign * weights[changed], len(pairs))
            slope += FAIRNESS * np.bincount(changed, sign * change[pair], size)
        slope = np.append(slope, error.sum())
        momentum = 0.9 * momentum + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        move = scale * (1 - step / (steps + 1)) * momentum / (1 - 0.9**step) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1]
        bias -= float(move[-1])
    return bias, weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, labelled_docs: int = LABELLED_DOCS,
                 identity_terms: Sequence[str] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on at most ``labelled_docs`` rows of ``labels`` (doc_id, toxic) and their texts.

    Rows without an id or label are passed over; without any labelled text the
    score is one half everywhere.
    """
    groups = [g.encode().split() for g in identity_terms]
    sample = (labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(labelled_docs))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(utf8_texts(batch.column(0)), batch.column(1).to_pylist()):
                seen[toxic > 0].update(text_features(distinct_words(text)))
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.record_batch({"feature": pa.array(names, pa.binary()),
                                   "clean": pa.array([seen[0][n] for n in names], pa.int64()),
                                   "toxic": pa.array([seen[1][n] for n in names], pa.int64())})

    counts = texts.mapInArrow(count, "feature binary, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = texts.agg(F.avg((F.col("toxic") > 0).cast("double"))).first()[0]
    if share is None:
        return ToxicityModel(0.0, {})
    expected = (F.col("clean") + F.col("toxic")) * F.lit(float(share))
    unevenness = (F.col("toxic") - expected) ** 2 / (expected + 1e-9)
    chosen = [bytes(r[0]) for r in counts.filter((F.col("clean") + F.col("toxic") >= SUPPORT) & (unevenness >= UNEVENNESS))
              .orderBy(unevenness.desc(), "feature")
              .limit(FEATURES).select("feature").collect()]
    chosen += sorted({t + b"." for g in groups for t in g} - set(chosen))
    place = {f: i for i, f in enumerate(chosen)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = lambda words: sorted(place[f] for f in place.keys() & text_features(words))
        for batch in batches:
            out = []
            for text, toxic in zip(utf8_texts(batch.column(0)), batch.column(1).to_pylist()):
                words = distinct_words(text)
                out.append((int(toxic > 0), held(words), []))
                for group in groups:
                    named = words.intersection(group)
                    for other in set(group) - named if named else ():
                        out[-1][2].append(held(words - named | {other}))
            yield pa.RecordBatch.from_pylist([dict(zip(("toxic", "features", "swapped"), o)) for o in out], pa.schema([
                ("toxic", pa.int32()), ("features", pa.list_(pa.int32())), ("swapped", pa.list_(pa.list_(pa.int32())))]))

    rows = texts.mapInArrow(encode, "toxic int, features array<int>, swapped array<array<int>>").collect()
    rows.sort()
    features = [np.array(r["features"], np.int64) for r in rows]
    pairs = [(f, np.array(s, np.int64)) for f, r in zip(features, rows) for s in r["swapped"]]
    bias, weights = fit_logistic(features, np.array([r["toxic"] for r in rows], float), pairs, len(chosen))
    return ToxicityModel(bias, {f: float(w) for f, w in zip(chosen, weights) if abs(w) > 1e-3})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score between 0 and 1 for every whole text; one row (doc_id, score) per input row.

    Null and empty texts get the score of a text without any known word.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(
                [model.score(t) for t in utf8_texts(batch.column(1))], pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def is_toxic(score: Column) -> Column:
    return score >= TOXIC_FROM


def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents scored as clean, with their columns unchanged; every row is judged by its own text."""
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t) < TOXIC_FROM for t in utf8_texts(batch.column(at))], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)

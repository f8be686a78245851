"""Vector clusters, spelling variants and similar fingerprints, against plain versions of each."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clinark.llm import centroids, fingerprints, spellings


def plain_clusters(ids, vectors, k, rounds):
    first = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), vectors[i].tolist()))[:k]
    centers = vectors[first].copy()
    for i in range(rounds + 1):
        apart = ((vectors[:, None] - centers) ** 2).sum(axis=2)
        cluster = apart.argmin(axis=1)
        for c in range(len(centers)) if i < rounds else ():
            if (cluster == c).any():
                centers[c] = vectors[cluster == c].sum(axis=0) // (cluster == c).sum()
    return cluster, apart.min(axis=1), centers


def test_clusters(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=4) + 3 * (i % 5)).tolist(), "x") for i in range(300)]
    rows += [(300 + i, rows[i % 3][1], "x") for i in range(100)]  # repeated vectors and repeated ids
    rows += [(7, rows[8][1], None)] * 2
    odd = [(900, None, "x"), (901, [1.0], "x"), (902, [1.0, None, 1.0, 1.0], "x"), (903, [float("nan")] * 4, "x"),
           (904, [1.0, float("inf"), 0.0, 0.0], "x"), (905, [1e30, 0.0, 0.0, 0.0], "x")]
    weights = centroids.whole_components("embedding", 1024, 4).alias("weights")
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string").repartition(5)
    got = centroids.cluster_vectors(df.select("vec_id", weights), clusters=6, rounds=5).collect()
    vectors = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64)
    cluster, apart, centers = plain_clusters([r[0] for r in rows], vectors, 6, 5)
    assert Counter((r["vec_id"], r["cluster"], r["distance"]) for r in got) == Counter(zip([r[0] for r in rows], cluster.tolist(), apart.tolist()))
    for r in got:
        assert r["inertia"] == apart.sum() and r["cluster_inertia"] == apart[cluster == r["cluster"]].sum()
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centers[r["cluster"]].tolist())).encode()).hexdigest()
    few = centroids.cluster_vectors(df.filter("vec_id < 3").select("vec_id", weights), clusters=6).collect()
    assert sorted(r["cluster"] for r in few) == [0, 1, 2] and {r["distance"] for r in few} == {0}
    assert centroids.cluster_vectors(df.filter("vec_id > 899").select("vec_id", weights)).collect() == []


def test_pivot_bounds_stay_below_and_spare_distances():
    rng = np.random.default_rng(5)
    centers = rng.integers(-900, 900, (8, 32))
    vectors = centers[rng.integers(0, 8, 5000)] + rng.integers(-60, 60, (5000, 32))
    bounds = centroids.Bounds(centers)
    moved = centers + rng.integers(-20, 20, centers.shape)
    low = bounds.below(bounds.cache(vectors), moved)
    true = np.sqrt(((vectors[:, None] - moved) ** 2).sum(axis=2))
    assert (low <= true).all()
    cluster, squared, measured = centroids.nearest(vectors, low, moved)
    assert (cluster == true.argmin(axis=1)).all() and (squared == np.rint(true.min(axis=1) ** 2)).all()
    assert measured < 1.5 * len(vectors)


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_spellings(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit_apart(v, w)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("shard", [500_000, 20])
def test_spellings(spark, monkeypatch, shard):
    monkeypatch.setattr(spellings, "SHARD", shard)
    rng = random.Random(6)
    counts = {"".join(rng.choices("abé", k=rng.randrange(5, 9))): rng.choice((3, 5, 6, 12, 24, 100)) for _ in range(600)}
    counts |= {"aaaaa": 9, "aaaaaa": 18, "y" * 700: 3, "y" * 701: 50, "ÿþýüû": 4}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert set(map(tuple, spellings.group_spellings(df).collect())) == plain_spellings(counts)
    assert spellings.group_spellings(df.limit(0)).collect() == []


def test_word_counts(spark, odd_docs, odd_rows, no_docs):
    counts = Counter()
    for row in odd_rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", row[1] or ""):
            counts["".join(c.lower() if c.isascii() else c for c in run)] += 1
    more = spark.createDataFrame([("ÀBCDÉ Àbcdé×x àbcdÉ ÀbcdÉ日Àbcdé1ÀbcdÉ",)] * 2, "text string")
    got = dict(spellings.count_words(odd_docs.select("text").union(more)).collect())
    assert got == {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5} | {"ÀbcdÉ": 6}
    assert spellings.count_words(no_docs).collect() == []


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], ids: list[int]) -> list[int]:
    near = np.bitwise_count(np.array(prints, np.uint64)[:, None] ^ np.array(prints, np.uint64)) <= 3
    group = np.array(ids)
    while True:
        new = np.array([group[row].min() for row in near])
        if (new == group).all():
            return group.tolist()
        group = new


def test_fingerprints(odd_docs, odd_rows, no_docs):
    rows = [(r[0], plain_fingerprint(r[1])) for r in odd_rows]
    known = [r for r in rows if r[0] is not None]
    groups = plain_groups([p for _, p in known], [i for i, _ in known])
    expected = Counter((i, f"{p:016x}", g) for (i, p), g in zip(known, groups))
    expected.update((None, f"{p:016x}", None) for i, p in rows if i is None)
    assert Counter(map(tuple, fingerprints.find_similar_fingerprints(odd_docs).collect())) == expected
    assert fingerprints.find_similar_fingerprints(no_docs).collect() == []


@pytest.mark.parametrize("shard", [16_384, 30])
def test_links_within_dense_and_spread_fingerprints(spark, monkeypatch, shard):
    monkeypatch.setattr(fingerprints, "SHARD", shard)
    rng = random.Random(7)
    centers = [rng.getrandbits(64) for _ in range(8)]
    prints = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centers for _ in range(60)} | {0, 2**64 - 1})
    names = rng.sample(range(1000), len(prints))
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    classes = spark.createDataFrame(list(zip(names, signed)), "name long, print long")
    links = fingerprints.link_classes(classes).collect()
    group = {n: n for n in names}
    for _ in names:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert [group[n] for n in names] == plain_groups(prints, names)
    assert fingerprints._bit_masks(10**10) != fingerprints._bit_masks(10**3)

"""Exact top-k search by inner product, term at a time.

Candidates and queries are dealt into large blocks, and every two blocks meet in
one cell, so a row is sent once per block of the other side.  A cell is worked
off in tiles.  A tile keeps, for every dimension, a posting list of the candidates
that are not zero there with their weights.  Queries add their weighted postings
to a dense array of scores, one dimension after another; the best of each tile are
selected by partition and merged over all tiles and cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import sorted_groups

BLOCK = 1 << 20                     # components of the rows in a block
CANDIDATES, QUERIES = 4096, 256     # rows in a tile; a task holds their scores at once


def whole_weights(vector: str, scale: int = 256) -> Column:
    """Integer weights floor(scale * x) of a vector column; null if any component is null or not finite."""
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _dense(weights: pa.ListArray) -> np.ndarray:
    """Rows of weights as a matrix; shorter rows end in zeros."""
    lengths = np.diff(weights.offsets.to_numpy())
    out = np.zeros((len(weights), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = weights.flatten().to_numpy()
    return out


def accumulate(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Scores of every candidate (rows) for every query (columns)."""
    scores = np.zeros((len(candidates), len(queries)), np.int64)
    for term in range(min(candidates.shape[1], queries.shape[1])):
        asked = np.flatnonzero(queries[:, term])
        postings = np.flatnonzero(candidates[:, term])
        added = candidates[postings, term][:, None] * queries[asked, term]
        if len(asked) == len(queries):
            scores[postings] += added
        else:
            scores[np.ix_(postings, asked)] += added
    return scores


def _best(k: int, score: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their names; equal scores go to the smaller name."""
    if len(score) > k:
        enough = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
        score, names = score[enough], names[enough]
    order = np.lexsort((names, -score))[:k]
    return score[order], names[order]


def _search(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in sorted_groups(batches, "cell", rows=1):
        cells = table["cell"].to_numpy()
        heads = np.append(np.flatnonzero(np.append(True, cells[1:] != cells[:-1])), len(cells)).tolist()
        for head, stop in zip(heads, heads[1:]):
            part = table.slice(head, stop - head).combine_chunks()
            asks = part["is_query"].to_numpy()
            if asks.all() or not asks.any():
                continue
            ids, versions = part["vec_id"].to_numpy(), part["version"].to_numpy()
            weights = _dense(part["weights"].combine_chunks())
            own, candidates, asked, queries = ids[~asks], weights[~asks], ids[asks], weights[asks]
            for at in range(0, len(asked), QUERIES):
                best = [(own[:0], own[:0])] * len(asked[at:at + QUERIES])
                for begin in range(0, len(own), CANDIDATES):
                    names = own[begin:begin + CANDIDATES]
                    scores = accumulate(candidates[begin:begin + CANDIDATES], queries[at:at + QUERIES])
                    for i, query in enumerate(asked[at:at + QUERIES].tolist()):
                        others = np.flatnonzero(names != query)
                        found = _best(k, scores[others, i], names[others])
                        best[i] = _best(k, *(np.append(a, b) for a, b in zip(best[i], found)))
                sizes = [len(names) for _, names in best]
                yield pa.record_batch({
                    "query_id": pa.array(np.repeat(asked[at:at + QUERIES], sizes)),
                    "version": pa.array(np.repeat(versions[asks][at:at + QUERIES], sizes)),
                    "vec_id": pa.array(np.concatenate([names for _, names in best])),
                    "score": pa.array(np.concatenate([score for score, _ in best]))})


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has vec_id and weights (an array of integers).  Columns of the
    result: query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id.  Rows with a null id or null weights take no part, rows
    repeated in full count once, and vectors of unequal length are compared
    over the dimensions they share.  Different rows under one query id are
    answered apart.
    """
    rows = (vectors.select(F.col("vec_id").cast("long"), "weights").filter("vec_id IS NOT NULL AND weights IS NOT NULL")
            .distinct().withColumn("version", F.xxhash64("weights")).withColumn("is_query", is_query))
    most = F.greatest(F.abs(F.array_max("weights")), F.abs(F.array_min("weights")))
    size = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("weights")), F.max(most)).first()
    if (size[3] or 0) < 2**31:
        rows = rows.withColumn("weights", F.col("weights").cast("array<int>"))
    in_block = max(BLOCK // max(size[2] or 1, 1), 1)
    blocks, asked = size[0] // in_block + 1, size[1] // in_block + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id", "version"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Every block of queries meets every block of candidates in a cell of its own.
    candidates = rows.withColumn("is_query", F.lit(False)).withColumn("a", block(blocks)).withColumn("b", every(asked))
    queries = rows.filter("is_query").withColumn("b", block(asked)).withColumn("a", every(blocks))
    cells = candidates.unionByName(queries).withColumn("cell", F.expr(f"a * {asked}L + b")).drop("a", "b")
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda batches: _search(k, batches), "query_id long, version long, vec_id long, score long")
    order = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

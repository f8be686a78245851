"""Near-duplicate documents by SetSketch registers.

A document's set of word shingles is summed up in registers: each holds, on an
exponential scale, the smallest exponentially distributed hash of the set.
Registers of a union are the smaller values of both, and two sets agree in a
register about as often as they overlap.

1. Equal sets become one class, named by its smallest document.
2. Bands of registers bring classes together that may be alike.  Inside a band
   the likeliest similarity is estimated from one bit of every register.
3. Classes joined by likely links form families.  Within each family the full
   sets are compared and exact links kept; their components are the answer.

Neither step writes out all pairs: a document that has been linked is not
compared with its group again, and a family too large for one task is compared
in cells of two blocks each, in as many tasks as there are cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import materialize
from .components import connected_components
from .texts import hash_grams, hash_words, mix, ranges, sorted_groups

SHINGLE_WORDS = 5
SIMILARITY = 85             # percent
BANDS, BAND_SIZE = 32, 6    # sets alike by 85 % miss each other once in four million pairs
REGISTERS = BANDS * BAND_SIZE
BASE = 1.001                # ratio between neighbouring register values
TOP = 2**16 - 1             # registers are truncated to 16 bits
BLOCK_DOCS = 1000           # documents of a family compared in one go
_SCALE = np.random.default_rng(9).integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_SHIFT = np.random.default_rng(10).integers(0, 2**32, REGISTERS, dtype=np.uint32)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words, first = hash_words(column, lower=True)
    grams = hash_grams(words, SHINGLE_WORDS)
    out = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= SHINGLE_WORDS:
            out.append(np.unique(grams[begin:end - SHINGLE_WORDS + 1]))
        elif end > begin:
            whole = mix(words[begin:end] * (2 * np.arange(end - begin, dtype=np.uint64) + np.uint64(3)), end - begin)
            out.append(np.array([whole.sum()], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def set_sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes.

    A register's exponential minimum is a growing function of the smallest
    uniform hash, so the minimum is taken on integers and scaled once.
    """
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(low, (values[at:at + 2048, None] * _SCALE + _SHIFT).min(axis=0), out=low)
    least = -np.log1p(-(low + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(least / 20) / np.log(BASE)), 0, TOP).astype(np.uint16)


def merge_sketches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def likely_similarity(equal_bits: np.ndarray) -> np.ndarray:
    """The similarity under which this many equal bits, of one per register, are likeliest."""
    return np.clip(2 * equal_bits / REGISTERS - 1, 0, 1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            sets = shingle_sets(batch.column(1))
            registers = np.array([set_sketch(s) for s in sets]).reshape(-1, BANDS, BAND_SIZE).astype(np.uint64)
            bands = np.full((len(sets), BANDS), np.arange(BANDS), np.uint64)
            for i in range(BAND_SIZE):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, i])
            bits = np.packbits((registers.reshape(len(sets), -1) & np.uint64(1)).astype(np.uint8), axis=1)
            sums = np.array([(int(mix(s, 1).sum()), int(mix(s, 2).sum())) if len(s) else (0, 0) for s in sets], np.uint64).reshape(-1, 2)
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": pa.array(sums[:, 0].view(np.int64)), "set_b": pa.array(sums[:, 1].view(np.int64)),
                "bands": pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64))),
                "bits": pa.array([b.tobytes() for b in bits], pa.binary())})


def spread(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that hold each component of ``n`` rows together.

    ``near(i, rest)`` tells which of the rows ``rest`` link with row i.  Rows
    already reached are not compared again.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            linked = near(i, rest)
            for j in rest[linked].tolist():
                yield i, j
                queue.append(j)
            rest = rest[~linked]


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spread_of_estimate = 2 * np.sqrt((1 + SIMILARITY / 100) * (1 - SIMILARITY / 100) / 4 / REGISTERS)
    least = SIMILARITY / 100 - 5 * spread_of_estimate
    for table in sorted_groups(batches, "band"):
        bands, docs = table["band"].to_numpy(), table["doc_id"].to_numpy()
        bits = table["bits"].combine_chunks()
        heads = np.flatnonzero(np.append(True, bands[1:] != bands[:-1]))
        sizes = np.diff(heads, append=len(bands))
        links = []
        for head, size in zip(heads[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            own = np.frombuffer(b"".join(bits[head:head + size].to_pylist()), np.uint64).reshape(size, -1)

            def near(i: int, rest: np.ndarray) -> np.ndarray:
                equal = REGISTERS - np.bitwise_count(own[rest] ^ own[i]).sum(axis=1)
                return likely_similarity(equal) >= least

            links += [(head + i, head + j) for i, j in spread(size, near)]
        at = np.array(links, np.int64).reshape(-1, 2)
        yield pa.record_batch({"a": pa.array(docs[at[:, 0]]), "b": pa.array(docs[at[:, 1]])})


def _true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare full sets within each cell, and keep the links that join its components."""
    for table in sorted_groups(batches, "cell", rows=BLOCK_DOCS):
        cells, docs = table["cell"].to_numpy(), table["doc_id"].to_numpy()
        heads = np.append(np.flatnonzero(np.append(True, cells[1:] != cells[:-1])), len(cells)).tolist()
        links = []
        for head, stop in zip(heads, heads[1:]):
            sets = shingle_sets(table["text"].slice(head, stop - head))
            sizes = np.array([len(s) for s in sets])
            names, ids = np.unique(np.concatenate(sets), return_inverse=True)
            firsts = np.cumsum(sizes) - sizes
            owners = np.repeat(np.arange(len(sets)), sizes)
            held = {"rows": 2 * len(sets) + 1}

            def near(i: int, rest: np.ndarray) -> np.ndarray:
                if 2 * len(rest) < held["rows"]:  # list the holders of each shingle anew, among the rest alone
                    at = ranges(firsts[rest], sizes[rest])
                    order = np.argsort(ids[at], kind="stable")
                    held.update(rows=len(rest), owners=owners[at][order],
                                cuts=np.append(0, np.cumsum(np.bincount(ids[at], minlength=len(names)))))
                own, cuts = ids[firsts[i]:firsts[i] + sizes[i]], held["cuts"]
                both = np.bincount(held["owners"][ranges(cuts[own], cuts[own + 1] - cuts[own])], minlength=len(sets))[rest]
                return 100 * both >= SIMILARITY * (sizes[rest] + sizes[i] - both)

            links += [(head + i, head + j) for i, j in spread(len(sets), near)]
        at = np.array(links, np.int64).reshape(-1, 2)
        yield pa.record_batch({"a": pa.array(docs[at[:, 0]]), "b": pa.array(docs[at[:, 1]])})


def _cells(families: DataFrame) -> DataFrame:
    """Deal each family's documents into blocks, and every two blocks into a cell."""
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (families.join(sizes, "component").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("id", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("cell")))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's component under links of similar shingle sets.

    One row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable) and kept (whether that is the row's own).  Null and empty
    texts have no shingles and no links.  A row without an id has no component
    and is kept.  Rows that repeat an id are versions of one document, whose
    links are joined.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits binary"), "sketches")
    linked = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["set_a", "set_b", "n_shingles"]
    names = linked.groupBy(same).agg(F.min("doc_id").alias("name"))
    members = materialize(linked.select("doc_id", *same).join(names, same).select("doc_id", "name"), "members")
    classes = linked.join(members.filter("doc_id = name").select("doc_id").distinct(), "doc_id", "left_semi")
    likely = (classes.select("doc_id", "bits", F.explode("bands").alias("band"))
              .repartition("band").sortWithinPartitions("band").mapInArrow(_likely_links, "a long, b long"))
    cells = _cells(connected_components(likely))
    true = (texts.join(cells.hint("merge"), texts.doc_id == cells.id).select("cell", "doc_id", "text")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(_true_links, "a long, b long"))
    found = connected_components(true.union(members.filter("doc_id <> name")))
    return (sketches.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group of near duplicates, with its columns unchanged.

    The smallest id of a group stays, with all rows that carry it.
    """
    gone = find_near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(gone.hint("merge"), "doc_id", "left_anti").select(docs.columns)

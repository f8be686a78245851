"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A fingerprint bit is set if it is set in over half the hashes of a text's word
shingles, so similar texts differ in few bits.  Documents link if theirs differ
in at most RADIUS bits.

1. Equal fingerprints become one class, named by its smallest document.
2. Fingerprints that differ in three bits agree in all but three of any number of
   bit blocks.  Every choice of three blocks to leave out deals the classes into
   shards by the bits that remain.  The more classes, the more bits remain.
3. Each shard is a BK-tree: a node's children are keyed by their distance from
   it, and a search within a radius follows only the keys within that radius of
   its own distance.  A shard too large for one task is cut into parts, and every
   two parts meet in a task of their own.

A tree gives at most one link for each of its fingerprints, so a dense group
sends no more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..sources.scratch import materialize
from .components import connected_components
from .texts import ranges, sorted_groups
from .tokens import utf8_texts

SHINGLE_WORDS, SEED, RADIUS = 3, 42, 3
SHARD = 16_384          # fingerprints in a tree, about; larger shards are cut
VISITS = 1 << 21        # most nodes that the searches of one step may visit
PIECE = 1 << 15         # shingles hashed at a time


def fingerprint(text: bytes) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles; A-Z count as a-z, and no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(SHINGLE_WORDS, len(words))
    starts, ends = np.append(0, ends[:-1] + 1)[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), PIECE):
        shingles = [joined[a:b] for a, b in zip(starts[at:at + PIECE], ends[at:at + PIECE])]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


class BKTrees:
    """BK-trees over distinct fingerprints; ``tree`` numbers the tree of each, in ascending order."""

    def __init__(self, prints: np.ndarray, tree: np.ndarray):
        self.prints = prints
        root = np.searchsorted(tree, tree)
        rest = np.flatnonzero(root != np.arange(len(prints)))
        at, edges, children = root[rest], [], []
        # All trees grow together, level by level: the first to reach a free place takes it.
        while len(rest):
            edge = at * 65 + np.bitwise_count(prints[rest] ^ prints[at])
            taken, first, place = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(rest[first])
            at = rest[first][place]
            at, rest = at[at != rest], rest[at != rest]
        edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = np.argsort(edges)
        self.root, self.edges = root, edges[order]
        self.children = np.concatenate(children)[order] if children else edges
        self.sizes = np.bincount(root, minlength=len(prints))[root]

    def earlier_neighbours(self, rows: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one of ``rows`` and an earlier fingerprint of its tree within ``radius``."""
        node, left, right = self.root[rows], [], []
        while len(rows):
            # A node comes before all below it, so later ones need no visit.
            rows, node = rows[node < rows], node[node < rows]
            distance = np.bitwise_count(self.prints[rows] ^ self.prints[node]).astype(np.int64)
            left.append(rows[distance <= radius])
            right.append(node[distance <= radius])
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), "right")
            rows, node = np.repeat(rows, high - low), self.children[ranges(low, high - low)]
        return np.concatenate(left or [rows]), np.concatenate(right or [rows])

    def groups(self, radius: int) -> np.ndarray:
        """For each fingerprint, the first one that links within ``radius`` lead to."""
        label = np.arange(len(self.prints))
        step = np.cumsum(self.sizes) // VISITS
        for rows in np.split(label.copy(), np.flatnonzero(np.diff(step)) + 1):
            a, b = self.earlier_neighbours(rows, radius)
            while len(a):
                a, b = label[a], label[b]
                a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
                np.minimum.at(label, a, b)
                while (label != label[label]).any():
                    label = label[label]
        return label


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in sorted_groups(batches, "shard"):
        shards, names = table["shard"].to_numpy(), table["name"].to_numpy()
        label = BKTrees(table["print"].to_numpy().view(np.uint64), shards).groups(RADIUS)
        linked = np.flatnonzero(label != np.arange(len(label)))
        yield pa.record_batch({"a": pa.array(names[linked]), "b": pa.array(names[label[linked]])})


def _bit_masks(classes: int) -> list[int]:
    """Bits to deal by: all but RADIUS blocks of bits, in every choice, leaving small shards of evenly spread classes."""
    blocks = RADIUS + 1
    while classes >> (64 * (blocks - RADIUS) // blocks) > SHARD // 16 and blocks < 2 * RADIUS + 2:
        blocks += 1
    block = [sum(1 << bit for bit in range(64) if bit * blocks // 64 == i) for i in range(blocks)]
    return [sum(kept) for kept in combinations(block, blocks - RADIUS)]


def _deal(classes: DataFrame) -> DataFrame:
    """Each class once for every shard it belongs to, or for every two parts of a large one."""
    signed = [m - 2**64 if m >> 63 else m for m in _bit_masks(classes.count())]
    dealt = classes.select("name", "print", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask).cast("long"))) for i, mask in enumerate(signed)])).alias("shard"))
    large = dealt.groupBy("shard").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    return (dealt.join(large, "shard", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("name", "print", F.when(F.col("parts") == 1, F.col("shard")).otherwise(
                F.xxhash64("shard", F.least("part", "other"), F.greatest("part", "other"))).alias("shard")))


def link_classes(classes: DataFrame) -> DataFrame:
    """Links (a, b) between the names of similar fingerprints (name, print) that hold their groups together."""
    return _deal(classes).repartition("shard").sortWithinPartitions("shard").mapInArrow(_link, "a long, b long")


def find_similar_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document and the smallest doc_id that links lead to.

    One row per input row: doc_id, fingerprint (16 hex digits) and component_id.
    Null and empty texts have the fingerprint zero, which links like any other.
    A row without an id has a fingerprint, but no component and no links.  Rows
    that repeat an id are linked each by its own text.
    """
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t) for t in utf8_texts(batch.column(1))], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "print": pa.array(prints.view(np.int64))})

    prints = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(summarize, "doc_id long, print long"), "prints")
    classes = materialize(prints.filter("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("name")), "classes")
    found = connected_components(link_classes(classes))
    named = classes.join(found, F.col("name") == F.col("id"), "left").select("print", F.coalesce("component", "name").alias("component"))
    return prints.join(named, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))

"""Removal of long passages that an earlier document already holds.

Every run of 50 words is a path of depth 50 in the corpus's suffix tree, and
two documents share the passage if their paths end in the same node.  The tree
is never built whole.  Suffixes are dealt out by a prefix of 16 words, the one
with the smallest hash among the prefixes inside the run, so that equal runs
meet and neighbouring runs travel together.  A run carries only the hash of its
path.  Each prefix's subtree then fits in memory: sorting its paths gives the
nodes of depth 50, and a node's smallest document keeps the passage.

Copies inside one batch are settled before the shuffle, so a passage that a
third of all documents share reaches its subtree once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import hash_grams, hash_words, mix, ranges, sorted_groups
from .tokens import utf8_texts

RUN_WORDS = 50
PREFIX_WORDS = 16
PATH_BYTES = 6      # of a path's hash that are sent; the 64 bits of its prefix are compared as well
_PLACE_BITS = np.uint64(28)


def smallest_ahead(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` consecutive values."""
    width, low = 1, values
    while 2 * width <= size:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = size - width
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def stretches(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each stretch of true flags; a stretch also ends at a break."""
    before = np.append(False, flags[:-1]) & ~breaks
    firsts = np.flatnonzero(flags & ~before)
    after = np.append(flags[1:] & ~breaks[1:], False)
    return firsts, np.flatnonzero(flags & ~after) - firsts + 1


def first_holders(paths: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each path, the smallest document among those with an equal path."""
    order = np.argsort(paths)
    ordered = paths[order]
    heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    out = np.empty_like(docs)
    out[order] = np.repeat(np.minimum.reduceat(docs[order], heads), np.diff(heads, append=len(order)))
    return out


def deal_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (prefix, document, first run, number of runs, path hashes).

    Runs already known to repeat a smaller document of the batch come without hashes.
    """
    for batch in batches:
        words, first = hash_words(batch.column(2))
        grams, paths = hash_grams(words, PREFIX_WORDS), hash_grams(words, RUN_WORDS)
        doc_of = np.repeat(np.arange(batch.num_rows), np.diff(first))
        whole = doc_of[:len(paths)] == doc_of[len(words) - len(paths):] if len(paths) else np.zeros(0, bool)
        whole &= batch.column(0).is_valid().to_numpy(zero_copy_only=False)[doc_of[:len(paths)]]
        begins = np.flatnonzero(whole)
        if not len(begins):
            continue
        place = np.arange(len(grams), dtype=np.uint64)
        ordered = (grams >> _PLACE_BITS << _PLACE_BITS) | place
        anchors = (smallest_ahead(ordered, RUN_WORDS - PREFIX_WORDS + 1)[begins]
                   & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        paths, doc_of = paths[begins], doc_of[begins]
        ids = batch.column(0).fill_null(0).to_numpy().astype(np.int64)
        own = ids[doc_of]
        settled = first_holders(paths, own) < own
        new_doc = np.append(True, doc_of[1:] != doc_of[:-1])
        changes = new_doc | np.append(True, anchors[1:] != anchors[:-1])
        open_at, open_n = stretches(~settled, changes)
        done_at, done_n = stretches(settled, new_doc)
        data = np.ascontiguousarray(paths[~settled].view(np.uint8).reshape(-1, 8)[:, :PATH_BYTES]).reshape(-1)
        ends = np.append(0, np.cumsum(open_n)) * PATH_BYTES
        hashes = pa.Array.from_buffers(pa.binary(), len(open_at), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        at = np.concatenate([open_at, done_at])
        prefix = np.concatenate([grams[anchors[open_at]], mix(paths[done_at])]).view(np.int64)
        yield pa.record_batch({
            "prefix": pa.array(prefix),
            "doc_id": pa.array(own[at]),
            "version": batch.column(1).take(pa.array(doc_of[at])),
            "start": pa.array((begins[at] - first[doc_of[at]]).astype(np.int32)),
            "runs": pa.array(np.concatenate([open_n, done_n]).astype(np.int32)),
            "paths": pa.concat_arrays([hashes, pa.nulls(len(done_at), pa.binary())]),
        })


def search_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages (document, first word, end word) that a smaller document holds as well."""
    for table in sorted_groups(batches, "prefix"):
        paths = table["paths"].combine_chunks()
        starts, runs = table["start"].to_numpy(), table["runs"].to_numpy()
        prefix, docs = table["prefix"].to_numpy(), table["doc_id"].to_numpy()
        settled = paths.is_null().to_numpy(zero_copy_only=False)
        same = prefix[1:] == prefix[:-1]
        shared = np.flatnonzero((np.append(False, same) | np.append(same, False)) & ~settled)
        rows, begin, count = [np.flatnonzero(settled)], [starts[settled]], [runs[settled]]
        if len(shared):
            _, offsets, data = paths.buffers()
            offsets = np.frombuffer(offsets, np.int32)[paths.offset:paths.offset + len(paths)].astype(np.int64)
            n = runs[shared]
            at = ranges(offsets[shared] // PATH_BYTES, n)
            packed = np.zeros((len(at), 8), np.uint8)
            shift = int(offsets[0] % PATH_BYTES)
            packed[:, :PATH_BYTES] = np.frombuffer(data, np.uint8)[shift:][:len(data) // PATH_BYTES * PATH_BYTES].reshape(-1, PATH_BYTES)[at]
            row = np.repeat(shared, n)
            nodes = mix(packed.view(np.uint64).reshape(-1) ^ mix(prefix[row].view(np.uint64)))
            own = docs[row]
            firsts, lengths = stretches(first_holders(nodes, own) < own, np.append(True, row[1:] != row[:-1]))
            rows.append(row[firsts])
            begin.append(starts[row[firsts]] + firsts - (np.cumsum(n) - n)[np.searchsorted(shared, row[firsts])])
            count.append(lengths)
        rows, begin, count = map(np.concatenate, (rows, begin, count))
        yield pa.record_batch({
            "doc_id": pa.array(docs[rows]),
            "version": table["version"].combine_chunks().take(pa.array(rows)),
            "start": pa.array(begin.astype(np.int32)),
            "stop": pa.array((begin + count + RUN_WORDS - 1).astype(np.int32)),
        })


def drop_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, passages in zip(utf8_texts(batch.column(1)), batch.column(2).to_pylist()):
            words = text.split()
            n_words.append(len(words))
            if passages:
                left, at = [], 0
                for passage in sorted(passages, key=lambda p: p["start"]):
                    left += words[at:passage["start"]]
                    at = max(at, passage["stop"])
                words = left + words[at:]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(n_words, pa.int64()),
                               "n_removed": pa.array(n_removed, pa.int64()),
                               "text": pa.array(kept, pa.binary()).cast(pa.string())})


def find_repeats(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more whose runs also start in a document with a smaller id.

    Columns: doc_id, version (a hash of the text), start and stop (words).
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    suffixes = texts.mapInArrow(
        deal_suffixes, "prefix long, doc_id long, version long, start int, runs int, paths binary")
    return (suffixes.repartition("prefix").sortWithinPartitions("prefix")
            .mapInArrow(search_subtrees, "doc_id long, version long, start int, stop int"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document's text without the passages that a document with a smaller id holds.

    One row per input row: doc_id, n_words, n_removed and the kept words joined
    by one space.  A null text has no words.  Rows without an id neither lose
    words nor take them from others, and rows that repeat an id leave one
    another alone.  Documents under 50 words are never cut.
    """
    found = (find_repeats(docs).groupBy("doc_id", "version")
             .agg(F.collect_list(F.struct("start", "stop")).alias("passages")))
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("version", F.xxhash64("text"))
    return (texts.join(found, ["doc_id", "version"], "left").select("doc_id", "text", "passages")
            .mapInArrow(drop_passages, "doc_id long, n_words long, n_removed long, text string"))

"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed in segments of whole documents: for each term, the sorted
positions at which it stands in the segment.  The index is stored in the shared
folder and answers any number of benchmarks.

A benchmark is asked in parts of bounded size.  A phrase is found in a segment by
taking the positions of its rarest term over the corpus, shifting them to where
the phrase would start, and keeping those at which every next rarest term stands
at its own offset.  Segments are searched apart, so no posting list is ever
shuffled or gathered.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..sources.scratch import materialize
from .texts import hash_words, ranges

WINDOW = 13                   # words of a benchmark item that count as copied
NEAR_TERMS = 3                # rarest terms of an item looked for close together
SEGMENT_BYTES = 8 << 20       # text of a segment
PART_BYTES = 4 << 20          # benchmark text looked for at a time, about
FILE_SEGMENTS = 2             # segments in a file of the stored index
# Letters, digits and everything outside ASCII belong to words.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word of all texts as a 64-bit hash, A-Z like a-z, and where each text's words begin."""
    words, first = hash_words(texts, lower=True, separators=SEPARATORS)
    return words.view(np.int64), first


def one_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """A list column of one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def index_positions(docs: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """One row per segment: its documents, its terms in order, and the sorted positions of each.

    Positions count the segment's words, with one left free between documents
    so that no phrase runs from one into the next.  With ``only``, sorted
    hashes of terms, all others are left out to save space.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
            at = 0
            while at < len(sizes):
                before = sizes[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(sizes, before + SEGMENT_BYTES, "right")))
                words, first = term_hashes(batch.column(1).slice(at, end - at))
                lengths = np.diff(first)
                places = np.arange(len(words), dtype=np.int32) + np.repeat(np.arange(end - at, dtype=np.int32), lengths)
                if only is not None:
                    kept = found_in(only, words)[0]
                    words, places = words[kept], places[kept]
                order = np.argsort(words, kind="stable")
                terms, heads = np.unique(words[order], return_index=True)
                yield pa.record_batch({
                    "doc_ids": one_list(batch.column(0).slice(at, end - at)),
                    "n_words": one_list(lengths.astype(np.int32)),
                    "terms": one_list(terms),
                    "counts": one_list(np.diff(heads, append=len(words)).astype(np.int32)),
                    "positions": one_list(places[order])})
                at = end

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        index, f"doc_ids array<{kind}>, n_words array<int>, terms array<long>, counts array<int>, positions array<int>"
    ).withColumn("segment", F.monotonically_increasing_id())


def store_index(docs: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """``index_positions`` written to the shared folder, a few segments to a file.

    Parquet holds at least a hundred rows in memory before it looks at their
    size, and reads up to some thousand at once; a segment is a row of many MB.
    """
    return materialize(index_positions(docs, only), "positions", maxRecordsPerFile=FILE_SEGMENTS)


def found_in(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``terms``, and where."""
    if not len(terms):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    return terms[at] == wanted, at


class Phrases:
    """Terms and windows of some benchmark items, given as rows of item and text."""

    def __init__(self, rows: list[Row], window: int):
        words, first = term_hashes(pa.array([r["text"] for r in rows], pa.string()))
        self.terms, words = np.unique(words, return_inverse=True)
        lengths = np.diff(first)
        number = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        self.sizes = np.repeat(np.minimum(lengths, window), number)
        # A window shorter than the others names its last word again.
        self.offsets = np.minimum(np.arange(window), self.sizes[:, None] - 1)
        self.windows = words[ranges(first[:-1], number)[:, None] + self.offsets]
        self.owners = np.repeat(np.array([r["item"] for r in rows], object), number)
        self.of_item: dict[str, set[int]] = defaultdict(set)
        for row, begin, end in zip(rows, first.tolist(), first[1:].tolist()):
            self.of_item[row["item"]].update(words[begin:end].tolist())

    def order_by_rarity(self, index: DataFrame) -> None:
        """Put the terms of each window in the order of their occurrences in the corpus, and pick each item's rarest."""
        wanted = self.terms

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(wanted), np.int64)
            for batch in batches:
                for terms, counts in zip(batch.column(0), batch.column(1)):
                    here, at = found_in(terms.values.to_numpy(), wanted)
                    total[here] += counts.values.to_numpy()[at[here]]
            seen = np.flatnonzero(total)
            yield pa.record_batch({"term": pa.array(seen), "n": pa.array(total[seen])})

        counts = np.zeros(len(wanted), np.int64)
        for term, n in index.select("terms", "counts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
            counts[term] = n
        rank = np.argsort(np.argsort(counts, kind="stable"))
        order = np.argsort(rank[self.windows], axis=1, kind="stable")
        self.windows, self.offsets = (np.take_along_axis(a, order, 1).astype(np.int32) for a in (self.windows, self.offsets))
        self.near = [sorted(terms, key=rank.__getitem__)[:NEAR_TERMS] for terms in self.of_item.values() if terms]


def _search(phrases: Phrases, near_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            doc_ids, lengths, terms, sizes, places = (batch.column(i)[row].values for i in range(5))
            lengths, places = lengths.to_numpy().astype(np.int64), places.to_numpy()
            ends = np.cumsum(sizes.to_numpy(), dtype=np.int64)
            here, at = found_in(terms.to_numpy(), phrases.terms)
            lists = {t: places[ends[at[t]] - sizes[int(at[t])].as_py():ends[at[t]]] for t in np.flatnonzero(here).tolist()}
            starts = np.cumsum(lengths + 1) - lengths - 1
            edges = np.zeros(int(lengths.sum()) + len(lengths) + 1, np.int32)
            matched: dict[int, set[str]] = defaultdict(set)
            for window in np.flatnonzero(here[phrases.windows].all(axis=1)).tolist():
                own, offsets = phrases.windows[window].tolist(), phrases.offsets[window].tolist()
                begins = lists[own[0]] - offsets[0]
                for term, offset in zip(own[1:], offsets[1:]):
                    begins = begins[found_in(lists[term], begins + offset)[0]]
                    if not len(begins):
                        break
                if len(begins):
                    np.add.at(edges, begins, 1)
                    np.add.at(edges, begins + phrases.sizes[window], -1)
                    for doc in np.unique(np.searchsorted(starts, begins, "right") - 1).tolist():
                        matched[doc].add(phrases.owners[window])
            close = np.zeros(len(lengths), np.int64)
            for own in phrases.near:
                if not all(t in lists for t in own):
                    continue
                doc = np.searchsorted(starts, lists[own[0]], "right") - 1
                low = np.maximum(lists[own[0]] - near_words + 1, starts[doc])
                high = np.minimum(lists[own[0]] + near_words - 1, starts[doc] + lengths[doc] - 1)
                for term in own[1:]:
                    both = np.searchsorted(lists[term], high, "right") > np.searchsorted(lists[term], low)
                    doc, low, high = doc[both], low[both], high[both]
                close[np.unique(doc)] += 1
            turns = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
            begins, stops = np.flatnonzero(turns > 0), np.flatnonzero(turns < 0)
            hits = pa.StructArray.from_arrays([pa.array(begins), pa.array(stops)], ["begin", "stop"])
            bounds = np.append(np.searchsorted(begins, starts), len(begins)).astype(np.int32)
            yield pa.record_batch({
                "segment": pa.array(np.full(len(lengths), batch.column(5)[row].as_py())), "place": pa.array(np.arange(len(lengths))),
                "doc_id": doc_ids, "n_words": pa.array(lengths), "hits": pa.ListArray.from_arrays(pa.array(bounds), hits),
                "items": pa.array([sorted(matched[d]) if d in matched else [] for d in range(len(lengths))], pa.list_(pa.string())),
                "near_items": pa.array(close)})


def search_index(index: DataFrame, benchmark: DataFrame, window: int = WINDOW, near_words: int = WINDOW) -> DataFrame:
    """Per indexed document: its words, those inside any window, the items matched exactly and nearby.

    ``index`` is a stored result of ``index_positions``.  ``near_items`` counts
    the items whose rarest terms stand within ``near_words`` words of one
    another in the document, in any order.
    """
    items = materialize(benchmark.filter("item_id IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text")).distinct(), "benchmark")
    parts = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    rows = index.select("doc_ids", "n_words", "terms", "counts", "positions", "segment")
    found = []
    for part in range(parts):
        phrases = Phrases(items.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect(), window)
        phrases.order_by_rarity(index)
        found.append(rows.mapInArrow(
            lambda batches, phrases=phrases: _search(phrases, near_words, batches),
            f"segment long, place long, doc_id {kind}, n_words long, hits array<struct<begin: long, stop: long>>, "
            "items array<string>, near_items long"))
    merged = found[0] if parts == 1 else reduce(DataFrame.unionByName, found).groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_sort(F.flatten(F.collect_list("items"))).alias("items"), F.sum("near_items").alias("near_items"))
    # Ranges found by different parts may overlap; each word counts once.
    n_hit = F.expr("aggregate(array_sort(hits), named_struct('upto', 0L, 'n', 0L), (a, x) -> named_struct("
                   "'upto', greatest(a.upto, x.stop), 'n', a.n + greatest(0L, x.stop - greatest(a.upto, x.begin))), a -> a.n)")
    return merged.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "near_items")


def is_contaminated() -> Column:
    """At least a twentieth of the words are copied."""
    return F.expr("n_hit > 0 AND 20 * n_hit >= n_words")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Exact and nearby matches of benchmark items in every document.

    One row per input row.  Null and empty texts have no words and no match.
    An item shorter than the window is matched whole; items without words or
    id match nothing; rows that repeat an item count once.  A document is
    contaminated when at least a twentieth of its words are copied.
    """
    index = store_index(docs)
    return search_index(index, benchmark, window).withColumn("contaminated", is_contaminated())


def benchmark_terms(benchmark: DataFrame) -> np.ndarray | None:
    """Sorted hashes of a benchmark's terms, if its text is small enough for one part."""
    if (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) >= PART_BYTES:
        return None
    return np.unique(term_hashes(pa.array([r["text"] for r in benchmark.select("text").collect()], pa.string()))[0])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged.

    A row without an id stays.  If an id is repeated, one contaminated text
    removes all its rows.  The index serves this benchmark alone, so that of a
    small one holds no other terms.
    """
    index = store_index(docs, benchmark_terms(benchmark))
    found = search_index(index, benchmark).filter(is_contaminated()).select("doc_id").distinct()
    return docs.join(found.hint("merge"), "doc_id", "left_anti").select(docs.columns)

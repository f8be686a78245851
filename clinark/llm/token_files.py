"""Token-id files: documents as ORC rows of integer ids, in ascending id order.

ORC stores the ids run-length encoded in stripes that tasks read in parallel.
Row indexes and a Bloom filter on ``doc_id`` let a reader skip the stripes and
row groups that cannot hold the documents it asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import KNOWN_PIECES, encoder, utf8_texts

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
ROWS = 500  # documents written or checked as one Arrow batch


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                      known_pieces: int = KNOWN_PIECES) -> None:
    """Encode every text, append ``end_id`` and write the ids to ORC files under ``path``.

    Files follow ascending ``doc_id`` (null first).  Each row holds its shard,
    its start among the ids of that shard, its length and its ids.  A null text
    is an empty document.  Rows that repeat an id are all written, side by side.
    ``known_pieces`` trades memory for time, as in ``count_tokens``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                rows = [b"".join(ids) + end for ids in encoder(tokenizer_path, known_pieces).encode(utf8_texts(batch.column(1)))]
                lengths = np.array([len(r) // 4 for r in rows], np.int64)
                ends = np.cumsum(lengths)
                ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
                yield pa.record_batch({
                    "doc_id": batch.column(0),
                    "shard": pa.array(np.full(len(rows), shard, np.int32)),
                    "shard_start": pa.array(before + ends - lengths),
                    "n_tokens": pa.array(lengths),
                    "ids": pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), ids),
                })
                before += int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, f"doc_id {kind}, shard int, shard_start long, n_tokens long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents under ``path``; with ``doc_ids``, only those, skipping stripes that lack them."""
    rows = spark.read.orc(path)
    return rows if doc_ids is None else rows.filter(F.col("doc_id").isin(doc_ids))


def summarize_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: each document's start among all ids, length and checksum.

    ``ids_crc32`` is the crc32 of the ids as little-endian unsigned 32-bit
    integers.  An empty folder of files gives no rows.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            values = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            at = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.record_batch({
                "doc_id": batch.column(0), "shard": batch.column(1), "shard_start": batch.column(2),
                "n_tokens": pa.array(np.diff(at).astype(np.int64)), "ids_crc32": pa.array(sums, pa.int64())})

    rows = read_token_files(spark, path)
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.select("doc_id", "shard", "shard_start", "ids").mapInArrow(
        check, f"doc_id {kind}, shard int, shard_start long, n_tokens long, ids_crc32 long")
    # One number per written file: the ids of all shards before it.
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total")).orderBy("shard").collect()
    starts, before = {}, 0
    for row in totals:
        starts[row["shard"]] = before
        before += row["total"]
    shards = spark.createDataFrame(list(starts.items()), "shard int, before long")
    return (found.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"))

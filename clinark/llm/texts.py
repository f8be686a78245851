"""Shared helpers: word hashing over Arrow text columns and streaming over sorted groups.

Words are hashed straight from the column's byte buffer with NumPy, so no
Python object is made per word.  A hash depends on the word's bytes only,
never on its position or its batch, so equal words agree across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20          # bytes hashed at a time; bounds the working arrays
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    z = values + np.uint64((seed * _MULTIPLIER + 0x632BE59BD9B4E019) % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offset of each row in them; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array, lower: bool = False, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word of a text column, by default separated by white space.

    Returns the hashes of all rows in order and, for each row, the index of its
    first word (one more entry than rows).  With ``lower``, A-Z count as a-z.
    """
    data, offsets = string_buffers(column)
    table, separator = _BYTE_VALUES.copy(), np.zeros(256, bool)
    if lower:
        table[65:91] = table[97:123]
    separator[list(separators)] = True
    table[separator] = 0
    gap = separator[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = ~gap
    begins[1:] &= gap[:-1] | first[1:-1]
    starts_at, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):  # move on to where no word is cut
            free = gap[end:] | first[end:-1]
            end = end + int(free.argmax()) if free.any() else len(data)
        starts = np.flatnonzero(begins[at:end])
        if len(starts):
            part = data[at + starts[0]:end]
            starts_at.append(starts + at)
            starts = starts - starts[0]
            lengths = np.diff(starts, append=len(part))
            powers = np.full(int(lengths.max()), _MULTIPLIER, np.uint64)
            powers[0] = 1
            powers = np.multiply.accumulate(powers)
            within = np.arange(len(part)) - np.repeat(starts, lengths)
            hashes.append(mix(np.add.reduceat(table[part] * powers[within], starts)))
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_at), offsets)


def hash_grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, built by doubling."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, at, span, width, rest = None, 0, hashes, 1, size
    while True:
        if rest & 1:
            part = span[at:at + n]
            out = part.copy() if out is None else mix(out * np.uint64(_MULTIPLIER) + part)
            at += width
        rest >>= 1
        if not rest:
            return out
        span = mix(span[:-width] * np.uint64(0xD6E8FEB86659FD93) + span[width:], 1)
        width *= 2


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, start + length), one range after another."""
    lengths = np.asarray(lengths, np.int64)
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(np.asarray(starts, np.int64) - before, lengths)


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 200_000) -> Iterator[pa.Table]:
    """Cut a partition sorted by ``key`` into tables that never split a key's rows."""
    held: list[pa.Table] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.concat_tables(held).combine_chunks()
        keys = table[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield table.slice(0, last)
        held = [table.slice(last)]
        count = table.num_rows - last
    if held:
        yield pa.concat_tables(held).combine_chunks()


def crc_of_id(doc_id: str = "doc_id") -> Column:
    """crc32 of an id written as text; nulls count as the empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))

"""Token counts: how many tokens a tokenizer makes of every text.

Texts are encoded in Arrow batches that return lengths only.  A text is split
at white space, where it is safe for tokenizers that drop white space, so a
text of any length is handled in pieces; equal pieces are encoded once.  The
new pieces of many texts are encoded together, in batches of equal byte size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .texts import string_buffers

KNOWN_PIECES = 600_000      # pieces a worker remembers, in about 150 MB; later ones are encoded again when they return
TEXT_BYTES = 1 << 19        # bytes of text whose pieces are looked up together
LINE_BYTES = 512            # bytes of pieces joined into one line for the tokenizer
LINES = 256                 # lines in a batch


class PieceEncoder:
    """Token ids of texts, as ``tokenizers`` gives them for a ``.json`` file.

    No begin, end or other special tokens are added; special strings inside
    texts are read as the tokenizer reads them by default.
    """

    def __init__(self, path: str, known_pieces: int = KNOWN_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        self.known_pieces = known_pieces
        whole, left, right = (self._ids(x) for x in ("north  \n wind, south", "north", "wind, south"))
        self.splits_at_space = whole == left + right

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces, joined into lines of about equal size."""
        lines: list[list[bytes]] = [[]]
        size = 0
        for piece in pieces:
            if size > LINE_BYTES:
                lines.append([])
                size = 0
            lines[-1].append(piece)
            size += len(piece) + 1
        for at in range(0, len(lines), LINES):
            group = lines[at:at + LINES]
            texts = [[piece.decode() for piece in line] for line in group]
            found = self.tokenizer.encode_batch([" ".join(t) for t in texts], add_special_tokens=False)
            for line, text, encoding in zip(group, texts, found):
                ids = np.array(encoding.ids, "<u4")
                begins = np.fromiter((a for a, _ in encoding.offsets), np.int64, len(ids))
                ends = np.cumsum([len(t) + 1 for t in text])
                cuts = np.searchsorted(begins, ends) * 4
                data, before = ids.tobytes(), 0
                for piece, cut in zip(line, cuts.tolist()):
                    self.known[piece] = data[before:cut]
                    before = cut

    def encode(self, texts: list[bytes]) -> Iterator[list[bytes]]:
        """For each UTF-8 text, the little-endian 32-bit ids of its pieces."""
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (size < TEXT_BYTES or end == at):
                size += len(texts[end])
                end += 1
            split = [t.split() if self.splits_at_space else [t] for t in texts[at:end]]
            new = list(set(chain.from_iterable(split)).difference(self.known))
            if self.splits_at_space:
                self._learn(new)
            else:
                self.known.update((t, np.array(self._ids(t.decode()), "<u4").tobytes()) for t in new)
            for pieces in split:
                yield list(map(self.known.__getitem__, pieces))
            if len(self.known) > self.known_pieces:
                for piece in new:
                    del self.known[piece]
            at = end


@lru_cache(maxsize=1)
def encoder(path: str, known_pieces: int = KNOWN_PIECES) -> PieceEncoder:
    """One encoder per worker process, kept between tasks."""
    return PieceEncoder(path, known_pieces)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each row; null rows are empty."""
    data, offsets = string_buffers(column)
    data, offsets = data.tobytes(), offsets.tolist()
    return [data[a:b] for a, b in zip(offsets, offsets[1:])]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, known_pieces: int = KNOWN_PIECES) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row per input row; a null text counts as empty and a null id stays null.
    Columns besides ``doc_id`` and ``text`` are not read.  ``tokenizer_path``
    must be readable on every executor; with fewer ``known_pieces`` each of its
    Python workers takes less memory and more time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8_texts(batch.column(1))
            tokens = [sum(map(len, ids)) // 4 for ids in encoder(tokenizer_path, known_pieces).encode(texts)]
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "n_bytes": pa.array(list(map(len, texts)), pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([n > limit for n in tokens], pa.bool_()),
            })

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
               "n_bytes long, n_tokens long, over_limit boolean")

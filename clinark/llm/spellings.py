"""Spelling variants: words that differ in one letter, grouped under their commonest form.

Two words one edit apart share the first or the last half of the longer one.
Words are therefore dealt to tasks by half and length, and each task searches an
FM-index of the words it holds.

The index is kept over the delimited words in both directions.  A search matches
the intact half first, from the word's boundary inwards, and extends across the
other half letter by letter allowing one replaced or deleted letter.  At every
moment it holds intervals of suffix ranks, which say which words still match.
Inserted letters need no search: the longer word finds the shorter one.

All letters are Latin-1, so a word is a byte string with one byte per letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import materialize
from .texts import ranges, sorted_groups
from .tokens import utf8_texts

SHORTEST, RAREST = 5, 3     # letters and occurrences of a word
MARGIN = 2                  # a form is at least so many times as common as its variant
KNOWN = 300_000             # distinct words a task counts before it sends them on
ASKED = 8192                # words searched for at a time
SHARD = 500_000             # words under one half, about; more are searched in parts
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(0xC0, 0x100))
_LOWER = bytes(ord(chr(b).lower()) if b < 128 else b for b in range(256))
_TO_WORDS = bytes(_LOWER[b] if b in _LETTERS else 32 for b in range(256))


def text_words(text: bytes) -> list[bytes]:
    """Runs of Latin letters of a UTF-8 text, with A-Z in lower case, as Latin-1."""
    return text.decode().encode("latin-1", "replace").translate(_TO_WORDS).split()


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences (n) of each word over all texts, for words long and common enough.

    Null and empty texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            found = [(w.decode("latin-1"), n) for w, n in total.items() if len(w) >= SHORTEST]
            total.clear()
            return pa.record_batch({"word": pa.array([w for w, _ in found], pa.string()), "n": pa.array([n for _, n in found], pa.int64())})

        for batch in batches:
            for text in utf8_texts(batch.column(0)):
                total.update(text_words(text))
                if len(total) > KNOWN:
                    yield counted()
        yield counted()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= RAREST))


class WordIndex:
    """FM-index of distinct words, searched from their ends."""

    def __init__(self, words: list[bytes]):
        self.text = np.frombuffer(b"\0" + b"\0".join(words), np.uint8)
        n = self.size = len(self.text)
        rank = np.zeros(n, np.uint64)
        for i in range(8):
            rank = rank << np.uint64(8) | np.roll(self.text, -i)
        rank, width = np.unique(rank, return_inverse=True)[1], 8
        while int(rank.max()) < n - 1:  # sort by twice as many letters until all suffixes differ
            rank, width = np.unique(rank * n + np.roll(rank, -width), return_inverse=True)[1], 2 * width
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = np.arange(n)
        self.before = self.text[suffixes - 1]
        # Place i of this list holds the suffix that grows into suffix i by one letter.
        self.grown = np.sort(self.before * np.int64(n + 1) + np.arange(n))
        self.letters = np.unique(self.text)[1:]
        self.word = (np.cumsum(self.text == 0) - 1)[suffixes]
        self.ends = np.append(np.flatnonzero(self.text == 0)[1:], n)
        self.lengths = np.diff(self.ends, prepend=0) - 1

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that put ``letter`` before those of [low, high)."""
        letter = letter * np.int64(self.size + 1)
        return np.searchsorted(self.grown, letter + low), np.searchsorted(self.grown, letter + high)

    def one_edit(self, words: np.ndarray, intact: np.ndarray, following: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one of ``words`` and a word that replaces or drops one of its letters before the last ``intact``.

        A letter of a run of equal ones is dropped only at the run's end, so no
        pair comes twice; ``following`` is the direction of that end.
        """
        low, high = np.zeros(len(words), np.int64), np.full(len(words), len(self.ends))
        exact = [np.arange(len(words)), low, high]
        edited = [a[:0] for a in exact]
        left, right, read = [], [], 0
        while len(exact[0]) or len(edited[0]):
            done = self.lengths[words[edited[0]]] == read
            if done.any():
                row, low, high = (a[done] for a in edited)
                low, high = self.extend(low, high, np.zeros(len(low), np.int64))
                left.append(words[row[high > low]])
                right.append(self.word[low[high > low]])
            edited = [a[~done] for a in edited]
            row, low, high = (a[self.lengths[words[exact[0]]] > read] for a in exact)
            at = self.ends[words[row]] - 1 - read
            letter, free = self.text[at], intact[row] <= read
            # Drop this letter ...
            beside = at + following
            dropped = free & (letter != np.where(beside < self.size, self.text[np.minimum(beside, self.size - 1)], 0))
            # ... or replace it by one that comes before a matching suffix.
            wide = free & (high - low > len(self.letters))
            few = np.flatnonzero(free & ~wide)
            few_rows, few_letters = np.repeat(few, (high - low)[few]), self.before[ranges(low[few], (high - low)[few])]
            few_rows, few_letters = np.divmod(np.unique(few_rows * np.int64(256) + few_letters), 256)
            wide = np.flatnonzero(wide)
            source = np.concatenate([few_rows, np.repeat(wide, len(self.letters))])
            other = np.concatenate([few_letters, np.tile(self.letters, len(wide))])
            source, other = (a[(other != letter[source]) & (other != 0)] for a in (source, other))
            replaced = [row[source], *self.extend(low[source], high[source], other)]
            ahead = self.text[self.ends[words[edited[0]]] - 1 - read]
            edited = [edited[0], *self.extend(edited[1], edited[2], ahead)]
            exact = [row, *self.extend(low, high, letter)]
            edited = [np.concatenate(a) for a in zip(edited, (row[dropped], low[dropped], high[dropped]), replaced)]
            exact, edited = ([a[s[2] > s[1]] for a in s] for s in (exact, edited))
            read += 1
        return np.concatenate(left or [words[:0]]), np.concatenate(right or [words[:0]])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word: how many near words were found here, and the commonest of them."""
    for table in sorted_groups(batches, "cell"):
        for head in (True, False):  # whether the first half is intact
            part = table.filter(pc.equal(table["head"], head))
            if not part.num_rows:
                continue
            names, row_of, at = np.unique(np.array([w.encode("latin-1") for w in part["word"].to_pylist()], object),
                                          return_index=True, return_inverse=True)
            n = part["n"].to_numpy()[row_of]
            held, asks = np.zeros(len(names), bool), np.zeros(len(names), bool)
            held[at[part["held"].to_numpy()]] = True
            asks[at[part["asks"].to_numpy()]] = True
            words = names.tolist()
            index = WordIndex([w[::-1] for w in words] if head else words)
            lengths, asked = index.lengths, np.flatnonzero(asks)
            a, b = [], []
            for begin in range(0, len(asked), ASKED):
                some = asked[begin:begin + ASKED]
                half = lengths[some] // 2
                found = index.one_edit(some, half if head else lengths[some] - half, -1 if head else 1)
                a.append(found[0][held[found[1]]])
                b.append(found[1][held[found[1]]])
            a, b = np.concatenate(a or [asked]), np.concatenate(b or [asked])
            shorter = lengths[b] < lengths[a]
            a, b = np.append(a, b[shorter]), np.append(b, a[shorter])
            order = np.lexsort((b, -n[b], a))
            near, first, count = np.unique(a[order], return_index=True, return_counts=True)
            best = b[order][first]
            yield pa.record_batch({
                "word": pa.array([words[i].decode("latin-1") for i in near], pa.string()), "n_near": pa.array(count),
                "form": pa.array([words[i].decode("latin-1") for i in best], pa.string()), "form_n": pa.array(n[best])})


def _deal(words: DataFrame) -> DataFrame:
    """Each word under both of its halves, and under those of a word one letter longer that could find it."""
    def half(longer: int, head: bool) -> Column:
        length = F.length("word") + longer
        size = F.floor(length / 2).cast("int")
        part = F.substring("word", F.lit(1), size) if head else F.right("word", length - size)
        return F.struct(F.xxhash64(F.lit(head), length, part).alias("cell"), F.lit(head).alias("head"), F.lit(longer == 0).alias("asks"))

    dealt = words.select("word", "n", F.explode(F.array(*[half(i, head) for i in (0, 1) for head in (True, False)])).alias("to")).select("word", "n", "to.*")
    large = dealt.groupBy("cell").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("parts")).filter("parts > 1")
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    parts = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))
    return (dealt.join(large, "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own)
            .withColumn("part", F.explode(parts)).withColumn("held", F.col("part") == F.col("own"))
            .select("word", "n", "head", "asks", "held", F.when(F.col("parts") == 1, F.col("cell")).otherwise(F.xxhash64("cell", "part")).alias("cell")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """For words (word, form) with a form: the last word that following forms leads to."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame) -> DataFrame:
    """Near words, form and root of each of ``words`` (word, n), distinct Latin-1 words.

    One row per word: word, form (its commonest near word, the first in code-point
    order among equals, if that is MARGIN times as common; else null), root
    (where forms lead, the word itself without one), n, n_near and form_n.
    """
    words = materialize(words.select("word", "n"), "words")
    found = (_deal(words).repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(_neighbours, "word string, n_near long, form string, form_n long")
             .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")))
    clear = -F.col("best.less") >= MARGIN * F.col("n")
    near = materialize(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("best.form")).alias("form"),
        F.when(clear, -F.col("best.less")).alias("form_n")), "near")
    return near.join(follow_forms(near.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Fixtures for the corpus operators: odd documents, and the tokenizer's path."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, id long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(("the", "of", "and", "a")) if rng.random() < 0.3 else f"w{rng.randrange(400)}"
                    for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up documents: copies, edited copies, shared passages, null, empty, long and repeated rows.

    The columns word and id clash with names that operators might use inside.
    """
    rng = random.Random(3)
    passage, base = sentence(rng, 70), sentence(rng, 200).split()
    texts = [sentence(rng, rng.randrange(1, 150)) for _ in range(40)]
    texts += [f"{sentence(rng, 30)} {passage}\t\n{sentence(rng, 5)}" for _ in range(12)]
    for i in range(12):
        words = list(base)
        for at in rng.sample(range(len(words)), i // 3):
            words[at] = f"New{i}"
        texts.append(" ".join(words).upper() if i == 5 else " ".join(words))
    texts += [None, "", "  \t\n", "one", "one", "Ünïcode   don't <|endoftext|> 12.5", sentence(rng, 20_000), "x" * 5000]
    rows = [(i, t, "en", "big" if i % 3 else None, None, "w", -i) for i, t in enumerate(texts)]
    return rows + rows[40:43] + [(None, passage, None, "big", 1, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

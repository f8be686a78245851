"""Corpus preparation: from raw documents to token-id files in five stages.

Each stage is a function of (spark, docs, folder) that works on all documents
the stage before it kept.  All but the last return the columns of documents.
Stages meet through Parquet tables in the shared scratch folder, so a lost
executor repeats work of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinark.llm import jobs, mixing, near_duplicates, phrases, toxicity
from clinark.sources.scratch import materialize

# Python workers outlive a stage, so what one remembers takes memory from the next.
KNOWN_PIECES = 150_000


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the classifier takes for toxic."""
    return toxicity.remove_toxic(docs, jobs.toxicity_model(spark, folder, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return phrases.remove_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources up to their target weight."""
    return mixing.repeat_by_mix(docs, jobs.tokenizer_path(), known_pieces=KNOWN_PIECES)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token-id files, and return what they hold for each document."""
    return jobs.write_and_read_tokens(spark, docs, KNOWN_PIECES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)

"""Named jobs over a folder of corpus tables, each a function of (spark, folder).

``folder`` holds documents, labels, pages, benchmark and embeddings as Parquet.
Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_root
from . import centroids, fingerprints, language_model, mixing, near_duplicates, phrases, repeats, token_files, tokens, top_matches, toxicity
from .html_text import extract_articles
from .texts import crc_of_id

TOKENIZER = "word_bpe_49k.json"
BATCH_BYTES = 4 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table.

    Python tasks of the session then get their rows in batches of BATCH_BYTES:
    by default a batch has 10,000 texts, however long they are.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def new_folder(spark: SparkSession, label: str) -> str:
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier ones, as a checksum."""
    return remaining(repeats.remove_repeats(table(spark, folder, "documents")))


def remaining(cut: DataFrame) -> DataFrame:
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Fitted on labelled documents outside the held-out quarter of ids."""
    return toxicity.fit_toxicity(docs, table(spark, folder, "labels").filter(crc_of_id() % 4 != 2))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a quarter of the ids held out of training."""
    docs = table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, folder, docs))
    return scores.select("doc_id", (crc_of_id() % 4 == 2).alias("held_out"), "score",
                         toxicity.is_toxic(F.col("score")).cast("int").alias("predicted"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_articles(table(spark, folder, "pages"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, with a tenth of the ids held out of training."""
    scores = language_model.score_texts(table(spark, folder, "documents"), crc_of_id() % 10 != 0)
    return scores.select("doc_id", (crc_of_id() % 10 == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document."""
    return tokens.count_tokens(table(spark, folder, "documents"), tokenizer_path())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", top_matches.whole_weights("embedding").alias("weights"))
    return top_matches.top_matches(vectors, F.expr("vec_id % 50 = 0"), 5)


def write_and_read_tokens(spark: SparkSession, docs: DataFrame, known_pieces: int = tokens.KNOWN_PIECES) -> DataFrame:
    """Write token-id files to a new folder and read them back."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_path(), known_pieces=known_pieces)
    return token_files.summarize_token_files(spark, path)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token-id files of every document, and what is read back from them."""
    return write_and_read_tokens(spark, table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = phrases.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated", "near_items")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return near_duplicates.find_near_duplicates(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Training schedule that mixes the sources by temperature."""
    return mixing.mix_sources(table(spark, folder, "documents"), tokenizer_path())


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector of 64 components."""
    weights = centroids.whole_components("embedding", 1024, 64).alias("weights")
    return centroids.cluster_vectors(table(spark, folder, "embeddings").select("vec_id", weights))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its group of similar ones."""
    return fingerprints.find_similar_fingerprints(table(spark, folder, "documents"))

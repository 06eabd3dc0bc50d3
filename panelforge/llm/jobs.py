"""Corpus jobs: each applies one operator to a table of a data folder.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source),
``labels.parquet``, ``benchmark.parquet``, ``pages.parquet`` and
``conversations.parquet``.  The operators themselves take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm import decontaminate, mixing, quality, secrets, sentencepieces, simhash, token_alignment, toxicity
from panelforge.llm.common import read_table
from panelforge.llm.main_text import extract
from panelforge.llm.repeated_bytes import remove_repeated_bytes
from panelforge.llm.repeated_windows import remove_repeated_windows


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 20-word passages that occur earlier in the corpus."""
    return remove_repeated_windows(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    return toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with limits per language and source."""
    return quality.apply_rules(read_table(spark, data_dir, "documents"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and whether they decode to the same text again."""
    docs = read_table(spark, data_dir, "documents")
    model = sentencepieces.default_model()
    encoded = docs.select("doc_id", "text", sentencepieces.encode(docs["text"], model).alias("pieces"))
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                          sentencepieces.decode(F.col("pieces"), model).eqNullSafe(F.col("text")).alias("exact"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, encoded ones included."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", secrets.scan(docs["text"]).alias("found")).select("doc_id", "found.*")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page."""
    return extract(read_table(spark, data_dir, "pages"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once in the corpus."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return token_alignment.aligned_summary(read_table(spark, data_dir, "documents"), token_alignment.default_files())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix of 150% of the corpus, no source read more than twice."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), cycle=(5, 2, 1), share=1.5, epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")

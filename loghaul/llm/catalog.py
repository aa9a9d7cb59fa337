"""The text operators applied to the tables of a folder.

Each function takes a session and the folder that holds `documents`, `labels`,
`benchmark` and `pages` as `<name>.parquet`, and covers every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaul.llm import (decontaminate, exact_dedup, html_text, language_id, language_model, mixing, simhash,
                         substring_dedup, suffix_dedup, token_counts, toxicity)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words a mix of all sources to their target weights takes from each document."""
    return mixing.mixed_words(table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontaminate.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts each document belongs to, and whether it stays."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document inside strings of 400 bytes that occur more than once."""
    found = suffix_dedup.remove_repeated_strings(table(spark, tables_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside passages of 50 words that an earlier document has."""
    found = substring_dedup.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def count_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document; `vocabulary` is a SentencePiece file, by default one in TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(table(spark, tables_dir, "documents"), token_counts.read_pieces(vocabulary))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of each document."""
    return language_model.text_scores(table(spark, tables_dir, "documents"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each page."""
    return (html_text.extract_text(table(spark, tables_dir, "pages")).select("page_id", "url", "text")
            .withColumn("n_chars", F.length("text").cast("long")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document."""
    return language_id.languages(table(spark, tables_dir, "documents"))

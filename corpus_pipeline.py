"""From raw documents to a training mix.

Toxic documents go first, then exact and near duplicates and documents with
benchmark passages; what is left is mixed to the sources' target weights.  Each
stage reads what the one before it kept.  `run(spark, tables_dir)` applies all
stages to the `documents` of a folder and returns the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loghaul.llm import decontaminate, exact_dedup, mixing, simhash, toxicity
from loghaul.llm.catalog import table
from loghaul.llm.shared import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.drop_toxic(docs, table(spark, tables_dir, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents with equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources meet their target weights."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`, storing what each keeps."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs

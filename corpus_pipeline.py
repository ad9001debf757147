"""From raw documents to a tokenized training mix, in five stages.

Each stage takes ``(spark, docs, base_dir)``, where ``base_dir`` holds one
``<table>.parquet`` per table, and returns a DataFrame that is written before
the next stage reads it, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.llm import decontamination, mixing, quality, simhash, token_files
from stockpulse.llm.storage import stored
from stockpulse.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a host that mostly fails them."""
    return quality.good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return decontamination.without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return mixing.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the documents as token files and list them as read back."""
    return token_files.tokenized_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix_sources),
    ("token files", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns one row per document in the token files."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs

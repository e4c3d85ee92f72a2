"""Prepares the documents table for training: filter, deduplicate, mix and pack.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last
return the columns of ``docs``. ``run`` writes each result as Parquet and reads it
again for the next stage, so a lost executor never repeats an earlier stage. Once a
result is written, nothing reads the tables before it, so they are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careatlas.llm import exact_dedup, mixing, packing, quality, simhash
from careatlas.llm.common import StoredTables, stored, table
from careatlas.llm.jobs import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    return packing.packed(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", good_documents),
    ("exact_dedup", distinct_documents),
    ("near_dedup", dissimilar_documents),
    ("source_mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, data_dir, "documents")
    with StoredTables(spark) as tables:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, data_dir), name)
            tables.keep_newest()
    return docs

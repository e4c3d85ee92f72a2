"""The corpus operators over the tables of a folder, each a function of (spark, data_dir).

Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.llm import exact_dedup, html_text, language_model, mixing, packing, quality, quality_model, secrets, simhash, token_counts, url_filter
from careatlas.llm.common import table

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_spans(table(spark, data_dir, "documents"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 1,024 tokens."""
    return packing.packed(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mixture(table(spark, data_dir, "documents")).drop("source")


def quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_verdicts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of those with equal text."""
    return exact_dedup.duplicate_groups(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_text(table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and component of near duplicates."""
    return simhash.near_duplicate_components(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable two models learnt from the corpus find every document."""
    return language_model.language_model_scores(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def learnt_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good, learnt from documents labelled good and from unlabelled text.

    A fifth of all ids is held out: nothing is learnt from those documents.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    good = table(spark, data_dir, "labels").filter((F.col("quality") == 1) & ~held_out)
    model = quality_model.train(docs.filter(~F.col("held_out")), good)
    return quality_model.quality_scores(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

"""Exact duplicates: group by a 128-bit hash, compare the texts inside, keep the smallest id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.llm.common import BLANKS, spare_names, whole_text


def one_spaced(text: Column) -> Column:
    return F.regexp_replace(text, BLANKS, " ")


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the document that stays of its equal texts.

    Texts are equal when they match after each run of white space becomes one
    space; NULL counts as the empty text. Grouping on the hash and the text
    itself compares the bytes of equal hashes, and each task sends only one row
    per distinct text, however many copies there are.

    Returns doc_id, keep_id, group_size, kept, text_sha256. One row of each
    group is kept, also when rows repeat with the same id. NULL ids come last:
    keep_id is NULL only if the whole group has no id. An empty table gives an
    empty result. Other columns of ``docs`` are ignored.
    """
    rows = docs.select("doc_id", one_spaced(whole_text()).alias("body")).select(
        "doc_id", "body", digest(F.col("body")).alias("digest"))
    sha = F.sha2(F.col("body"), 256).alias("text_sha256")
    groups = (
        rows.groupBy("digest", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("digest", sha, "keep_id", "group_size")
    )
    members = rows.select("doc_id", "digest", sha).groupBy("doc_id", "digest", "text_sha256").agg(
        F.count("*").alias("copies"))
    alone = F.col("group_size").isNull()
    return (
        members.join(groups, ["digest", "text_sha256"], "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(
            "doc_id",
            F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            (alone | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1))).alias("kept"),
            "text_sha256",
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the rows that ``duplicate_groups`` drops.

    Ranking within hash and text lets each task send one row per distinct text.
    """
    body, digest, place = spare_names(docs, "body", "digest", "place")
    same = Window.partitionBy(digest, body).orderBy(F.col("doc_id").asc_nulls_last(), F.col("text"))
    return (
        docs.withColumn(body, one_spaced(whole_text()))
        .withColumn(digest, F.md5(F.col(body)))
        .withColumn(place, F.row_number().over(same))
        .where(F.col(place) == 1)
        .select(*docs.columns)
    )

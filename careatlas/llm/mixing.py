"""Mixing sources to target weights by water-filling, with a limit on repetitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.llm.common import BLANKS, small_side, spare_names, stored, whole_text

WORD = r"[^\x20\x09-\x0D]+"
_BUCKET_BITS = 16


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """(source, source_size, target) from one row per source (source, source_size).

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    the total size by weight. A target above ``max_epochs`` times its source's
    size stops there, and the excess goes to the others by weight until none is
    above. That end state has one water level: sorted by size over weight, it is
    the first level at which the next source isn't capped.

    There is one row per source, so the windows over all rows stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "cap", F.col("source_size") * float(max_epochs))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = weighted.withColumns({
        "level": (total - capped) / open_weight, "place": F.row_number().over(filling)})
    fits = F.col("level") <= F.col("cap") / F.col("weight")
    level = F.min_by("level", F.when(fits, F.col("place"))).over(Window.partitionBy())
    return levels.select(
        "source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def _taken(rows: DataFrame, source: str, size: str, order: str, taken: str, about: str, **options) -> DataFrame:
    """Stored ``rows`` with the words the mix takes of each, and a struct of its source's figures.

    A source's documents are put in a seeded random order. All get the whole
    repetitions; those first in that order get one more, until the source meets
    its target, and the document on the edge gives only its first words. The
    edge is found from sums per bucket of that order, so no source is ever
    sorted or gathered in one task.
    """
    bucket = F.shiftrightunsigned(order, 64 - _BUCKET_BITS)
    sizes = stored(rows.groupBy(F.col(source).alias("source"), bucket.alias("bucket")).agg(F.sum(size).alias("words")), "buckets")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("words").alias("source_size")), **options)
    # Rounded first, so that the extra words are always fewer than the source has.
    words = F.round("target").cast("long")
    repeats = F.floor(words / F.greatest("source_size", F.lit(1)))
    plan = stored(targets.withColumn("repeats", repeats).withColumn(
        "extra", words - F.col("repeats") * F.col("source_size")), "targets")
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    edges = (
        sizes.withColumn("upto", upto).withColumnRenamed("source", "edge_source")
        .join(small_side(plan), F.col("edge_source").eqNullSafe(F.col("source")))
        .where("upto > extra and upto - words <= extra")
        .select("edge_source", F.col("bucket").alias("edge"), (F.col("extra") - F.col("upto") + F.col("words")).alias("left"))
    )
    figures = stored(plan.join(edges, F.col("source").eqNullSafe(F.col("edge_source")), "left").select(
        F.struct("source", "source_size", "target", "repeats", "edge", "left").alias(about)), "figures")
    joined = rows.join(small_side(figures), rows[source].eqNullSafe(F.col(f"{about}.source")))
    whole = F.col(size) * F.col(f"{about}.repeats")
    on_edge = F.coalesce(bucket == F.col(f"{about}.edge"), F.lit(False))
    # Without an edge the source has no words.
    more = F.when(bucket < F.col(f"{about}.edge"), F.col(size)).otherwise(0)
    in_turn = Window.partitionBy(source).orderBy(order, *[c for c in ("doc_id", size) if c != order])
    before = F.sum(size).over(in_turn.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size)
    part = F.greatest(F.least(F.col(size), F.col(f"{about}.left") - before), F.lit(0))
    return joined.where(~on_edge).withColumn(taken, (whole + more).cast("long")).unionByName(
        joined.where(on_edge).withColumn(taken, (whole + part).cast("long")))


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def mixture(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """What the mix takes of every row of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words of the text), source_size, target (of
    its source) and taken (words, repetitions counted). The taken words of a
    source add up to its rounded target. NULL texts and texts without words have
    size 0 and give nothing. NULL is a source of its own. Repeated rows count each by
    themselves. The result follows from the rows and ``seed`` alone. Options:
    weights and max_epochs of ``source_targets``.
    """
    sized = stored(docs.select(
        "doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"), _order(seed).alias("order")), "sizes")
    return _taken(sized, "source", "size", "order", "taken", "about", **options).select(
        "doc_id", "source", "size", "about.source_size", "about.target", "taken")


def mixed_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """``docs`` repeated as ``mixture`` decides, with the same columns.

    Documents that the mix doesn't take are gone. The document on each source's edge
    may come once more with its first words only, one-spaced; its n_chars fits.
    """
    size, order, taken, about, copy = spare_names(docs, "size", "order", "taken", "about", "copy")
    sized = stored(docs.withColumns({
        size: F.regexp_count(whole_text(), F.lit(WORD)).cast("long"), order: _order(seed)}), "sized")
    mixed = _taken(sized, "source", size, order, taken, about, **options).where(F.col(taken) > 0)
    copies = F.ceil(F.col(taken) / F.col(size)).cast("int")
    each = mixed.withColumn(copy, F.explode(F.sequence(F.lit(1), copies)))
    words = F.least(F.col(size), F.col(taken) - (F.col(copy) - 1) * F.col(size)).cast("int")
    some = F.array_join(F.slice(F.split(F.ltrim(F.regexp_replace("text", BLANKS, " ")), " "), F.lit(1), words), " ")
    cut = each.withColumn("text", F.when(words == F.col(size), F.col("text")).otherwise(some))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(words == F.col(size), F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)

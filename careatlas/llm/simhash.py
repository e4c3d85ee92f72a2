"""SimHash near duplicates: fingerprints of word shingles, linked when few bits differ."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from careatlas.llm.common import spare_names, stored, whole_text

SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes.

    A-Z are lower-cased and words split at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shifted = (words[i:] for i in range(min(shingle_words, len(words))))
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Sums of at most 255 rows fit a byte, which numpy adds fastest.
    whole = len(bits) // 255 * 255
    counts = bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    counts += bits[whole:].sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(bits), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        found = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(found, np.uint64).view(np.int64), index=texts.index)

    return prints(text)


def block_masks(bits: int, blocks: int) -> list[int]:
    """Masks of which two fingerprints share one if at most ``bits`` bits differ.

    The 64 bits are split into ``blocks`` blocks. Differing bits touch at most
    ``bits`` blocks, so the other blocks agree: one mask for each choice of them.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - bits)]


def _links(points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct points: each point of a component to its smallest one.

    A breadth-first search compares the newly reached points only with those
    not reached yet, so a dense group takes few comparisons and gives few links.
    """
    left = np.sort(points)
    ends, roots = [], []
    while len(left) > 1:
        root, wave, left = left[0], left[:1], left[1:]
        while len(wave) and len(left):
            near = np.zeros(len(left), bool)
            for one in wave:
                away = np.flatnonzero(~near)
                near[away] = np.bitwise_count(left[away] ^ one) <= bits
                if near.all():
                    break
            wave, left = left[near], left[~near]
            ends.append(wave)
            roots.append(np.full(len(wave), root))
    none = points[:0]
    return np.concatenate([none, *ends]), np.concatenate([none, *roots])


def _linked_runs(bits: int):
    """A function over rows sorted by block key that yields the links inside each key."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), np.int64)
        for batch in batches:
            new = np.stack([np.asarray(c, np.int64) for c in batch.columns])
            held = np.concatenate([held, new], axis=1)
            turns = np.flatnonzero((held[:3, 1:] != held[:3, :-1]).any(axis=0)) + 1
            if len(turns):  # the last key may go on in the next batch
                yield found(held[:, : turns[-1]], turns[:-1])
                held = held[:, turns[-1] :]
        yield found(held, np.empty(0, np.int64))

    def found(rows: np.ndarray, turns: np.ndarray) -> pa.RecordBatch:
        starts, stops = np.append(0, turns), np.append(turns, rows.shape[1])
        prints = rows[3].view(np.uint64) if rows.shape[1] else np.empty(0, np.uint64)
        pairs = [_links(prints[a:b], bits) for a, b in zip(starts, stops) if b - a > 2]
        two = starts[stops - starts == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= bits]
        pairs.append((np.maximum(prints[two], prints[two + 1]), np.minimum(prints[two], prints[two + 1])))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return runs


def links(prints: DataFrame, bits: int = 4, blocks: int = 7, crowd: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` with at most ``bits`` differing bits.

    Fingerprints meet under each mask of ``block_masks`` and are compared there.
    A key with over ``crowd`` fingerprints is dealt to chunks, and every two
    chunks meet in a task of their own: no task gets an unbounded group, and no
    link is lost. The result has at most one link per fingerprint, key and pair
    of chunks.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(bits, blocks)]
    keys = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("mask", "key"))
    crowded = keys.groupBy("mask", "key").count().where(F.col("count") > crowd)
    crowded = stored(crowded, "crowded")
    chunks = F.coalesce(F.ceil(F.col("count") / crowd), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    cells = (
        keys.join(crowded, ["mask", "key"], "left")
        .withColumn("chunks", chunks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select(
            F.col("mask").cast("long"), "key",
            (F.least("own", "other").cast("long") * F.col("chunks") + F.greatest("own", "other")).alias("cell"),
            "fp",
        )
    )
    dealt = cells.repartition("mask", "key", "cell").sortWithinPartitions("mask", "key", "cell")
    return dealt.mapInArrow(_linked_runs(bits), "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of ``edges`` (a, b) reaches.

    Rounds of two steps, each a grouping and a join: every node's larger
    neighbours, then its smaller ones, move to its smallest neighbour. The
    rounds needed grow with the logarithm of the longest chain. Each is stored.
    """

    def hung(pairs: DataFrame) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        return pairs.join(lowest, "a").withColumn("low", F.least("a", "low"))

    def large_star(e: DataFrame) -> DataFrame:
        both = e.union(e.select("b", "a"))
        return hung(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))

    def small_star(e: DataFrame) -> DataFrame:
        down = e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        moved = hung(down).select("a", "b", "low")
        return moved.select(F.explode(F.array(
            F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("x")).select(
            F.col("x.b").alias("a"), F.col("x.low").alias("b")).where("a != b")

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(edges.where("a != b"), "links")
    before, now = None, state(edges)
    while now != before:
        edges = stored(small_star(large_star(edges).distinct()).distinct(), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _labelled(prints: DataFrame, bits: int, blocks: int) -> DataFrame:
    """(fp, first_id, root, component_id) of all distinct fingerprints of ``prints`` (doc_id, fp).

    first_id is the fingerprint's smallest doc_id. Only root tells components apart:
    several can have the same component_id, or none.
    """
    firsts = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    rooted = components(links(firsts, bits, blocks))
    joined = firsts.join(rooted, firsts.fp == rooted.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    lowest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return joined.join(lowest, "root").select("fp", "first_id", "root", "component_id")


def near_duplicate_components(docs: DataFrame, shingle_words: int = 4, bits: int = 4, blocks: int = 7) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its fingerprint and component.

    Documents are linked when their fingerprints differ in at most ``bits``
    bits; component_id is the smallest doc_id reachable over links. NULL texts
    count as empty, and texts without words share fingerprint 0. Repeated rows
    each return their row. NULL ids count as larger than any other. An empty
    table gives an empty result. Other columns of ``docs`` are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprint_column(whole_text(), shingle_words).alias("fp")), "prints")
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return prints.join(_labelled(prints, bits, blocks), "fp").select(
        "doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, bits: int = 4, blocks: int = 7) -> DataFrame:
    """``docs`` with all its columns and only the smallest doc_id of each component.

    Of a component without any doc_id, one row stays too.
    """
    fp, place = spare_names(docs, "fp", "place")
    marked = stored(docs.withColumn(fp, fingerprint_column(whole_text(), shingle_words)), "marked")
    prints = marked.select("doc_id", F.col(fp).alias("fp"))
    # Of several rows with the smallest id, one fingerprint stays, then one row.
    first = (
        _labelled(prints, bits, blocks).where(F.col("first_id").eqNullSafe(F.col("component_id")))
        .groupBy("root", "component_id").agg(F.min("fp").alias("kept_fp"))
    )
    same = Window.partitionBy(fp, "doc_id").orderBy("text")
    kept = marked.join(first, (marked[fp] == first.kept_fp) & marked["doc_id"].eqNullSafe(first.component_id), "left_semi")
    return kept.withColumn(place, F.row_number().over(same)).where(F.col(place) == 1).select(*docs.columns)

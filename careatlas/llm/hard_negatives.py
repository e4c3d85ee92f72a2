"""Hard negatives for contrastive training: vectors of another label that score
a little below an anchor's best matches of its own label.

Both searches use the threshold algorithm: every dimension has a list of candidates sorted by
value, read from the end that the anchor's sign favours; each row met is scored in full,
and the search ends once no row still unmet can belong to the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.llm.common import stored

# Components are compared as whole numbers of 1/SCALE.
SCALE = 256

# About as many candidates and anchors meet in one task.
CANDIDATE_ROWS = 4_096
ANCHOR_ROWS = 4_096

_FOUND = pa.schema([("anchor", pa.int64()), ("part", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])

Matches = list[tuple[np.ndarray, np.ndarray]]


class SortedLists:
    """Candidate vectors with one list per dimension, sorted by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(vectors, axis=0, kind="stable")

    def best_first(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows newly met with their scores, and the threshold: no row unmet scores more.

        Each step reads the lists twice as deep. Dimensions where the anchor is 0 aren't read.
        """
        n, high, low = len(self.ids), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, depth = np.zeros(n, bool), 0
        while depth < n:
            end = min(2 * depth or 8, n) if len(high) or len(low) else n
            read = np.full(n, end == n)
            read[self.lists[n - end:n - depth, high]] = True
            read[self.lists[depth:end, low]] = True
            new = np.flatnonzero(read & ~met)
            met[new] = True
            last = (anchor[high] @ self.vectors[self.lists[n - end, high], high]
                    + anchor[low] @ self.vectors[self.lists[end - 1, low], low])
            yield new, self.vectors[new] @ anchor, last if end < n else -inf
            depth = end

    def search(self, anchor: np.ndarray, windows: Sequence[tuple[float, float]], count: int, skip: np.ndarray) -> Matches:
        """Ids and scores of the best ``count`` rows that score within each window; equal scores by id.

        Rows marked in ``skip`` don't count. Reading goes on until the threshold lies strictly
        below the last score that each window needs, since an unmet row with that score could have a smaller id.
        """
        found = [(np.empty(0, np.int64), np.empty(0, self.vectors.dtype)) for _ in windows]
        for rows, scores, threshold in self.best_first(anchor):
            rows, scores = rows[~skip[rows]], scores[~skip[rows]]
            open_windows = False
            for i, (low, high) in enumerate(windows):
                fits = (scores >= low) & (scores <= high)
                ids, best = np.append(found[i][0], self.ids[rows[fits]]), np.append(found[i][1], scores[fits])
                order = np.lexsort((ids, -best))[:count]
                found[i] = ids[order], best[order]
                needed = found[i][1][-1] if len(order) == count else low
                open_windows |= low <= high and threshold >= needed
            if not open_windows:
                break
        return found


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    column = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), column] = vectors.flatten().to_numpy()
    return out


def _matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Vectors as matrices of one width whose products are exact."""
    width = max((n for c in columns for n in c.combine_chunks().value_lengths().to_pylist()), default=0)
    out = [_matrix(c, width) for c in columns]
    # Sums of doubles are exact below 2^53.
    exact = width * np.prod([np.abs(m).max(initial=1) for m in out]) < 2**53
    return out if exact else [m.astype(np.int64) for m in out]


def _own_label(candidates: pa.Table, anchors: pa.Table, count: int) -> Iterator[Matches]:
    """For each anchor its best other candidates of the same label."""
    vectors, queries = _matrices(candidates["vector"], anchors["vector"])
    ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
    lists = {}
    for query, anchor, label in zip(queries, anchors["id"].to_pylist(), anchors["label"].to_pylist()):
        if label not in lists:
            lists[label] = SortedLists(ids[labels == label], vectors[labels == label])
        yield lists[label].search(query, [(-inf, inf)], count, lists[label].ids == anchor)


def _other_labels(candidates: pa.Table, anchors: pa.Table, count: int, percent: tuple[int, int]) -> Iterator[Matches]:
    """For each of an anchor's ``scores`` the best candidates of other labels within ``percent`` of it."""
    vectors, queries = _matrices(candidates["vector"], anchors["vector"])
    lists, labels = SortedLists(candidates["id"].to_numpy(), vectors), candidates["label"].to_numpy()
    for query, label, scores in zip(queries, anchors["label"].to_pylist(), anchors["scores"].to_pylist()):
        windows = [(-(-percent[0] * s // 100), percent[1] * s // 100) for s in scores]
        yield lists.search(query, windows, count, labels == label)


def _best(candidates: DataFrame, anchors: DataFrame, count: int, search: Callable[[pa.Table, pa.Table], Iterator[Matches]]) -> DataFrame:
    """``anchor, part, rank, id, score``: the best ``count`` matches among all candidates.

    Both sides are dealt to groups so that every anchor meets every candidate once; each
    group returns only its own best matches.
    """
    n_tiles = ceil(candidates.count() / CANDIDATE_ROWS) or 1
    n_blocks = ceil(anchors.count() / ANCHOR_ROWS) or 1
    deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # A fixed number of partitions: few bytes need much work here, so small partitions mustn't be joined.
    tasks = min(4 * n_tiles * n_blocks, 20_000)
    candidates = candidates.select("*", deal(n_tiles).alias("tile"), each(n_blocks).alias("block")).repartition(tasks, "tile", "block")
    # Renamed to the same names: both sides may come from one table, whose columns Spark couldn't tell apart.
    anchors = anchors.toDF(*anchors.columns).select("*", deal(n_blocks).alias("block"), each(n_tiles).alias("tile")).repartition(tasks, "tile", "block")

    def matches(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = [[np.empty(0, np.int64)] for _ in _FOUND]
        if len(left):
            for row, found in zip(right["row"].to_pylist(), search(left, right)):
                for part, (ids, scores) in enumerate(found):
                    for column, values in zip(columns, (np.full(len(ids), row), np.full(len(ids), part), ids, scores)):
                        column.append(values)
        return pa.table([pa.array(np.concatenate(c).astype(t.to_pandas_dtype())) for c, t in zip(columns, _FOUND.types)], schema=_FOUND)

    found = candidates.groupBy("tile", "block").cogroup(anchors.groupBy("tile", "block")).applyInArrow(
        matches, "anchor bigint, part int, id bigint, score bigint")
    order = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` marks the anchors among
    them. Scores are inner products of components scaled to whole numbers. An anchor's positives
    are its ``positives`` best other ids of the same label. For each, ``rank`` counts the best
    ``negatives`` rows of other labels that score within ``percent`` of the positive's score;
    equal scores are ordered by id.

    Rows without an id, label or vector, or with a missing or non-finite component, take no part.
    Vectors of unequal length are compared as if the shorter ones ended with zeros. Repeated
    rows each count. An anchor without positives, or without a negative in range, has no rows.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(inf), F.lit(False)))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = stored(rows.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").alias("id"), "label", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double"))).alias("vector")), "vectors")
    candidates, anchors = rows.drop("is_anchor"), rows.filter("is_anchor").drop("is_anchor")

    positive = stored(_best(candidates, anchors, positives, lambda c, a: _own_label(c, a, positives)), "positives")
    # At most ``positives`` scores for each anchor, in order.
    scores = positive.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    scored = anchors.join(scores.select(F.col("anchor").alias("row"), "scores.score"), "row").withColumnRenamed("score", "scores")
    negative = _best(candidates, scored, negatives, lambda c, a: _other_labels(c, a, negatives, percent))

    positive = positive.select(
        "anchor", (F.col("rank") - 1).alias("part"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return negative.join(positive, ["anchor", "part"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

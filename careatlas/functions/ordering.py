"""Top-1-per-group selection under an explicit total order.

Row order carries no meaning in Spark, so every "sort then keep the first"
step becomes an ordering that ends with enough columns to break all ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank_in_group"


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``.

    ``row_number() == 1`` lets Spark plan a partial ``WindowGroupLimit`` before
    the shuffle, so each map task ships at most one row per key and a hot
    key (for example the NULL key) never lands whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def min_by_order(columns: Sequence[str], descending: Sequence[str] = ()) -> Column:
    """A struct whose minimum is the first row under an ascending, NULL-last order.

    Each column ``c`` contributes ``(c IS NULL, c)``; numeric columns listed in
    ``descending`` contribute ``(c IS NULL, -c)``. The struct is usable with
    ``min`` in streaming aggregations, where windows are not available, and
    the original values are kept under their own names for unpacking.
    """
    fields = []
    for i, name in enumerate(columns):
        c = F.col(name)
        key = -c if name in descending else c
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(key.alias(f"k{i}"))
    for name in columns:
        fields.append(F.col(name).alias(name))
    return F.struct(*fields)

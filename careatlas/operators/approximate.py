"""Sketch-based variants for nationwide runs where exact answers cost too much.

Each sketch is built per partition and merged, so only small fixed-size
summaries cross the shuffle, however skewed the input is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.operators.supply import provider_rows, valid_keys


def approx_county_supply(
    facilities: DataFrame,
    agencies: DataFrame,
    by: Sequence[str] = (),
    lg_config_k: int = 14,
) -> DataFrame:
    """Like ``county_supply`` with HyperLogLog distinct counts (DataSketches).

    One aggregation replaces the exact distinct-then-count pair. A sketch
    stays a short list of hashes while a county has few providers and grows
    to at most ``2**lg_config_k`` four-bit registers (8 KiB at the default),
    so the partial sketches that cross the shuffle are small; the relative
    standard error is about ``1.04 / sqrt(2**lg_config_k)`` (0.8 %). A county
    with rows but no CCN still appears, with 0. Sketches are mergeable, so
    per-release or per-region sketches could be unioned later.
    """
    rows = valid_keys(provider_rows(facilities, agencies, by), "county_geoid")

    def sketch(ptype: str):
        return F.hll_sketch_agg(F.when(F.col("ptype") == ptype, F.col("ccn")), lg_config_k)

    g = rows.groupBy(*by, "county_geoid").agg(sketch("hha").alias("_hha"), sketch("snf").alias("_snf"))
    hha = F.hll_sketch_estimate("_hha").cast("bigint")
    snf = F.hll_sketch_estimate("_snf").cast("bigint")
    return g.select(
        *by, "county_geoid", hha.alias("hha_n"), snf.alias("snf_n"), (hha + snf).alias("providers_total")
    )


def approx_top_values(
    rows: DataFrame, column: str, k: int = 25, tracked: int = 10000, count_name: str = "n"
) -> DataFrame:
    """The ``k`` most frequent values from a frequent-items sketch.

    NULL counts as a value of its own: it is tracked under the empty string,
    which no cleaned value takes, and mapped back afterwards.
    """
    value = F.coalesce(F.col(column), F.lit(""))
    top = rows.select(value.alias("v")).agg(
        F.call_function("approx_top_k", F.col("v"), F.lit(int(k)), F.lit(int(tracked))).alias("top")
    )
    items = top.select(F.explode("top").alias("t"))
    return items.select(
        F.nullif(F.col("t.item"), F.lit("")).alias(column),
        F.col("t.count").cast("bigint").alias(count_name),
    )

"""Sketch-based jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from careatlas.operators import standardize
from careatlas.plans import jobs


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_distinct_within_bounds(spark, sf001, odd, dataset):
    folder = odd if dataset == "odd" else sf001
    est = {r.county_geoid: r for r in jobs.approx_distinct_providers(spark, folder).collect()}
    exact = {r.county_geoid: r for r in jobs.county_supply_rollup(spark, folder).collect()}
    assert set(est) == set(exact)
    for k, c in exact.items():
        for col in ("hha_n", "snf_n"):
            e, x = getattr(est[k], col), getattr(c, col)
            assert abs(e - x) <= max(1, 0.05 * x)
            assert (e == 0) == (x == 0)
        assert est[k].providers_total == est[k].hha_n + est[k].snf_n


def test_approx_top_zips_bounds(spark, sf001):
    p = jobs.texas(spark, sf001)
    rows = standardize.standardize_hha(p.tables.as_text("hha_registry"))
    n_rows = rows.count()
    exact = {r.zip: r["count"] for r in rows.groupBy("zip").count().collect()}
    top = jobs.approx_hha_top_zips(spark, sf001).collect()
    assert len(top) <= 25
    returned = {r.zip: r.n for r in top}
    for z, n in exact.items():
        if n > n_rows / 25 + 0.005 * n_rows:
            assert z in returned
    for z, n in returned.items():
        assert abs(n - exact[z]) <= 0.005 * n_rows
    kth = sorted(exact.values(), reverse=True)[min(24, len(exact) - 1)]
    assert all(exact[z] >= kth - 0.01 * n_rows for z in returned)


def test_approx_quartiles_rank_error(spark, sf001):
    m = jobs.texas(spark, sf001).stage("county_metrics")
    values = sorted(
        r[0] for r in m.filter(F.col("eligible_for_rate")).select("providers_per_10k_65p").collect()
        if r[0] is not None
    )
    n = len(values)
    cuts = jobs.approx_quartile_thresholds(spark, sf001).collect()[0]
    got = [cuts.q1_cut, cuts.q2_cut, cuts.q3_cut]
    assert got == sorted(got) and cuts.denom_threshold_min_pop_65p == 1000
    for p, c in zip((0.25, 0.5, 0.75), got):
        a = max(1, math.floor((p - 0.01) * n))
        b = min(n, math.ceil((p + 0.01) * n) + 1)
        assert values[a - 1] <= c <= values[b - 1]

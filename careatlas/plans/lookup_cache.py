"""Rows that a run adds to the lookup cache, kept as a log of appended batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.functions.numbers import plain_double_text
from careatlas.operators import geography
from careatlas.plans.pipeline import CountyPipeline
from careatlas.sources import schemas
from careatlas.sources.store import path_exists


def resolved_by_replies(p: CountyPipeline, as_of) -> DataFrame:
    """Rows to append to the lookup cache: ZIPs this run resolved from replies."""
    geo = p.stage("hha_geocoded")
    zips = geo.filter(F.col("match_method") == geography.HUD_FRESH).select("zip5", "state_code").distinct()
    best = p.stage("reply_primary")
    j = zips.join(best, ["state_code", "zip5"], "inner")
    date = F.date_format(F.current_date(), "yyyy-MM-dd") if as_of is None else F.lit(str(as_of))
    return j.select(
        "zip5",
        "county_geoid",
        plain_double_text("tot_ratio").alias("hud_tot_ratio"),
        F.lit("hud_usps_api").alias("match_source"),
        date.alias("retrieval_date"),
    )


def append_cache_rows(p: CountyPipeline, as_of=None) -> DataFrame:
    """Append this run's resolved ZIPs to the cache log as a new batch folder.

    The log is the pipeline's ``cache_log``, which later runs read, or else one
    beside its stored stages. Earlier batches are never rewritten, ZIPs the log
    already holds are not appended again, and a run without new ZIPs leaves the
    log as it is. Returns the appended rows.
    """
    log = p.cache_log or p.run_store.path("lookup_cache_log")
    rows = resolved_by_replies(p, as_of)
    if path_exists(p.spark, log):
        logged = p.spark.read.schema(schemas.HUD_CACHE).parquet(log).select("zip5")
        rows = rows.join(logged, "zip5", "left_anti")
    if rows.isEmpty():
        return rows.limit(0)
    batch = f"{log}/batch={uuid.uuid4().hex}"
    rows.write.mode("overwrite").parquet(batch)
    return p.spark.read.schema(rows.schema).parquet(batch)

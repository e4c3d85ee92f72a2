"""Whole-run jobs: full refresh, report export and readback, stage round trip,
and the lookup-cache append.

Stage tables are written as Parquet by the stage store; reports as one
headed CSV file each (see ``outputs``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.text import format_geoid
from careatlas.operators import supply
from careatlas.plans import jobs
from careatlas.plans.lookup_cache import append_cache_rows
from careatlas.plans.outputs import ALL_REPORTS, ROW_STAGES, STAGE_TABLES, report_dir, write_reports
from careatlas.plans.pipeline import TEXAS, CountyPipeline, Settings
from careatlas.sources.csv import read_csv_inferred, write_csv
from careatlas.sources.store import default_store_root, path_complete


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from raw registries to metrics, then every report.

    Stages already stored (by an earlier or interrupted run) are read back,
    not recomputed; the demographics snapshot and the lookup cache log are
    kept across runs. Returns one row per written output: its kind, name,
    path and row count read back from storage.
    """
    p = jobs.texas(spark, data_dir)
    for name in (*ROW_STAGES, *STAGE_TABLES):
        p.materialize(name)
    append_cache_rows(p)
    written = write_reports(p, ALL_REPORTS)
    parts = [
        p.stage(name).select(
            F.lit("stage").alias("kind"), F.lit(name).alias("name"), F.lit(p.stages.path(p.stored_name(name))).alias("path")
        ).groupBy("kind", "name", "path").count()
        for name in STAGE_TABLES
    ]
    parts += [
        read_csv_inferred(spark, path).select(
            F.lit("report").alias("kind"), F.lit(name).alias("name"), F.lit(path).alias("path")
        ).groupBy("kind", "name", "path").count()
        for name, path in written
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumnRenamed("count", "rows")


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stage table and report as headed CSV (reports as one file each).

    Returns the written CSVs read back and counted per output.
    """
    p = jobs.texas(spark, data_dir)
    root = report_dir(p)
    for name in ROW_STAGES:
        p.materialize(name)
    export = f"{root}/export-{uuid.uuid4().hex[:8]}"
    outputs = []
    for name in STAGE_TABLES:
        # Stored once (or reused), so no stage's upstream work is repeated per export.
        df = p.materialize(name)
        keep = [c for c, t in df.dtypes if t != "binary"]
        write_csv(df.select(*keep), f"{export}/stages/{name}")
        outputs.append(("stage", name, f"{export}/stages/{name}"))
    for name, build in ALL_REPORTS.items():
        write_csv(build(p), f"{export}/reports/{name}", single_file=True)
        outputs.append(("report", name, f"{export}/reports/{name}"))
    parts = [
        spark.read.option("header", True).csv(path)
        .select(F.lit(kind).alias("kind"), F.lit(name).alias("name"), F.lit(path).alias("path"))
        .groupBy("kind", "name", "path").count()
        for kind, name, path in outputs
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumnRenamed("count", "rows")


def report_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county metrics report read back from CSV with inferred column types.

    This is how the summary figures consume earlier stages: the report is
    written once (if not already present) and read with type inference.
    """
    p = jobs.texas(spark, data_dir)
    root = report_dir(p)
    if root is None:
        raise ValueError("no checkpoint folder is set for the reports")
    path = f"{root}/county_metrics_csv"
    if not path_complete(spark, path):
        write_csv(jobs.county_metrics(p), path, single_file=True)
    back = read_csv_inferred(spark, path)
    # Inference reads county codes as numbers; restore them as zero-padded text.
    return back.withColumn("county_geoid", format_geoid(F.col("county_geoid").cast("string")))


def stage_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the merged county table as Parquet, replacing any copy, and read it back."""
    p = jobs.texas(spark, data_dir)
    if p.store_root is None:
        raise ValueError("no checkpoint folder is set for stage tables")
    merged = p.stage("county_merged").select(*supply.MERGED_COLUMNS)
    return p.run_store.write("county_merged_roundtrip", merged)


def hud_cache_refresh(
    spark: SparkSession, data_dir: str, as_of: str | None = None, cache_log: str | None = None
) -> DataFrame:
    """Append the ZIPs that landed replies resolved in this run to the lookup cache.

    ``cache_log`` is the folder of appended cache batches; earlier batches
    join the given cache table, so ZIPs appended before resolve from the
    cache on a rerun and are not appended again. Without a folder, that of the session
    setting ``careatlas.cacheLog`` is used, or else a fresh one. ``as_of`` (yyyy-MM-dd) stamps
    the rows; by default it is the run date. Returns the appended rows.
    """
    if cache_log is None:
        set_log = jobs.texas(spark, data_dir).cache_log
        cache_log = set_log or f"{default_store_root(spark)}/cache_logs/{uuid.uuid4().hex}"
    p = CountyPipeline(spark, data_dir, TEXAS, Settings(), store_root=None, cache_log=cache_log)
    return append_cache_rows(p, as_of)

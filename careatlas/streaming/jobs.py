"""Streaming maintenance of the cleaned registries, the reply choice and supply.

All three keep "the first row under a total order" per key. That choice is
associative, so Spark's streaming aggregation can fold each micro-batch
into the state with ``min`` over an order-encoding struct: the result after
all rows have arrived is the batch result, whatever the arrival order or
batch sizes, and late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careatlas.functions.ordering import min_by_order
from careatlas.operators import geography, standardize, supply
from careatlas.plans.pipeline import HHA_ORDER, SNF_ORDER, TEXAS, CountyPipeline, Scope
from careatlas.sources import schemas
from careatlas.sources.store import default_store_root, path_key, qualified
from careatlas.streaming.table import ChangeLogTable


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A folder streams as is; a single file streams through a one-entry glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def _read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None):
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(stream_source_path(spark, path))


def _winners(rows: DataFrame, keys: Sequence[str], order: Sequence[str], descending=()) -> DataFrame:
    """Streaming ``min`` of the order struct per key, unpacked to plain columns."""
    g = rows.groupBy(*keys).agg(F.min(min_by_order(order, descending)).alias("_w"))
    return g.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order])


def _run(winners: DataFrame, table: ChangeLogTable, checkpoint: str) -> None:
    """Run the stream until the available input is processed, then compact.

    A stream's first run fixes its number of state partitions to the session's
    ``spark.sql.shuffle.partitions``; set that for the state expected in time.
    """
    q = (
        winners.writeStream.outputMode("update")
        .foreachBatch(table.append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    table.compact()


def _state_root(spark: SparkSession, name: str, source: str, root: str | None, *filters: str) -> str:
    """Where a stream keeps its progress: one folder per source and filter, whatever the code's version."""
    return f"{root or default_store_root(spark)}/streams/{name}/{path_key(qualified(spark, source), *filters)}"


def _registry_schema(kind: str) -> StructType:
    return schemas.SNF_REGISTRY if kind == "snf" else schemas.HHA_REGISTRY


def _clean_schema(kind: str) -> StructType:
    cols = standardize.SNF_CLEAN_COLUMNS if kind == "snf" else standardize.HHA_CLEAN_COLUMNS
    return StructType.fromJson(
        {"type": "struct", "fields": [{"name": c, "type": "string", "nullable": True, "metadata": {}} for c in cols]}
    )


def registry_stream_ingest(
    spark: SparkSession,
    source: str,
    kind: str,
    root: str | None = None,
    scope: Scope = TEXAS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the cleaned ``kind`` (``"snf"`` or ``"hha"``) table current from a stream.

    ``source`` is a folder of landed registry files (or one file). The
    maintained table lives under ``root`` (default: the checkpoint folder)
    and is returned as read back after all available rows were processed.
    """
    return _clean_registry(spark, source, kind, root, scope, max_files_per_trigger).read()


def _clean_registry(
    spark: SparkSession, source: str, kind: str, root: str | None, scope: Scope, max_files_per_trigger: int | None
) -> ChangeLogTable:
    state = _state_root(spark, f"{kind}_clean", source, root, scope.state)
    raw = _read_stream(spark, source, _registry_schema(kind), max_files_per_trigger)
    text = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    std = standardize.standardize_snf(text) if kind == "snf" else standardize.standardize_hha(text)
    rows = standardize.filter_state(std, scope.state, scope.state_code).drop("state_code")
    order = SNF_ORDER if kind == "snf" else HHA_ORDER
    winners = _winners(rows, ["ccn"], order)
    table = ChangeLogTable(spark, f"{state}/table", _clean_schema(kind), ["ccn"])
    _run(winners, table, f"{state}/checkpoint")
    return table


REPLY_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "zip5", "type": "string", "nullable": True, "metadata": {}},
            {"name": "county_geoid", "type": "string", "nullable": True, "metadata": {}},
            {"name": "tot_ratio", "type": "double", "nullable": True, "metadata": {}},
            {"name": "res_ratio", "type": "double", "nullable": True, "metadata": {}},
        ],
    }
)


def reply_stream_cache(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    prefix: str = "48",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep one county per ZIP current as lookup replies land.

    Error, empty and unparsable replies flatten to no rows, so they pass
    without failing the stream.
    """
    state = _state_root(spark, "reply_primary", source, root, prefix)
    replies = _read_stream(spark, source, schemas.HUD_RESPONSES, max_files_per_trigger)
    cands = geography.flatten_replies(replies, prefix)
    order = ["tot_ratio", "res_ratio", "county_geoid"]
    g = cands.groupBy("zip5").agg(
        F.min(min_by_order(order, descending=("tot_ratio", "res_ratio"))).alias("_w")
    )
    winners = g.select("zip5", *[F.col(f"_w.{c}").alias(c) for c in ["county_geoid", "tot_ratio", "res_ratio"]])
    table = ChangeLogTable(spark, f"{state}/table", REPLY_SCHEMA, ["zip5"])
    _run(winners, table, f"{state}/checkpoint")
    return table.read()


SUPPLY_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "county_geoid", "type": "string", "nullable": True, "metadata": {}},
            {"name": "hha_n", "type": "long", "nullable": True, "metadata": {}},
            {"name": "snf_n", "type": "long", "nullable": True, "metadata": {}},
            {"name": "providers_total", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


# Where each provider is counted, and where it was before its last change. A provider whose county
# name fits several counties is in all of them.
PLACED_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "provider_type", "type": "string", "nullable": True, "metadata": {}},
            {"name": "ccn", "type": "string", "nullable": True, "metadata": {}},
        ]
        + [
            {"name": name, "type": {"type": "array", "elementType": "string", "containsNull": True}, "nullable": True, "metadata": {}}
            for name in ("counties", "counties_before")
        ],
    }
)

# The last batch of each cleaned registry that the county counts include.
PROGRESS_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "provider_type", "type": "string", "nullable": True, "metadata": {}},
            {"name": "batch", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)

PLACING_STAGES = ("county_crosswalk", "alias_names", "zcta_areas", "cache_latest", "reply_primary")


def place_providers(p: CountyPipeline, snf_clean: DataFrame, hha_clean: DataFrame) -> DataFrame:
    """``provider_type, ccn, counties`` of cleaned providers, with the lookups of ``p``."""
    s = snf_clean.withColumn("state_code", F.lit(p.scope.state_code))
    h = hha_clean.withColumn("state_code", F.lit(p.scope.state_code))
    facilities = geography.assign_county_by_name(s, p.stage("county_crosswalk"), p.stage("alias_names"))
    agencies = geography.assign_county_by_zip(
        geography.zip5_with_overrides(h), p.stage("zcta_areas"), p.stage("cache_latest"), p.stage("reply_primary")
    )
    rows = supply.provider_rows(facilities, agencies).withColumnRenamed("ptype", "provider_type")
    return rows.groupBy("provider_type", "ccn").agg(
        F.sort_array(F.collect_set(F.nullif("county_geoid", F.lit("")))).alias("counties"))


def _moved(placed: DataFrame, before: DataFrame) -> DataFrame:
    """Providers whose counties differ from those stored before, in the stored layout."""
    old = before.select(F.col("provider_type").alias("_type"), F.col("ccn").alias("_ccn"), F.col("counties").alias("counties_before"))
    same = (F.col("provider_type") == F.col("_type")) & F.col("ccn").eqNullSafe(F.col("_ccn"))
    known = placed.join(old, same, "left").filter(~F.col("counties").eqNullSafe(F.col("counties_before")))
    return known.select(*PLACED_SCHEMA.names)


def _count(placed: DataFrame, counties: DataFrame) -> DataFrame:
    """County supply of the given distinct counties; a provider without an id makes its county appear but isn't counted.

    Providers are counted where they lie before counties meet, so a large county doesn't land in one task.
    (Spark would move a semi-join below the count.)
    """
    rows = placed.select("provider_type", "ccn", F.explode("counties").alias("county_geoid"))
    count = lambda kind: F.count(F.when(F.col("provider_type") == kind, F.col("ccn")))
    supplied = rows.groupBy("county_geoid").agg(
        count("hha").alias("hha_n"), count("snf").alias("snf_n"), F.count("ccn").alias("providers_total"))
    return supplied.join(counties, "county_geoid")


def maintain_county_supply(
    spark: SparkSession,
    snf_source: str,
    hha_source: str,
    lookups_dir: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-county distinct provider counts current as both registries stream in.

    Each registry stream maintains its cleaned table (one winner per provider id). Once both have
    caught up, only the providers that changed since the last run are placed in counties again, whichever
    run took in their rows. Only the counties that they left or joined are recounted; the stored rows of
    all others stay as they are. A county left without providers is recorded as deleted.

    A stopped run is repeated: its batch number counts as done only after all tables have it. When a
    lookup table changes, every provider is placed anew.
    """
    p = CountyPipeline(spark, lookups_dir, TEXAS, store_root=None)
    lookups = [p.stored_name(name) for name in PLACING_STAGES]
    state = _state_root(spark, "county_supply", snf_source, root, qualified(spark, hha_source), *lookups)
    placed = ChangeLogTable(spark, f"{state}/placed", PLACED_SCHEMA, ["provider_type", "ccn"])
    counts = ChangeLogTable(spark, f"{state}/table", SUPPLY_SCHEMA, ["county_geoid"])
    progress = ChangeLogTable(spark, f"{state}/progress", PROGRESS_SCHEMA, ["provider_type"])

    clean = {
        kind: _clean_registry(spark, source, kind, root, TEXAS, max_files_per_trigger)
        for kind, source in (("snf", snf_source), ("hha", hha_source))
    }
    seen = {r.provider_type: r.batch for r in progress.read().collect()}
    latest = {kind: max(table.batches(), default=-1) for kind, table in clean.items()}
    if seen != latest:
        batch = max(progress.batches(), default=-1) + 1
        changed = place_providers(p, *[clean[kind].changes(seen.get(kind, -1)) for kind in ("snf", "hha")])
        placed.append(_moved(changed, placed.read(upto=batch - 1)), batch)
        moved = placed.read_batch(batch)
        touched = moved.select(
            F.explode(F.concat("counties", F.coalesce("counties_before", F.array()))).alias("county_geoid")).distinct()
        fresh = _count(placed.read(upto=batch), touched)
        counts.append(fresh, batch, deleted=touched.join(fresh, "county_geoid", "left_anti"))
        progress.append(spark.createDataFrame(list(latest.items()), PROGRESS_SCHEMA), batch)
        for table in (placed, counts, progress):
            table.compact()
    return counts.read()


def supply_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counties whose provider counts differ between two states of the supply, with 0 where a county has no row."""
    side = lambda rows, name: rows.select("county_geoid", F.col("hha_n").alias(f"hha_{name}"), F.col("snf_n").alias(f"snf_{name}"))
    both = side(before, "before").join(side(after, "after"), "county_geoid", "full")
    differ = ~F.col("hha_before").eqNullSafe(F.col("hha_after")) | ~F.col("snf_before").eqNullSafe(F.col("snf_after"))
    names = ("hha_before", "snf_before", "hha_after", "snf_after")
    return both.filter(differ).select("county_geoid", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in names])


# ------------------------------------------------------------ published jobs
def hha_registry_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned agency table, maintained from ``hha_registry`` read as a stream."""
    return registry_stream_ingest(spark, f"{data_dir.rstrip('/')}/hha_registry.parquet", "hha")


def snf_registry_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned facility table, maintained from ``snf_registry`` read as a stream."""
    return registry_stream_ingest(spark, f"{data_dir.rstrip('/')}/snf_registry.parquet", "snf")


def hud_responses_stream_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """One county per ZIP, maintained from ``hud_responses`` read as a stream."""
    return reply_stream_cache(spark, f"{data_dir.rstrip('/')}/hud_responses.parquet")


def provider_supply_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """County supply maintained from both registries read as streams."""
    d = data_dir.rstrip("/")
    return maintain_county_supply(
        spark, f"{d}/snf_registry.parquet", f"{d}/hha_registry.parquet", d
    )

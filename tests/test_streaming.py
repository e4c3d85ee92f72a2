"""Streaming jobs equal their batch jobs once every row has arrived,
whatever the batch sizes, and a stopped job restarts without losing or
double-counting rows."""

from __future__ import annotations

import glob
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq

from careatlas.plans import jobs
from careatlas.streaming import jobs as streams
from tests.frames import same_rows, spark_rows


def land_in_chunks(src: str, folder: str, order_col: str, chunks: int) -> list[str]:
    """Write the table's rows, sorted by ``order_col``, as ``chunks`` files."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, [(order_col, "ascending")]))
    size = -(-table.num_rows // chunks)
    os.makedirs(folder, exist_ok=True)
    staged = []
    for i in range(chunks):
        part = table.slice(i * size, size)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        staged.append(path)
    return staged


def staged_folders(scratch_dir, odd, name, order_col, chunks=6):
    staging = os.path.join(scratch_dir, f"{name}-staging")
    files = land_in_chunks(os.path.join(odd, f"{name}.parquet"), staging, order_col, chunks)
    landing = os.path.join(scratch_dir, f"{name}-landing")
    os.makedirs(landing)
    return files, landing


def arrive(files, landing):
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


def test_registry_stream_restarts_and_equals_batch(spark, odd, scratch_dir):
    files, landing = staged_folders(scratch_dir, odd, "hha_registry", "loaded_at")
    root = os.path.join(scratch_dir, "state")
    arrive(files[:3], landing)
    partial = streams.registry_stream_ingest(spark, landing, "hha", root, max_files_per_trigger=1)
    assert partial.count() > 0
    arrive(files[3:], landing)
    full = streams.registry_stream_ingest(spark, landing, "hha", root, max_files_per_trigger=2)
    want = spark_rows(jobs.hha_ingest(spark, odd))
    ok, why = same_rows(spark_rows(full), want)
    assert ok, why
    # A restart with nothing new changes nothing.
    again = streams.registry_stream_ingest(spark, landing, "hha", root)
    assert same_rows(spark_rows(again), want)[0]


def test_snf_stream_in_reverse_arrival_order(spark, odd, scratch_dir):
    files, landing = staged_folders(scratch_dir, odd, "snf_registry", "loaded_at", chunks=4)
    root = os.path.join(scratch_dir, "state")
    for f in reversed(files):
        arrive([f], landing)
        got = streams.registry_stream_ingest(spark, landing, "snf", root)
    ok, why = same_rows(spark_rows(got), spark_rows(jobs.snf_ingest(spark, odd)))
    assert ok, why


def test_reply_stream_equals_batch_choice(spark, odd, scratch_dir):
    files, landing = staged_folders(scratch_dir, odd, "hud_responses", "landed_at", chunks=5)
    root = os.path.join(scratch_dir, "state")
    arrive(files[:2], landing)
    streams.reply_stream_cache(spark, landing, root, max_files_per_trigger=1)
    arrive(files[2:], landing)
    got = streams.reply_stream_cache(spark, landing, root, max_files_per_trigger=1)
    ok, why = same_rows(spark_rows(got), spark_rows(jobs.hud_primary_county(spark, odd)))
    assert ok, why


def test_supply_stream_equals_batch_rollup(spark, odd, scratch_dir):
    snf_files, snf_landing = staged_folders(scratch_dir, odd, "snf_registry", "loaded_at", chunks=3)
    hha_files, hha_landing = staged_folders(scratch_dir, odd, "hha_registry", "loaded_at", chunks=3)
    root = os.path.join(scratch_dir, "state")
    arrive(snf_files[:1], snf_landing)
    arrive(hha_files[:2], hha_landing)
    streams.maintain_county_supply(spark, snf_landing, hha_landing, odd, root, max_files_per_trigger=1)
    arrive(snf_files[1:], snf_landing)
    arrive(hha_files[2:], hha_landing)
    got = streams.maintain_county_supply(spark, snf_landing, hha_landing, odd, root, max_files_per_trigger=1)
    ok, why = same_rows(spark_rows(got), spark_rows(jobs.county_supply_rollup(spark, odd)))
    assert ok, why


def test_change_log_upserts_deletes_replays_and_compacts(spark, scratch_dir):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from careatlas.streaming.table import ChangeLogTable

    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    t = ChangeLogTable(spark, os.path.join(scratch_dir, "t"), schema, ["k"])
    assert t.read().count() == 0

    def rows(*r):
        return spark.createDataFrame(list(r), schema)

    t.append(rows(("a", 1), ("b", 2), (None, 3)), 0)
    t.append(rows(("a", 10)), 1, deleted=rows(("b", None)).select("k"))
    t.append(rows(("a", 10)), 1, deleted=rows(("b", None)).select("k"))  # a replayed batch
    assert sorted((r.k or "", r.v) for r in t.read().collect()) == [("", 3), ("a", 10)]
    assert sorted((r.k or "", r.v) for r in t.read(upto=0).collect()) == [("", 3), ("a", 1), ("b", 2)]
    t.compact()
    assert t.snapshots() == [1]
    t.append(rows(("c", 5)), 2)
    assert sorted((r.k or "", r.v) for r in t.read().collect()) == [("", 3), ("a", 10), ("c", 5)]


def test_only_counties_of_changed_providers_are_recounted(spark, odd, scratch_dir):
    """Agencies that open, move and close up; their rows are made up from others by changing id, name and ZIP."""
    snf, hha = (os.path.join(scratch_dir, name) for name in ("snf", "hha"))
    for name, folder in (("snf_registry", snf), ("hha_registry", hha)):
        land_in_chunks(os.path.join(odd, f"{name}.parquet"), folder, "loaded_at", 1)
    root, whole = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "whole")
    before = streams.maintain_county_supply(spark, snf, hha, odd, root)
    counts = {r.county_geoid: r for r in before.collect()}

    placed = jobs.hha_county_assign(spark, odd).filter("ccn IS NOT NULL AND match_method = 'census_zcta'").orderBy("ccn").collect()
    mover, target = next((a, b) for a in placed for b in placed if a.county_geoid != b.county_geoid)
    rows = pq.read_table(os.path.join(odd, "hha_registry.parquet")).slice(0, 2).to_pandas()
    rows["cms_certification_number_ccn"], rows["state"], rows["zip"] = [mover.ccn, "990001"], "TX", target.zip5
    rows["provider_name"] = "!"  # sorts before all names, so this row wins
    rows.to_parquet(os.path.join(hha, "later.parquet"), coerce_timestamps="us", allow_truncated_timestamps=True)

    after = streams.maintain_county_supply(spark, snf, hha, odd, root)
    changed = {r.county_geoid: (r.hha_after - r.hha_before, r.snf_after - r.snf_before) for r in streams.supply_changes(before, after).collect()}
    assert changed == {mover.county_geoid: (-1, 0), target.county_geoid: (2, 0)}
    (state,) = glob.glob(f"{root}/streams/county_supply/*")
    recounted = spark.read.parquet(f"{state}/table/log/b=1").collect()
    assert {r.county_geoid for r in recounted} == set(changed)
    assert counts.keys() - changed.keys() == {r.county_geoid for r in after.collect()} - changed.keys()
    assert same_rows(spark_rows(after), spark_rows(streams.maintain_county_supply(spark, snf, hha, odd, whole)))[0]

    # A run that stopped before its progress was stored is repeated with the same result.
    shutil.rmtree(f"{state}/progress/log/b=1")
    shutil.rmtree(f"{state}/progress/snap/v=1")
    assert same_rows(spark_rows(streams.maintain_county_supply(spark, snf, hha, odd, root)), spark_rows(after))[0]

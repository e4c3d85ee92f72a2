"""Stored stages, reports, the lookup cache and streams when the input or the order of runs changes."""

from __future__ import annotations

import os
import random
import shutil

import pandas as pd
import pytest

from careatlas.plans import jobs, refresh, scopes
from careatlas.plans.pipeline import ALL_STATES, STAGE_INPUTS, TEXAS, CountyPipeline, Settings
from careatlas.sources.csv import read_delimited
from careatlas.sources.store import list_children
from careatlas.sources.tables import TableSet
from careatlas.streaming import jobs as streams


@pytest.fixture()
def landing(odd, scratch_dir):
    """An own copy of the tables, to change."""
    folder = shutil.copytree(odd, os.path.join(scratch_dir, "landing"), copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)  # the tables' own folder may be read-only
    return folder


def _replace_registry(spark, folder, name):
    path = os.path.join(folder, f"{name}.parquet")
    some = spark.read.parquet(path).toPandas().iloc[::4]
    some.to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)


def test_replaced_registry_gives_new_rows(spark, landing):
    before = jobs.hha_ingest(spark, landing).collect()
    same_key = CountyPipeline(spark, landing).run_store.root
    assert CountyPipeline(spark, os.path.relpath(landing)).run_store.root == same_key
    _replace_registry(spark, landing, "hha_registry")
    after = jobs.hha_ingest(spark, landing).collect()
    fresh = CountyPipeline(spark, landing, store_root=None).stage("hha_clean").count()
    assert len(after) == fresh < len(before)


def test_jobs_write_their_reports(spark, landing):
    for job in (jobs.snf_ingest, jobs.hha_ingest, jobs.snf_county_assign, jobs.hha_county_assign,
                jobs.county_supply_rollup, jobs.county_demographics_merge):
        job(spark, landing)
    found = list_children(spark, f"{CountyPipeline(spark, landing).run_store.root}/reports")
    assert set(found) == {
        "qc_snf_ingest_summary", "qc_snf_top_counties", "qc_hha_ingest_summary", "qc_hha_top_zips",
        "qc_snf_geoid_match_summary", "qc_snf_unmatched_county_names", "qc_hha_geoid_match_summary",
        "qc_hha_match_method_breakdown", "qc_hha_unmatched_zips", "qc_county_supply_rollup_summary",
        "qc_county_supply_top10", "qc_counties_missing_acs", "qc_merge_coverage_summary",
    }


def test_lookup_cache_serves_the_next_run(spark, landing, scratch_dir):
    spark.conf.set("careatlas.cacheLog", os.path.join(scratch_dir, "log"))
    try:
        first = jobs.hha_county_assign(spark, landing).where("match_method = 'hud_usps'").count()
        second = jobs.hha_county_assign(spark, landing)
        assert first > 0 and second.where("match_method = 'hud_usps'").count() == 0
        assert refresh.hud_cache_refresh(spark, landing).count() == 0
    finally:
        spark.conf.unset("careatlas.cacheLog")


def test_supply_follows_rows_that_another_stream_took(spark, landing, scratch_dir):
    folder = os.path.join(scratch_dir, "hha")
    os.mkdir(folder)
    rows = spark.read.parquet(f"{landing}/hha_registry.parquet").toPandas()
    save = lambda part, name: part.to_parquet(os.path.join(folder, name), coerce_timestamps="us", allow_truncated_timestamps=True)
    root, snf = os.path.join(scratch_dir, "state"), f"{landing}/snf_registry.parquet"
    save(rows.iloc[::2], "a.parquet")
    streams.maintain_county_supply(spark, snf, folder, landing, root)
    save(rows.iloc[1::2], "b.parquet")
    streams.registry_stream_ingest(spark, folder, "hha", root)
    got = streams.maintain_county_supply(spark, snf, folder, landing, root)
    want = CountyPipeline(spark, landing, store_root=None).stage("county_supply").select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_pipe_delimited_table(spark, odd, scratch_dir):
    table = TableSet(spark, odd)["zcta_county_rel"]
    table.coalesce(1).write.option("header", True).option("sep", "|").csv(f"{scratch_dir}/zcta_county_rel.txt")
    scan = lambda rows: sorted(map(repr, jobs.geography.zcta_relationship(rows, "48").collect()))
    assert scan(TableSet(spark, scratch_dir)["zcta_county_rel"]) == scan(table)


def test_all_states_jobs_share_stored_registries(spark, landing):
    """Later jobs read stored rows; a second spelling of a state's name (made up here) doubles nothing."""
    path = os.path.join(landing, "fips_codes.parquet")
    codes = spark.read.parquet(path).toPandas()
    again = codes[codes["state"] == "TX"].head(1).assign(state_name="Texas (made up)")
    pd.concat([codes, again]).to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
    supply = scopes.all_states_supply_rollup(spark, landing).select("state", "county_geoid").collect()
    assert len(supply) == len(set(supply))
    for job in (scopes.all_states_match_summary, scopes.all_states_preparedness, scopes.all_states_quartile_thresholds):
        result = job(spark, landing)
        assert not [f for f in result.inputFiles() if "_registry" in f]
        keys = [tuple(r[c] for c in ("state", "county_geoid") if c in result.columns) for r in result.collect()]
        assert len(keys) == len(set(keys))


def test_only_stages_that_read_a_changed_table_are_rebuilt(spark, landing):
    stages = ("snf_geocoded", "hha_geocoded", "county_supply", "acs_snapshot", "county_merged", "county_metrics")
    jobs.county_preparedness(spark, landing)
    assert all(CountyPipeline(spark, landing).stored(name) for name in stages)
    _replace_registry(spark, landing, "acs_county")
    assert [n for n in stages if CountyPipeline(spark, landing).stored(n)] == ["snf_geocoded", "hha_geocoded", "county_supply"]
    _replace_registry(spark, landing, "hha_registry")
    assert [n for n in stages if CountyPipeline(spark, landing).stored(n)] == ["snf_geocoded"]


class NotedTables:
    """The tables of a pipeline, noting which ones are opened."""

    def __init__(self, tables, opened):
        self.tables, self.opened = tables, opened

    def __getitem__(self, name):
        self.opened.add(name)
        return self.tables[name]

    def as_text(self, name):
        self.opened.add(name)
        return self.tables.as_text(name)


@pytest.mark.parametrize("scope", [TEXAS, ALL_STATES])
def test_stored_names_depend_on_all_that_a_stage_reads(spark, odd, scope):
    whole = CountyPipeline(spark, odd, scope, Settings(by_release=True), store_root=None)
    assert set(STAGE_INPUTS) == set(whole._builders())
    for name, inputs in STAGE_INPUTS.items():
        p, read = CountyPipeline(spark, odd, scope, whole.settings, store_root=None), set()
        p.tables = NotedTables(p.tables, read)
        p.stage = lambda other: (read.add(other), whole.stage(other))[1]
        p._builders()[name]()
        assert read <= set(inputs), name


def _publish(rows, folder, separator, seed):
    """Several files, each with its columns in another order and its header in another style."""
    os.makedirs(folder)
    rng = random.Random(seed)
    for i, style in enumerate((str.upper, str.title, str.lower)):
        names = rng.sample(list(rows.columns), len(rows.columns))
        part = rows.iloc[i::3][names].rename(columns=lambda c: style(c.replace("_", " " if i else "_")))
        part.to_csv(os.path.join(folder, f"{i}.csv"), sep=separator, index=False)


def test_tiers_from_publishers_files(spark, odd, landing, scratch_dir):
    """Names with line breaks, quotes, separators and backslashes are made up here."""
    path = os.path.join(landing, "snf_registry.parquet")
    rows = spark.read.parquet(path).toPandas()
    rows["provider_name"] = [f'{n}\n"Care, {i}"|\\' if i % 3 else n for i, n in enumerate(rows["provider_name"])]
    rows.to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
    want = jobs.county_preparedness(spark, landing).collect()
    files = {}
    for name, form, separator in (("snf_registry", "csv", ","), ("hha_registry", "csv", ","), ("zcta_county_rel", "txt", "|")):
        files[name] = os.path.join(scratch_dir, f"{name}.{form}")
        _publish(spark.read.parquet(f"{landing}/{name}.parquet").toPandas(), files[name], separator, name)
        os.rename(os.path.join(landing, f"{name}.parquet"), os.path.join(landing, f"{name}.unused"))
    assert CountyPipeline(spark, landing, store_root=None, elsewhere=files).tables["snf_registry"].count() == len(rows)
    got = jobs.county_preparedness(spark, landing, files).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_files_without_a_header_are_refused(spark, scratch_dir):
    open(os.path.join(scratch_dir, "empty.csv"), "w").close()
    with pytest.raises(ValueError, match="no file with a header"):
        read_delimited(spark, os.path.join(scratch_dir, "empty.csv"))

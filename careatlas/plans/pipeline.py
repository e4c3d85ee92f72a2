"""The county supply pipeline as a graph of named stages.

A ``CountyPipeline`` turns one data folder into stage DataFrames:

    registry rows -> cleaned providers -> geocoded providers -> county supply
    code list -> county spine;  demographics -> snapshot
    spine + snapshot + supply -> merged counties -> scored county metrics

Each stage is a lazy plan built from the operators. With a stage store,
``materialize(name)`` writes a stage once and later calls (and later runs)
read the stored copy instead, so a stopped run resumes after its last
finished stage. A scope selects one state or every state of the code list;
every grouping, window and join carries the state code, so the all-states
run is the same plan with one more key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.text import trim_space
from careatlas.operators import demographics, distance, geography, scoring, standardize, supply
from careatlas.sources import schemas
from careatlas.sources.store import (
    StageStore, default_store_root, file_digests, path_exists, path_key, qualified, run_key, snapshot,
)
from careatlas.sources.tables import TableSet


@dataclass(frozen=True)
class Scope:
    """One state (two-letter code and FIPS code) or, with ``state=None``, all states."""

    state: str | None = "TX"
    state_code: str | None = "48"
    state_name: str = "Texas"

    @property
    def all_states(self) -> bool:
        return self.state is None


TEXAS = Scope()
ALL_STATES = Scope(None, None, "")


@dataclass(frozen=True)
class Settings:
    """Run parameters: survey year, eligibility threshold, expected county count and lookup tiers."""

    acs_year: int = 2023
    min_65p: int = scoring.MIN_65P
    expected_counties: int = 254
    use_cache: bool = True
    use_replies: bool = True
    by_release: bool = False


# What each stage is made from: tables, other stages and settings. A stored stage is
# used again as long as all of these are the same.
STAGE_INPUTS: dict[str, tuple[str, ...]] = {
    "states": ("fips_codes",),
    "snf_rows": ("snf_registry", "states", "by_release"),
    "snf_clean": ("snf_rows",),
    "snf_points": ("snf_registry",),
    "county_crosswalk": ("county_boundaries",),
    "county_centres": ("county_boundaries",),
    "alias_names": ("county_aliases",),
    "snf_geocoded": ("snf_clean", "county_crosswalk", "alias_names"),
    "hha_rows": ("hha_registry", "states", "by_release"),
    "hha_clean": ("hha_rows",),
    "zcta_relationship": ("zcta_county_rel",),
    "zcta_areas": ("zcta_relationship", "states"),
    "reply_candidates": ("hud_responses", "states"),
    "reply_primary": ("reply_candidates",),
    "cache_rows": ("hud_cache", "cache_log"),
    "cache_latest": ("cache_rows",),
    "hha_geocoded": ("hha_clean", "zcta_areas", "cache_latest", "reply_primary", "use_cache", "use_replies"),
    "county_supply": ("snf_geocoded", "hha_geocoded"),
    "county_spine": ("fips_codes",),
    "acs_snapshot": ("acs_county", "acs_year"),
    "county_merged": ("county_spine", "acs_snapshot", "county_supply"),
    "county_metrics": ("county_merged", "min_65p"),
}

SNF_ORDER = [c for c in standardize.SNF_CLEAN_COLUMNS if c != "ccn"]
HHA_ORDER = [c for c in standardize.HHA_CLEAN_COLUMNS if c != "ccn"]


class CountyPipeline:
    """Stages of one run over the tables in ``data_dir``.

    ``store_root`` is a shared folder for stored stages; ``"auto"`` uses the
    session's checkpoint folder and ``None`` stores nothing. A stored stage belongs to
    the state of the files that it was made from: when a table changes, the stages that
    depend on it are computed anew, and all others are used again.

    ``cache_log`` is a folder of lookup-cache rows appended by earlier runs; they
    join the given cache table. ``"auto"`` uses this input's folder under the one
    that the session setting ``careatlas.cacheLog`` names, or none without it.

    ``elsewhere`` names another file or folder for some of the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        scope: Scope = TEXAS,
        settings: Settings = Settings(),
        store_root: str | None = "auto",
        cache_log: str | None = "auto",
        elsewhere: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = TableSet(spark, data_dir, elsewhere=elsewhere)
        self.scope = scope
        self.settings = settings
        folder = qualified(spark, data_dir)
        if cache_log == "auto":
            logs = spark.conf.get("careatlas.cacheLog", None)
            cache_log = f"{logs.rstrip('/')}/{path_key(folder)}" if logs else None
        self.cache_log = cache_log
        root = default_store_root(spark) if store_root == "auto" else store_root
        self.store_root = root
        self.stages = StageStore(spark, f"{root}/stages" if root else None)
        self.snapshot_root = f"{root}/snapshots/{path_key(qualified(spark, self.tables.path('acs_county')))}" if root else None
        self._memo: dict[str, DataFrame] = {}
        self._keys: dict[str, str] = {}

    # ----------------------------------------------------------- plumbing
    @property
    def keys(self) -> list[str]:
        """Grouping keys of provider-level work: state code, and release if split."""
        return ["state_code", "processing_date"] if self.settings.by_release else ["state_code"]

    @cached_property
    def _inputs(self) -> dict[str, str]:
        """The state of every table's files and of the cache log."""
        paths = {name: self.tables.path(name) for name in schemas.TABLES}
        return file_digests(self.spark, paths | ({"cache_log": self.cache_log} if self.cache_log else {}))

    @cached_property
    def run_store(self) -> StageStore:
        """Reports and other outputs that belong to the state of all inputs."""
        key = run_key(self.scope, self.settings, sorted(self._inputs.items()))
        return StageStore(self.spark, f"{self.store_root}/runs/{key}" if self.store_root else None)

    def _state(self, name: str) -> str:
        """What stands for a table, stage or setting in the names of stored stages."""
        if name in STAGE_INPUTS:
            if name not in self._keys:
                self._keys[name] = run_key(name, self.scope, *map(self._state, STAGE_INPUTS[name]))
            return self._keys[name]
        return str(getattr(self.settings, name)) if hasattr(self.settings, name) else self._inputs.get(name, "")

    def stored_name(self, name: str) -> str:
        """The folder of a stage under ``stages``."""
        return f"{name}-{self._state(name)}"

    def stored(self, name: str) -> bool:
        return self.stages.root is not None and self.stages.has(self.stored_name(name))

    def stage(self, name: str) -> DataFrame:
        """The stored copy of stage ``name`` if present, else its lazy plan."""
        if name not in self._memo:
            self._memo[name] = self.stages.read(self.stored_name(name)) if self.stored(name) else self._builders()[name]()
        return self._memo[name]

    def materialize(self, name: str) -> DataFrame:
        """Write stage ``name`` unless stored, and return the stored rows."""
        if self.stages.root is None:
            return self.stage(name)
        if self.stored(name):
            self._memo[name] = self.stages.read(self.stored_name(name))
        else:
            self._memo[name] = self.stages.write(self.stored_name(name), self._builders()[name]())
        return self._memo[name]

    def _builders(self) -> dict[str, Callable[[], DataFrame]]:
        return {
            "states": self._states,
            "snf_rows": self._snf_rows,
            "snf_clean": self._snf_clean,
            "snf_points": self._snf_points,
            "county_crosswalk": self._crosswalk,
            "county_centres": self._centres,
            "alias_names": self._aliases,
            "snf_geocoded": self._snf_geocoded,
            "hha_rows": self._hha_rows,
            "hha_clean": self._hha_clean,
            "zcta_relationship": self._zcta_relationship,
            "zcta_areas": self._zcta_areas,
            "reply_candidates": self._reply_candidates,
            "reply_primary": self._reply_primary,
            "cache_rows": self._cache_rows,
            "cache_latest": self._cache_latest,
            "hha_geocoded": self._hha_geocoded,
            "county_supply": self._county_supply,
            "county_spine": self._spine,
            "acs_snapshot": self._acs,
            "county_merged": self._merged,
            "county_metrics": self._metrics,
        }

    # ------------------------------------------------------------- states
    def _states(self) -> DataFrame:
        return geography.state_list(self.tables["fips_codes"])

    def _scope_rows(self, rows: DataFrame) -> DataFrame:
        if self.scope.all_states:
            rows = standardize.attach_states(rows, self.stage("states"))
        else:
            rows = standardize.filter_state(rows, self.scope.state, self.scope.state_code)
        if self.settings.by_release:
            rows = rows.withColumn("processing_date", trim_space("processing_date")).filter(
                F.col("processing_date").isNotNull()
            )
        return rows

    def _carry(self) -> tuple[str, ...]:
        return ("processing_date",) if self.settings.by_release else ()

    # -------------------------------------------------------- facilities
    def _snf_rows(self) -> DataFrame:
        raw = self.tables.as_text("snf_registry")
        return self._scope_rows(standardize.standardize_snf(raw, carry=self._carry()))

    def _snf_clean(self) -> DataFrame:
        return standardize.dedup_first(self.stage("snf_rows"), [*self.keys, "ccn"], SNF_ORDER)

    def _snf_points(self) -> DataFrame:
        """Where facilities of any state and release are: distinct coordinates."""
        raw = standardize.clean_column_names(self.tables.as_text("snf_registry"))
        picked = raw.select(*standardize.resolve_columns(raw, {c: standardize.SNF_COLUMNS[c] for c in ("latitude", "longitude")}))
        return distance.with_coordinates(picked).distinct()

    def _crosswalk(self) -> DataFrame:
        return geography.county_crosswalk(self.tables["county_boundaries"], self.scope.state_code)

    def _centres(self) -> DataFrame:
        return distance.county_centres(self.tables["county_boundaries"], self.scope.state_code)

    def _aliases(self) -> DataFrame:
        return geography.normalized_aliases(self.tables["county_aliases"])

    def _snf_geocoded(self) -> DataFrame:
        return geography.assign_county_by_name(
            self.stage("snf_clean"), self.stage("county_crosswalk"), self.stage("alias_names")
        )

    # ---------------------------------------------------------- agencies
    def _hha_rows(self) -> DataFrame:
        raw = self.tables.as_text("hha_registry")
        return self._scope_rows(standardize.standardize_hha(raw, carry=self._carry()))

    def _hha_clean(self) -> DataFrame:
        return standardize.dedup_first(self.stage("hha_rows"), [*self.keys, "ccn"], HHA_ORDER)

    def _zcta_relationship(self) -> DataFrame:
        return geography.zcta_relationship(self.tables["zcta_county_rel"], self.scope.state_code)

    def _zcta_areas(self) -> DataFrame:
        areas = geography.zcta_areas(self.stage("zcta_relationship"))
        if self.scope.all_states:
            areas = areas.join(self.stage("states").select("state_code"), "state_code", "left_semi")
        return areas

    def _reply_candidates(self) -> DataFrame:
        c = geography.flatten_replies(self.tables["hud_responses"], self.scope.state_code)
        c = c.select("*", F.substring("county_geoid", 1, 2).alias("state_code"))
        if self.scope.all_states:
            c = c.join(self.stage("states").select("state_code"), "state_code", "left_semi")
        return c

    def _reply_primary(self) -> DataFrame:
        return geography.reply_primary_county(self.stage("reply_candidates"), by=["state_code"])

    def _cache_rows(self) -> DataFrame:
        cache = self.tables["hud_cache"].select(
            "zip5", "county_geoid", "hud_tot_ratio", "match_source", "retrieval_date"
        )
        if self.cache_log and path_exists(self.spark, self.cache_log):
            log = self.spark.read.schema(schemas.HUD_CACHE).parquet(self.cache_log).select(*cache.columns)
            cache = cache.unionByName(log)
        return cache

    def _cache_latest(self) -> DataFrame:
        return geography.cache_latest(self.stage("cache_rows"))

    def _hha_geocoded(self) -> DataFrame:
        agencies = geography.zip5_with_overrides(self.stage("hha_clean"))
        cached = self.stage("cache_latest") if self.settings.use_cache else None
        fresh = self.stage("reply_primary") if self.settings.use_replies else None
        return geography.assign_county_by_zip(agencies, self.stage("zcta_areas"), cached, fresh)

    # ------------------------------------------------------------- supply
    def _county_supply(self) -> DataFrame:
        return supply.county_supply(
            self.stage("snf_geocoded"), self.stage("hha_geocoded"), by=self.keys
        )

    def _spine(self) -> DataFrame:
        return geography.county_spine(self.tables["fips_codes"], self.scope.state_code)

    def _acs(self) -> DataFrame:
        year = self.settings.acs_year
        path = f"{self.snapshot_root}/acs/year={year}" if self.snapshot_root else None
        return snapshot(
            self.spark, path, lambda: demographics.acs_snapshot(self.tables["acs_county"], year)
        )

    def _merged(self) -> DataFrame:
        return supply.merge_on_spine(
            self.stage("county_spine"),
            self.stage("acs_snapshot"),
            self.stage("county_supply"),
            by=["state_code"],
        )

    def _metrics(self) -> DataFrame:
        return score(self.stage("county_merged"), ["state_code"], self.settings.min_65p)

    # ------------------------------------------------------------ helpers
    def with_state(self, df: DataFrame) -> DataFrame:
        """Add the two-letter ``state`` of each row's ``state_code``."""
        states = self.stage("states").select("state", "state_code").distinct()
        return df.join(states, "state_code", "left")


def score(merged: DataFrame, by: list[str], min_65p: int = scoring.MIN_65P) -> DataFrame:
    """Eligibility, quartile cuts within ``by``, quartile labels and tiers."""
    flagged = scoring.eligibility_flags(merged, min_65p)
    cuts = scoring.quartile_cuts(flagged, by)
    labelled = scoring.label_quartiles(flagged, cuts, by)
    return scoring.preparedness_tiers(labelled, min_65p)


METRICS_COLUMNS = (
    *supply.MERGED_COLUMNS,
    "aging_share",
    "eligible_for_rate",
    "zero_provider_eligible",
    "provider_density_quartile",
    "preparedness_gap_q1",
    "preparedness_4cat",
)

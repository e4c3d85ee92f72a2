"""Comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "hha_registry", "snf_registry", "hud_responses", "hud_cache", "county_boundaries",
    "fips_codes", "zcta_county_rel", "acs_county", "county_aliases",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """NaN stays apart from NULL."""
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return bytes(v) if isinstance(v, (bytearray, memoryview)) else v


def _plain_rows(rows) -> list[tuple]:
    return [tuple(map(_plain, row)) for row in rows]


def _key(row: tuple):
    return tuple((v is None, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    for x, y in zip(a, b):
        for i, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)) or isinstance(v, float) and isinstance(u, (float, int)):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-12):
                    return False, f"column {i}: {x} vs {y}"
            elif u != v:
                return False, f"column {i}: {x} vs {y}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return _plain_rows(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return _plain_rows(con.execute(sql).fetchall())

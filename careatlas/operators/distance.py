"""Distances between counties and facilities on the sphere.

Points are dealt to the cells of cubic grids laid through the whole Earth, so cells
are equally wide everywhere: nothing narrows towards the poles or ends at a date line.
A point closer than a cell's width always lies in the same cell or one of its 26 neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StructType

from careatlas.functions.text import trim_space

EARTH_KM = 6371.0

# The nearest point is sought in grids of growing width: the first has cells of WIDTH_KM, each
# next one has cells twice as wide, and the last spans the Earth.
WIDTH_KM = 10.0
LEVELS = 12

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


# -------------------------------------------------------------------- points
def _rings(shape: bytes) -> Iterator[tuple[np.ndarray, int]]:
    """Every ring of a well-known-binary polygon or multipolygon: its points (x, y), and 1, or -1 for a hole."""
    at, polygons = 0, 1
    while polygons:
        order = "little" if shape[at] else "big"
        kind, parts = (int.from_bytes(shape[i:i + 4], order) for i in (at + 1, at + 5))
        at += 9
        if kind == 6:
            polygons = parts
            continue
        if kind != 3:
            raise ValueError(f"a geometry of type {kind} is no polygon")
        for part in range(parts):
            n = int.from_bytes(shape[at:at + 4], order)
            points = np.frombuffer(shape, "<f8" if order == "little" else ">f8", 2 * n, at + 4)
            yield points.reshape(n, 2), -1 if part else 1
            at += 4 + 16 * n
        polygons -= 1


def polygon_centre(shape: bytes) -> tuple[float, float]:
    """The centre of area (x, y) of a polygon, taking coordinates as those of a plane.

    Holes aren't area, whichever way their points run. A shape without area has the mean of its points.
    """
    rings = list(_rings(shape))
    origin = rings[0][0][0]
    area, moment = 0.0, np.zeros(2)
    for points, sign in rings:
        a = points - origin
        b = np.roll(a, -1, axis=0)
        cross = a[:, 0] * b[:, 1] - b[:, 0] * a[:, 1]
        sign *= np.sign(cross.sum())
        area += sign * cross.sum() / 2
        moment += sign * cross @ (a + b) / 6
    x, y = origin + moment / area if area else np.concatenate([points for points, _ in rings]).mean(axis=0)
    return float(x), float(y)


@pandas_udf(StructType().add("longitude", DoubleType()).add("latitude", DoubleType()))
def _centre(shapes: pd.Series) -> pd.DataFrame:
    found = [(None, None) if s is None else polygon_centre(s) for s in shapes]
    return pd.DataFrame(found, columns=["longitude", "latitude"], dtype=float)


def county_centres(boundaries: DataFrame, state_code: str | None = None) -> DataFrame:
    """``county_geoid, county_name, latitude, longitude`` of every county; NULL without a geometry."""
    if state_code is not None:
        boundaries = boundaries.filter(F.col("STATEFP") == state_code)
    centres = boundaries.select(F.col("GEOID").alias("county_geoid"), F.col("NAME").alias("county_name"), _centre("geometry").alias("centre"))
    return centres.select("county_geoid", "county_name", "centre.latitude", "centre.longitude")


def degrees(text: str, limit: float) -> Column:
    """A coordinate as a number; NULL unless it is a decimal number within ``limit`` and not 0, which stands for unknown."""
    value = F.when(trim_space(text).rlike(_NUMBER), trim_space(text).cast("double"))
    return F.when((value != 0) & (F.abs(value) <= limit), value)


def with_coordinates(facilities: DataFrame) -> DataFrame:
    """Facility rows whose ``latitude`` and ``longitude`` texts are usable, with both as numbers."""
    numbers = facilities.withColumns({"latitude": degrees("latitude", 90), "longitude": degrees("longitude", 180)})
    return numbers.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


# ------------------------------------------------------------------ distances
def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """The shortest way over the sphere between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))
    chord = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def _cells(points: DataFrame, width: float, levels: Column, neighbours: bool = False) -> DataFrame:
    """``points`` with the ``cell`` of each level's grid, and with ``neighbours`` also the 26 around it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    leveled = points.select(*points.columns, *[(EARTH_KM / width * c).alias(f"_{axis}") for axis, c in zip("xyz", place)], F.explode(levels).alias("_level"))
    own = [F.floor(F.col(f"_{axis}") / F.pow(F.lit(2.0), F.col("_level"))).alias(f"_{axis}") for axis in "xyz"]
    steps = product((-1, 0, 1), repeat=3) if neighbours else [(0, 0, 0)]
    around = F.array(*[F.struct("_level", *[(F.col(f"_{axis}") + step).alias(axis) for axis, step in zip("xyz", by)]) for by in steps])
    return leveled.select(*points.columns, "_level", *own).select(*points.columns, F.explode(around).alias("cell"))


def _pairs(centres: DataFrame, points: DataFrame) -> DataFrame:
    """Centres and points of the same cell, with their distance ``km``."""
    points = points.withColumnsRenamed({"latitude": "_latitude", "longitude": "_longitude"})
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    return centres.join(points, "cell").withColumn("km", km)


def nearest_km(centres: DataFrame, key: str, points: DataFrame) -> DataFrame:
    """``key, nearest_km``: the distance from each centre to the nearest of ``points``.

    Both sides have ``latitude`` and ``longitude``. The search looks at one point of every cell
    around a centre, on grids of growing width. The nearest of these bounds the answer, so
    all points are then compared only in cells that reach as far as this bound. Centres without
    coordinates have no row, nor has any centre if there are no points. Repeated points change nothing.
    """
    points = points.select("latitude", "longitude").distinct()
    centres = centres.select(key, "latitude", "longitude").filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    every = F.sequence(F.lit(0), F.lit(LEVELS - 1))
    samples = _cells(points, WIDTH_KM, every).groupBy("cell").agg(F.min(F.struct("latitude", "longitude")).alias("point"))
    bounds = _pairs(_cells(centres, WIDTH_KM, every, neighbours=True), samples.select("cell", "point.*"))
    bounds = bounds.groupBy(key, "latitude", "longitude").agg(F.min("km").alias("bound"))

    # The first level whose cells are wider than the bound. Straight lines through the Earth, along
    # which cells are measured, are never longer than the way over its surface.
    level = F.ceil(F.log2(F.greatest(F.col("bound") * 1.000001, F.lit(WIDTH_KM)) / WIDTH_KM)).cast("int")
    reach = _cells(bounds, WIDTH_KM, F.array(F.least(level, F.lit(LEVELS - 1))), neighbours=True)
    return _pairs(reach, _cells(points, WIDTH_KM, every)).groupBy(key).agg(F.min("km").alias("nearest_km"))


def within_km(centres: DataFrame, points: DataFrame, km: float) -> DataFrame:
    """Every centre with every point at most ``km`` away: all columns of both, and ``km``.

    Both sides have ``latitude`` and ``longitude``; the points' own aren't returned.
    """
    cells = lambda rows, neighbours: _cells(rows, km * 1.000001, F.array(F.lit(0)), neighbours)
    return _pairs(cells(centres, True), cells(points, False)).filter(F.col("km") <= km).drop("cell", "_latitude", "_longitude")


def access_within(centres: DataFrame, demographics: DataFrame, facilities: DataFrame, km: float) -> DataFrame:
    """Beds within ``km`` of each county's centre, shared with everyone else in reach.

    ``facilities`` has ``latitude, longitude, beds``; rows at the same place are one facility, with its
    largest count. A facility's beds are divided by all residents aged 65+ of the counties in its reach; each of
    these counties then adds up the ratios of its facilities. A missing or negative population counts as 0.
    """
    sites = facilities.groupBy("latitude", "longitude").agg(F.max("beds").alias("beds"))
    sites = sites.withColumn("site", F.struct("latitude", "longitude"))
    counties = centres.join(demographics.select("county_geoid", "pop_65p"), "county_geoid", "left")
    older = F.greatest(F.coalesce("pop_65p", F.lit(0.0)), F.lit(0.0)).alias("older")
    pairs = within_km(counties.select("county_geoid", "latitude", "longitude", older).filter("latitude IS NOT NULL AND longitude IS NOT NULL"), sites, km)
    served = pairs.groupBy("site").agg(F.sum("older").alias("served"))
    ratio = F.when(F.col("served") > 0, F.col("beds") / F.col("served")).otherwise(F.lit(0.0))
    reached = pairs.join(served, "site").groupBy("county_geoid").agg(F.count("site").alias("n"), F.sum(ratio).alias("ratio"))
    return counties.join(reached, "county_geoid", "left").select(
        "county_geoid", "county_name", "pop_65p", F.coalesce("n", F.lit(0).cast("bigint")).alias("facilities_in_reach"),
        (10000 * F.coalesce("ratio", F.lit(0.0))).alias("beds_per_10k_65p"))

"""Centres of areas and the search for near points, against comparing all points."""

from __future__ import annotations

import math
import random
import struct

import pytest

from careatlas.operators import distance


def polygon(*rings, order="<", kind=3):
    body = b"".join(struct.pack(f"{order}I{2 * len(r)}d", len(r), *[x for point in r for x in point]) for r in rings)
    return struct.pack(f"{order}BII", order == "<", kind, len(rings)) + body


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
HOLE = [(2, 0), (4, 0), (4, 4), (2, 4), (2, 0)]


@pytest.mark.parametrize("shape, centre", [
    (polygon(SQUARE), (2, 2)),
    (polygon(SQUARE[::-1], order=">"), (2, 2)),
    (polygon([(0, 0), (6, 0), (0, 3), (0, 0)]), (2, 1)),
    (polygon(SQUARE, HOLE), (1, 2)),
    (polygon(SQUARE, HOLE[::-1]), (1, 2)),
    (polygon([(1, 1), (3, 3), (1, 1)]), (5 / 3, 5 / 3)),
    (struct.pack("<BII", 1, 6, 2) + polygon(SQUARE) + polygon([(x + 8, y) for x, y in SQUARE], order=">"), (6, 2)),
])
def test_polygon_centre(shape, centre):
    assert distance.polygon_centre(shape) == pytest.approx(centre)


def test_other_shapes_are_refused():
    with pytest.raises(ValueError, match="no polygon"):
        distance.polygon_centre(struct.pack("<BIdd", 1, 1, 0.0, 0.0))


def plain_km(a, b):
    (p, l), (q, m) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((l - m) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def made_up_points(n, seed):
    """Points all over the Earth, many of them in one town, some near the poles and at the date line."""
    rng = random.Random(seed)
    town = [(30 + rng.random() / 50, -97 + rng.random() / 50) for _ in range(n // 2)]
    far = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(n // 4)]
    edges = [(rng.uniform(80, 90), rng.uniform(-180, 180)) for _ in range(n // 8)]
    edges += [(rng.uniform(-20, 20), rng.choice([-1, 1]) * rng.uniform(179, 180)) for _ in range(n // 8)]
    return town + far + edges


@pytest.mark.parametrize("n_points", [1, 8, 400])
def test_nearest_equals_comparing_all(spark, n_points):
    centres, points = made_up_points(160, 1), (made_up_points(400, 2) * 2)[-n_points:]
    got = distance.nearest_km(
        spark.createDataFrame([(i, *c) for i, c in enumerate(centres)] + [(-1, None, None)], "place int, latitude double, longitude double"),
        "place", spark.createDataFrame(points, "latitude double, longitude double"))
    got = {r.place: r.nearest_km for r in got.collect()}
    assert got == {i: pytest.approx(min(plain_km(c, p) for p in points), rel=1e-9, abs=1e-9) for i, c in enumerate(centres)}


def test_no_points(spark):
    centres = spark.createDataFrame([(1, 30.0, -97.0)], "place int, latitude double, longitude double")
    assert distance.nearest_km(centres, "place", centres.limit(0)).count() == 0


def test_all_points_within_a_distance(spark):
    centres, points = made_up_points(80, 3), made_up_points(160, 4)
    frame = lambda rows, name: spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"{name} int, latitude double, longitude double")
    got = distance.within_km(frame(centres, "a"), frame(points, "b"), 700)
    want = {(i, j) for i, c in enumerate(centres) for j, p in enumerate(points) if plain_km(c, p) <= 700}
    assert sorted((r.a, r.b) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("latitude, longitude, usable", [
    (" 30.5\t", "-97", True), ("+.5", "7.", True), ("0", "-97", False), ("30", "0.0", False), ("NA", "-97", False), (None, "-97", False),
    ("90.1", "5", False), ("5", "-180.5", False), ("1e1", "5", False), ("NaN", "5", False), ("90", "180", True), ("30,5", "5", False),
])
def test_usable_coordinates(spark, latitude, longitude, usable):
    rows = spark.createDataFrame([(latitude, longitude)], "latitude string, longitude string")
    assert distance.with_coordinates(rows).count() == usable

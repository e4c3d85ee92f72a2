"""County assignment operators on small hand-built tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from careatlas.operators import geography


def test_crosswalk_normalises_and_filters_state(spark):
    b = spark.createDataFrame(
        [("48001", "48", "McXxx"), ("48003", "48", "St. Xxx"), ("40001", "40", "Other")],
        "GEOID string, STATEFP string, NAME string",
    )
    out = sorted(tuple(r) for r in geography.county_crosswalk(b, "48").collect())
    assert out == [("48", "48001", "McXxx", "Mcxxx"), ("48", "48003", "St. Xxx", "St Xxx")]


def test_assign_by_name_repairs_aliases_and_keeps_unmatched(spark):
    xw = spark.createDataFrame(
        [("48", "48309", "McLennan", "Mclennan"), ("48", "48123", "DeWitt", "Dewitt")],
        "state_code string, geoid string, county_name_official string, county_name string",
    )
    aliases = geography.normalized_aliases(
        spark.createDataFrame(
            [("Mc Lennan", "McLennan"), ("De Witt", "DeWitt"), ("  ", "Nowhere")],
            "from_name string, to_name string",
        )
    )
    snf = spark.createDataFrame(
        [("1", "48", "MC LENNAN"), ("2", "48", "De Witt"), ("3", "48", ""), ("4", "48", "Nowhere Else")],
        "ccn string, state_code string, county_name string",
    )
    out = {r.ccn: (r.county_name, r.geoid) for r in geography.assign_county_by_name(snf, xw, aliases).collect()}
    assert out == {
        "1": ("Mclennan", "48309"),
        "2": ("Dewitt", "48123"),
        "3": (None, None),
        "4": ("Nowhere Else", None),
    }


def rel(spark, rows):
    return spark.createDataFrame(
        rows, "zcta5 string, county_geoid string, arealand_part double, areawater_part double"
    )


def test_zcta_areas_tie_breaks_and_shares(spark):
    r = rel(spark, [
        # land tie: more water wins
        ("75001", "48001", 10.0, 1.0), ("75001", "48003", 10.0, 5.0),
        # land and water tie: lower code wins
        ("75002", "48007", 3.0, 1.0), ("75002", "48005", 3.0, 1.0),
        # all land zero: share NULL
        ("75003", "48009", 0.0, 0.0),
        # NULL land ranks last
        ("75004", "48011", None, 9.0), ("75004", "48013", 1.0, 0.0),
        # no ZIP area: dropped
        (None, "48015", 5.0, 0.0),
    ])
    out = {r.zcta5: r for r in geography.zcta_areas(r).collect()}
    assert set(out) == {"75001", "75002", "75003", "75004"}
    assert out["75001"].county_geoid == "48003" and out["75001"].land_share_tx == 0.5
    assert out["75002"].county_geoid == "48005" and out["75002"].n_counties_tx == 2
    assert out["75003"].land_share_tx is None and out["75003"].is_multicounty_tx is False
    assert out["75004"].county_geoid == "48013" and out["75004"].land_share_tx == 1.0


def replies(spark, rows):
    return spark.createDataFrame(rows, "response_id long, http_status int, body string")


def body(results, zip_key="zip", county_key="geoid"):
    out = []
    for z, g, tot, res in results:
        item = {zip_key: z, county_key: g, "res_ratio": res, "bus_ratio": "0.1", "oth_ratio": 0.0}
        if tot is not None:
            item["tot_ratio"] = tot
        out.append(item)
    return json.dumps({"data": {"year": 2023, "results": out}})


def test_flatten_replies_edge_cases(spark):
    # Made-up lookup replies: good, aliased keys, empty, missing results, truncated, error.
    r = replies(spark, [
        (1, 200, body([("75001", "48001", "0.6", 0.5), ("75001", "40001", 0.4, 0.5)])),
        (2, 200, body([("501", "48003", None, "n/a")], zip_key="ZIP", county_key="GEOID")),
        (3, 200, json.dumps({"data": {"results": []}})),
        (4, 200, json.dumps({"data": {"input": "x"}})),
        (5, 200, '{"data": {"results": [{"zip": "7500'),
        (6, 429, json.dumps({"error": {"code": 429}})),
        (7, 200, json.dumps({"data": {"results": [{"zipcode": "75009", "geoid": 48011, "tot_ratio": 1}]}})),
    ])
    out = sorted(tuple(x) for x in geography.flatten_replies(r, "48").collect())
    assert out == [
        (1, "75001", "48001", 0.5, 0.1, 0.0, 0.6),
        (2, "00501", "48003", None, 0.1, 0.0, None),
        (7, "75009", "48011", None, None, None, 1.0),
    ]


def test_flatten_uses_one_zip_key_per_reply(spark):
    # A made-up reply whose results spell the ZIP key two ways.
    mixed = json.dumps({"data": {"results": [
        {"ZIP": "75001", "geoid": "48001", "tot_ratio": 0.5},
        {"zip": "75002", "geoid": "48003", "tot_ratio": 0.5},
    ]}})
    out = geography.flatten_replies(replies(spark, [(1, 200, mixed)]), "48").collect()
    # "zip" comes first in preference, so the element spelled "ZIP" has no ZIP.
    assert [(r.zip5, r.county_geoid) for r in out] == [("75002", "48003")]


def test_reply_primary_county_order(spark):
    c = spark.createDataFrame(
        [
            ("75001", "48003", 0.5, 0.1), ("75001", "48001", 0.5, 0.1),
            ("75002", "48005", None, 0.9), ("75002", "48007", 0.2, None),
            ("75003", "48009", 0.3, 0.2), ("75003", "48011", 0.3, 0.4),
        ],
        "zip5 string, county_geoid string, tot_ratio double, res_ratio double",
    )
    out = {r.zip5: r.county_geoid for r in geography.reply_primary_county(c).collect()}
    assert out == {"75001": "48001", "75002": "48007", "75003": "48011"}


def test_cache_latest_normalises_and_keeps_newest(spark):
    cache = spark.createDataFrame(
        [
            ("1234", "48001", "0.5", "hud_usps_api", "2024-01-01"),
            ("01234-9999", "48003", "0.7", "hud_usps_api", "2024-02-01"),
            ("01234", "48003", "0.7", "hud_usps_api", "2024-02-01"),
            ("75001", "48005", None, "hud_usps_api", "2024-03-01"),
            ("75001", "48005", "0.2", "hud_usps_api", "2024-03-01"),
            ("abc", "48007", "0.1", "hud_usps_api", "2024-03-01"),
        ],
        "zip5 string, county_geoid string, hud_tot_ratio string, match_source string, retrieval_date string",
    )
    out = {r.zip5: (r.county_geoid, r.hud_tot_ratio) for r in geography.cache_latest(cache).collect()}
    assert out == {"01234": ("48003", "0.7"), "75001": ("48005", "0.2")}


def test_cascade_outcomes_and_pending(spark):
    # Made-up agencies and lookup tables covering each tier and the unmatched cases.
    agencies = spark.createDataFrame(
        [("1", "48", "75001"), ("2", "48", "75002"), ("3", "48", "75003"), ("4", "48", "75004"), ("5", "48", None)],
        "ccn string, state_code string, zip5 string",
    )
    areas = spark.createDataFrame(
        [("48", "75001", "48001", 0.9, 2, True), ("48", None, "48099", 1.0, 1, False)],
        "state_code string, zcta5 string, county_geoid string, land_share_tx double, n_counties_tx long, is_multicounty_tx boolean",
    )
    cached = spark.createDataFrame([("75001", "48091"), ("75002", "48003")], "zip5 string, county_geoid string")
    fresh = spark.createDataFrame(
        [("48", "75002", "48093"), ("48", "75003", "48005")], "state_code string, zip5 string, county_geoid string"
    )
    out = {r.ccn: r for r in geography.assign_county_by_zip(agencies, areas, cached, fresh).collect()}
    assert (out["1"].county_geoid, out["1"].match_method, out["1"].n_counties_tx) == ("48001", "census_zcta", 2)
    assert (out["2"].county_geoid, out["2"].match_method) == ("48003", "hud_usps_cached")
    assert (out["3"].county_geoid, out["3"].match_method, out["3"].land_share_tx) == ("48005", "hud_usps", None)
    assert (out["4"].county_geoid, out["4"].match_method, out["4"].is_multicounty_tx) == (None, None, False)
    assert (out["5"].county_geoid, out["5"].match_method) == (None, None)
    geo = geography.assign_county_by_zip(agencies, areas, cached, None)
    assert sorted(r.zip5 for r in geography.pending_zips(geo).collect()) == ["75003", "75004"]


def test_zip5_override_for_known_record(spark):
    # Made-up agency rows shaped like the one known bad record, and one without an address.
    df = spark.createDataFrame(
        [("TX", "Texarkana", "3505  Summerhill Rd", "75502"), ("TX", "Texarkana", None, "75502")],
        "state string, city string, address string, zip string",
    )
    out = [r.zip5 for r in geography.zip5_with_overrides(df).orderBy(F.col("address").asc_nulls_last()).collect()]
    assert out == ["75503", "75502"]


def test_spine_distinct(spark):
    fips = spark.createDataFrame(
        [("TX", "48", "001", "A County"), ("TX", "48", "001", "A County"), ("OK", "40", "001", "B County")],
        "state string, state_code string, county_code string, county string",
    )
    out = [tuple(r) for r in geography.county_spine(fips, "48").collect()]
    assert out == [("48", "48001", "A County")]

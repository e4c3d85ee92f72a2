"""Reference SQL (DuckDB dialect) for the published jobs.

Each constant restates one job's result as plain SQL over the input tables,
registered as views under their names. The tests run both and compare, so
the Spark plans and the SQL act as two independent readings of the same
rules. The statements share one chain of common table expressions; a final
``SELECT`` picks the job's rows.
"""

from __future__ import annotations

# Unicode white space for RE2: ASCII \s, separators, NEL and vertical tab.
_WS = r"[\s\p{Z}\x{85}\x{0B}]+"


def _squish(x: str) -> str:
    return f"trim(regexp_replace({x}, '{_WS}', ' ', 'g'))"


def _clean(x: str) -> str:
    s = _squish(x)
    return f"(CASE WHEN {s} IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE {s} END)"


def _digits(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


def _zip5_first_run(x: str) -> str:
    return f"nullif(regexp_extract({x}, '[0-9]{{5}}'), '')"


def _zip5_format(x: str) -> str:
    return f"lpad(nullif({_digits(x)}, ''), 5, '0')"


def _title(x: str) -> str:
    words = "array_to_string(list_transform(string_split(p, ' '), lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ')"
    return f"array_to_string(list_transform(string_split({x}, '-'), lambda p: {words}), '-')"


def _norm(x: str, empty_to_null: bool = True) -> str:
    s = f"lower({x})"
    s = f"replace({s}, '.', '')"
    s = f"regexp_replace({s}, '\\b(county|cnty)\\b', '', 'g')"
    s = _title(_squish(s))
    return f"nullif({s}, '')" if empty_to_null else s


def _nl(cols: list[str]) -> str:
    return ", ".join(f"{c} NULLS LAST" for c in cols)


def _chain(states: str, release: bool = False, year: int | None = 2023) -> str:
    """The shared CTE chain; ``states`` selects (state, state_code) rows."""
    rel = ", processing_date" if release else ""
    rel_sel = f", regexp_replace(processing_date, '^{_WS}|{_WS}$', '', 'g') AS processing_date" if release else ""
    rel_filter = "AND processing_date IS NOT NULL" if release else ""
    snf_order = _nl(["provider_name", "state", "county_raw", "city", "zip", "latitude", "longitude", "county_name"])
    hha_order = _nl(["provider_name", "state", "address", "city", "zip", "phone"])
    if year is None:
        years = "SELECT DISTINCT CAST(acs_year AS INTEGER) AS acs_year FROM acs_county"
    else:
        years = f"SELECT CAST({int(year)} AS INTEGER) AS acs_year"
    return f"""
WITH states AS ({states}),
snf_raw AS (
  SELECT {_clean('cms_certification_number_ccn')} AS ccn_raw, {_clean('provider_name')} AS provider_name,
         {_clean('state')} AS state_raw, {_clean('county_parish')} AS county_raw, {_clean('city_town')} AS city,
         {_clean('zip_code')} AS zip_raw, {_clean('latitude')} AS latitude, {_clean('longitude')} AS longitude{rel_sel}
  FROM snf_registry),
snf_std AS (
  SELECT nullif({_digits('ccn_raw')}, '') AS ccn, provider_name, upper(state_raw) AS state, county_raw, city,
         {_zip5_first_run('zip_raw')} AS zip, latitude, longitude, {_norm('county_raw', False)} AS county_name{rel}
  FROM snf_raw),
snf_rows AS (SELECT s.*, st.state_code FROM snf_std s JOIN states st ON s.state = st.state WHERE true {rel_filter}),
snf_clean AS (
  SELECT * FROM snf_rows
  QUALIFY row_number() OVER (PARTITION BY state_code{rel}, ccn ORDER BY {snf_order}) = 1),
xw AS (
  SELECT STATEFP AS state_code, GEOID AS geoid, NAME AS county_name_official, {_norm('NAME')} AS county_name
  FROM county_boundaries WHERE STATEFP IN (SELECT state_code FROM states)),
al AS (
  SELECT alias_from, min(alias_to) AS alias_to
  FROM (SELECT {_norm('from_name')} AS alias_from, {_norm('to_name')} AS alias_to FROM county_aliases)
  WHERE alias_from IS NOT NULL AND alias_to IS NOT NULL GROUP BY alias_from),
snf_named AS (
  SELECT c.* REPLACE (coalesce(al.alias_to, {_norm('c.county_name')}) AS county_name)
  FROM snf_clean c LEFT JOIN al ON {_norm('c.county_name')} = al.alias_from),
snf_geo AS (
  SELECT n.*, x.geoid, x.county_name_official
  FROM snf_named n LEFT JOIN xw x ON n.state_code = x.state_code AND n.county_name = x.county_name),
hha_raw AS (
  SELECT {_clean('cms_certification_number_ccn')} AS ccn_raw, {_clean('provider_name')} AS provider_name,
         {_clean('state')} AS state_raw, {_clean('address')} AS address, {_clean('city_town')} AS city,
         {_clean('zip')} AS zip_raw, {_clean('telephone_number')} AS phone_raw{rel_sel}
  FROM hha_registry),
hha_std AS (
  SELECT nullif({_digits('ccn_raw')}, '') AS ccn, provider_name, upper(state_raw) AS state, address, city,
         {_zip5_first_run('zip_raw')} AS zip, {_digits('phone_raw')} AS phone{rel}
  FROM hha_raw),
hha_rows AS (SELECT s.*, st.state_code FROM hha_std s JOIN states st ON s.state = st.state WHERE true {rel_filter}),
hha_clean AS (
  SELECT * FROM hha_rows
  QUALIFY row_number() OVER (PARTITION BY state_code{rel}, ccn ORDER BY {hha_order}) = 1),
rel_rows AS (
  SELECT CAST(GEOID_ZCTA5_20 AS VARCHAR) AS zcta5, CAST(GEOID_COUNTY_20 AS VARCHAR) AS county_geoid,
         CAST(AREALAND_PART AS DOUBLE) AS arealand_part, CAST(AREAWATER_PART AS DOUBLE) AS areawater_part
  FROM zcta_county_rel WHERE substr(GEOID_COUNTY_20, 1, 2) IN (SELECT state_code FROM states)),
rel_ranked AS (
  SELECT *, substr(county_geoid, 1, 2) AS state_code,
         row_number() OVER (PARTITION BY substr(county_geoid, 1, 2), zcta5
                            ORDER BY arealand_part DESC NULLS LAST, areawater_part DESC NULLS LAST, county_geoid) AS rn,
         sum(arealand_part) OVER (PARTITION BY substr(county_geoid, 1, 2), zcta5) AS land_total,
         count(*) OVER (PARTITION BY substr(county_geoid, 1, 2), zcta5) AS n_rows
  FROM rel_rows WHERE zcta5 IS NOT NULL),
areas AS (
  SELECT state_code, zcta5, county_geoid,
         CASE WHEN land_total > 0 THEN arealand_part / land_total END AS land_share_tx,
         CAST(n_rows AS BIGINT) AS n_counties_tx, n_rows > 1 AS is_multicounty_tx
  FROM rel_ranked WHERE rn = 1),
rep AS (
  SELECT response_id, json_extract(body, '$.data.results') AS res
  FROM hud_responses WHERE http_status = 200 AND json_valid(body)),
rep_el AS (
  SELECT response_id, unnest(from_json(res, '["JSON"]')) AS e FROM rep WHERE json_type(res) = 'ARRAY'),
rep_keys AS (
  SELECT response_id,
         CASE WHEN bool_or(list_contains(json_keys(e), 'zip')) THEN 'zip'
              WHEN bool_or(list_contains(json_keys(e), 'ZIP')) THEN 'ZIP'
              WHEN bool_or(list_contains(json_keys(e), 'zipcode')) THEN 'zipcode'
              WHEN bool_or(list_contains(json_keys(e), 'zip_code')) THEN 'zip_code' END AS zk,
         CASE WHEN bool_or(list_contains(json_keys(e), 'geoid')) THEN 'geoid'
              WHEN bool_or(list_contains(json_keys(e), 'GEOID')) THEN 'GEOID' END AS ck
  FROM rep_el WHERE json_type(e) = 'OBJECT' GROUP BY response_id),
cand_all AS (
  SELECT el.response_id,
         {_zip5_format("CASE k.zk WHEN 'zip' THEN json_extract_string(el.e, '$.zip') WHEN 'ZIP' THEN json_extract_string(el.e, '$.ZIP') WHEN 'zipcode' THEN json_extract_string(el.e, '$.zipcode') WHEN 'zip_code' THEN json_extract_string(el.e, '$.zip_code') END")} AS zip5,
         CASE k.ck WHEN 'geoid' THEN json_extract_string(el.e, '$.geoid') WHEN 'GEOID' THEN json_extract_string(el.e, '$.GEOID') END AS county_geoid,
         TRY_CAST(json_extract_string(el.e, '$.res_ratio') AS DOUBLE) AS res_ratio,
         TRY_CAST(json_extract_string(el.e, '$.bus_ratio') AS DOUBLE) AS bus_ratio,
         TRY_CAST(json_extract_string(el.e, '$.oth_ratio') AS DOUBLE) AS oth_ratio,
         TRY_CAST(json_extract_string(el.e, '$.tot_ratio') AS DOUBLE) AS tot_ratio
  FROM rep_el el JOIN rep_keys k USING (response_id)),
cand AS (
  SELECT *, substr(county_geoid, 1, 2) AS state_code FROM cand_all
  WHERE zip5 IS NOT NULL AND county_geoid IS NOT NULL AND substr(county_geoid, 1, 2) IN (SELECT state_code FROM states)
),
hud_primary AS (
  SELECT state_code, zip5, county_geoid, tot_ratio, res_ratio FROM cand
  QUALIFY row_number() OVER (PARTITION BY state_code, zip5
                             ORDER BY tot_ratio DESC NULLS LAST, res_ratio DESC NULLS LAST, county_geoid) = 1),
cache_norm AS (
  SELECT {_zip5_format('zip5')} AS zip5, county_geoid, hud_tot_ratio, retrieval_date FROM hud_cache),
cache_latest AS (
  SELECT * FROM cache_norm WHERE zip5 IS NOT NULL AND county_geoid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY zip5 ORDER BY retrieval_date DESC, county_geoid, hud_tot_ratio NULLS LAST) = 1),
hha_z AS (
  SELECT c.* EXCLUDE (z5), c.zip AS zip_raw,
         CASE WHEN c.state = 'TX' AND upper(c.city) = 'TEXARKANA' AND regexp_matches(upper(c.address), '3505\\s+SUMMERHILL')
                   AND c.z5 = '75502' THEN '75503' ELSE c.z5 END AS zip5
  FROM (SELECT *, {_zip5_format('zip')} AS z5 FROM hha_clean) c),
hha_geo_census_cache AS (
  SELECT h.*, coalesce(a.county_geoid, cl.county_geoid) AS county_geoid
  FROM hha_z h LEFT JOIN areas a ON h.state_code = a.state_code AND h.zip5 = a.zcta5
  LEFT JOIN cache_latest cl ON h.zip5 = cl.zip5),
hha_geo AS (
  SELECT h.*, coalesce(a.county_geoid, cl.county_geoid, hp.county_geoid) AS county_geoid,
         a.land_share_tx, a.n_counties_tx, coalesce(a.is_multicounty_tx, false) AS is_multicounty_tx,
         CASE WHEN a.county_geoid IS NOT NULL THEN 'census_zcta'
              WHEN cl.county_geoid IS NOT NULL THEN 'hud_usps_cached'
              WHEN hp.county_geoid IS NOT NULL THEN 'hud_usps' END AS match_method
  FROM hha_z h LEFT JOIN areas a ON h.state_code = a.state_code AND h.zip5 = a.zcta5
  LEFT JOIN cache_latest cl ON h.zip5 = cl.zip5
  LEFT JOIN hud_primary hp ON h.state_code = hp.state_code AND h.zip5 = hp.zip5),
prov AS (
  SELECT state_code{rel}, geoid AS county_geoid, 'snf' AS ptype, ccn FROM snf_geo
  UNION ALL SELECT state_code{rel}, county_geoid, 'hha' AS ptype, ccn FROM hha_geo),
supply AS (
  SELECT state_code{rel}, county_geoid,
         CAST(count(DISTINCT ccn) FILTER (WHERE ptype = 'hha') AS BIGINT) AS hha_n,
         CAST(count(DISTINCT ccn) FILTER (WHERE ptype = 'snf') AS BIGINT) AS snf_n,
         CAST(count(DISTINCT ccn) FILTER (WHERE ptype = 'hha') + count(DISTINCT ccn) FILTER (WHERE ptype = 'snf') AS BIGINT) AS providers_total
  FROM prov WHERE county_geoid IS NOT NULL AND county_geoid <> '' GROUP BY ALL),
spine AS (
  SELECT DISTINCT state_code, state_code || county_code AS county_geoid, county AS county_name
  FROM fips_codes WHERE state_code IN (SELECT state_code FROM states)),
years AS ({years}),
acs AS (
  SELECT CAST(acs_year AS INTEGER) AS acs_year, GEOID AS county_geoid, TRY_CAST(DP05_0001E AS DOUBLE) AS total_pop,
         TRY_CAST(DP05_0024E AS DOUBLE) AS pop_65p
  FROM acs_county WHERE acs_year IN (SELECT acs_year FROM years)),
spine_years AS (SELECT s.*, y.acs_year FROM spine s, years y),
merged AS (
  SELECT s.state_code, s.acs_year, s.county_geoid, s.county_name, a.total_pop, a.pop_65p,
         coalesce(p.hha_n, 0) AS hha_n, coalesce(p.snf_n, 0) AS snf_n, coalesce(p.providers_total, 0) AS providers_total,
         CASE WHEN a.pop_65p > 0 THEN coalesce(p.providers_total, 0) / a.pop_65p * 10000 END AS providers_per_10k_65p,
         CASE WHEN a.pop_65p > 0 THEN coalesce(p.hha_n, 0) / a.pop_65p * 10000 END AS hha_per_10k_65p,
         CASE WHEN a.pop_65p > 0 THEN coalesce(p.snf_n, 0) / a.pop_65p * 10000 END AS snf_per_10k_65p
  FROM spine_years s LEFT JOIN acs a ON s.county_geoid = a.county_geoid AND s.acs_year = a.acs_year
  LEFT JOIN (SELECT state_code, county_geoid, hha_n, snf_n, providers_total FROM supply) p
         ON s.state_code = p.state_code AND s.county_geoid = p.county_geoid),
flagged AS (
  SELECT *, CASE WHEN total_pop > 0 THEN pop_65p / total_pop END AS aging_share,
         coalesce(pop_65p >= 1000, false) AS eligible_for_rate,
         coalesce(pop_65p >= 1000, false) AND providers_total = 0 AS zero_provider_eligible
  FROM merged),
cuts AS (
  SELECT state_code, acs_year,
         quantile_cont(providers_per_10k_65p, 0.25) FILTER (WHERE eligible_for_rate) AS q1,
         quantile_cont(providers_per_10k_65p, 0.5) FILTER (WHERE eligible_for_rate) AS q2,
         quantile_cont(providers_per_10k_65p, 0.75) FILTER (WHERE eligible_for_rate) AS q3
  FROM flagged GROUP BY state_code, acs_year),
quartiled AS (
  SELECT f.*, CASE WHEN NOT f.eligible_for_rate THEN NULL
                   WHEN f.providers_per_10k_65p <= c.q1 THEN 'Q1 (Lowest)'
                   WHEN f.providers_per_10k_65p <= c.q2 THEN 'Q2'
                   WHEN f.providers_per_10k_65p <= c.q3 THEN 'Q3'
                   ELSE 'Q4 (Highest)' END AS provider_density_quartile
  FROM flagged f LEFT JOIN cuts c ON f.state_code = c.state_code AND f.acs_year = c.acs_year),
metrics AS (
  SELECT *,
         CASE WHEN zero_provider_eligible THEN 'Zero providers (≥1,000 residents age 65+)'
              WHEN eligible_for_rate AND gap AND providers_total > 0 THEN 'Low density (lowest quartile, >0 providers)'
              WHEN eligible_for_rate AND NOT gap THEN 'Higher capacity (upper 75%)'
              ELSE 'Not ranked (<1,000 residents age 65+)' END AS preparedness_4cat
  FROM (SELECT *, CASE WHEN provider_density_quartile IS NULL THEN NULL
                       ELSE provider_density_quartile = 'Q1 (Lowest)' END AS gap FROM quartiled)),
points AS (
  SELECT *, CASE WHEN zero_provider_eligible THEN 'Zero providers (eligible)'
                 WHEN eligible_for_rate AND gap THEN 'Low density (Q1)'
                 WHEN eligible_for_rate AND NOT gap THEN 'Higher capacity (Q2–Q4)'
                 ELSE 'Not ranked' END AS point_group
  FROM metrics
  WHERE aging_share IS NOT NULL AND NOT isnan(aging_share) AND NOT isinf(aging_share)
    AND providers_per_10k_65p IS NOT NULL AND NOT isnan(providers_per_10k_65p) AND NOT isinf(providers_per_10k_65p)),
bounds AS (
  SELECT state_code, acs_year, quantile_cont(aging_share, 0.02) AS p02, quantile_cont(aging_share, 0.98) AS p98,
         quantile_cont(providers_per_10k_65p, 0.95) AS p95
  FROM points GROUP BY state_code, acs_year),
trimmed AS (
  SELECT p.* FROM points p JOIN bounds b ON p.state_code = b.state_code AND p.acs_year = b.acs_year
  WHERE p.aging_share >= greatest(0.0, b.p02) AND p.aging_share <= least(1.0, b.p98)
    AND p.providers_per_10k_65p >= 0 AND p.providers_per_10k_65p <= b.p95)
"""


TEXAS_STATES = "SELECT 'TX' AS state, '48' AS state_code"
ALL_STATES = "SELECT DISTINCT state, state_code FROM fips_codes"

_TX = _chain(TEXAS_STATES)
_ALL = _chain(ALL_STATES)

SNF_COLS = "ccn, provider_name, state, county_raw, city, zip, latitude, longitude, county_name"
HHA_COLS = "ccn, provider_name, state, address, city, zip, phone"
MERGED_COLS = (
    "county_geoid, county_name, total_pop, pop_65p, hha_n, snf_n, providers_total, "
    "providers_per_10k_65p, hha_per_10k_65p, snf_per_10k_65p"
)
METRICS_COLS = (
    MERGED_COLS + ", aging_share, eligible_for_rate, zero_provider_eligible, provider_density_quartile, "
    "gap AS preparedness_gap_q1, preparedness_4cat"
)
POINT_COLS = (
    "county_geoid, county_name, aging_share, providers_per_10k_65p, eligible_for_rate, point_group, "
    "CAST(CASE point_group WHEN 'Zero providers (eligible)' THEN 1 WHEN 'Low density (Q1)' THEN 2 "
    "WHEN 'Higher capacity (Q2–Q4)' THEN 3 ELSE 4 END AS INTEGER) AS group_order"
)


def _pct(num: str, den: str, digits: int) -> str:
    f = 10**digits
    return f"CASE WHEN {den} > 0 THEN round_even(100 * {num} / {den} * {f}, 0) / {f} END"


SNF_INGEST_SQL = _TX + f"SELECT {SNF_COLS} FROM snf_clean"
HHA_INGEST_SQL = _TX + f"SELECT {HHA_COLS} FROM hha_clean"
SNF_INGEST_PROFILE_SQL = _TX + """
SELECT count(*) AS rows, count(DISTINCT ccn) AS facilities_distinct_ccn,
       count(*) FILTER (WHERE ccn IS NULL OR ccn = '') AS missing_ccn,
       count(*) FILTER (WHERE county_name IS NULL OR county_name = '') AS missing_county,
       count(*) FILTER (WHERE zip IS NULL OR zip = '') AS missing_zip
FROM snf_rows"""
HHA_INGEST_PROFILE_SQL = _TX + """
SELECT count(*) AS rows, count(DISTINCT ccn) AS agencies_distinct_ccn,
       count(*) FILTER (WHERE ccn IS NULL OR ccn = '') AS missing_ccn,
       count(*) FILTER (WHERE zip IS NULL OR zip = '') AS missing_zip,
       count(*) FILTER (WHERE city IS NULL OR city = '') AS missing_city
FROM hha_rows"""
SNF_TOP_COUNTIES_SQL = _TX + """
SELECT nullif(county_name, '') AS county_name, count(*) AS n FROM snf_rows GROUP BY 1
ORDER BY n DESC, county_name NULLS LAST LIMIT 25"""
HHA_TOP_ZIPS_SQL = _TX + """
SELECT nullif(zip, '') AS zip, count(*) AS n FROM hha_rows GROUP BY 1 ORDER BY n DESC, zip NULLS LAST LIMIT 25"""
COUNTY_CROSSWALK_SQL = _TX + "SELECT geoid, county_name_official, county_name FROM xw"
SNF_COUNTY_ASSIGN_SQL = _TX + f"SELECT {SNF_COLS}, geoid, county_name_official FROM snf_geo"
SNF_NAME_MATCH_SUMMARY_SQL = _TX + f"""
SELECT rows, facilities_distinct_ccn, matched_geoid_rows, {_pct('matched_geoid_rows', 'rows', 2)} AS matched_geoid_pct,
       rows - matched_geoid_rows AS unmatched_rows
FROM (SELECT count(*) AS rows, count(DISTINCT ccn) AS facilities_distinct_ccn,
             count(*) FILTER (WHERE geoid IS NOT NULL AND geoid <> '') AS matched_geoid_rows FROM snf_geo)"""
SNF_UNMATCHED_COUNTY_NAMES_SQL = _TX + """
SELECT county_name, count(*) AS n FROM snf_geo WHERE geoid IS NULL OR geoid = '' GROUP BY 1
ORDER BY n DESC, county_name NULLS LAST"""
ZCTA_RELATIONSHIP_SCAN_SQL = _TX + "SELECT zcta5, county_geoid, arealand_part, areawater_part FROM rel_rows"
ZCTA_PRIMARY_CROSSWALK_SQL = _TX + "SELECT zcta5, county_geoid, land_share_tx FROM areas"
ZCTA_MULTICOUNTY_SQL = _TX + "SELECT zcta5, n_counties_tx, is_multicounty_tx FROM areas"
HUD_RESPONSE_FLATTEN_SQL = _TX + (
    "SELECT response_id, zip5, county_geoid, res_ratio, bus_ratio, oth_ratio, tot_ratio FROM cand"
)
HUD_PRIMARY_COUNTY_SQL = _TX + "SELECT zip5, county_geoid, tot_ratio, res_ratio FROM hud_primary"
HUD_CACHE_LATEST_SQL = _TX + "SELECT zip5, county_geoid, hud_tot_ratio, retrieval_date FROM cache_latest"
HHA_COUNTY_ASSIGN_SQL = _TX + f"""
SELECT {HHA_COLS}, zip_raw, zip5, county_geoid, land_share_tx, n_counties_tx, is_multicounty_tx, match_method
FROM hha_geo"""
HHA_ZIP_MATCH_SUMMARY_SQL = _TX + f"""
SELECT *, {_pct('matched_to_county_geoid', 'rows_with_zip5', 2)} AS match_rate_among_rows_with_zip5
FROM (SELECT count(*) AS total_rows, count(*) FILTER (WHERE zip5 IS NOT NULL) AS rows_with_zip5,
             count(*) FILTER (WHERE county_geoid IS NOT NULL) AS matched_to_county_geoid,
             count(*) FILTER (WHERE zip5 IS NOT NULL AND county_geoid IS NULL) AS unmatched_zip_rows,
             count(*) FILTER (WHERE zip5 IS NULL) AS missing_or_invalid_zip5_rows FROM hha_geo)"""
HHA_MATCH_METHOD_BREAKDOWN_SQL = _TX + """
SELECT coalesce(match_method, 'unmatched') AS match_method, count(*) AS n FROM hha_geo GROUP BY 1
ORDER BY n DESC, match_method"""
HHA_UNMATCHED_ZIPS_SQL = _TX + """
SELECT zip5 AS zip, count(*) AS n_agencies FROM hha_geo WHERE zip5 IS NOT NULL AND county_geoid IS NULL
GROUP BY 1 ORDER BY n_agencies DESC, zip"""
PENDING_LOOKUP_ZIPS_SQL = _TX + """
SELECT DISTINCT zip5 FROM hha_geo_census_cache WHERE zip5 IS NOT NULL AND county_geoid IS NULL"""
COUNTY_SUPPLY_ROLLUP_SQL = _TX + "SELECT county_geoid, hha_n, snf_n, providers_total FROM supply"
SUPPLY_ROLLUP_RECONCILIATION_SQL = _TX + """
SELECT (SELECT count(*) FROM hha_geo) AS hha_rows_in, (SELECT count(*) FROM snf_geo) AS snf_rows_in,
       (SELECT count(*) FROM hha_geo WHERE county_geoid IS NULL OR county_geoid = '') AS hha_missing_county_geoid_rows,
       (SELECT count(*) FROM snf_geo WHERE geoid IS NULL OR geoid = '') AS snf_missing_county_geoid_rows,
       (SELECT count(*) FROM supply) AS counties_with_any_provider,
       (SELECT CAST(coalesce(sum(hha_n), 0) AS BIGINT) FROM supply) AS total_hha_counted,
       (SELECT CAST(coalesce(sum(snf_n), 0) AS BIGINT) FROM supply) AS total_snf_counted,
       (SELECT CAST(coalesce(sum(providers_total), 0) AS BIGINT) FROM supply) AS total_providers_counted"""
COUNTY_SUPPLY_TOP10_SQL = _TX + """
SELECT county_geoid, hha_n, snf_n, providers_total FROM supply ORDER BY providers_total DESC, county_geoid LIMIT 10"""
COUNTY_SPINE_SQL = _TX + "SELECT county_geoid, county_name FROM spine"
ACS_SNAPSHOT_SQL = _TX + "SELECT county_geoid, total_pop, pop_65p FROM acs"
COUNTY_DEMOGRAPHICS_MERGE_SQL = _TX + f"SELECT {MERGED_COLS} FROM merged"
COUNTIES_MISSING_DEMOGRAPHICS_SQL = _TX + """
SELECT county_geoid, county_name, total_pop, pop_65p, hha_n, snf_n, providers_total FROM merged
WHERE total_pop IS NULL OR pop_65p IS NULL"""
MERGE_COVERAGE_SUMMARY_SQL = _TX + """
SELECT count(*) AS rows, CAST(254 AS BIGINT) AS expected_rows_tx_counties,
       count(*) FILTER (WHERE providers_total > 0) AS counties_with_any_providers,
       count(*) FILTER (WHERE providers_total = 0) AS counties_with_zero_providers,
       count(*) FILTER (WHERE total_pop IS NULL OR pop_65p IS NULL) AS counties_missing_acs
FROM merged"""
COUNTY_PREPAREDNESS_SQL = _TX + f"SELECT {METRICS_COLS} FROM metrics"
QUARTILE_THRESHOLDS_SQL = _TX + """
SELECT CAST(1000 AS BIGINT) AS denom_threshold_min_pop_65p,
       quantile_cont(providers_per_10k_65p, 0.25) FILTER (WHERE eligible_for_rate) AS q1_cut,
       quantile_cont(providers_per_10k_65p, 0.5) FILTER (WHERE eligible_for_rate) AS q2_cut,
       quantile_cont(providers_per_10k_65p, 0.75) FILTER (WHERE eligible_for_rate) AS q3_cut
FROM metrics"""
PREPAREDNESS_COUNTS_SQL = _TX + """
SELECT count(*) AS counties_total, count(*) FILTER (WHERE eligible_for_rate) AS counties_eligible,
       count(*) FILTER (WHERE NOT eligible_for_rate) AS counties_not_ranked,
       count(*) FILTER (WHERE zero_provider_eligible) AS zero_provider_eligible_counties,
       count(*) FILTER (WHERE gap) AS lowest_quartile_counties,
       count(*) FILTER (WHERE NOT gap) AS upper_75pct_counties
FROM metrics"""
QUARTILE_DISTRIBUTION_SQL = _TX + f"""
SELECT provider_density_quartile, n_counties, {_pct('n_counties', 'total', 1)} AS pct
FROM (SELECT provider_density_quartile, count(*) AS n_counties, sum(count(*)) OVER () AS total
      FROM metrics WHERE eligible_for_rate GROUP BY 1)"""
ZERO_PROVIDER_COUNTIES_SQL = _TX + """
SELECT county_geoid, county_name, total_pop, pop_65p, providers_total, providers_per_10k_65p FROM metrics
WHERE zero_provider_eligible ORDER BY county_name, county_geoid"""
TOP_ZERO_PROVIDER_COUNTIES_SQL = _TX + """
SELECT county_geoid, county_name, total_pop, pop_65p, providers_total, providers_per_10k_65p FROM metrics
WHERE zero_provider_eligible ORDER BY pop_65p DESC, county_name, county_geoid LIMIT 15"""
TOP_BOTTOM_COUNTIES_SQL = _TX + """
SELECT rank_group, county_name, county_geoid, pop_65p, providers_total,
       round_even(providers_per_10k_65p * 100, 0) / 100 AS providers_per_10k_65p
FROM (
  (SELECT 'Bottom 5 (eligible, lowest density)' AS rank_group, * FROM metrics WHERE eligible_for_rate
   ORDER BY providers_per_10k_65p, providers_total, pop_65p, county_geoid LIMIT 5)
  UNION ALL
  (SELECT 'Top 5 (eligible, highest density)' AS rank_group, * FROM metrics WHERE eligible_for_rate
   ORDER BY providers_per_10k_65p DESC, providers_total DESC, pop_65p DESC, county_geoid DESC LIMIT 5))"""
ELIGIBILITY_OVERVIEW_SQL = _TX + """
SELECT 'All Texas counties' AS "group", 'Eligible (ranked)' AS status, 1 AS status_order,
       count(*) FILTER (WHERE eligible_for_rate) AS n,
       count(*) FILTER (WHERE zero_provider_eligible) AS zero_provider_eligible_counties FROM metrics
UNION ALL
SELECT 'All Texas counties', 'Not eligible / not ranked', 2, count(*) - count(*) FILTER (WHERE eligible_for_rate),
       count(*) FILTER (WHERE zero_provider_eligible) FROM metrics"""
SCATTER_POINTS_SQL = _TX + f"SELECT {POINT_COLS} FROM points"
TRIM_BOUNDS_SQL = _TX + """
SELECT quantile_cont(aging_share, 0.02) AS aging_share_p02, quantile_cont(aging_share, 0.98) AS aging_share_p98,
       quantile_cont(providers_per_10k_65p, 0.95) AS rate_p95 FROM points"""
TRIMMED_POINTS_SQL = _TX + f"SELECT {POINT_COLS} FROM trimmed"
DENSITY_TREND_FIT_SQL = _TX + """
SELECT count(*) AS n, regr_slope(providers_per_10k_65p, aging_share) AS slope,
       regr_intercept(providers_per_10k_65p, aging_share) AS intercept,
       regr_r2(providers_per_10k_65p, aging_share) AS r2
FROM trimmed WHERE eligible_for_rate"""
COUNTY_MAP_LAYER_SQL = _TX + """
SELECT b.GEOID AS county_geoid, m.preparedness_4cat,
       CAST(CASE m.preparedness_4cat WHEN 'Zero providers (≥1,000 residents age 65+)' THEN 1
            WHEN 'Low density (lowest quartile, >0 providers)' THEN 2 WHEN 'Higher capacity (upper 75%)' THEN 3
            WHEN 'Not ranked (<1,000 residents age 65+)' THEN 4 END AS INTEGER) AS tier_order,
       CASE WHEN m.zero_provider_eligible THEN m.county_name END AS label, b.geometry
FROM county_boundaries b LEFT JOIN metrics m ON b.GEOID = m.county_geoid WHERE b.STATEFP = '48'"""

ALL_STATES_SUPPLY_ROLLUP_SQL = _ALL + """
SELECT st.state, s.county_geoid, s.hha_n, s.snf_n, s.providers_total
FROM supply s JOIN states st ON s.state_code = st.state_code"""
ALL_STATES_PREPAREDNESS_SQL = _ALL + """
SELECT st.state, m.county_geoid, m.county_name, m.total_pop, m.pop_65p, m.providers_total, m.providers_per_10k_65p,
       m.aging_share, m.eligible_for_rate, m.zero_provider_eligible, m.provider_density_quartile,
       m.gap AS preparedness_gap_q1, m.preparedness_4cat
FROM metrics m JOIN states st ON m.state_code = st.state_code"""
ALL_STATES_QUARTILE_THRESHOLDS_SQL = _ALL + """
SELECT st.state, CAST(1000 AS BIGINT) AS denom_threshold_min_pop_65p, c.q1 AS q1_cut, c.q2 AS q2_cut, c.q3 AS q3_cut
FROM cuts c JOIN states st ON c.state_code = st.state_code"""
ALL_STATES_MATCH_SUMMARY_SQL = _ALL + f"""
SELECT st.state, coalesce(s.rows, 0) AS snf_rows, coalesce(s.matched, 0) AS snf_matched_rows,
       {_pct('s.matched', 's.rows', 2)} AS snf_matched_pct,
       coalesce(h.rows, 0) AS hha_rows, coalesce(h.with_zip, 0) AS hha_rows_with_zip5,
       coalesce(h.matched, 0) AS hha_matched_rows, {_pct('h.matched', 'h.with_zip', 2)} AS hha_match_rate
FROM states st
LEFT JOIN (SELECT state_code, count(*) AS rows, count(*) FILTER (WHERE geoid IS NOT NULL AND geoid <> '') AS matched
           FROM snf_geo GROUP BY 1) s ON st.state_code = s.state_code
LEFT JOIN (SELECT state_code, count(*) AS rows, count(*) FILTER (WHERE zip5 IS NOT NULL) AS with_zip,
                  count(*) FILTER (WHERE county_geoid IS NOT NULL) AS matched
           FROM hha_geo GROUP BY 1) h ON st.state_code = h.state_code"""

PREPAREDNESS_BY_ACS_YEAR_SQL = _chain(TEXAS_STATES, year=None) + """
SELECT acs_year, county_geoid, total_pop, pop_65p, providers_total, providers_per_10k_65p, eligible_for_rate,
       provider_density_quartile, preparedness_4cat
FROM metrics"""
SUPPLY_BY_RELEASE_SQL = _chain(TEXAS_STATES, release=True) + """
SELECT processing_date, county_geoid, hha_n, snf_n, providers_total FROM supply"""

HUD_CACHE_REFRESH_SQL = _TX + """
SELECT DISTINCT g.zip5, hp.county_geoid, CAST(hp.tot_ratio AS VARCHAR) AS hud_tot_ratio,
       'hud_usps_api' AS match_source, strftime(current_date, '%Y-%m-%d') AS retrieval_date
FROM hha_geo g JOIN hud_primary hp ON g.state_code = hp.state_code AND g.zip5 = hp.zip5
WHERE g.match_method = 'hud_usps'"""

_HHA_REGISTRY_TEXT = (
    "cms_certification_number_ccn", "provider_name", "state", "address", "city_town", "zip",
    "telephone_number", "type_of_ownership", "certification_date",
    "quality_of_patient_care_star_rating", "processing_date", "source_file",
)


def _blank_trimmed(c: str) -> str:
    t = f"trim({c}, ' ' || chr(9))"
    return f"CASE WHEN {t} IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE {t} END AS {c}"


REGISTRY_NULL_TOKENS_SQL = (
    "SELECT " + ", ".join(_blank_trimmed(c) for c in _HHA_REGISTRY_TEXT) + ", loaded_at FROM hha_registry"
)


def _lateness(table: str, kind: str) -> str:
    return f"""
SELECT '{kind}' AS provider_type, strftime(release, '%Y-%m-%d') AS processing_date, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= CAST(release + INTERVAL 1 MONTH AS TIMESTAMP)) AS late_rows,
       round_even(100 * count(*) FILTER (WHERE loaded_at >= CAST(release + INTERVAL 1 MONTH AS TIMESTAMP)) / count(*) * 100, 0) / 100 AS late_pct,
       CAST(max(CASE WHEN loaded_at >= CAST(release + INTERVAL 1 MONTH AS TIMESTAMP)
                     THEN (year(loaded_at) - year(release)) * 12 + month(loaded_at) - month(release)
                          - CASE WHEN day(loaded_at) < day(release) THEN 1 ELSE 0 END END) AS INTEGER) AS max_months_late
FROM (SELECT TRY_CAST(trim(processing_date) AS DATE) AS release, loaded_at FROM {table})
WHERE release IS NOT NULL GROUP BY release"""


RELEASE_LATENESS_PROFILE_SQL = _lateness("snf_registry", "snf") + " UNION ALL " + _lateness("hha_registry", "hha")

PROVIDER_COUNTY_CHANGES_SQL = _chain(TEXAS_STATES, release=True) + """,
per_release AS (
  SELECT provider_type, ccn, processing_date, min(county_geoid) AS county_geoid
  FROM (SELECT 'snf' AS provider_type, ccn, processing_date, geoid AS county_geoid FROM snf_geo
        UNION ALL SELECT 'hha', ccn, processing_date, county_geoid FROM hha_geo)
  WHERE ccn IS NOT NULL GROUP BY ALL),
lagged AS (
  SELECT *, lag(processing_date) OVER w AS previous_release, lag(county_geoid) OVER w AS previous_county_geoid
  FROM per_release WINDOW w AS (PARTITION BY provider_type, ccn ORDER BY processing_date))
SELECT provider_type, ccn, previous_release, processing_date, previous_county_geoid, county_geoid
FROM lagged WHERE previous_release IS NOT NULL AND county_geoid IS DISTINCT FROM previous_county_geoid"""
COUNTY_ALIAS_SUGGESTIONS_SQL = _ALL + """,
typed AS (
  SELECT state, state_code, county_name, count(*) AS n FROM snf_geo WHERE geoid IS NULL AND county_name IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT t.*, x.geoid, x.county_name_official, CAST(levenshtein(lower(t.county_name), lower(x.county_name)) AS INTEGER) AS distance
  FROM typed t LEFT JOIN (SELECT * FROM xw WHERE county_name IS NOT NULL) x USING (state_code))
SELECT state, county_name, n, distance, geoid AS suggested_geoid, county_name_official AS suggested_name,
       count(geoid) OVER (PARTITION BY state, county_name, distance) AS n_nearest
FROM compared QUALIFY row_number() OVER (PARTITION BY state, county_name ORDER BY distance, geoid) = 1"""
LOOKUP_CACHE_AUDIT_SQL = _TX + """,
later AS (
  SELECT c.zip5, c.county_geoid AS cached_county_geoid, c.retrieval_date, a.county_geoid AS reply_county_geoid, a.response_id
  FROM cache_latest c JOIN cand_all a USING (zip5) JOIN hud_responses r USING (response_id)
  WHERE a.county_geoid IS NOT NULL AND strftime(r.requested_at, '%Y-%m-%d') > c.retrieval_date
  QUALIFY row_number() OVER (PARTITION BY zip5 ORDER BY r.requested_at DESC, a.response_id DESC, a.tot_ratio DESC NULLS LAST,
                             a.res_ratio DESC NULLS LAST, a.county_geoid) = 1)
SELECT * FROM later WHERE cached_county_geoid <> reply_county_geoid"""
COUNTY_CARE_QUALITY_SQL = _TX + f""",
stars AS (
  SELECT nullif({_digits(_clean('cms_certification_number_ccn'))}, '') AS ccn, trim(processing_date) AS release,
         TRY_CAST(trim(quality_of_patient_care_star_rating) AS DOUBLE) AS rating
  FROM hha_registry WHERE upper({_clean('state')}) = 'TX'),
rated AS (
  SELECT ccn, rating FROM stars WHERE ccn IS NOT NULL AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ccn ORDER BY release DESC, rating DESC) = 1)
SELECT m.county_geoid, any_value(m.county_name) AS county_name, any_value(m.preparedness_4cat) AS preparedness_4cat,
       count(h.ccn) AS agencies, count(r.rating) AS rated_agencies, avg(r.rating) AS mean_rating
FROM metrics m LEFT JOIN (SELECT DISTINCT ccn, county_geoid FROM hha_geo WHERE ccn IS NOT NULL) h USING (county_geoid)
LEFT JOIN rated r ON h.ccn = r.ccn GROUP BY m.county_geoid"""
# The number is counted up from 0, as far as any county could need.
PROVIDER_SHORTFALL_OUTLOOK_SQL = _TX + """,
lines AS (
  SELECT GEOID AS county_geoid, greatest(regr_intercept(DP05_0024E, acs_year - 2030), 0) AS projected
  FROM acs_county WHERE DP05_0024E IS NOT NULL GROUP BY GEOID HAVING count(*) > 1),
eligible AS (
  SELECT m.*, l.projected, c.q1 FROM metrics m JOIN cuts c USING (state_code, acs_year) LEFT JOIN lines l USING (county_geoid)
  WHERE eligible_for_rate),
tried AS (
  SELECT e.*, unnest(range(0, CAST(greatest(pop_65p, coalesce(projected, 0)) * q1 / 10000 AS BIGINT) + 3)) AS k FROM eligible e)
SELECT county_geoid, county_name, pop_65p, providers_total, projected AS pop_65p_2030,
       min(k) FILTER (WHERE (providers_total + k) / pop_65p * 10000 > q1) AS needed_now,
       CASE WHEN projected = 0 THEN 0 ELSE min(k) FILTER (WHERE (providers_total + k) / projected * 10000 > q1) END AS needed_2030
FROM tried GROUP BY county_geoid, county_name, pop_65p, providers_total, projected"""

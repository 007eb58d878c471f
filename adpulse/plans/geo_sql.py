"""DuckDB statements restating the geo jobs, used to test them."""

from __future__ import annotations

from adpulse.functions.geo import GEOHASH_ALPHABET, geohash_sql
from adpulse.plans.kpi_sql import kpi_sql
from adpulse.schema import DEVICE_ID_COLUMNS

LOCATED = (
    "(TRY_CAST(long AS DOUBLE) BETWEEN 73.66 AND 135.05 "
    "AND TRY_CAST(lat AS DOUBLE) BETWEEN 3.86 AND 53.55)"
)
CELL = geohash_sql("TRY_CAST(lat AS DOUBLE)", "TRY_CAST(long AS DOUBLE)")

# Parsed geocoder answers: ok (HTTP 200, valid JSON object, status 0),
# business (the field with ',' -> ';', NULL when unusable), poi (fallback value).
ANSWERS_CTE = """
answers_raw AS (
  SELECT long, lat, fetched_at, http_status,
         CASE WHEN starts_with(body, 'renderReverse&&renderReverse(') AND ends_with(body, ')')
              THEN substr(body, 30, length(body) - 30) ELSE body END AS js
  FROM geocode_responses),
answers_valid AS (
  SELECT *, coalesce(json_valid(js), false) AS valid FROM answers_raw),
answers_typed AS (
  SELECT *,
    CASE WHEN valid AND json_type(js) = 'OBJECT' AND json_type(js, '$.status') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(js, '$.status') AS BIGINT) END AS status
  FROM answers_valid),
answers AS (
  SELECT long, lat, fetched_at, http_status, status,
    (http_status = 200 AND coalesce(status = 0, false)) AS ok,
    CASE WHEN status IS NOT NULL AND json_type(js, '$.result.business') = 'VARCHAR'
         THEN json_extract_string(js, '$.result.business') END AS business_text,
    CASE WHEN status IS NOT NULL
         THEN list_filter(json_extract_string(js, '$.result.pois[*].tag'), lambda t: t IS NOT NULL AND t <> '')
    END AS poi_tags
  FROM answers_typed)
"""

FILTER_GEO_BOX_SQL = f"SELECT long, lat FROM ad_log WHERE {LOCATED}"
DISTINCT_COORDINATES_SQL = f"SELECT DISTINCT long, lat FROM ad_log WHERE {LOCATED}"
GEOHASH_CELLS_SQL = f"SELECT long, lat, {CELL} AS geohash FROM (SELECT DISTINCT long, lat FROM ad_log WHERE {LOCATED})"
LOOKUP_BUSINESS_AREA_SQL = f"""
SELECT e.sessionid, e.long, e.lat, e.geohash, b.business
FROM (SELECT sessionid, long, lat, {CELL} AS geohash FROM ad_log WHERE {LOCATED}) e
LEFT JOIN business_areas b ON e.geohash = b.geohash
"""
PARSE_GEOCODE_RESPONSES_SQL = f"""
WITH {ANSWERS_CTE}
SELECT long, lat, fetched_at,
       CASE WHEN ok THEN replace(coalesce(business_text, ''), ',', ';') ELSE '' END AS business
FROM answers
"""
POI_FALLBACK_AREAS_SQL = f"""
WITH {ANSWERS_CTE}
SELECT long, lat, fetched_at,
       coalesce(array_to_string(list_sort(list_distinct(poi_tags)), ';'), '') AS business
FROM answers WHERE ok AND coalesce(business_text, '') = ''
"""
_ANSWER_VALUES = f"""
WITH {ANSWERS_CTE},
vals AS (
  SELECT long, lat,
    CASE WHEN ok AND coalesce(business_text, '') <> '' THEN replace(business_text, ',', ';')
         WHEN ok THEN coalesce(array_to_string(list_sort(list_distinct(poi_tags)), ';'), '')
         ELSE '' END AS business
  FROM answers),
coords AS (SELECT DISTINCT long, lat FROM ad_log WHERE {LOCATED}),
new_cells AS (
  SELECT {CELL} AS geohash, max(business) AS business
  FROM vals WHERE (long, lat) IN (SELECT (long, lat) FROM coords)
    AND regexp_matches(business, '[^\\s\\x{{3000}}\\x{{1680}}\\x{{2000}}-\\x{{2006}}\\x{{2008}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{205F}}\\x1C-\\x1F]')
  GROUP BY 1)
"""
BUILD_BUSINESS_AREAS_SQL = _ANSWER_VALUES + "SELECT geohash, business FROM new_cells"
BUILD_BUSINESS_AREA_DICTIONARY_SQL = _ANSWER_VALUES + """
SELECT geohash, business FROM new_cells
UNION ALL
SELECT geohash, business FROM business_areas WHERE geohash NOT IN (SELECT geohash FROM new_cells)
"""
_OUTCOMES_CTE = f"""{ANSWERS_CTE},
o AS (
  SELECT long, lat, fetched_at,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
         WHEN status IS NULL THEN 'bad_body'
         WHEN status <> 0 THEN 'service_error'
         WHEN coalesce(business_text, '') <> '' THEN 'business'
         WHEN len(coalesce(poi_tags, [])) > 0 THEN 'poi'
         ELSE 'empty' END AS outcome
  FROM answers)
"""
GEOCODE_OUTCOME_SUMMARY_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT outcome, count(*) AS responses, count(DISTINCT (long, lat)) AS coordinates FROM o GROUP BY outcome
"""
GEOCODE_BACKLOG_SQL = f"""
WITH {_OUTCOMES_CTE},
e AS (SELECT long, lat, count(*) AS events FROM ad_log WHERE {LOCATED} GROUP BY long, lat)
SELECT e.long, e.lat, e.events, count(o.outcome) AS attempts, max(o.fetched_at) AS last_attempt
FROM e LEFT JOIN o ON e.long = o.long AND e.lat = o.lat
GROUP BY e.long, e.lat, e.events
HAVING NOT coalesce(bool_or(o.outcome IN ('business', 'poi', 'empty')), false)
"""
FILTER_LOCATED_DEVICES_SQL = f"""
SELECT sessionid, long, lat FROM ad_log
WHERE TRY_CAST(long AS DOUBLE) BETWEEN 73 AND 136 AND TRY_CAST(lat AS DOUBLE) BETWEEN 3 AND 54
  AND ({' OR '.join(f"{c} <> ''" for c in DEVICE_ID_COLUMNS)})
"""
BUSINESS_AREA_COVERAGE_SQL = f"""
WITH e AS (
  SELECT provincename, {LOCATED} AS located,
         CASE WHEN {LOCATED} THEN {CELL} END AS geohash FROM ad_log),
named AS (
  SELECT geohash FROM business_areas
  WHERE regexp_matches(business, '[^\\s\\x{{3000}}\\x{{1680}}\\x{{2000}}-\\x{{2006}}\\x{{2008}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{205F}}\\x1C-\\x1F]'))
SELECT provincename, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(located, false)) AS located,
       count(*) FILTER (WHERE coalesce(located, false) AND geohash IN (SELECT geohash FROM named)) AS covered
FROM e GROUP BY provincename
"""
KPI_BY_BUSINESS_AREA_SQL = kpi_sql(
    "business_area", "business_area",
    source=f"""(
  SELECT n.business_area, e.* FROM (SELECT *, {CELL} AS cell FROM ad_log WHERE {LOCATED}) e
  JOIN (SELECT geohash,
               unnest(list_distinct(list_filter(string_split(business, ';'), lambda s: s <> ''))) AS business_area
        FROM business_areas) n
  ON n.geohash = e.cell) AS src""",
)

# Every point with every place: the brute-force answer.
_INDEX = "list_sum(list_transform(range(20), lambda i: ((code >> (2 * i + {first})) & 1) << i))"
NEAREST_BUSINESS_AREA_SQL = f"""
WITH codes AS (
  SELECT geohash, business, list_sum(list_transform(range(1, 9), lambda i:
           CAST(strpos('{GEOHASH_ALPHABET}', substr(geohash, i, 1)) - 1 AS BIGINT) << (5 * (8 - i)))) AS code
  FROM business_areas
  WHERE regexp_full_match(geohash, '[{GEOHASH_ALPHABET}]{{8}}') AND regexp_matches(business, '[^\\s\\x{{3000}}]')),
places AS (
  SELECT geohash, business, ({_INDEX.format(first=1)} + 0.5) * 360.0::DOUBLE / 1048576 - 180 AS plong,
         ({_INDEX.format(first=0)} + 0.5) * 180.0::DOUBLE / 1048576 - 90 AS plat FROM codes),
pairs AS (SELECT DISTINCT long, lat, TRY_CAST(long AS DOUBLE) AS x, TRY_CAST(lat AS DOUBLE) AS y FROM ad_log WHERE {LOCATED}),
dist AS (
  SELECT long, lat, geohash, business,
         2 * 6371000 * asin(sqrt(pow(sin(radians(plat - y) / 2), 2)
           + cos(radians(y)) * cos(radians(plat)) * pow(sin(radians(plong - x) / 2), 2))) AS d
  FROM pairs LEFT JOIN places ON true),
near AS (SELECT *, min(d) OVER (PARTITION BY long, lat) AS best FROM dist)
SELECT long, lat, min(geohash) AS geohash, arg_min(business, geohash) AS business, arg_min(d, geohash) AS distance_m
FROM near WHERE d IS NULL OR d < best + 0.001 GROUP BY long, lat
"""

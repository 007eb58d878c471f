"""DuckDB statements restating the device-id and tagging jobs, used to test them."""

from __future__ import annotations

from adpulse.functions.tags import CARRIER_OTHER, CARRIER_TAGS, NETWORK_OTHER, NETWORK_TAGS, OS_OTHER, OS_TAGS
from adpulse.plans.geo_sql import CELL, LOCATED
from adpulse.plans.kpi_sql import kpi_sql
from adpulse.schema import ALL_IDS_ORDER, DEVICE_ID_COLUMNS, PRIMARY_ID_PRIORITY

# A character that is not white space in Java's sense, as an RE2 class.
NON_BLANK_RE = r"[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"


def not_blank(expr: str) -> str:
    return f"coalesce(regexp_matches({expr}, '{NON_BLANK_RE}'), false)"


HAS_ID = "(" + " OR ".join(f"{c} <> ''" for c in DEVICE_ID_COLUMNS) + ")"
PRIMARY_ID = "coalesce(" + ", ".join(
    f"CASE WHEN {not_blank(c)} THEN '{p}' || {c} END" for c, p in PRIMARY_ID_PRIORITY
) + ")"
ALL_IDS = "list_filter([" + ", ".join(
    f"CASE WHEN {not_blank(c)} THEN '{p}' || {c} END" for c, p in ALL_IDS_ORDER
) + "], lambda x: x IS NOT NULL)"

APP_DICT_CTE = """
app_dict AS (
  SELECT parts[5] AS appid, arg_max(parts[2], line_no) AS appname
  FROM (SELECT string_split(value, chr(9)) AS parts, line_no FROM app_dict_lines)
  WHERE len(parts) >= 6 GROUP BY parts[5])
"""
STOP_CTE = "stop AS (SELECT coalesce(list(DISTINCT word), []) AS words FROM stopwords WHERE word IS NOT NULL)"

_EMPTY = "CAST([] AS VARCHAR[])"


def _case(col: str, table: dict, other: str, quote: bool) -> str:
    arms = " ".join(
        f"WHEN {col} = {repr(k) if quote else k} THEN '{v}'" for k, v in table.items()
    )
    return f"CASE {arms} ELSE '{other}' END"


FAMILY_SQL = {
    "slot_type": "['LC' || CASE WHEN coalesce(adspacetype, 0) < 10 THEN '0' ELSE '' END"
                 " || CAST(coalesce(adspacetype, 0) AS VARCHAR)]",
    "slot_name": "['LN' || coalesce(adspacetypename, '')]",
    "app": "['APP' || coalesce(app_name, '')]",
    "channel": "['CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR)]",
    "os": f"[{_case('client', OS_TAGS, OS_OTHER, False)}]",
    "network": f"[{_case('networkmannername', NETWORK_TAGS, NETWORK_OTHER, True)}]",
    "carrier": f"[{_case('ispname', CARRIER_TAGS, CARRIER_OTHER, True)}]",
    "keywords": "list_transform(list_filter(string_split(coalesce(keywords, ''), '|'),"
                " lambda w: length(w) BETWEEN 3 AND 8 AND NOT list_contains(stop_words, w)),"
                " lambda w: 'K' || w)",
    "province": f"CASE WHEN {not_blank('provincename')} THEN ['ZP' || provincename] ELSE {_EMPTY} END",
    "city": f"CASE WHEN {not_blank('cityname')} THEN ['ZC' || cityname] ELSE {_EMPTY} END",
    "business": f"list_filter(string_split(coalesce(business, ''), ';'), lambda s: {not_blank('s')})",
}
ALL_FAMILIES = list(FAMILY_SQL)


def _concat(families: list[str]) -> str:
    expr = FAMILY_SQL[families[0]]
    for f in families[1:]:
        expr = f"list_concat({expr}, {FAMILY_SQL[f]})"
    return expr


def tagged_events_cte(key: str = "user_id") -> str:
    """CTEs ending in ``tev``: identified events with app_name, business and stop_words."""
    key_expr = PRIMARY_ID if key == "user_id" else ALL_IDS
    keep = "user_id IS NOT NULL" if key == "user_id" else "len(ids) > 0"
    return f"""WITH {APP_DICT_CTE}, {STOP_CTE},
ev AS (SELECT *, {key_expr} AS {key} FROM ad_log WHERE {HAS_ID}),
ev2 AS (SELECT * FROM ev WHERE {keep}),
tev AS (
  SELECT e.*,
    CASE WHEN e.appname IS NOT NULL AND e.appname <> '' THEN e.appname
         WHEN d.appid IS NOT NULL THEN d.appname ELSE e.appid END AS app_name,
    b.business AS business, (SELECT words FROM stop) AS stop_words
  FROM ev2 e
  LEFT JOIN app_dict d ON e.appid = d.appid
  LEFT JOIN business_areas b ON b.geohash = CASE WHEN {LOCATED} THEN {CELL} END)
"""


def family_tag_sql(family: str) -> str:
    return tagged_events_cte() + f"SELECT user_id, unnest({FAMILY_SQL[family]}) AS tag FROM tev"


def _weighted(expr: str) -> str:
    return f"list_transform({expr}, lambda t: {{'tag': t, 'weight': CAST(1 AS BIGINT)}})"


EVENT_TAGS_SQL = tagged_events_cte() + (
    f"SELECT sessionid, user_id, {_weighted(_concat(ALL_FAMILIES))} AS tags FROM tev"
)
NO_BUSINESS = [f for f in ALL_FAMILIES if f != "business"]
EVENT_TAGS_ALL_IDS_SQL = tagged_events_cte("ids") + (
    f"SELECT sessionid, ids, {_weighted(_concat(NO_BUSINESS))} AS tags FROM tev"
)
DAILY_USER_PROFILES_SQL = tagged_events_cte() + f"""
SELECT user_id, tag, count(*) AS weight
FROM (SELECT user_id, unnest({_concat(ALL_FAMILIES)}) AS tag FROM tev) GROUP BY user_id, tag
"""
FORMAT_PROFILES_SQL = f"""
SELECT user_id, user_id || ',' || string_agg(tag || ':' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS value
FROM ({DAILY_USER_PROFILES_SQL}) GROUP BY user_id
"""
TOP_TAGS_PER_USER_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, tag, weight FROM (
  SELECT user_id, tag, weight,
         row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, tag ASC) AS rank
  FROM ({DAILY_USER_PROFILES_SQL})) WHERE rank <= 5
"""
PRIMARY_DEVICE_ID_SQL = f"SELECT sessionid, {PRIMARY_ID} AS user_id FROM ad_log"
ALL_DEVICE_IDS_SQL = f"SELECT sessionid, {ALL_IDS} AS ids FROM ad_log"
LOAD_APP_DICT_SQL = f"WITH {APP_DICT_CTE} SELECT appid, appname FROM app_dict"
RESOLVE_APP_NAME_SQL = f"""WITH {APP_DICT_CTE}
SELECT l.sessionid, l.appid,
       CASE WHEN l.appname IS NOT NULL AND l.appname <> '' THEN l.appname
            WHEN d.appid IS NOT NULL THEN d.appname ELSE l.appid END AS app_name
FROM ad_log l LEFT JOIN app_dict d ON l.appid = d.appid
"""
APP_NAME_RESOLUTION_AUDIT_SQL = f"""WITH {APP_DICT_CTE}
SELECT source, count(*) AS events, count(DISTINCT appid) AS apps FROM (
  SELECT l.appid,
         CASE WHEN l.appname IS NOT NULL AND l.appname <> '' THEN 'own'
              WHEN d.appid IS NOT NULL THEN 'dictionary' ELSE 'app_id' END AS source
  FROM ad_log l LEFT JOIN app_dict d ON l.appid = d.appid) GROUP BY source
"""
KEYWORD_FREQUENCY_SQL = """
SELECT w AS keyword, count(*) AS occurrences, count(DISTINCT rn) AS rows FROM (
  SELECT rn, unnest(string_split(coalesce(keywords, ''), '|')) AS w
  FROM (SELECT row_number() OVER () AS rn, keywords FROM ad_log))
WHERE length(w) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL)
GROUP BY w
"""
KPI_BY_RESOLVED_APP_SQL = kpi_sql("app_name", "app_name", source=f"""(
  WITH {APP_DICT_CTE}
  SELECT l.*, CASE WHEN l.appname IS NOT NULL AND l.appname <> '' THEN l.appname
                   WHEN d.appid IS NOT NULL THEN d.appname ELSE l.appid END AS app_name
  FROM ad_log l LEFT JOIN app_dict d ON l.appid = d.appid) AS src""")

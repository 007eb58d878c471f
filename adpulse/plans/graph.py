"""Graph jobs: components of the people-and-lines graph and of the device-id graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import graph as ops
from adpulse.operators import identity
from adpulse.operators import tagging
from adpulse.plans.tagging import app_dict, stopwords
from adpulse.plans.tagging_sql import ALL_IDS, EVENT_TAGS_ALL_IDS_SQL, HAS_ID
from adpulse.functions.text import day_of
from adpulse.functions.devices import all_device_ids
from adpulse.schema import ALL_IDS_ORDER, DEVICE_ID_COLUMNS, PRIMARY_ID_PRIORITY
from adpulse.session import output_or_scratch, scratch_path, stored
from adpulse.sources.tables import ad_log, read_table


_ID_LISTS = f"SELECT ids FROM (SELECT {ALL_IDS} AS ids FROM ad_log WHERE {HAS_ID}) WHERE len(ids) > 0"
IDENTITY_EDGES_SQL = f"SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM ({_ID_LISTS})"
HUB_DEVICE_IDS_SQL = f"""
WITH e AS ({IDENTITY_EDGES_SQL}),
u AS (SELECT src AS id, dst AS other FROM e WHERE src <> dst
      UNION SELECT dst AS id, src AS other FROM e WHERE src <> dst)
SELECT id, count(*) AS degree FROM u GROUP BY id HAVING count(*) >= 50
"""


# Components by reachability: a recursive CTE whose deduplicating UNION
# stops on cycles; each vertex's label is the smallest vertex it reaches.
_PEOPLE_COMPONENTS_CTE = """
e AS (SELECT src AS a, dst AS b FROM graph_edges UNION SELECT dst, src FROM graph_edges),
v AS (SELECT id FROM graph_vertices UNION SELECT a FROM e UNION SELECT b FROM e),
reach(id, r) AS (SELECT id, id FROM v UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a),
comp AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
"""
CONNECTED_COMPONENTS_SQL = f"WITH RECURSIVE {_PEOPLE_COMPONENTS_CTE} SELECT id, component FROM comp"
JOIN_COMPONENT_ATTRIBUTES_SQL = (
    f"WITH RECURSIVE {_PEOPLE_COMPONENTS_CTE} "
    "SELECT c.component, g.id, g.name, g.age FROM graph_vertices g JOIN comp c ON g.id = c.id"
)
EXAMPLE_GRAPH_COMPONENTS_SQL = (
    f"WITH RECURSIVE {_PEOPLE_COMPONENTS_CTE} "
    "SELECT c.component, list({'id': g.id, 'name': g.name, 'age': g.age} ORDER BY g.id) AS members "
    "FROM graph_vertices g JOIN comp c ON g.id = c.id GROUP BY c.component"
)

_ID_COMPONENTS_CTE = f"""
links AS (SELECT DISTINCT ids[1] AS s, unnest(ids) AS d FROM ({_ID_LISTS})),
e AS (SELECT s AS a, d AS b FROM links UNION SELECT d, s FROM links),
reach(id, r) AS (SELECT DISTINCT a, a FROM e UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a),
comp AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
"""
IDENTITY_COMPONENTS_SQL = f"WITH RECURSIVE {_ID_COMPONENTS_CTE} SELECT id, component FROM comp"
COMPONENT_SIZE_HISTOGRAM_SQL = (
    f"WITH RECURSIVE {_ID_COMPONENTS_CTE} SELECT size, count(*) AS components FROM "
    "(SELECT component, count(*) AS size FROM comp GROUP BY component) GROUP BY size"
)


_REACH_FROM_LINKS = """
e AS (SELECT s AS a, d AS b FROM links UNION SELECT d, s FROM links),
reach(id, r) AS (SELECT DISTINCT a, a FROM e UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a),
comp AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
"""
_LEADER_TAGS = f"""
lead AS (
  SELECT ids[1] AS id, t.tag AS tag, CAST(sum(t.weight) AS BIGINT) AS weight
  FROM (SELECT ids, unnest(tags) AS t FROM ({EVENT_TAGS_ALL_IDS_SQL})) GROUP BY 1, 2)
"""
IDENTITY_VERTICES_SQL = f"""
WITH {_LEADER_TAGS},
lists AS (SELECT id, list({{'tag': tag, 'weight': weight}} ORDER BY tag) AS tags FROM lead GROUP BY id),
all_ids AS (SELECT DISTINCT unnest(ids) AS id FROM ({_ID_LISTS}))
SELECT a.id, coalesce(l.tags, []) AS tags FROM all_ids a LEFT JOIN lists l ON a.id = l.id
"""
MERGED_IDENTITY_PROFILES_SQL = f"""
WITH RECURSIVE {_ID_COMPONENTS_CTE}, {_LEADER_TAGS}
SELECT c.component, l.tag, CAST(sum(l.weight) AS BIGINT) AS weight
FROM lead l JOIN comp c ON l.id = c.id GROUP BY c.component, l.tag
"""
_PRIMARY_PREFIX = " ".join(f"WHEN '{prefix}' THEN '{dict(PRIMARY_ID_PRIORITY)[column]}'" for column, prefix in ALL_IDS_ORDER)
IDENTITY_COMPONENT_PROFILES_LATEST_SQL = f"""
WITH RECURSIVE {_ID_COMPONENTS_CTE}, {_LEADER_TAGS},
fresh AS (SELECT c.component, l.tag, sum(l.weight) AS weight FROM lead l JOIN comp c ON l.id = c.id GROUP BY ALL),
who AS (SELECT component, CASE split_part(id, ':', 1) || ':' {_PRIMARY_PREFIX} END || substr(id, strpos(id, ':') + 1) AS user_id FROM comp),
last AS (SELECT user_id, max_by(tags, (snapshot_date, tags)) AS tags FROM profile_snapshots GROUP BY user_id),
member AS (SELECT component, tags FROM who JOIN last USING (user_id)),
counts AS (SELECT component, count(*) AS n FROM member GROUP BY component),
pair AS (SELECT component, unnest(string_split(tags, ',')) AS p FROM member),
cut AS (SELECT component, regexp_extract(p, '(?s)^(.*):([^:]*)$', 1) AS tag, regexp_extract(p, '(?s)^(.*):([^:]*)$', 2) AS w FROM pair WHERE contains(p, ':')),
old AS (SELECT component, tag, sum(TRY_CAST(w AS BIGINT)) AS weight FROM cut
        WHERE regexp_matches(w, '^[+-]?[0-9]+$') AND regexp_matches(tag, '^(LC|LN|APP|CN|D000|K|ZP|ZC)') GROUP BY ALL)
SELECT component, tag, CAST(coalesce(f.weight, 0) AS BIGINT) AS weight, CAST(coalesce(o.weight, 0) AS BIGINT) AS stored_weight,
       CAST(coalesce(f.weight, 0) - coalesce(o.weight, 0) AS BIGINT) AS change, coalesce(n, 0) AS stored_members
FROM fresh f FULL JOIN old o USING (component, tag) LEFT JOIN counts USING (component)
"""
IDENTITY_COMPONENTS_CAPPED_HUBS_SQL = f"""
WITH RECURSIVE hubs AS ({HUB_DEVICE_IDS_SQL}),
ev AS (SELECT row_number() OVER () AS rn, ids FROM ({_ID_LISTS})),
ex AS (SELECT rn, unnest(ids) AS x, generate_subscripts(ids, 1) AS pos FROM ev),
kept AS (SELECT * FROM ex WHERE x NOT IN (SELECT id FROM hubs)),
firsts AS (SELECT rn, arg_min(x, pos) AS f FROM kept GROUP BY rn),
links AS (SELECT DISTINCT f AS s, x AS d FROM kept JOIN firsts USING (rn)),
{_REACH_FROM_LINKS}
SELECT id, component FROM comp
"""


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "graph_vertices"), read_table(spark, data_dir, "graph_edges")


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component (smallest connected id) of every vertex and edge end."""
    vertices, edges = _graph(spark, data_dir)
    return ops.connected_components(vertices, edges)


def join_component_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex row's attributes with its component, in long form."""
    vertices, edges = _graph(spark, data_dir)
    comps = ops.connected_components(vertices, edges)
    return ops.component_members(comps, vertices).select("component", "id", "name", "age")


def example_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each component with its member rows (id, name, age) sorted by id."""
    members = join_component_attributes(spark, data_dir)
    return members.groupBy("component").agg(
        F.array_sort(F.collect_list(F.struct("id", "name", "age"))).alias("members")
    )


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct star edges from each event's first device id to each of its ids."""
    return identity.identity_edges(identity.id_lists(ad_log(spark, data_dir)))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component (smallest connected id) of every device id."""
    return identity.identity_components(identity.distinct_id_lists(ad_log(spark, data_dir)))


def hub_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids linked to at least 50 other ids."""
    return identity.hub_ids(identity.id_lists(ad_log(spark, data_dir)))


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many identity components have each size."""
    return identity.component_size_histogram(identity_components(spark, data_dir))


def identity_components_capped_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-id components after removing hub ids from every event."""
    return identity.components_without_hubs(identity.distinct_id_lists(ad_log(spark, data_dir)))


def _tagged_all_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.event_tags_all_ids(ad_log(spark, data_dir), app_dict(spark, data_dir), stopwords(spark, data_dir))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device id with the summed tags of the events it leads."""
    return identity.identity_vertices(_tagged_all_ids(spark, data_dir))


def _merged_profiles(spark: SparkSession, data_dir: str, components: DataFrame) -> DataFrame:
    events = identity.with_component(tagging.events_with_ids(ad_log(spark, data_dir)), components)
    return identity.merged_profiles(tagging.with_tags_but_areas(events, app_dict(spark, data_dir), stopwords(spark, data_dir)))


def merged_identity_profiles(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Tag weights summed per identity component, stored as Parquet at ``output_path``
    (default: a new folder under the checkpoint root) and read back from there."""
    merged = _merged_profiles(spark, data_dir, stored(identity_components(spark, data_dir), "components"))
    path = output_or_scratch(spark, output_path, "merged_profiles")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def identity_component_profiles_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each component's merged profile beside the latest stored snapshots of its members, to see which components changed."""
    components = stored(identity_components(spark, data_dir), "components")
    merged = _merged_profiles(spark, data_dir, components)
    return identity.component_changes(merged, components, read_table(spark, data_dir, "profile_snapshots"))


def identity_daily_merges(spark: SparkSession, data_dir: str, labels_dir: str | None = None) -> DataFrame:
    """Which components each day's device links relabelled: (day, old_component, component, ids).

    Links are first dealt out by day, so that each day reads only its own. Each id's component after a day is stored in a
    folder of ``labels_dir`` (default: a new one under the checkpoint root) and is all that the next day starts from. Events without a day come first.
    """
    root = output_or_scratch(spark, labels_dir, "daily_components").rstrip("/")
    log = ad_log(spark, data_dir).select("requestdate", *DEVICE_ID_COLUMNS)
    lists = log.select(day_of(F.col("requestdate")).alias("day"), all_device_ids().alias("ids")).where(F.size("ids") > 0).distinct()
    path = scratch_path(spark, "daily_id_lists")
    lists.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    by_day = spark.read.schema(lists.schema).parquet(path)
    # One row for each calendar day of the log.
    days = sorted((r["day"] for r in by_day.select("day").distinct().collect()), key=lambda d: d or "")
    labels = None
    merges = spark.createDataFrame([], "day string, old_component string, component string, ids long")
    for day in days:
        after, changes = identity.add_links(labels, by_day.where(F.col("day").eqNullSafe(F.lit(day))).select("ids"))
        after.write.parquet(f"{root}/until={day or 'unknown'}")
        merges = merges.unionByName(stored(changes.select(F.lit(day).cast("string").alias("day"), "*"), "relabelled"))
        labels = spark.read.schema(after.schema).parquet(f"{root}/until={day or 'unknown'}")
    return merges

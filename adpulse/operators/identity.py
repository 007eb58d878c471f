"""Identity resolution: link device ids seen in the same event.

Each identified event (see ``tagging.identified_events(key='ids')``) links
its first id to each of its ids, a star per event. Connected components of
that graph (``graph.connected_components``) group the ids of one person;
tag weights are then merged per component. Ids are compared exactly as
strings, so distinct strings never merge by hash collision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators import graph
from adpulse.operators.profiles import latest_snapshot, snapshot_tags
from adpulse.operators.tagging import identified_events, user_profiles
from adpulse.schema import ALL_IDS_ORDER, DEVICE_ID_COLUMNS, PRIMARY_ID_PRIORITY
from adpulse.session import stored

HUB_DEGREE = 50
#: What the tags of merged profiles start with: slot type and name, app, channel, device, keyword, province, city.
MERGED_TAG_PREFIXES = ["LC", "LN", "APP", "CN", "D000", "K", "ZP", "ZC"]


def id_lists(log: DataFrame) -> DataFrame:
    """``(ids)`` of every event with at least one usable id, repeats kept."""
    return identified_events(log.select(*DEVICE_ID_COLUMNS), "ids").select("ids")


def distinct_id_lists(log: DataFrame) -> DataFrame:
    """The different id lists of the log, stored: all that components and hubs depend on, in one read of the log."""
    return stored(id_lists(log).distinct(), "id_lists")


def star_links(id_lists_df: DataFrame) -> DataFrame:
    """(src, dst) for each event and each of its ids, repeats kept: the input of the
    graph steps, which de-duplicate once themselves."""
    return id_lists_df.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst"))


def identity_edges(id_lists_df: DataFrame) -> DataFrame:
    """Distinct (src, dst): each event's first id to each of its ids, itself included."""
    return star_links(id_lists_df).distinct()


def identity_components(id_lists_df: DataFrame) -> DataFrame:
    """``(id, component)`` for every id: the smallest id connected to it."""
    return graph.connected_components(None, star_links(id_lists_df))


def id_degrees(id_lists_df: DataFrame) -> DataFrame:
    """``(id, degree)``: the number of distinct other ids each id is linked to."""
    e = graph.canonical_edges(star_links(id_lists_df))
    both = e.select(F.col("big").alias("id")).unionByName(e.select(F.col("small").alias("id")))
    return both.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def hub_ids(id_lists_df: DataFrame, threshold: int = HUB_DEGREE) -> DataFrame:
    """Ids linked to at least ``threshold`` other ids (placeholders, shared values)."""
    return id_degrees(id_lists_df).where(F.col("degree") >= threshold)


def without_hubs(id_lists_df: DataFrame, hubs: DataFrame) -> DataFrame:
    """The id lists with hub ids removed, order kept; lists left empty are dropped.

    Ids are exploded with their position and a generated event key, hubs are
    removed with an anti-join, and each event's remaining first id is found
    with a window over that event's few ids.
    """
    keyed = id_lists_df.select(F.monotonically_increasing_id().alias("_event"), "ids")
    exploded = keyed.select("_event", F.posexplode("ids").alias("pos", "id"))
    kept = exploded.join(hubs.select("id"), "id", "left_anti")
    w = Window.partitionBy("_event").orderBy("pos")
    return kept.select("_event", "pos", "id", F.first("id").over(w).alias("first"))


def components_without_hubs(id_lists_df: DataFrame, threshold: int = HUB_DEGREE) -> DataFrame:
    """Components of the id graph after removing hub ids from every event."""
    kept = without_hubs(id_lists_df, hub_ids(id_lists_df, threshold))
    edges = kept.select(F.col("first").alias("src"), F.col("id").alias("dst"))
    return graph.connected_components(None, edges)


def component_size_histogram(components: DataFrame) -> DataFrame:
    """``(size, components)``: how many components have each number of ids."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))


def identity_vertices(tagged: DataFrame) -> DataFrame:
    """One row per id with the summed tags of the events it leads (sorted by tag).

    Every id also gets a row without a weight, so that ids which lead no event come from the same pass and need no join.
    """
    led = F.transform("tags", lambda t: F.struct(F.col("ids")[0].alias("id"), t["tag"].alias("tag"), t["weight"].alias("weight")))
    seen = F.transform("ids", lambda i: F.struct(i.alias("id"), F.lit(None).cast("string").alias("tag"), F.lit(None).cast("bigint").alias("weight")))
    summed = tagged.select(F.inline(F.concat(led, seen))).groupBy("id", "tag").agg(F.sum("weight").alias("weight"))
    pair = F.when(F.col("weight").isNotNull(), F.struct("tag", "weight"))
    return summed.groupBy("id").agg(F.array_sort(F.collect_list(pair)).alias("tags"))


def with_component(events: DataFrame, components: DataFrame) -> DataFrame:
    """``events`` with the component of their first id in place of ``ids``.

    Best joined before events are tagged, as their tags take more room than they do. AQE splits the events of an id
    that leads very many.
    """
    return events.withColumn("id", F.col("ids")[0]).drop("ids").join(components.select("id", "component"), "id").drop("id")


def merged_profiles(tagged: DataFrame, components: DataFrame | None = None) -> DataFrame:
    """``(component, tag, weight)``: tag weights summed over each component.

    ``tagged`` events have their component already (see ``with_component``), or ``ids`` to find it in ``components``.
    """
    return user_profiles(tagged if components is None else with_component(tagged, components), "component")


def add_links(labels: DataFrame | None, id_lists_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge new id lists into stored ``labels`` (id, component): the new labels, and (old_component, component, ids) of relabelled ids.

    Only labels that the new links touch form a graph, so earlier links are not needed. As a label is the smallest id
    of its component, so is the smallest of the labels that are joined.
    """
    if labels is None:
        first = identity_components(id_lists_df)
        return first, first.select(F.col("id").alias("old_component"), "component", F.lit(0).cast("long").alias("ids")).limit(0)
    ids = id_lists_df.select(F.explode("ids").alias("id")).distinct()
    touched = stored(ids.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("label"), F.col("component").isNull().alias("is_new")), "touched_ids")
    end = lambda name: touched.select(F.col("id").alias(name), F.col("label").alias(f"{name}_label"))
    links = star_links(id_lists_df).where(F.col("src") != F.col("dst")).distinct().join(end("src"), "src").join(end("dst"), "dst")
    # Every label that is joined to a smaller one, once. The others stay, so they need no row.
    stars = graph.star_edges(graph.canonical_edges(links, "src_label", "dst_label"))
    moved = stored(stars.select(F.col("big").alias("label"), F.col("small").alias("joined")), "joined_labels")
    before = labels.withColumnRenamed("component", "label")
    changes = before.join(moved, "label").groupBy(F.col("label").alias("old_component"), F.col("joined").alias("component")).agg(F.count(F.lit(1)).alias("ids"))
    ids_now = before.unionByName(touched.where("is_new").select("id", "label"))
    return ids_now.join(moved, "label", "left").select("id", F.coalesce("joined", "label").alias("component")), changes


def component_changes(merged: DataFrame, components: DataFrame, store: DataFrame) -> DataFrame:
    """Each component's new tag weights beside the latest stored ones of its members.

    Returns (component, tag, weight, stored_weight, change, stored_members). ``merged`` has (component, tag, weight),
    ``store`` (user_id, snapshot_date, tags). Stored area tags are left out, as merged profiles have none. A component without stored
    members is new. Stored users of no component are left out.
    """
    primary = dict(PRIMARY_ID_PRIORITY)
    kinds = F.create_map(*(F.lit(text) for column, prefix in ALL_IDS_ORDER for text in (prefix, primary[column])))
    prefix = F.concat(F.substring_index("id", ":", 1), F.lit(":"))
    user = F.concat(kinds[prefix], F.substr("id", F.char_length(prefix) + 1))
    rows = stored(components.select("component", user.alias("user_id")).join(latest_snapshot(store), "user_id"), "member_snapshots")
    members = rows.groupBy("component").agg(F.count(F.lit(1)).alias("stored_members"))
    # A user belongs to one component, so the component can stand for the user while tags are read.
    tags = snapshot_tags(rows.select(F.col("component").alias("user_id"), "snapshot_date", "tags"))
    before = tags.where(F.col("tag").rlike(f"^({'|'.join(MERGED_TAG_PREFIXES)})")).groupBy(F.col("user_id").alias("component"), "tag").agg(F.sum("weight").alias("stored_weight"))
    new, old = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("weight", "stored_weight"))
    return (
        merged.join(before, ["component", "tag"], "full_outer")
        .join(members, "component", "left")
        .select("component", "tag", new.alias("weight"), old.alias("stored_weight"), (new - old).alias("change"), F.coalesce("stored_members", F.lit(0)).alias("stored_members"))
    )

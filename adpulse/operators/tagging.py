"""Audience tagging: turn identified ad events into weighted tags.

An *event* is an ad-log row that has some non-empty device id and a usable
key: its primary user id (profiles) or its list of all ids (identity graph).
Each event gets an ordered tag array built in one projection:

    slot type, slot name, app, channel, system, network, carrier,
    keywords (in keyword order), province, city, business areas

App names come from a left join with the app dictionary and business areas
from a left join with the area dictionary on the event's cell; both
dictionaries hold one row per key, so the joins never multiply events. AQE
broadcasts a dictionary when its measured size is small and otherwise
sort-merge joins it, splitting hot keys (one app can hold a tenth of all
events).

Stop words stand in the keyword rule itself, so that tagging reads the log once
and moves no event for them. Only a stop list too long for that is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import tags as rules
from adpulse.functions.devices import all_device_ids, has_device_id, primary_user_id
from adpulse.functions.geo import geohash_of_text, in_box, spread_null_key
from adpulse.schema import DEVICE_ID_COLUMNS as _ID_COLUMNS
from adpulse.session import stored

# Up to this many stop words of a keyword's length stand in the keyword rule; a longer list is joined.
INLINE_STOPWORDS = 1000

# Columns the tag rules read.
TAG_INPUTS = [
    "sessionid", "adspacetype", "adspacetypename", "appid", "appname", "adplatformproviderid",
    "client", "networkmannername", "ispname", "keywords", "provincename", "cityname",
]

FAMILIES = [
    "slot_type", "slot_name", "app", "channel", "os", "network", "carrier",
    "keywords", "province", "city", "business",
]


def identified_events(log: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows with a non-empty device id and a usable key.

    ``key='user_id'`` keys by the primary id (NULL drops the row);
    ``key='ids'`` keys by the list of all ids (an empty list drops the row).
    The has-an-id predicate is a plain OR of comparisons, so it reaches the
    Parquet reader.
    """
    base = log.where(has_device_id())
    if key == "user_id":
        return base.withColumn("user_id", primary_user_id()).where(F.col("user_id").isNotNull())
    if key == "ids":
        return base.withColumn("ids", all_device_ids()).where(F.size("ids") > 0)
    raise ValueError(f"unknown event key {key!r}")


def resolve_app_names(events: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Add ``app_name``: the own name unless NULL or '', else the dictionary's, else the app id.

    Also adds ``app_source`` (own, dictionary or app_id). Rows without an app
    id get a spread-out key that matches nothing, so they do not gather in one
    partition when the dictionary is too large to broadcast.
    """
    d = app_dict.select(
        F.col("appid").alias("_app_key"), F.col("appname").alias("_dict_name"), F.lit(True).alias("_in_dict")
    )
    spread_by = [c for c in ("sessionid", "user_id", "ids", "appname") if c in events.columns] or ["appname"]
    key = spread_null_key(F.col("appid"), *[F.col(c) for c in spread_by])
    joined = events.withColumn("_app_key", key).join(d, "_app_key", "left").drop("_app_key")
    own = F.col("appname")
    in_dict = F.col("appid").isNotNull() & F.coalesce(F.col("_in_dict"), F.lit(False))
    name = (
        F.when(own.isNotNull() & (own != ""), own)
        .when(in_dict, F.col("_dict_name"))
        .otherwise(F.col("appid"))
    )
    source = (
        F.when(own.isNotNull() & (own != ""), "own")
        .when(in_dict, "dictionary")
        .otherwise("app_id")
    )
    return joined.withColumn("app_name", name).withColumn("app_source", source).drop(
        "_dict_name", "_in_dict"
    )


def attach_business(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``business``: the area names of the event's cell when it is located, else NULL."""
    cell = F.when(in_box(F.col("long"), F.col("lat")), geohash_of_text(F.col("long"), F.col("lat")))
    spread_by = [c for c in ("sessionid", "user_id", "ids", "long", "lat") if c in events.columns]
    key = spread_null_key(cell, *[F.col(c) for c in spread_by])
    joined = events.withColumn("_located", cell.isNotNull()).withColumn("_cell", key).join(
        areas.select(F.col("geohash").alias("_cell"), "business"), "_cell", "left"
    )
    return joined.withColumn("business", F.when(F.col("_located"), F.col("business"))).drop("_cell", "_located")


def remove_stopwords(words: DataFrame, stopwords: DataFrame, column: str = "word") -> DataFrame:
    """Rows of ``words`` whose ``column`` equals no stop word exactly (case and spaces matter).

    An anti-join: Spark broadcasts the stop list when it is small and
    otherwise shuffles both sides on the word.
    """
    stop = stopwords.select(F.col("word").alias(column)).distinct()
    return words.join(stop, column, "left_anti")


def short_stopword_list(stopwords: DataFrame) -> list[str] | None:
    """The distinct stop words that a keyword can equal, or None when there are more than ``INLINE_STOPWORDS``."""
    fitting = stopwords.select("word").where(rules.keyword_length(F.col("word"))).distinct()
    rows = fitting.limit(INLINE_STOPWORDS + 1).collect()
    return sorted(r["word"] for r in rows) if len(rows) <= INLINE_STOPWORDS else None


def with_found_stopwords(events: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Add ``_stop``: the words of the event's ``keywords`` that are on a long stop list, NULL if none is.

    They depend only on the text, so they are looked up once for each distinct text. Only texts with a stop word are
    joined back. The events are stored first, as both steps read them.
    """
    events = stored(events, "keyword_events")
    texts = events.select("keywords").where(F.col("keywords").isNotNull()).distinct()
    words = texts.select("keywords", F.explode(F.array_distinct(rules.keyword_pieces())).alias("word"))
    found = words.join(stopwords.select("word").distinct(), "word", "left_semi")
    found = found.groupBy(F.col("keywords").alias("_text")).agg(F.collect_list("word").alias("_stop"))
    usable = F.size(rules.keyword_pieces()) > 0
    spread_by = [F.col(c) for c in ("sessionid", "user_id", "ids") if c in events.columns]
    keyed = events.withColumn("_usable", usable).withColumn("_text", spread_null_key(F.when(usable, F.col("keywords")), *spread_by))
    return keyed.join(found, "_text", "left").withColumn("_stop", F.when(F.col("_usable"), F.col("_stop"))).drop("_text", "_usable")


def family_tags(family: str, keyword_tags: Column | None = None) -> Column:
    """The tag array of one rule family for the current row."""
    if family == "slot_type":
        return rules.slot_type()
    if family == "slot_name":
        return rules.slot_name()
    if family == "app":
        return rules.app(F.col("app_name"))
    if family == "channel":
        return rules.channel()
    if family == "os":
        return rules.os()
    if family == "network":
        return rules.network()
    if family == "carrier":
        return rules.carrier()
    if family == "keywords":
        return keyword_tags
    if family == "province":
        return rules.province()
    if family == "city":
        return rules.city()
    if family == "business":
        return rules.business_areas(F.col("business"))
    raise ValueError(f"unknown tag family {family!r}")


def with_tags(
    events: DataFrame,
    app_dict: DataFrame | None,
    stopwords: DataFrame | None,
    areas: DataFrame | None,
    families: list[str] = FAMILIES,
) -> DataFrame:
    """Add ``tags`` (array of tag strings, in family order) to identified events."""
    df = events
    if "app" in families:
        df = resolve_app_names(df, app_dict)
    if "business" in families:
        df = attach_business(df, areas)
    kw_col = None
    if "keywords" in families:
        words = [] if stopwords is None else short_stopword_list(stopwords)
        if words is None:
            df = with_found_stopwords(df, stopwords)
            kw_col = rules.keywords(F.col("_stop"))
        else:
            kw_col = rules.keywords(words)
    arrays = [family_tags(f, kw_col) for f in families]
    return df.withColumn("tags", F.concat(*arrays) if len(arrays) > 1 else arrays[0]).drop("_stop")


def event_tags(log: DataFrame, app_dict: DataFrame, stopwords: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per identified event: sessionid, user_id and its weighted tag list."""
    events = identified_events(log.select(*TAG_INPUTS, "long", "lat", *_ID_COLUMNS), "user_id").drop(*_ID_COLUMNS)
    tagged = with_tags(events, app_dict, stopwords, areas)
    return tagged.select("sessionid", "user_id", rules.weighted(F.col("tags")).alias("tags"))


def events_with_ids(log: DataFrame) -> DataFrame:
    """What tagging reads of each event with ids, and the list of them as ``ids``."""
    return identified_events(log.select(*TAG_INPUTS, *_ID_COLUMNS), "ids").drop(*_ID_COLUMNS)


def with_tags_but_areas(events: DataFrame, app_dict: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Add ``tags``, the weighted tags of each event without business areas."""
    tagged = with_tags(events, app_dict, stopwords, None, [f for f in FAMILIES if f != "business"])
    return tagged.withColumn("tags", rules.weighted(F.col("tags")))


def event_tags_all_ids(log: DataFrame, app_dict: DataFrame, stopwords: DataFrame) -> DataFrame:
    """One row per event with ids: sessionid, ids and its weighted tags (no business areas)."""
    return with_tags_but_areas(events_with_ids(log), app_dict, stopwords).select("sessionid", "ids", "tags")


def family_tag_rows(
    log: DataFrame,
    family: str,
    app_dict: DataFrame | None = None,
    stopwords: DataFrame | None = None,
    areas: DataFrame | None = None,
) -> DataFrame:
    """``(user_id, tag)`` rows of one rule family, one per tag occurrence."""
    extra = ["long", "lat"] if family == "business" else []
    events = identified_events(log.select(*TAG_INPUTS, *extra, *_ID_COLUMNS), "user_id")
    if family == "keywords" and stopwords is not None:
        words = events.select("user_id", F.explode(rules.keyword_pieces()).alias("word"))
        return remove_stopwords(words, stopwords).select("user_id", F.concat(F.lit("K"), "word").alias("tag"))
    tagged = with_tags(events, app_dict, stopwords, areas, [family])
    return tagged.select("user_id", F.explode("tags").alias("tag"))


def user_profiles(tagged_events: DataFrame, key: str = "user_id") -> DataFrame:
    """Sum tag weights per (key, tag).

    The explode happens before the shuffle and the count is partially
    aggregated per partition, so a hot key (a placeholder id shared by many
    devices) sends one row per distinct tag and partition, not one per event.
    """
    return (
        tagged_events.select(key, F.explode("tags").alias("t"))
        .groupBy(key, F.col("t.tag").alias("tag"))
        .agg(F.sum("t.weight").alias("weight"))
    )


def format_profiles(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """``key`` and one text line: key then tag:weight pairs sorted by tag, joined by ','."""
    pairs = profiles.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("tag", "weight"))).alias("p"))
    text = F.array_join(
        F.transform("p", lambda s: F.concat(s["tag"], F.lit(":"), s["weight"].cast("string"))), ","
    )
    return pairs.select(key, F.concat_ws(",", F.col(key), text).alias("value"))


def top_tags(profiles: DataFrame, n: int = 5, key: str = "user_id") -> DataFrame:
    """Each key's ``n`` heaviest tags (ties by tag), as (key, rank, tag, weight)."""
    w = Window.partitionBy(key).orderBy(F.col("weight").desc(), F.col("tag").asc())
    return (
        profiles.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(key, F.col("rank").cast("int"), "tag", "weight")
    )


def keyword_frequency(log: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per usable keyword: its occurrences and the number of rows holding it.

    Pieces are exploded with their position; a piece is its row's first
    occurrence when ``array_position`` finds it there, which counts rows
    without any row key. Stop words drop out with an anti-join (broadcast
    when the list is small).
    """
    pieces = log.select(rules.keyword_pieces().alias("p")).select(
        "p", F.posexplode("p").alias("pos", "word")
    )
    first = F.array_position(F.col("p"), F.col("word")) == F.col("pos") + 1
    kept = remove_stopwords(pieces.select("word", first.alias("first")), stopwords)
    return kept.groupBy(F.col("word").alias("keyword")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("rows")
    )


def app_name_resolution_audit(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Events and distinct app ids per resolution source (own, dictionary, app_id)."""
    resolved = resolve_app_names(log.select("appid", "appname"), app_dict)
    return resolved.groupBy(F.col("app_source").alias("source")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("appid").alias("apps")
    )


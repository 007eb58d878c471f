"""Geo-enrichment: located events, geohash cells, geocoder answers and the
business-area dictionary.

The reverse geocoder is not called from Spark tasks; its answers arrive as a
table ``(long, lat, http_status, body, fetched_at)`` and are parsed with
``from_json``. The area dictionary is a table ``(geohash, business)`` unique
on ``geohash``; lookups are equi-joins on the cell, which Spark broadcasts
when the dictionary is small (AQE measures it at run time) and otherwise
sort-merge joins with skew splitting for hot cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.devices import has_device_id
from adpulse.functions.geo import WIDE_BOX, geohash_of_text, in_box, spread_null_key
from adpulse.functions.text import not_blank
from adpulse.operators.reports import METRIC_INPUTS, kpi_report

JSONP_PREFIX = "renderReverse&&renderReverse("

# The parts of a geocoder answer the jobs read.
ANSWER_SCHEMA = "array<struct<status:bigint,result:struct<business:variant,pois:array<struct<tag:variant>>>>>"


def located(log: DataFrame) -> DataFrame:
    """Rows whose coordinates parse and lie inside the service box."""
    return log.where(in_box(F.col("long"), F.col("lat")))


def filter_located_devices(log: DataFrame, box: tuple[float, float, float, float] = WIDE_BOX) -> DataFrame:
    """Rows with some non-empty device id whose coordinates lie inside ``box`` (default: the wide box)."""
    return log.where(has_device_id()).where(in_box(F.col("long"), F.col("lat"), box))


def filter_geo_box(log: DataFrame) -> DataFrame:
    """The coordinate text of located rows, repeats kept."""
    return located(log.select("long", "lat"))


def distinct_coordinates(log: DataFrame) -> DataFrame:
    """Distinct (long, lat) text pairs of located rows: the set to geocode."""
    return filter_geo_box(log).distinct()


def geohash_cells(log: DataFrame) -> DataFrame:
    """Each distinct located pair with its 8-character cell."""
    return distinct_coordinates(log).withColumn("geohash", geohash_of_text(F.col("long"), F.col("lat")))


def lookup_business_area(log: DataFrame, areas: DataFrame) -> DataFrame:
    """Located rows with their cell and that cell's area names (NULL when absent)."""
    rows = located(log.select("sessionid", "long", "lat")).withColumn(
        "geohash", geohash_of_text(F.col("long"), F.col("lat"))
    )
    return rows.join(areas.select("geohash", "business"), "geohash", "left").select(
        "sessionid", "long", "lat", "geohash", "business"
    )


def _unwrapped(body: Column) -> Column:
    n = len(JSONP_PREFIX)
    return F.when(
        body.startswith(JSONP_PREFIX) & body.endswith(")"),
        body.substr(F.lit(n + 1), F.length(body) - F.lit(n + 1)),
    ).otherwise(body)


def parsed_answers(responses: DataFrame) -> DataFrame:
    """Responses with the answer parsed into ``answer`` (NULL status when malformed).

    A body is read as the only element of a JSON array, so that text after the object makes it malformed. Single
    quotes are no JSON either. Values of another type than text count as absent.
    """
    body = F.concat(F.lit("["), _unwrapped(F.col("body")), F.lit("]"))
    parsed = F.from_json(body, ANSWER_SCHEMA, {"allowSingleQuotes": "false"})
    text = lambda v: F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    pois = F.transform(F.col("_one.result.pois"), lambda p: F.struct(text(p["tag"]).alias("tag")))
    result = F.struct(text(F.col("_one.result.business")).alias("business"), pois.alias("pois"))
    one = responses.withColumn("_one", F.when(F.size(parsed) == 1, parsed[0]))
    return one.withColumn("answer", F.struct(F.col("_one.status").alias("status"), result.alias("result"))).drop("_one")


def _answer_ok() -> Column:
    return F.coalesce((F.col("http_status") == 200) & (F.col("answer.status") == 0), F.lit(False))


def _business_field() -> Column:
    return F.when(_answer_ok(), F.replace(F.coalesce(F.col("answer.result.business"), F.lit("")),
                                          F.lit(","), F.lit(";")))


def _poi_areas() -> Column:
    tags = F.coalesce(F.col("answer.result.pois.tag"), F.array().cast("array<string>"))
    return F.array_join(
        F.array_sort(F.array_distinct(F.filter(tags, lambda t: t.isNotNull() & (t != "")))), ";"
    )


def parse_geocode_responses(responses: DataFrame) -> DataFrame:
    """The business field of each answer, commas turned into ';'; '' when unusable."""
    return parsed_answers(responses).select(
        "long", "lat", "fetched_at", F.coalesce(_business_field(), F.lit("")).alias("business")
    )


def poi_fallback_areas(responses: DataFrame) -> DataFrame:
    """For good answers without a business value: the distinct POI tags, sorted, joined by ';'."""
    p = parsed_answers(responses)
    no_business = F.coalesce(F.col("answer.result.business"), F.lit("")) == ""
    return p.where(_answer_ok() & no_business).select(
        "long", "lat", "fetched_at", _poi_areas().alias("business")
    )


def answer_areas(responses: DataFrame) -> DataFrame:
    """Each answer's area value: the business field, else the POI fallback, else ''."""
    p = parsed_answers(responses)
    business = _business_field()
    value = F.when(_answer_ok() & (business != ""), business).when(_answer_ok(), _poi_areas())
    return p.select("long", "lat", F.coalesce(value, F.lit("")).alias("business"))


def build_business_areas(log: DataFrame, responses: DataFrame) -> DataFrame:
    """Area names per cell from this batch of answers: the greatest non-blank value per cell.

    Only answers for coordinates of located log rows count (a semi-join on the
    text pair, after de-duplicating the pairs).
    """
    coords = distinct_coordinates(log)
    values = answer_areas(responses).join(coords, ["long", "lat"], "left_semi")
    return (
        values.where(not_blank(F.col("business")))
        .withColumn("geohash", geohash_of_text(F.col("long"), F.col("lat")))
        .groupBy("geohash")
        .agg(F.max("business").alias("business"))
    )


def merge_business_areas(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: every updated cell takes its new value; other cells keep theirs."""
    kept = current.select("geohash", "business").join(updates.select("geohash"), "geohash", "left_anti")
    return updates.select("geohash", "business").unionByName(kept)


def geocode_outcomes(responses: DataFrame) -> DataFrame:
    """Each answer's outcome: http_error, bad_body, service_error, business, poi or empty."""
    p = parsed_answers(responses)
    has_poi = F.exists(
        F.coalesce(F.col("answer.result.pois.tag"), F.array().cast("array<string>")),
        lambda t: F.coalesce(t != "", F.lit(False)),
    )
    outcome = (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), "http_error")
        .when(F.col("answer.status").isNull(), "bad_body")
        .when(F.col("answer.status") != 0, "service_error")
        .when(F.coalesce(F.col("answer.result.business"), F.lit("")) != "", "business")
        .when(has_poi, "poi")
        .otherwise("empty")
    )
    return p.select("long", "lat", "fetched_at", outcome.alias("outcome"))


def geocode_backlog(log: DataFrame, responses: DataFrame) -> DataFrame:
    """Located coordinate pairs without a successful answer: events, failed attempts and the time of the last one.

    Both sides are counted per pair before they meet, so a pair with very many events is one row in the join.
    """
    pairs = filter_geo_box(log).groupBy("long", "lat").agg(F.count(F.lit(1)).alias("events"))
    asked = geocode_outcomes(responses).groupBy("long", "lat").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("last_attempt"),
        F.bool_or(F.col("outcome").isin("business", "poi", "empty")).alias("answered"),
    )
    return (
        pairs.join(asked, ["long", "lat"], "left")
        .where(~F.coalesce("answered", F.lit(False)))
        .select("long", "lat", "events", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_attempt")
    )


def geocode_outcome_summary(responses: DataFrame) -> DataFrame:
    """Answers and distinct coordinate pairs per outcome."""
    return geocode_outcomes(responses).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("long", "lat").alias("coordinates"),
    )


def _cells(log: DataFrame, *extra: str) -> DataFrame:
    return log.select(
        *extra,
        in_box(F.col("long"), F.col("lat")).alias("located"),
        F.when(in_box(F.col("long"), F.col("lat")), geohash_of_text(F.col("long"), F.col("lat"))).alias("geohash"),
    )


def business_area_coverage(log: DataFrame, areas: DataFrame) -> DataFrame:
    """Per province: rows, located rows, and located rows whose cell has area names."""
    named = areas.where(not_blank(F.col("business"))).select("geohash", F.lit(True).alias("named"))
    cells = _cells(log, "provincename", "sessionid", "requestdate", "long", "lat")
    keyed = cells.withColumn(
        "geohash", spread_null_key(F.col("geohash"), *[F.col(c) for c in ("sessionid", "requestdate", "long", "lat")])
    )
    rows = keyed.join(named, "geohash", "left")
    return rows.groupBy("provincename").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("located")).alias("located"),
        F.count_if(F.col("located") & F.coalesce(F.col("named"), F.lit(False))).alias("covered"),
    )


def kpi_by_business_area(log: DataFrame, areas: DataFrame) -> DataFrame:
    """The eleven metrics per business-area name of each located event's cell.

    An event counts once under each distinct non-empty name of its cell;
    events without names drop out at the inner join.
    """
    names = areas.select(
        "geohash",
        F.array_distinct(F.filter(F.split(F.col("business"), ";", -1), lambda s: s != "")).alias("names"),
    )
    events = located(log.select("long", "lat", *METRIC_INPUTS)).withColumn(
        "geohash", geohash_of_text(F.col("long"), F.col("lat"))
    )
    exploded = events.join(names, "geohash", "inner").select(
        F.explode("names").alias("business_area"), *METRIC_INPUTS
    )
    return kpi_report(exploded, ["business_area"])

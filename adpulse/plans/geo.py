"""Geo-enrichment jobs: located coordinates, cells, geocoder answers and the
business-area dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.geo import parsed
from adpulse.operators import geo as ops
from adpulse.operators.nearest import nearest_places
from adpulse.plans import geo_sql
from adpulse.session import output_or_scratch
from adpulse.sinks import files
from adpulse.sources.tables import ad_log, business_areas, read_ad_log, read_table

FILTER_GEO_BOX_SQL = geo_sql.FILTER_GEO_BOX_SQL
DISTINCT_COORDINATES_SQL = geo_sql.DISTINCT_COORDINATES_SQL
GEOHASH_CELLS_SQL = geo_sql.GEOHASH_CELLS_SQL
LOOKUP_BUSINESS_AREA_SQL = geo_sql.LOOKUP_BUSINESS_AREA_SQL
PARSE_GEOCODE_RESPONSES_SQL = geo_sql.PARSE_GEOCODE_RESPONSES_SQL
POI_FALLBACK_AREAS_SQL = geo_sql.POI_FALLBACK_AREAS_SQL
BUILD_BUSINESS_AREAS_SQL = geo_sql.BUILD_BUSINESS_AREAS_SQL
BUILD_BUSINESS_AREA_DICTIONARY_SQL = geo_sql.BUILD_BUSINESS_AREA_DICTIONARY_SQL
GEOCODE_OUTCOME_SUMMARY_SQL = geo_sql.GEOCODE_OUTCOME_SUMMARY_SQL
BUSINESS_AREA_COVERAGE_SQL = geo_sql.BUSINESS_AREA_COVERAGE_SQL
KPI_BY_BUSINESS_AREA_SQL = geo_sql.KPI_BY_BUSINESS_AREA_SQL
FILTER_LOCATED_DEVICES_SQL = geo_sql.FILTER_LOCATED_DEVICES_SQL
GEOCODE_BACKLOG_SQL = geo_sql.GEOCODE_BACKLOG_SQL
NEAREST_BUSINESS_AREA_SQL = geo_sql.NEAREST_BUSINESS_AREA_SQL


def filter_geo_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate text of ad events inside the service box."""
    return ops.filter_geo_box(ad_log(spark, data_dir))


def distinct_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct located coordinate pairs: the set to geocode."""
    return ops.distinct_coordinates(ad_log(spark, data_dir))


def filter_located_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a device id inside the wide country box."""
    return ops.filter_located_devices(ad_log(spark, data_dir)).select("sessionid", "long", "lat")


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located coordinates without a successful geocoder answer: what the next geocoding run should ask for."""
    return ops.geocode_backlog(ad_log(spark, data_dir), read_table(spark, data_dir, "geocode_responses"))


def geohash_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct located coordinate pairs with their 8-character cells."""
    return ops.geohash_cells(ad_log(spark, data_dir))


def lookup_business_area(spark: SparkSession, data_dir: str, areas_path: str | None = None) -> DataFrame:
    """Located ad events with their cell and the cell's business areas."""
    return ops.lookup_business_area(ad_log(spark, data_dir), business_areas(spark, data_dir, areas_path))


def parse_geocode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business field of every geocoder answer."""
    return ops.parse_geocode_responses(read_table(spark, data_dir, "geocode_responses"))


def poi_fallback_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """POI-tag areas for good answers that have no business value."""
    return ops.poi_fallback_areas(read_table(spark, data_dir, "geocode_responses"))


def build_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area names per cell from this batch of geocoder answers."""
    return ops.build_business_areas(ad_log(spark, data_dir), read_table(spark, data_dir, "geocode_responses"))


def build_business_area_dictionary(
    spark: SparkSession,
    data_dir: str,
    log_path: str | None = None,
    output_path: str | None = None,
    areas_path: str | None = None,
) -> DataFrame:
    """Geocode the log's coordinates into cells and merge them into the area dictionary.

    ``log_path`` names the stored log to enrich (default: the folder's
    ``ad_log``). The merged dictionary is written to ``output_path`` (default:
    a new folder under the checkpoint root) as the new current dictionary and
    read back from it. Give that path as ``areas_path`` to the jobs that use
    areas, and to the next build; the input dictionary is never overwritten.
    """
    log = read_ad_log(spark, log_path) if log_path else ad_log(spark, data_dir)
    updates = ops.build_business_areas(log, read_table(spark, data_dir, "geocode_responses"))
    merged = ops.merge_business_areas(business_areas(spark, data_dir, areas_path), updates)
    path = output_or_scratch(spark, output_path, "business_areas")
    files.write_parquet_compact(merged, path)
    return spark.read.parquet(path)


def geocode_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoder answers and coordinates per outcome."""
    return ops.geocode_outcome_summary(read_table(spark, data_dir, "geocode_responses"))


def business_area_coverage(spark: SparkSession, data_dir: str, areas_path: str | None = None) -> DataFrame:
    """Per province: events, located events and events whose cell has area names."""
    return ops.business_area_coverage(ad_log(spark, data_dir), business_areas(spark, data_dir, areas_path))


def kpi_by_business_area(spark: SparkSession, data_dir: str, areas_path: str | None = None) -> DataFrame:
    """Funnel and spend metrics per business area of the events' cells."""
    return ops.kpi_by_business_area(ad_log(spark, data_dir), business_areas(spark, data_dir, areas_path))


def nearest_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest named area of the dictionary for every located coordinate pair, with its distance."""
    pairs = ops.distinct_coordinates(ad_log(spark, data_dir)).select("long", "lat", parsed(F.col("long")).alias("x_long"), parsed(F.col("lat")).alias("x_lat"))
    nearest = nearest_places(pairs, read_table(spark, data_dir, "business_areas"))
    return pairs.join(nearest, ["x_long", "x_lat"], "left").select("long", "lat", "geohash", "business", "distance_m")

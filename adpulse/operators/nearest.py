"""The nearest place for each point, by a search through ever smaller cells of a longitude and latitude grid.

A cell's border bounds the distance of all its places from below, and one of its places bounds the distance of the nearest
place from above. Each step splits the cells that can still hold a point's nearest place and drops the
others, so a point meets a few cells at each level, however many places there are and however far they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.geo import GEOHASH_ALPHABET
from adpulse.functions.text import not_blank

EARTH_RADIUS = 6_371_000.0
#: Places this much farther than the nearest, in metres, count as equally near.
EQUALLY_NEAR = 0.001
#: Bits of the grid for each coordinate at each step; the last cells are single geohash cells.
LEVELS = (2, 5, 8, 11, 14, 17, 20)
_BASE_32 = "0123456789abcdefghijklmnopqrstuv"


def _distance(dlat: Column, dlong: Column, cosines: Column) -> Column:
    """Metres along the great circle, from differences in degrees and the product of the latitudes' cosines."""
    h = F.sin(F.radians(dlat) / 2) ** 2 + cosines * F.sin(F.radians(dlong) / 2) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cosine(latitude: Column) -> Column:
    return F.cos(F.radians(latitude))


def place_centres(areas: DataFrame) -> DataFrame:
    """Places with a name and a valid 8-character cell: grid indexes (x, y) and the middle of the cell."""
    valid = areas.where(not_blank(F.col("business")) & F.col("geohash").rlike(f"^[{GEOHASH_ALPHABET}]{{8}}\\z"))
    code = F.conv(F.translate("geohash", GEOHASH_ALPHABET, _BASE_32), 32, 10).cast("long")
    gather = lambda first: sum((F.shiftleft(F.shiftright("code", 2 * i + first).bitwiseAND(F.lit(1)), i) for i in range(1, 20)), F.shiftright("code", first).bitwiseAND(F.lit(1)))
    indexed = valid.select("geohash", "business", code.alias("code")).select("geohash", "business", gather(1).alias("x"), gather(0).alias("y"))
    return indexed.select("*", ((F.col("x") + 0.5) * (360 / (1 << 20)) - 180).alias("place_long"), ((F.col("y") + 0.5) * (180 / (1 << 20)) - 90).alias("place_lat"))


def _cells(places: DataFrame, bits: int, parent_bits: int) -> DataFrame:
    """The occupied cells of one level with their parent, borders, and one of their places."""
    at = lambda name, b: F.shiftright(name, 20 - b)
    number = lambda b: F.shiftleft(at("x", b), 20) + at("y", b)
    place = F.struct("geohash", "business", "place_long", "place_lat", "x", "y")
    cells = places.groupBy(number(parent_bits).alias("parent"), number(bits).alias("cell")).agg(F.min(place).alias("p")).select("parent", "cell", "p.*")
    wide, high = 360 / (1 << bits), 180 / (1 << bits)
    west, south = at("x", bits) * wide - 180, at("y", bits) * high - 90
    return cells.select("parent", "cell", "geohash", "business", "place_long", "place_lat", west.alias("west"), (west + wide).alias("east"), south.alias("south"), (south + high).alias("north"))


def nearest_places(points: DataFrame, areas: DataFrame) -> DataFrame:
    """The nearest of ``areas`` (geohash, business) for each distinct numeric (x_long, x_lat): with ``geohash``, ``business`` and ``distance_m``.

    Of equally near places the first geohash wins. Without any place there are no rows.
    """
    places = place_centres(areas)
    found = points.select("x_long", "x_lat").distinct().withColumn("parent", F.lit(0).cast("long"))
    around = Window.partitionBy("x_long", "x_lat")
    for parent_bits, bits in zip((0, *LEVELS), LEVELS):
        cells = _cells(places, bits, parent_bits)
        # The first level has at most 16 cells.
        found = found.select("x_long", "x_lat", "parent").join(cells if parent_bits else F.broadcast(cells), "parent")
        off_lat = F.greatest(F.lit(0.0), F.col("south") - F.col("x_lat"), F.col("x_lat") - F.col("north"))
        outside = F.least(F.pmod(F.col("west") - F.col("x_long"), F.lit(360.0)), F.pmod(F.col("x_long") - F.col("east"), F.lit(360.0)))
        off_long = F.when(F.col("x_long").between(F.col("west"), F.col("east")), 0.0).otherwise(outside)
        least_cosine = F.least(_cosine(F.col("south")), _cosine(F.col("north")))
        found = found.select(
            "x_long", "x_lat", F.col("cell").alias("parent"), "geohash", "business",
            _distance(off_lat, off_long, _cosine(F.col("x_lat")) * least_cosine).alias("least_m"),
            _distance(F.col("place_lat") - F.col("x_lat"), F.col("place_long") - F.col("x_long"), _cosine(F.col("x_lat")) * _cosine(F.col("place_lat"))).alias("distance_m"),
        )
        found = found.withColumn("nearest", F.min("distance_m").over(around)).where(F.col("least_m") <= F.col("nearest") + EQUALLY_NEAR)
    near = found.where(F.col("distance_m") < F.col("nearest") + EQUALLY_NEAR)
    best = near.groupBy("x_long", "x_lat").agg(F.min(F.struct("geohash", "business", "distance_m")).alias("best"))
    return best.select("x_long", "x_lat", "best.*")

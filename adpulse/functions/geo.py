"""Coordinates, the service box and 8-character geohash cells.

Spark has no geohash function, so the cell is computed with integer
arithmetic: each coordinate is scaled to a 20-bit grid index, the two
indexes are bit-interleaved (longitude bit first) into a 40-bit Morton code,
and the code is written as 8 base-32 digits. Everything stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import double_or_null

# The service box, inclusive: longitude 73.66..135.05, latitude 3.86..53.55.
BOX_LONG_MIN, BOX_LONG_MAX = 73.66, 135.05
BOX_LAT_MIN, BOX_LAT_MAX = 3.86, 53.55

# Geohash base-32 digits.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# The wider box of the device-location filter, inclusive: longitude 73..136, latitude 3..54.
WIDE_BOX = (73.0, 136.0, 3.0, 54.0)

_GRID = 1 << 20


def parsed(col: Column) -> Column:
    """A coordinate string parsed as a double; NULL when it is not a decimal number."""
    return double_or_null(col)


def in_box(
    long_col: Column,
    lat_col: Column,
    box: tuple[float, float, float, float] = (BOX_LONG_MIN, BOX_LONG_MAX, BOX_LAT_MIN, BOX_LAT_MAX),
) -> Column:
    """True when both coordinates parse and lie inside ``box`` (long min, long max, lat min, lat max)."""
    lon, lat = parsed(long_col), parsed(lat_col)
    return F.coalesce(lon.between(box[0], box[1]) & lat.between(box[2], box[3]), F.lit(False))


def _grid_index(value: Column, offset: float, span: float) -> Column:
    idx = F.floor((value + offset) / span * _GRID)
    return F.least(idx, F.lit(_GRID - 1))


def geohash(lat_value: Column, long_value: Column) -> Column:
    """The 8-character geohash of numeric (lat, long); points on a border go to the upper cell.

    Bit ``p`` of the 40-bit code (39 = most significant) is longitude bit
    ``(p - 1) / 2`` when ``p`` is odd and latitude bit ``p / 2`` when even;
    each base-32 digit gathers its five bits directly, so the expression
    stays linear in size and Spark evaluates each grid index once.
    """
    x = _grid_index(long_value, 180.0, 360.0)
    y = _grid_index(lat_value, 90.0, 180.0)
    digits = []
    for i in range(8):
        value = None
        for j in range(5):
            p = 39 - (5 * i + j)
            src, bit = (x, (p - 1) // 2) if p % 2 else (y, p // 2)
            term = F.shiftleft(F.shiftright(src, bit).bitwiseAND(F.lit(1)), 4 - j)
            value = term if value is None else value.bitwiseOR(term)
        digits.append(F.lit(GEOHASH_ALPHABET).substr(value.cast("int") + 1, F.lit(1)))
    return F.concat(*digits)


def geohash_of_text(long_col: Column, lat_col: Column) -> Column:
    """The geohash of coordinate strings; NULL when they do not parse."""
    return geohash(parsed(lat_col), parsed(long_col))



def geohash_sql(lat_expr: str, long_expr: str) -> str:
    """The same cell as a DuckDB expression over numeric ``lat_expr`` and ``long_expr``."""

    def grid(v: str, offset: float, span: float) -> str:
        return f"least(CAST(floor(({v} + {offset}) / {span} * {_GRID}) AS BIGINT), {_GRID - 1})"

    def spread(v: str) -> str:
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF),
                            (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333),
                            (1, 0x5555555555555555)):
            v = f"(({v}) | (({v}) << {shift})) & {mask}"
        return v

    code = f"(({spread(grid(long_expr, 180.0, 360.0))}) << 1) | ({spread(grid(lat_expr, 90.0, 180.0))})"
    digits = [f"substr('{GEOHASH_ALPHABET}', CAST(((({code}) >> {35 - 5 * i}) & 31) AS INTEGER) + 1, 1)"
              for i in range(8)]
    return "(" + " || ".join(digits) + ")"


def spread_null_key(cell: Column, *row_cols: Column) -> Column:
    """``cell``, or for NULL a key that matches no dictionary entry and differs from row to row.

    Left joins on a key would otherwise shuffle every NULL-keyed row to one
    partition when the dictionary is too large to broadcast. Real cells are 8
    base-32 characters and app ids never start with '~' followed by a hash
    in this form, so the spread key matches nothing.
    """
    return F.coalesce(cell, F.concat(F.lit("~"), F.xxhash64(*row_cols).cast("string")))

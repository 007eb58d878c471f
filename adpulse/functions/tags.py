"""Tag rules: each maps an event's columns to an array of tag strings.

A NULL text field reads as '' and a NULL number as 0. Every rule is a
built-in expression, so tagging an event is one projection in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import not_blank

# Operating-system tags by client code; anything else is D00010004.
OS_TAGS = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER = "D00010004"
# Network tags by exact network name; anything else is D00020005.
NETWORK_TAGS = {"WIFI": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"
# Carrier tags by exact carrier name; anything else is D00030004.
CARRIER_TAGS = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH = 3, 8


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def _number(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _lookup(value: Column, table: dict, other: str) -> Column:
    expr = None
    for key, tag in table.items():
        expr = F.when(value == key, tag) if expr is None else expr.when(value == key, tag)
    return expr.otherwise(other)


def slot_type() -> Column:
    """'LC' + slot type, with '0' inserted for values below 10 (9 -> LC09, -1 -> LC0-1)."""
    t = _number("adspacetype")
    return F.array(F.concat(F.when(t < 10, F.lit("LC0")).otherwise(F.lit("LC")), t.cast("string")))


def slot_name() -> Column:
    return F.array(F.concat(F.lit("LN"), _text("adspacetypename")))


def app(resolved_name: Column) -> Column:
    return F.array(F.concat(F.lit("APP"), F.coalesce(resolved_name, F.lit(""))))


def channel() -> Column:
    return F.array(F.concat(F.lit("CN"), _number("adplatformproviderid").cast("string")))


def os() -> Column:
    return F.array(_lookup(F.col("client"), OS_TAGS, OS_OTHER))


def network() -> Column:
    return F.array(_lookup(F.col("networkmannername"), NETWORK_TAGS, NETWORK_OTHER))


def carrier() -> Column:
    return F.array(_lookup(F.col("ispname"), CARRIER_TAGS, CARRIER_OTHER))


def keyword_length(word: Column) -> Column:
    """True for a word of 3 to 8 code points."""
    return F.length(word).between(KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH)


def keyword_pieces() -> Column:
    """The '|'-separated pieces of ``keywords`` with 3 to 8 code points, in order, untrimmed."""
    return F.filter(F.split(_text("keywords"), "[|]", -1), keyword_length)


def keywords(stopwords: Sequence[str] | Column) -> Column:
    """'K' + each keyword piece of the right length that is not a stop word (a list, or an array column that may be NULL)."""
    if isinstance(stopwords, Column):
        kept = F.filter(keyword_pieces(), lambda w: ~F.coalesce(F.array_contains(stopwords, w), F.lit(False)))
    else:
        stop = list(stopwords)
        kept = F.filter(keyword_pieces(), lambda w: ~w.isin(*stop)) if stop else keyword_pieces()
    return F.transform(kept, lambda w: F.concat(F.lit("K"), w))


def _named(prefix: str, name: str) -> Column:
    return F.when(not_blank(F.col(name)), F.array(F.concat(F.lit(prefix), F.col(name)))).otherwise(
        F.array().cast("array<string>")
    )


def province() -> Column:
    return _named("ZP", "provincename")


def city() -> Column:
    return _named("ZC", "cityname")


def business_areas(business: Column) -> Column:
    """Each non-blank ';'-separated name of the event's cell, verbatim and unprefixed."""
    return F.filter(F.split(F.coalesce(business, F.lit("")), ";", -1), lambda s: not_blank(s))


def weighted(tags: Column) -> Column:
    """Tag strings as ``array<struct<tag, weight>>`` with weight 1."""
    return F.transform(tags, lambda t: F.struct(t.alias("tag"), F.lit(1).cast("bigint").alias("weight")))

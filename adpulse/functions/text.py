"""Text predicates and parsers used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character that is not white space in Java's sense (Character.isWhitespace):
# space, tab and the other ASCII controls, U+3000 and the Unicode space separators,
# but not the no-break spaces.
NON_BLANK_PATTERN = r"[^\p{javaWhitespace}]"

# Patterns end in \z, not $: Java's $ also matches before a final line break.

# A timestamp written exactly as yyyy-MM-dd HH:mm:ss in ASCII digits.
EXACT_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Integer text accepted by ingest: optional sign and ASCII digits.
INT_TEXT_PATTERN = r"^[+-]?[0-9]+\z"

# Decimal text accepted by ingest: optional spaces, sign, digits with an
# optional fraction and exponent, optional spaces.
DOUBLE_TEXT_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def not_blank(col: Column) -> Column:
    """True when ``col`` holds a character other than white space; False for NULL.

    The cheap ``!= ''`` test runs first, so the pattern is matched only for
    non-empty values.
    """
    return F.coalesce((col != "") & col.rlike(NON_BLANK_PATTERN), F.lit(False))


def exact_datetime_text(col: Column) -> Column:
    """``col`` when it is an exact ``yyyy-MM-dd HH:mm:ss`` string, else NULL."""
    return F.when(col.rlike(EXACT_DATETIME_PATTERN), col)


def day_of(col: Column) -> Column:
    """The ``yyyy-MM-dd`` part of an exact timestamp string, else NULL."""
    return F.substring(exact_datetime_text(col), 1, 10)


def hour_of(col: Column) -> Column:
    """The hour bucket ``yyyy-MM-dd HH:00:00`` of an exact timestamp string, else NULL."""
    return F.concat(F.substring(exact_datetime_text(col), 1, 13), F.lit(":00:00"))


def int_or_null(col: Column) -> Column:
    """Parse sign-and-digits text as a 32-bit integer; NULL when malformed or out of range."""
    return F.when(col.rlike(INT_TEXT_PATTERN), col.try_cast("int"))


def bigint_or_null(col: Column) -> Column:
    """Parse sign-and-digits text as a 64-bit integer; NULL when malformed or out of range."""
    return F.when(col.rlike(INT_TEXT_PATTERN), col.try_cast("bigint"))


def double_or_null(col: Column) -> Column:
    """Parse decimal text (see DOUBLE_TEXT_PATTERN) as a double; NULL when malformed."""
    return F.when(col.rlike(DOUBLE_TEXT_PATTERN), F.trim(col).try_cast("double"))


def second_of(col: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of an exact timestamp string that names a real date and time, else NULL.

    No time zone takes part, so that no hour is skipped or repeated.
    """
    text = exact_datetime_text(col)
    days = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    hour, minute, second = (F.substring(text, at, 2).cast("long") for at in (12, 15, 18))
    return F.when((hour < 24) & (minute < 60) & (second < 60), days * 86400 + hour * 3600 + minute * 60 + second)


def datetime_text(second: Column) -> Column:
    """The ``yyyy-MM-dd HH:mm:ss`` string of seconds since 1970; undoes ``second_of``."""
    day = F.date_from_unix_date(F.floor(second / 86400).cast("int")).cast("string")
    of_day = F.pmod(second, F.lit(86400))
    text = F.format_string("%s %02d:%02d:%02d", day, F.floor(of_day / 3600), F.floor(of_day % 3600 / 60), of_day % 60)
    return F.when(second.isNotNull(), text)

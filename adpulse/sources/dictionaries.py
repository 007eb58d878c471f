"""Side dictionaries of the tagging jobs: app names and stop words.

Both arrive as text files. The app dictionary is tab-separated with the app
name in field 1 and the app id in field 4 (zero-based); when an app id is
listed again, the later line wins. Stop words are one word per line, used
verbatim (no trimming or case folding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

APP_DICT_MIN_FIELDS = 6
APP_NAME_FIELD = 1
APP_ID_FIELD = 4


def app_dict_from_lines(lines: DataFrame, order: str | Column = "line_no") -> DataFrame:
    """``(appid, appname)``, one row per app id, the greatest ``order`` winning.

    Lines are split on every tab, keeping empty fields; lines with fewer than
    six fields are skipped. ``max_by`` picks the winner inside the (partial)
    aggregation, so no sort or driver-side map is needed.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    parts = F.split(F.col("value"), "\t", -1)
    usable = lines.select(parts.alias("p"), order_col.alias("_order")).where(
        F.size("p") >= APP_DICT_MIN_FIELDS
    )
    return usable.groupBy(F.col("p")[APP_ID_FIELD].alias("appid")).agg(
        F.max_by(F.col("p")[APP_NAME_FIELD], F.col("_order")).alias("appname")
    )


def read_app_dict_text(spark: SparkSession, path: str) -> DataFrame:
    """The app dictionary from text files, later lines (and files) winning.

    Line order is recovered as (file path, split start, row id within the
    split), taken at the scan.
    """
    lines = spark.read.text(path).select(
        "value",
        F.struct(
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id(),
        ).alias("_line"),
    )
    return app_dict_from_lines(lines, "_line")


def stopwords_from_table(words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct stop words as ``(word)``."""
    return words.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()


def read_stopwords_text(spark: SparkSession, path: str) -> DataFrame:
    """Stop words from a text file, one per line."""
    return stopwords_from_table(spark.read.text(path), "value")

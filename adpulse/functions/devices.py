"""Device-id expressions: the has-an-id filter, the primary id and the id list.

Ids are used verbatim (no trimming, case folding or hashing). A value that
is NULL, '' or only white space is blank and never becomes an id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import not_blank
from adpulse.schema import ALL_IDS_ORDER, DEVICE_ID_COLUMNS, PRIMARY_ID_PRIORITY


def has_device_id() -> Column:
    """True when any of the 15 id columns is a non-empty string (NULL, not True, otherwise).

    Written as an OR of plain comparisons so the Parquet reader receives it as
    a pushed filter; whitespace-only ids pass here and are caught by the id
    functions. Use it in ``where``, where NULL drops the row.
    """
    cond = None
    for c in DEVICE_ID_COLUMNS:
        term = F.col(c) != ""
        cond = term if cond is None else (cond | term)
    return cond


def primary_user_id() -> Column:
    """Prefix + value of the first non-blank id by priority; NULL when all are blank."""
    return F.coalesce(
        *[F.when(not_blank(F.col(c)), F.concat(F.lit(p), F.col(c))) for c, p in PRIMARY_ID_PRIORITY]
    )


def all_device_ids() -> Column:
    """Prefix + value of every non-blank id, in fixed order; an empty array when none."""
    return F.array_compact(
        F.array(*[F.when(not_blank(F.col(c)), F.concat(F.lit(p), F.col(c))) for c, p in ALL_IDS_ORDER])
    )

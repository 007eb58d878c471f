"""Questions about keys that cross document groups, answered by packed shuffles.

Documents are cut by ``doc_id`` into ordered parts of bounded size. Each part
sends its distinct 64-bit keys (of windows, anchors or words), sorted and packed,
to buckets by key range. A bucket sees every part that holds a key and sends
one answer per key back. A key that a third of all documents share arrives once
per part, not once per document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAST_ID = (1 << 63) - 1
U64 = np.uint64
BLOCKS = "part int, bucket int, n int, packed binary"


def cut_into_parts(docs: DataFrame, part_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` as (part, doc_id, text), parts in ``doc_id`` order, and the number of parts.

    Rows without a ``doc_id`` come last. Equal ids share a part.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = F.coalesce("doc_id", F.lit(LAST_ID))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / part_bytes), 1)
    shares = [i / n for i in range(1, n)]
    cuts = docs.agg(F.percentile_approx(order, shares, max(10_000, 20 * n))).first()[0] if shares else []
    bounds = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="left"))

    return docs.select(part(order).alias("part"), "doc_id", "text"), len(bounds) + 1


def ordered(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A part's rows in an order that any rerun repeats, and each row's rank by ``doc_id`` (equal ids share one)."""
    ids = table["doc_id"].fill_null(LAST_ID).to_numpy()
    if len(np.unique(ids)) < len(ids):
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))
    else:
        table = table.take(pa.array(np.argsort(ids)))
    ids = table["doc_id"].fill_null(LAST_ID).to_numpy()
    return table, np.cumsum(np.diff(ids, prepend=ids[:1]) != 0)


def buckets_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key: equal ranges of the key space, in key order."""
    return ((keys >> U64(32)) * U64(buckets) >> U64(32)).astype(np.int64)


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, one byte plane after another, so that the high zero bytes compress away."""
    return np.ascontiguousarray(np.diff(keys, prepend=U64(0)).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(U64).ravel(), dtype=U64)


def key_blocks(part: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket that ``keys`` (sorted, distinct) fall in."""
    bucket = buckets_of(keys, buckets)
    at = np.flatnonzero(np.diff(bucket, prepend=-1))
    to = np.append(at[1:], len(keys))
    return pa.table(
        {
            "part": pa.array(np.full(len(at), part), pa.int32()),
            "bucket": pa.array(bucket[at], pa.int32()),
            "n": pa.array(to - at, pa.int32()),
            "packed": pa.array([pack(keys[a:b]) for a, b in zip(at, to)], pa.binary()),
        }
    )


def _holders(table: pa.Table) -> pa.Table:
    """For each key of each part: does an earlier part hold it, does any other part hold it."""
    table = table.sort_by("part")
    keys = np.concatenate([unpack(x.as_py()) for x in table["packed"]])
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    earlier, other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    ends = np.cumsum(table["n"].to_numpy())
    answers = [np.packbits(np.concatenate([earlier[b - n : b], other[b - n : b]])).tobytes() for b, n in zip(ends, table["n"].to_numpy())]
    return table.set_column(3, "packed", pa.array(answers, pa.binary()))


def key_holders(blocks: DataFrame) -> DataFrame:
    """Answers to ``key_blocks`` rows: packed bits, read with ``read_holders``."""
    return blocks.groupBy("bucket").applyInArrow(_holders, BLOCKS)


def read_holders(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Two flags for each key of a part, in key order: held by an earlier part, held by any other part."""
    answers = answers.sort_by("bucket")
    both = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8))[: 2 * n].astype(bool).reshape(2, n) for x, n in zip(answers["packed"], answers["n"].to_numpy())]
    return tuple(np.concatenate(both, axis=1)) if both else (np.zeros(0, bool), np.zeros(0, bool))

"""Removal of word passages that an earlier document already holds."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adpulse.llm.parts import BLOCKS, cut_into_parts, key_blocks, key_holders, ordered, read_holders
from adpulse.llm.words import covered, distinct, join_texts, split_words, text_slices, windows_within

SLICE_BYTES = 2 << 20
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _windows(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each window of a part, the index of its first word, and words per text."""
    keys, at, counts, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for low, high in text_slices(table["text"], SLICE_BYTES):
        words = split_words(join_texts(table["text"].slice(low, high - low)))
        k, a = windows_within(words.hashes(), words.counts, width)
        keys.append(k)
        at.append(a + before)
        counts.append(words.counts)
        before += len(words.start)
    return np.concatenate(keys), np.concatenate(at), np.concatenate(counts)


def _kept_texts(column: pa.ChunkedArray, removed: np.ndarray) -> list[bytes]:
    """Each text's words that are not ``removed``, joined by one space."""
    out, before = [], 0
    for low, high in text_slices(column, SLICE_BYTES):
        words = split_words(join_texts(column.slice(low, high - low)))
        keep = ~removed[before : before + len(words.start)]
        before += len(words.start)
        start, end = words.start[keep], words.end[keep]
        buffer = words.texts.buffer
        buffer[end] = 32
        edge = np.zeros(len(buffer) + 1, np.int8)
        edge[start] += 1
        edge[end + 1] -= 1
        kept = buffer[np.cumsum(edge, dtype=np.int8)[:-1] > 0].tobytes()
        sizes = np.bincount(words.text[keep], weights=end - start + 1, minlength=high - low).astype(np.int64)
        ends = np.cumsum(sizes)
        out += [kept[b - n : max(b - 1, b - n)] for b, n in zip(ends.tolist(), sizes.tolist())]
    return out


def remove_repeated_windows(docs: DataFrame, width: int = 13, part_bytes: int = 12 << 20) -> DataFrame:
    """Remove words covered by a ``width``-word window that also starts in a document with a smaller id.

    Every window gets a Rabin-Karp hash of 64 bits. Parts of the corpus send their distinct
    hashes to buckets that find those held by an earlier part. Repeated windows of a
    document merge into maximal removed runs. Windows are judged on the input.

    Returns (doc_id, n_words, n_removed, kept_sha256, kept_text), one row for each input row. A null text
    counts as empty and keeps an empty text. Rows without an id count as later than all others. Rows with equal
    ids never remove each other's words. Other columns are ignored. ``part_bytes`` bounds the text that one
    task holds at once.
    """
    parts, n = cut_into_parts(docs, part_bytes)

    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return key_blocks(key[0].as_py(), distinct(_windows(table, width)[0]), n)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, rank = ordered(table)
        keys, at, counts = _windows(table, width)
        owner = rank[np.repeat(np.arange(len(counts)), counts)[at]] if len(at) else at
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        earlier, _ = read_holders(answers)
        again = earlier[which] | (owner[first][which] < owner) if len(at) else np.zeros(0, bool)
        removed = covered(int(counts.sum()), at[again], width)
        gone = np.bincount(np.repeat(np.arange(len(counts)), counts)[removed], minlength=len(counts))
        kept = _kept_texts(table["text"], removed)
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(counts, pa.int64()),
                "n_removed": pa.array(gone, pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    answers = key_holders(parts.groupBy("part").applyInArrow(send, BLOCKS))
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(cut, RESULT)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages of ``documents`` that an earlier document holds; see ``remove_repeated_windows``."""
    return remove_repeated_windows(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept_text")

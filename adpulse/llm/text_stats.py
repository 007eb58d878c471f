"""Counts and shares that describe a text's form, one row for each document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adpulse.llm.words import Rolling, covered, join_texts, letter_values, mix, small_batches, split_words, windows_within

SLICE_BYTES = 2 << 20
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_short_words", "n_marked_words", "n_ended_lines", "n_digits", "n_distinct_words"]
_CLASS = {name: np.zeros(256, bool) for name in ("symbol", "upper", "letter", "digit", "end", "visible")}
for _name, _letters in (("symbol", b"#*$%&|<>"), ("digit", b"0123456789"), ("end", b".!?:;\"')")):
    _CLASS[_name][list(_letters)] = True
# One byte of each character outside white space: not a continuation byte of UTF-8.
_CLASS["visible"][:] = [b not in (9, 10, 11, 12, 13, 32) and b & 0xC0 != 0x80 for b in range(256)]
_CLASS["upper"][65:91] = True
_CLASS["letter"][65:91] = _CLASS["letter"][97:123] = True
_CLASS["letter"][0xC2:] = True


def _distinct_in_text(keys: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many different keys each text has."""
    _, first = np.unique(mix(keys + mix(text.astype(np.uint64))), return_index=True)
    return np.bincount(text[first], minlength=n)


def count_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` for each text of ``column``; a null text is empty.

    A symbol is one of ``#*$%&|<>``. A marked word ends in one. n_dup_lines counts lines with a word that equal an earlier
    line; n_repeat_words counts words in five-word windows that occur twice or more in the text.
    """
    words = split_words(texts := join_texts(column))
    buffer, n = texts.buffer, len(texts)
    edges = np.append(texts.first, len(buffer))
    per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[edges])
    hashes = words.hashes()
    line_ends = np.flatnonzero(buffer == 10)
    start, end = line_ends[:-1] + 1, line_ends[1:]
    first_word = np.searchsorted(words.start, start)
    full = first_word < np.searchsorted(words.start, end)
    start, end = start[full], end[full]
    line_text = np.searchsorted(texts.first, start, side="right") - 1
    n_lines = np.bincount(line_text, minlength=n)
    keys, at = windows_within(hashes, words.counts, 5)
    _, which, times = np.unique(mix(keys + mix(words.text[at].astype(np.uint64))), return_inverse=True, return_counts=True)
    again = covered(len(words.start), at[times[which] > 1] if len(at) else at, 5)
    by_word = lambda flags: np.bincount(words.text[flags], minlength=n)
    return {
        "n_words": words.counts,
        "word_chars": per_text(_CLASS["visible"][buffer]),
        "n_symbols": per_text(_CLASS["symbol"][buffer]),
        "n_dup_lines": n_lines - _distinct_in_text(mix(Rolling(letter_values(buffer)).of(start, end)), line_text, n),
        "n_repeat_words": by_word(again),
        "n_lines": n_lines,
        "n_upper": per_text(_CLASS["upper"][buffer]),
        "n_letters": per_text(_CLASS["letter"][buffer]),
        "n_short_words": by_word(words.end - words.start <= 3),
        "n_marked_words": by_word(_CLASS["symbol"][buffer[words.end - 1]]),
        "n_ended_lines": np.bincount(line_text[_CLASS["end"][buffer[end - 1]]], minlength=n),
        "n_digits": per_text(_CLASS["digit"][buffer]),
        "n_distinct_words": _distinct_in_text(hashes, words.text, n),
    }


def text_stats(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``COUNTS`` of every text of ``docs`` beside its columns ``keep``."""
    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), *(f"{c} long" for c in COUNTS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SLICE_BYTES):
            counts = count_texts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], [*keep, *COUNTS])

    return docs.select(*keep, "text").mapInArrow(run, schema)

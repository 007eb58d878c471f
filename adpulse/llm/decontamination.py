"""Benchmark passages inside documents, found with an embedding of edit distance.

A random walk (Chakraborty, Goldenberg and Koucky) copies a word sequence and pauses at
random, steered by the words themselves. Two sequences a few edits apart soon walk in step
again, so their copies agree in most places. Words sampled from a few places of the
copies are the keys under which windows meet benchmark items; word edit distance decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.words import Words, join_texts, mix, small_batches, split_words

SLICE_BYTES = 2 << 20
WALKS, SAMPLES, PLACES = 4, 6, 3
LEAST_WORDS = 5
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_PAD = np.uint64(0x5851F42D4C957F2D)


def plain_words(column: pa.Array) -> Words:
    """Runs of letters and digits, with A-Z and accented Latin-1 letters in lower case."""
    texts = join_texts(column, lower=True)
    after = texts.buffer[1:]
    after[(texts.buffer[:-1] == 0xC3) & (after >= 0x80) & (after <= 0x9E) & (after != 0x97)] += 32
    return split_words(texts, _BREAKS)


def _step(values: np.ndarray, by: int) -> np.ndarray:
    return mix(values + mix(np.array([by], np.uint64)))


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) > 1 else np.zeros(0, np.uint64)


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int, lengths: np.ndarray | int | None = None) -> np.ndarray:
    """Sampled keys of the embedded windows of ``size`` words at ``starts``: one column for each walk and sample.

    Windows with ``lengths`` under ``size`` are padded.
    """
    lengths = size if lengths is None else lengths
    keys = []
    for walk in range(WALKS):
        at = np.zeros(len(starts), np.int64)
        copy = np.empty((3 * size, len(starts)), np.uint64)
        for j in range(3 * size):
            now = np.where(at < lengths, words[starts + np.minimum(at, lengths - 1)], _PAD)
            copy[j] = now
            at += (_step(now, walk << 20 | j) & np.uint64(1)).astype(np.int64)
        for sample in range(SAMPLES):
            # Most walks end by the step 2 * size, and all that follows is padding.
            places = np.random.default_rng([size, walk, sample]).choice(2 * size, PLACES, replace=False)
            key = np.full(len(starts), walk * SAMPLES + sample + 1, np.uint64)
            for place in places:
                key = mix(key + copy[place])
            keys.append(key)
    return np.stack(keys, axis=1)


def edit_ends(items: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the least word edits between the item and any stretch of its region, and where that stretch ends."""
    steps = np.arange(regions.shape[1] + 1)
    row = np.zeros((len(items), regions.shape[1] + 1), np.int64)
    for i in range(items.shape[1]):
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (regions != items[:, i : i + 1]))
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    end = row.argmin(axis=1)
    return row[np.arange(len(row)), end], end


@dataclass
class Items:
    """Benchmark items of one size class: their words, ids, and sampled keys in order."""

    size: int
    words: list[np.ndarray]
    ids: list[int]
    keys: np.ndarray
    owner: np.ndarray


class BenchmarkIndex:
    """A block of benchmark items, small enough for every task to hold."""

    def __init__(self, ids: list[int], texts: list[str], percent: int = 80):
        self.percent = percent
        words = plain_words(pa.array(texts, pa.string()))
        hashes, firsts = words.hashes(), words.first_word()
        by_size: dict[int, list[int]] = {}
        for i, n in enumerate(words.counts.tolist()):
            if n >= LEAST_WORDS:
                by_size.setdefault(self._class(n), []).append(i)
        own = [hashes[firsts[i] : firsts[i + 1]] for i in range(len(ids))]
        self.pairs = np.unique(np.concatenate([*map(_pairs, own), np.zeros(0, np.uint64)]))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.pairs >> np.uint64(44)] = True
        self.classes = []
        for size, which in sorted(by_size.items()):
            keys = walk_keys(hashes, firsts[which], size)
            owner = np.repeat(np.arange(len(which)), keys.shape[1])
            order = np.argsort(keys.ravel(), kind="stable")
            self.classes.append(Items(size, [own[i] for i in which], [ids[i] for i in which], keys.ravel()[order], owner[order]))

    @staticmethod
    def _class(n: int) -> int:
        """The window size for items of ``n`` words: at most a fifth below it."""
        size = LEAST_WORDS
        while (larger := max(size + 1, size * 6 // 5)) <= n:
            size = larger
        return size

    def find(self, column: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """(text, item id, edits, item words, last word) for each text and item that it holds, at its best place."""
        words = plain_words(column)
        hashes, firsts = words.hashes(), words.first_word()
        pairs = _pairs(hashes)
        near = np.flatnonzero(self.maybe[pairs >> np.uint64(44)])
        near = near[np.isin(pairs[near], self.pairs) & (words.text[near] == words.text[near + 1])]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        if not len(near):
            return []
        known = np.zeros(len(hashes) + 1, np.int64)
        known[near + 1] = 1
        known = np.cumsum(known)
        every = np.arange(len(hashes))
        left = firsts[words.text + 1] - every
        for items in self.classes:
            size = items.size
            # A window within reach of an item keeps at least this many of its word pairs.
            least = max(1, size - 1 - 2 * math.ceil(size * (150 - 1.5 * self.percent) / 100))
            # An item that lacks words may end its text, so windows may pass that end by as many words as an item may lack.
            lengths = np.minimum(left, size)
            shared = known[every + lengths - 1] - known[:-1]
            starts = np.flatnonzero((shared >= least) & (lengths >= size - size * (100 - self.percent) // 100))
            if not len(starts):
                continue
            keys = walk_keys(hashes, starts, size, lengths[starts])
            low, high = (np.searchsorted(items.keys, keys.ravel(), side=side) for side in ("left", "right"))
            times = high - low
            at = np.arange(int(times.sum())) + np.repeat(low - np.cumsum(times) + times, times)
            start = np.repeat(np.repeat(starts, keys.shape[1]), times)
            # Windows a few words apart show the same region: one of them is enough.
            met = np.unique(np.stack([items.owner[at], words.text[start], start // size]), axis=1)
            for item in np.unique(met[0]):
                text, block = met[1:, met[0] == item]
                own = items.words[item]
                allowed = len(own) * (100 - self.percent) // 100
                width = len(own) + 2 * size + allowed
                first = np.maximum(block * size - size // 2, firsts[text])
                place = first[:, None] + np.arange(width)
                regions = np.where(place < firsts[text + 1][:, None], hashes[np.minimum(place, len(hashes) - 1)], _PAD)
                edits, end = edit_ends(np.broadcast_to(own, (len(text), len(own))), regions)
                for t, e, last in zip(text.tolist(), edits.tolist(), (first - firsts[text] + end - 1).tolist()):
                    if e <= allowed:
                        key = (t, items.ids[item])
                        best[key] = min(best.get(key, (e, len(own), last)), (e, len(own), last))
        return [(t, item, *found) for (t, item), found in sorted(best.items())]


def benchmark_blocks(benchmark: DataFrame, percent: int, most_bytes: int = 16 << 20) -> Iterator[BenchmarkIndex]:
    """``benchmark`` (item_id, text) in blocks of about ``most_bytes`` of text, so that no task holds it all."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / most_bytes))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield BenchmarkIndex([r[0] for r in rows], [r[1] for r in rows], percent)


def find_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Benchmark items that documents hold: (doc_id, item_id, edits, item_words, last_word).

    Words are runs of letters and digits, without regard to case. A document holds an item if some stretch of it is
    within ``100 - percent`` percent of the item's words in edits. The row has the best stretch. Items with under five words
    match nothing, nor do null texts. Items come in blocks and every block meets all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    names = ["doc_id", "item_id", "edits", "item_words", "last_word"]
    found = None
    for index in benchmark_blocks(benchmark, percent):

        def run(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, SLICE_BYTES):
                rows = index.find(batch.column("text"))
                columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(5)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(columns[0]), *columns[1:]], names)

        leaks = docs.mapInArrow(run, ", ".join(f"{c} long" for c in names))
        found = leaks if found is None else found.unionByName(leaks)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that hold an item of ``benchmark``; see ``find_leaks``. All columns stay."""
    for index in benchmark_blocks(benchmark, percent):

        def run(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, SLICE_BYTES):
                clean = np.ones(batch.num_rows, bool)
                clean[[r[0] for r in index.find(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` that ``documents`` hold; see ``find_leaks``."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))

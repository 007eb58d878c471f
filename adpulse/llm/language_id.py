"""Language identification by a convolutional network over bytes.

Filters of several widths slide over windows of text; the strongest answer of each filter in a window feeds a softmax over the
languages. A filter is a table of weights by position and byte, so that a convolution is a few table look-ups and no text needs to be
split into words. Windows cover the whole text, and their probabilities are averaged by length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.words import join_texts, small_batches

SLICE_BYTES = 2 << 20
WINDOW = 128
WIDTHS = (2, 3, 4, 5)
FILTERS = 16
STRIDE = WINDOW - max(WIDTHS) + 1
#: Windows that are scored at once, few enough for the processor's cache.
TOGETHER = 256
UNKNOWN = "und"
SAMPLE_WINDOWS = 8


def text_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``WINDOW`` bytes over whole texts (A-Z in lower case, filled up with zeros), the text and length of each.

    Neighbouring windows overlap, so that every run of bytes as wide as a filter lies in one of them.
    """
    texts = join_texts(column, lower=True)
    sizes = texts.last - texts.first
    counts = np.maximum(-(-(sizes - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = texts.first[text] + place * STRIDE
    length = np.minimum(texts.last[text] - start, WINDOW)
    at = start[:, None] + np.arange(WINDOW)
    inside = at < (start + length)[:, None]
    return np.where(inside, texts.buffer[np.minimum(at, len(texts.buffer) - 1)], 0), text, length


class ByteNetwork:
    """One table (position, byte, filter) for each width, then weights and biases for each language."""

    def __init__(self, languages: list[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.values = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.values += [rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]

    def _pooled(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest answer of each filter in each window, at least 0, and where it is."""
        pooled, where = [], []
        for width, table in zip(WIDTHS, self.values):
            n = windows.shape[1] - width + 1
            answers = table[0][windows[:, :n]]
            for k in range(1, width):
                answers += table[k][windows[:, k : k + n]]
            if places:
                where.append(answers.argmax(1))
            pooled.append(answers.max(1))
        return np.maximum(np.concatenate(pooled, axis=1), 0), where

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        out = pooled @ self.values[-2] + self.values[-1]
        out = np.exp(out - out.max(1, keepdims=True))
        return out / out.sum(1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language for each window."""
        parts = [self._softmax(self._pooled(windows[i : i + TOGETHER])[0]) for i in range(0, len(windows), TOGETHER)]
        return np.concatenate([*parts, np.zeros((0, len(self.languages)))])

    def slopes(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """The slope of the mean log loss by each value; only a filter's strongest place in a window takes part."""
        pooled, where = self._pooled(windows, places=True)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.values[-2].T) * (pooled > 0)
        out = []
        for i, (width, at) in enumerate(zip(WIDTHS, where)):
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            slope = np.zeros_like(self.values[i])
            for k in range(width):
                np.add.at(slope[k], (windows[np.arange(len(at))[:, None], at + k], np.arange(FILTERS)), part)
            out.append(slope)
        return [*out, pooled.T @ error, error.sum(0)]

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 2, together: int = 128, seed: int = 12) -> None:
        """Train with Adam on shuffled groups of windows."""
        rng = np.random.default_rng(seed)
        first, second = [np.zeros_like(v) for v in self.values], [np.zeros_like(v) for v in self.values]
        steps = max(epochs * -(-len(labels) // together), 300)
        order = np.zeros(0, np.int64)
        for step in range(1, steps + 1):
            if len(order) < together:
                order = np.concatenate([order, rng.permutation(len(labels))])
            chosen, order = order[:together], order[together:]
            rate = 0.01 * (1 - step / (steps + 1))
            for i, slope in enumerate(self.slopes(windows[chosen], labels[chosen])):
                slope = slope + 1e-5 * self.values[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.99 * second[i] + 0.01 * slope**2
                self.values[i] -= rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-7)


def train_network(docs: DataFrame, labelled: DataFrame, most_texts: int = 8000, most_each: int = 1000) -> ByteNetwork | None:
    """A network for the languages of ``labelled`` (doc_id, lang), or None if no text of ``docs`` has one.

    It learns from at most ``most_texts`` texts, and ``most_each`` of a language, chosen by hash, of which a
    few windows of different lengths each come to the driver. Up to 1000 texts a language, Spark drops other rows before the shuffle.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = labelled.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= most_each)
    # At most most_texts rows of an id and a short name.
    chosen = F.broadcast(ranked.orderBy("rank", "lang").limit(most_texts).select("doc_id", "lang"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SLICE_BYTES):
            texts = join_texts(batch.column("text"), lower=True)
            out = []
            for i, (doc_id, lang) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("lang").to_pylist())):
                rng = np.random.default_rng(abs(doc_id))
                for _ in range(SAMPLE_WINDOWS):
                    size = int(min(texts.last[i] - texts.first[i], rng.integers(12, 2 * WINDOW), WINDOW))
                    start = texts.first[i] + rng.integers(0, texts.last[i] - texts.first[i] - size + 1)
                    out.append((lang, texts.buffer[start : start + size].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.binary())], ["lang", "window"])

    sample = docs.join(chosen, "doc_id").select("doc_id", "lang", "text").mapInArrow(cut, "lang string, window binary").toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("window", "ascending")])
    if not sample.num_rows:
        return None
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = np.frombuffer(b"".join(x.ljust(WINDOW, b"\0") for x in sample["window"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    network = ByteNetwork([str(x) for x in languages])
    network.fit(windows, labels)
    return network


def identify_languages(docs: DataFrame, most_texts: int = 8000) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text, lang): (doc_id, held_out, lang_pred, score), one row for each input row.

    The network learns from rows with a ``lang``, never from those held out: crc32 of the id as text leaves 2 modulo 4.
    Only the text enters a prediction. ``score`` is the mean probability of the language over the text. Texts that are null or
    without a letter are ``und`` with score 1, and so are all texts, with score 0, where nothing can be learnt. Rows without an id count as
    not held out, and nothing is learnt from them.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    labelled = docs.where(~held_out & has_letter).where("doc_id is not null and lang is not null").groupBy("doc_id").agg(F.min("lang").alias("lang"))
    network = train_network(docs.where(has_letter).select("doc_id", "text"), labelled, most_texts)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SLICE_BYTES):
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if network and batch.num_rows:
                windows, text, length = text_windows(batch.column("text"))
                shares = network.probabilities(windows) * (length / np.maximum(np.bincount(text, length), 1)[text])[:, None]
                shares = np.add.reduceat(shares, np.searchsorted(text, np.arange(batch.num_rows)))
                names, scores = [network.languages[k] for k in shares.argmax(1)], np.minimum(shares.max(1), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("has_letter"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "has_letter", "lang_pred", "score"]
            )

    found = docs.select("doc_id", "text", has_letter.alias("has_letter")).mapInArrow(predict, "doc_id long, has_letter boolean, lang_pred string, score double")
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(1.0).alias("score"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; see ``identify_languages``."""
    return identify_languages(spark.read.parquet(f"{data_dir}/documents.parquet"))

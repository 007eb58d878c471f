"""Toxicity of texts by a factorization machine over hashed terms.

Beside a weight for each term, the machine learns a short vector for each, whose
products weigh pairs of terms: an insult beside the mention of a group counts for more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.words import distinct, join_texts, small_batches, split_words

SLICE_BYTES = 2 << 20
SPACE_BITS = 18
#: Bytes that part terms: all of ASCII but digits and letters.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def hashed_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms (lower-cased words without punctuation) of each text, and the text of each."""
    words = split_words(join_texts(column, lower=True), _BREAKS)
    return (words.hashes() >> np.uint64(64 - SPACE_BITS)).astype(np.int32), words.text


class FactorizationMachine:
    """A logistic model of the terms present in a text and of their pairs."""

    def __init__(self, terms: np.ndarray, bias: float, weights: np.ndarray, vectors: np.ndarray):
        self.terms, self.bias, self.weights, self.vectors = terms, bias, weights, vectors
        self.place = np.full(1 << SPACE_BITS, -1, np.int32)
        self.place[terms] = np.arange(len(terms))

    def score(self, terms: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        """The probability of each of ``n`` texts, whose terms are given, to be toxic."""
        place = self.place[terms]
        pair = distinct(text[place >= 0].astype(np.int64) * max(len(self.terms), 1) + place[place >= 0])
        row, term = np.divmod(pair, max(len(self.terms), 1))
        total = self.bias + np.bincount(row, self.weights[term], n)
        for v in self.vectors.T:
            total += 0.5 * (np.bincount(row, v[term], n) ** 2 - np.bincount(row, v[term] ** 2, n))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_machine(terms: list[np.ndarray], labels: np.ndarray, most_terms: int = 512, factors: int = 4, rounds: int = 2000, seed: int = 5) -> FactorizationMachine:
    """Fit to texts given as arrays of distinct hashed terms.

    Only terms whose presence and label go together beyond chance take part (chi-squared
    test, at most ``most_terms``), so that the length of a text doesn't add to its score.
    """
    n, bad = len(labels), float(labels.sum())
    flat = np.concatenate([*terms, np.zeros(0, np.int32)])
    owner = np.repeat(np.arange(n), [len(t) for t in terms])
    seen, toxic = (np.bincount(flat, w, 1 << SPACE_BITS) for w in (None, labels[owner].astype(float)))
    if not 0 < bad < n:
        return FactorizationMachine(np.zeros(0, np.int64), -5.0 if bad == 0 else 5.0, np.zeros(0), np.zeros((0, factors)))
    expected = seen * bad / n
    spread = expected * (1 - bad / n) * (n - seen) / max(n - 1, 1)
    chi = np.where(seen >= 3, (toxic - expected) ** 2 / np.maximum(spread, 1e-9), 0)
    chosen = np.argsort(-chi, kind="stable")[:most_terms]
    chosen = np.sort(chosen[chi[chosen] > 30])
    place = np.full(1 << SPACE_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen)))
    at = place[flat]
    x[owner[at >= 0], at[at >= 0]] = 1
    # Texts with the same chosen terms count as one row: their number, and how many of them are toxic.
    x, which = np.unique(x, axis=0, return_inverse=True)
    times, toxic = np.bincount(which.ravel()) / n, np.bincount(which.ravel(), labels) / n
    rng = np.random.default_rng(seed)
    values = [np.array([np.log(bad / (n - bad))]), np.zeros(len(chosen)), rng.normal(0, 0.05, (len(chosen), factors))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for k in range(1, rounds + 1):
        bias, w, v = values
        inner = x @ v
        total = bias + x @ w + 0.5 * (inner**2 - x @ v**2).sum(1)
        error = times / (1 + np.exp(-np.clip(total, -30, 30))) - toxic
        slopes = [np.array([error.sum()]), x.T @ error + 1e-6 * w, x.T @ (error[:, None] * inner) - (x.T @ error)[:, None] * v + 1e-5 * v]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            values[i] = values[i] - 0.05 * (first[i] / (1 - 0.9**k)) / (np.sqrt(second[i] / (1 - 0.99**k)) + 1e-9)
    return FactorizationMachine(chosen, float(values[0][0]), values[1], values[2])


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> DataFrame:
    """Score every text of ``docs`` for toxicity: (doc_id, held_out, score, predicted), one row for each input row.

    ``labels`` has (doc_id, toxic 0 or 1). The machine learns from at most ``most_labels`` labelled documents, picked by
    hash, never from those held out: crc32 of the id as text divisible by 5. Only the text enters a score. A null text counts as
    empty. Rows without an id count as not held out. Contradictory or null labels are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    remainder = F.crc32(F.col("doc_id").cast("string")) % 5
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(remainder != 0).groupBy("doc_id").agg(F.min("toxic").alias("label"), F.max("toxic").alias("other")).where("label = other")
    # At most most_labels rows of two numbers, so every executor can hold them.
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels).select("doc_id", "label"))

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SLICE_BYTES):
            terms, text = hashed_terms(batch.column("text"))
            pairs = distinct(text.astype(np.int64) << SPACE_BITS | terms)
            ends = np.searchsorted(pairs >> SPACE_BITS, np.arange(batch.num_rows + 1))
            terms = (pairs & ((1 << SPACE_BITS) - 1)).astype(np.int32)
            packed = [terms[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(packed, pa.binary())], ["label", "terms"])

    sample = docs.join(chosen, "doc_id").select("label", "text").mapInArrow(distinct_terms, "label int, terms binary").toArrow()
    machine = fit_machine([np.frombuffer(x, np.int32) for x in sample["terms"].to_pylist()], sample["label"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SLICE_BYTES):
            terms, text = hashed_terms(batch.column("text"))
            found = machine.score(terms, text, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of ``documents``, learnt from ``labels``; see ``score_toxicity``."""
    return score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))

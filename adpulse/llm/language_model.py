"""Log-probabilities of texts under a log-bilinear language model.

The model predicts the class of each token from the classes of the three before it. Frequent
words are classes of their own; other words share a class by their ending and are told apart by
their counts over the whole corpus. Each task trains on its share of the corpus by noise-contrastive
estimation, and Spark averages the models. Scoring normalises over all classes with matrix products.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.parts import buckets_of, cut_into_parts, pack, unpack
from adpulse.session import stored
from adpulse.llm.words import Words, join_texts, mix, small_batches, split_words, text_slices

SLICE_BYTES = 1 << 20
FREQUENT, ENDINGS, CONTEXT, WIDTH = 96, 48, 3, 16
CLASSES = FREQUENT + ENDINGS + 1
END = CLASSES - 1
SMOOTH = 0.1
BLOCKS = "part int, bucket int, n int, keys binary, counts binary, endings binary"
#: A count row answers a part (part >= 0), names a frequent word (part -1), or totals an ending (part -2).
COUNTS = "part int, bucket int, n long, counts binary, word long, times long, ending int"
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _held_out(ids: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows to score only: crc32 of the id as text is divisible by 10. Rows without an id are learnt from."""
    return np.array([i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i in ids.to_pylist()], bool)


def _endings(words: Words) -> np.ndarray:
    """The class of each word's last two bytes."""
    last = words.texts.buffer[words.end - 1].astype(np.uint64)
    before = words.texts.buffer[np.maximum(words.end - 2, words.start)].astype(np.uint64)
    return (mix(before << np.uint64(8) | last) % np.uint64(ENDINGS)).astype(np.uint8)


def _planes(values: np.ndarray) -> bytes:
    """64-bit values, one byte plane after another, so that high zero bytes compress away."""
    return np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel().astype(np.int64)


def _distinct_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A part's distinct word hashes in order, with their counts in training texts and their endings."""
    learn, found = ~_held_out(table["doc_id"]), []
    for low, high in text_slices(table["text"], 2 * SLICE_BYTES):
        words = split_words(join_texts(table["text"].slice(low, high - low), lower=True))
        keys, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        found.append((keys, np.bincount(which, learn[low:high][words.text], len(keys)), _endings(words)[first]))
    keys, counts, endings = (np.concatenate(x) for x in zip(*found))
    keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return keys, np.bincount(which, counts, len(keys)).astype(np.int64), endings[first]


def _total(table: pa.Table) -> pa.Table:
    """Corpus counts of a bucket's words: for each part that asked, for frequent words and for endings."""
    blocks = table.to_pylist()
    keys = np.concatenate([unpack(x["keys"]) for x in blocks])
    own = np.concatenate([_from_planes(x["counts"]) for x in blocks])
    endings = np.concatenate([np.frombuffer(x["endings"], np.uint8) for x in blocks])
    words, first, which = np.unique(keys, return_index=True, return_inverse=True)
    counts = np.zeros(len(words), np.int64)
    np.add.at(counts, which, own)
    answers, stops = counts[which], np.cumsum([x["n"] for x in blocks])
    bucket = blocks[0]["bucket"]
    rows = [{"part": x["part"], "bucket": bucket, "n": x["n"], "counts": _planes(answers[b - x["n"] : b])} for x, b in zip(blocks, stops)]
    endings = endings[first]
    top = np.lexsort((words, -counts))[:FREQUENT]
    rows += [{"part": -1, "bucket": bucket, "word": int(words[i].view(np.int64)), "times": int(counts[i]), "ending": int(endings[i])} for i in top if counts[i]]
    totals, kinds = np.bincount(endings, counts, ENDINGS), np.bincount(endings[counts > 0], minlength=ENDINGS)
    rows += [{"part": -2, "bucket": bucket, "n": int(kinds[e]), "times": int(totals[e]), "ending": e} for e in np.flatnonzero(kinds).tolist()]
    kind = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.Table.from_pylist(rows, pa.schema([(a, kind[b]) for a, b in (x.split() for x in COUNTS.split(", "))]))


@dataclass
class Classes:
    """Frequent words, and what is left of each ending without them."""

    words: np.ndarray
    place: np.ndarray
    shares: np.ndarray
    rest: np.ndarray

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        own = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        return np.where(own, self.place[at] if len(self.words) else 0, FREQUENT + endings.astype(np.int64))

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Classes of all tokens, an end after each text; each text's place of that end; and the place of each word."""
        place = np.arange(len(words.start)) + words.text
        ends = np.cumsum(words.counts + 1) - 1
        tokens = np.full(len(words.start) + len(words.counts), END)
        tokens[place] = self.of(words.hashes(), _endings(words))
        return tokens, ends, place


def contexts(tokens: np.ndarray) -> np.ndarray:
    """The classes before each token, nearest first; before a text there are only ends."""
    before = np.full((CONTEXT, len(tokens)), END)
    for k in range(CONTEXT):
        before[k, k + 1 :] = tokens[: max(len(tokens) - k - 1, 0)]
        if k:
            before[k][before[k - 1] == END] = END
    return before


class LogBilinear:
    """Class vectors for contexts and targets, a diagonal weight for each context position, and biases."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.float32)
        n, w = CLASSES, WIDTH
        self.seen, self.next = self.values[: n * w].reshape(n, w), self.values[n * w : 2 * n * w].reshape(n, w)
        self.near, self.bias = self.values[2 * n * w : 2 * n * w + CONTEXT * w].reshape(CONTEXT, w), self.values[2 * n * w + CONTEXT * w :]

    @classmethod
    def start(cls, shares: np.ndarray) -> LogBilinear:
        rng = np.random.default_rng(3)
        small = rng.normal(0, 0.1, 2 * CLASSES * WIDTH)
        return cls(np.concatenate([small, np.ones(CONTEXT * WIDTH), np.log(shares)]))

    def predict(self, before: np.ndarray) -> np.ndarray:
        return sum(self.seen[before[k]] * self.near[k] for k in range(CONTEXT))

    def learn(self, tokens: np.ndarray, shares: np.ndarray, steps: np.ndarray, rng: np.random.Generator, batch: int = 4096, noise: int = 48, rate: float = 0.15) -> None:
        """One pass of noise-contrastive estimation with Adagrad: tell each token from ``noise`` draws by share."""
        before = contexts(tokens)
        slopes = LogBilinear(np.zeros(len(self.values)))
        log_noise = np.log(noise * shares).astype(np.float32)
        squash = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
        order = rng.permutation(len(tokens))
        for low in range(0, len(order), batch):
            pick = order[low : low + batch]
            target, near = tokens[pick], before[:, pick]
            guess = self.predict(near)
            drawn = rng.choice(CLASSES, noise, p=shares)
            real = squash((guess * self.next[target]).sum(1) + self.bias[target] - log_noise[target]) - 1
            false = squash(guess @ self.next[drawn].T + self.bias[drawn] - log_noise[drawn])
            slopes.values[:] = 0
            by_guess = real[:, None] * self.next[target] + false @ self.next[drawn]
            by_target = real[:, None] * guess
            for d in range(WIDTH):
                slopes.next[:, d] = np.bincount(target, by_target[:, d], CLASSES)
            np.add.at(slopes.next, drawn, false.T @ guess)
            slopes.bias[:] = np.bincount(target, real, CLASSES)
            np.add.at(slopes.bias, drawn, false.sum(0))
            for k in range(CONTEXT):
                part = by_guess * self.near[k]
                for d in range(WIDTH):
                    slopes.seen[:, d] += np.bincount(near[k], part[:, d], CLASSES)
                slopes.near[k] = (by_guess * self.seen[near[k]]).sum(0)
            slope = slopes.values / len(pick)
            steps += slope * slope
            self.values -= rate * slope / np.sqrt(steps + 1e-8)

    def log10(self, tokens: np.ndarray, batch: int = 8192) -> np.ndarray:
        """The normalised log10 probability of each token's class."""
        before, out = contexts(tokens), np.empty(len(tokens))
        for low in range(0, len(tokens), batch):
            near, target = before[:, low : low + batch], tokens[low : low + batch]
            scores = self.predict(near) @ self.next.T + self.bias
            scores -= scores.max(axis=1, keepdims=True)
            out[low : low + batch] = scores[np.arange(len(target)), target] - np.log(np.exp(scores).sum(axis=1))
        return out / math.log(10)


def _classes(counted: DataFrame, ends: int) -> Classes:
    top = counted.where("part = -1").orderBy(F.desc("times"), "word").limit(FREQUENT).select("word", "times", "ending").collect()
    rest = np.zeros((2, ENDINGS))
    for e, times, kinds in counted.where("part = -2").groupBy("ending").agg(F.sum("times"), F.sum("n")).collect():
        rest[:, e] = times, kinds
    for row in top:
        rest[:, row["ending"]] -= row["times"], 1
    shares = np.full(CLASSES, 0.5)
    shares[: len(top)] += [row["times"] for row in top]
    shares[FREQUENT:END] += rest[0]
    shares[END] += ends
    words = np.array([row["word"] for row in top], np.int64).view(np.uint64)
    order = np.argsort(words)
    return Classes(words[order], order, shares / shares.sum(), rest)


def score_texts(docs: DataFrame, part_bytes: int = 12 << 20) -> DataFrame:
    """Log10 probabilities of every text: ``RESULT``, one row for each input row.

    Tokens are words with A-Z in lower case, then one end. Texts whose id has a crc32 (of its text form) divisible by 10
    are scored but not learnt from. base_score is the smoothed unigram model, score the log-bilinear one. A null text has only its end. Rows
    without an id are learnt from. Counts and training cover the whole corpus. ``part_bytes`` bounds the text that a task holds.
    """
    parts, n = cut_into_parts(docs, part_bytes)

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        words, counts, endings = _distinct_words(table)
        bucket = buckets_of(words, n)
        at = np.flatnonzero(np.diff(bucket, prepend=-1))
        spans = list(zip(at, np.append(at[1:], len(words))))
        return pa.table(
            {
                "part": pa.array([key[0].as_py()] * len(at), pa.int32()),
                "bucket": pa.array(bucket[at], pa.int32()),
                "n": pa.array([b - a for a, b in spans], pa.int32()),
                "keys": pa.array([pack(words[a:b]) for a, b in spans], pa.binary()),
                "counts": pa.array([_planes(counts[a:b]) for a, b in spans], pa.binary()),
                "endings": pa.array([endings[a:b].tobytes() for a, b in spans], pa.binary()),
            }
        )

    counted = stored(parts.groupBy("part").applyInArrow(ask, BLOCKS).groupBy("bucket").applyInArrow(_total, COUNTS), "word-counts")
    ends = docs.where("doc_id is null or crc32(cast(doc_id as string)) % 10 != 0").count()
    n_words, kinds = (int(x or 0) for x in counted.where("part = -2").agg(F.sum("times"), F.sum("n")).first())
    total, kinds = n_words + ends, kinds + (ends > 0)
    classes = _classes(counted, ends)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, steps, weight = LogBilinear.start(classes.shares), np.full(2 * CLASSES * WIDTH + CONTEXT * WIDTH + CLASSES, 1e-4, np.float32), 0
        rng = np.random.default_rng(1)
        for batch in small_batches(batches, SLICE_BYTES):
            batch = batch.filter(pa.array(~_held_out(batch.column("doc_id"))))
            tokens, _, _ = classes.tokens(split_words(join_texts(batch.column("text"), lower=True)))
            model.learn(tokens, classes.shares, steps, rng)
            weight += len(tokens)
        if weight:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(model.values)), pa.int32()), pa.array(model.values * float(weight), pa.float64()), pa.array(np.full(len(model.values), float(weight)))], ["i", "value", "weight"])

    source = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    learnt = source.mapInArrow(train, "i int, value double, weight double").groupBy("i").agg(F.sum("value") / F.sum("weight")).orderBy("i").collect()
    model = LogBilinear(np.array([r[1] for r in learnt])) if learnt else LogBilinear.start(classes.shares)
    below = total + SMOOTH * (kinds + 1)
    within = np.zeros(CLASSES)
    within[FREQUENT:END] = np.log10(classes.rest[0] + SMOOTH * (classes.rest[1] + 1))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _, _ = _distinct_words(table) if table.num_rows else (np.zeros(0, np.uint64),) * 3
        answers = answers.sort_by("bucket")
        counts = np.concatenate([_from_planes(x.as_py()) for x in answers["counts"]] or [np.zeros(0, np.int64)])
        out = []
        for low, high in text_slices(table["text"], SLICE_BYTES):
            words = split_words(join_texts(table["text"].slice(low, high - low), lower=True))
            tokens, at_end, place = classes.tokens(words)
            count = np.full(len(tokens), ends, np.int64)
            count[place] = counts[np.searchsorted(keys, words.hashes())]
            heads = at_end - words.counts
            base = np.log10(count + SMOOTH)
            word = np.where((tokens >= FREQUENT) & (tokens < END), base - within[tokens], 0)
            sums = [np.add.reduceat(x, heads) for x in (count > 0, base, model.log10(tokens) + word)]
            out.append((words.counts + 1, *sums))
        tokens, known, base, score_ = (np.concatenate(x) for x in zip(*out))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": pa.array(_held_out(table["doc_id"])),
                "n_tokens": pa.array(tokens, pa.int64()),
                "n_known": pa.array(known.astype(np.int64)),
                "train_tokens": pa.array(np.full(len(tokens), total), pa.int64()),
                "base_score": pa.array(base - tokens * math.log10(below)),
                "score": pa.array(score_),
            }
        )

    answers = counted.where("part >= 0").select("part", "bucket", "counts")
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, RESULT)


def language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of ``documents``; see ``score_texts``."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))

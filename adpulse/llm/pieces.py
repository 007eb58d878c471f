"""SentencePiece encoding with merge dropout, and decoding that gives every text back.

A model file lists pieces with scores. Encoding starts from single letters and keeps
merging the neighbours whose piece has the best score. With dropout, a keyed hash of the
seed, the document, the word's place in it and the merge's place in the word decides whether
that merge is skipped for good. So a rerun repeats its result, while every occurrence of a word varies.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adpulse.llm.words import Rolling, mix, small_batches

SLICE_BYTES = 1 << 20
SPACE = 0x2581
#: Units with more letters than this go through the heap one by one; the rest are merged all at once.
LONG_UNIT = 48
_NONE = 1 << 30
MODEL_FILE = "piece_bpe_32k.model"


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.letters = np.full(0x110000, -1, np.int32)
        for p, i in ids.items():
            if len(p) == 1:
                self.letters[ord(p)] = i
        # 0 is the best score.
        self.by_rank = np.argsort([-model.get_score(i) for i in range(size)], kind="stable").astype(np.int32)
        self.rank = np.empty(size, np.int32)
        self.rank[self.by_rank] = np.arange(size)
        merges = {ids[p[:k]] << 20 | ids[p[k:]]: i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int32)
        self.merges = merges
        # The hash of a pair says at once that most pairs don't merge, and where the others stand unless they share it.
        slot = self._slot(self.pairs)
        self.maybe, self.place = np.zeros(1 << 22, bool), np.zeros(1 << 22, np.int32)
        self.maybe[slot], self.place[slot] = True, np.arange(len(slot))
        self.place[slot[np.bincount(slot, minlength=1 << 22)[slot] > 1]] = -1
        self.output = [b""] * size
        for p, i in ids.items():
            self.output[i] = p.replace(chr(SPACE), " ").encode()
        for b, i in enumerate(self.bytes.tolist()):
            self.output[i] = bytes([b])

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs * 0x9E3779B1 >> 12) & ((1 << 22) - 1)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of neighbours merges to, or -1."""
        pairs = left.astype(np.int64) << 20 | right
        out = np.full(len(pairs), -1, np.int32)
        near = np.flatnonzero(self.maybe[self._slot(pairs)])
        pairs = pairs[near]
        at = self.place[self._slot(pairs)]
        several = np.flatnonzero(at < 0)
        at[several] = np.minimum(np.searchsorted(self.pairs, pairs[several]), len(self.pairs) - 1)
        hit = self.pairs[at] == pairs
        out[near[hit]] = self.merged[at[hit]]
        return out


@lru_cache(maxsize=2)
def load_model(data: str) -> PieceModel:
    return PieceModel(data)


def _span(start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of the merge of [start, middle) and [middle, end) of a unit."""
    return mix((start.astype(np.uint64) << np.uint64(42)) ^ (middle.astype(np.uint64) << np.uint64(21)) ^ end.astype(np.uint64))


def _skipped(unit: np.ndarray, span: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the merge ``span`` of a unit is dropped; ``unit`` carries the seed."""
    return mix(unit ^ span) >> np.uint64(11) < np.uint64(math.ceil(dropout * 2.0**53))


def merge_by_agenda(model: PieceModel, letters: np.ndarray, unit: int, dropout: float) -> list[int]:
    """Merge one unit with an agenda: the best candidate comes first, of equals the leftmost."""
    n = len(letters)
    piece, end = letters.tolist(), list(range(1, n + 1))
    before, alive = list(range(-1, n - 1)), [True] * n
    agenda: list[tuple[int, int, int, int]] = []
    key = np.array([unit], np.uint64)

    def offer(left: int) -> None:
        right = end[left]
        if left < 0 or right >= n:
            return
        merged = model.merges.get(piece[left] << 20 | piece[right])
        if merged is not None and not (dropout and _skipped(key, _span(np.array([left]), np.array([right]), np.array([end[right]])), dropout)[0]):
            heapq.heappush(agenda, (int(model.rank[merged]), left, right, end[right]))

    for i in range(n - 1):
        offer(i)
    while agenda:
        _, left, right, stop = heapq.heappop(agenda)
        if not (alive[left] and alive[right] and end[left] == right and end[right] == stop):
            continue
        piece[left], end[left], alive[right] = model.merges[piece[left] << 20 | piece[right]], stop, False
        if stop < n:
            before[stop] = left
        offer(left)
        if before[left] >= 0:
            offer(before[left])
    return [p for p, a in zip(piece, alive) if a]


def merge_together(
    model: PieceModel, letters: np.ndarray, sizes: np.ndarray, units: np.ndarray, dropout: float, offered: list[tuple[np.ndarray, ...]] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Merge many units side by side, in each round the best candidate of each: pieces and their number by unit.

    ``offered`` takes all candidates that come up, as (place of the unit, hash of the merge).
    """
    unit = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    start = (np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
    piece, end = letters.copy(), start + np.int32(1)
    # The rank of what each piece merges to with the next one; _NONE where it doesn't.
    rank = np.full(len(piece), _NONE, np.int32)
    at = np.flatnonzero(unit[1:] == unit[:-1])
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(piece):
        found = model.join(piece[at], piece[at + 1])
        hit = np.flatnonzero(found >= 0)
        at, found = at[hit], found[hit]
        if dropout or offered is not None:
            span = _span(start[at], end[at], end[at + 1])
        if offered is not None:
            offered.append((unit[at], span))
        if dropout:
            stay = np.flatnonzero(~_skipped(units[unit[at]], span, dropout))
            at, found = at[stay], found[stay]
        rank[at] = model.rank[found]
        heads = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
        best = np.minimum.reduceat(rank.astype(np.int64) << 32 | np.arange(len(rank)), heads)
        going = best >> 32 != _NONE
        left = best[going] & 0xFFFFFFFF
        piece[left], end[left] = model.by_rank[rank[left]], end[left + 1]
        keep = np.repeat(going, np.diff(np.append(heads, len(unit))))
        ended = np.flatnonzero(~keep)
        done.append((unit[ended], start[ended], piece[ended]))
        keep[left + 1] = False
        kept = np.flatnonzero(keep)
        unit, start, end, piece, rank = (x[kept] for x in (unit, start, end, piece, rank))
        # Only pairs that hold a new piece are looked up again.
        left = np.searchsorted(kept, left)
        changed = np.zeros(len(unit), bool)
        changed[left] = changed[left[left > 0] - 1] = True
        rank[changed] = _NONE
        at = np.flatnonzero(changed[:-1])
        at = at[unit[at] == unit[at + 1]]
    unit, start, piece = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))
    order = np.argsort(unit.astype(np.int64) << 32 | start)
    return piece[order], np.bincount(unit, minlength=len(sizes))


def _any_skipped(offered: list[tuple[np.ndarray, ...]], which: np.ndarray, n: int, units: np.ndarray, dropout: float) -> np.ndarray:
    """Whether each of ``units`` skips any of the merges ``offered`` to the one of ``n`` contents that ``which`` names."""
    content, span = (np.concatenate(x) for x in zip(*offered)) if offered else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    order = np.argsort(content, kind="stable")
    begin = np.append(0, np.cumsum(np.bincount(content, minlength=n)))
    times = np.diff(begin)[which]
    at = np.arange(int(times.sum())) + np.repeat(begin[which] - np.cumsum(times) + times, times)
    owner = np.repeat(np.arange(len(which)), times)
    skips = np.zeros(len(which), bool)
    skips[owner[_skipped(np.repeat(units, times), span[order][at], dropout)]] = True
    return skips


def encode_texts(model: PieceModel, texts: list[str], keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of ``texts``, end to end, and their number by text. ``keys`` seeds each text's dropout."""
    if not any(texts):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    codes = np.frombuffer("".join([" " + t if t else t for t in texts]).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(t) + 1 if t else 0 for t in texts])
    firsts = np.cumsum(lengths) - lengths
    letters = model.letters[codes]
    letters[codes == SPACE] = -1  # a real one would decode to a space
    space = codes == 32
    letters[space] = model.letters[SPACE]
    bare = letters < 0
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut |= bare
    cut[1:] |= bare[:-1]
    cut[firsts[lengths > 0]] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(codes))
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, np.append(firsts, len(codes)))))
    content = Rolling(mix(codes.astype(np.uint64) + np.uint64(1))).of(start, end)
    _, first, which = np.unique(content, return_index=True, return_inverse=True)
    sizes = end - start
    short = (sizes <= LONG_UNIT) & ~bare[start]

    def merge(at: np.ndarray, units: np.ndarray, dropout: float, offered: list[tuple[np.ndarray, ...]] | None = None) -> tuple[np.ndarray, np.ndarray]:
        size = sizes[at]
        flat = letters[np.arange(int(size.sum())) + np.repeat(start[at] - np.cumsum(size) + size, size)]
        return merge_together(model, flat, size, units, dropout, offered)

    # Equal short units are merged once without dropout. An occurrence that skips none of the merges on the way has the same pieces.
    offered: list[tuple[np.ndarray, ...]] = []
    whole = first[short[first]]
    own, n_own = merge(whole, np.zeros(len(whole), np.uint64), 0.0, offered if dropout else None)
    counts, place = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    slot = np.zeros(len(first), np.int64)
    slot[short[first]] = np.arange(len(whole))
    shared = np.flatnonzero(short)
    counts[shared], place[shared] = n_own[slot[which[shared]]], (np.cumsum(n_own) - n_own)[slot[which[shared]]]
    out, total = [own], len(own)
    units = np.zeros(len(start), np.uint64)
    if dropout:
        units = mix(keys[text] ^ mix((np.arange(len(start)) - np.searchsorted(text, text)).astype(np.uint64) + np.uint64(1)))
        varied = shared[_any_skipped(offered, slot[which[shared]], len(whole), units[shared], dropout)]
        own, n_own = merge(varied, units[varied], dropout)
        counts[varied], place[varied] = n_own, np.cumsum(n_own) - n_own + total
        out.append(own)
        total += len(own)
    for i in np.flatnonzero(~short).tolist():
        a = start[i]
        if bare[a]:
            own = model.bytes[list(chr(codes[a]).encode())]
        else:
            own = np.array(merge_by_agenda(model, letters[a : end[i]], int(units[i]), dropout), np.int32)
        counts[i], place[i] = len(own), total
        out.append(own)
        total += len(own)
    pieces = np.concatenate(out)
    ids = pieces[np.arange(int(counts.sum())) + np.repeat(place - np.cumsum(counts) + counts, counts)]
    return ids, np.bincount(text, weights=counts, minlength=len(texts)).astype(np.int64)


def decode_pieces(model: PieceModel, ids: np.ndarray) -> str:
    """The text whose encoding, with any dropout, is ``ids``."""
    return b"".join([model.output[i] for i in ids.tolist()])[1:].decode()


def encode_documents(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """(doc_id, n_chars, n_pieces, piece_ids), one row for each input row.

    ``model_path`` names a SentencePiece BPE model that every executor can open. Each merge is skipped with the probability ``dropout``.
    Every occurrence of a word skips merges of its own; another ``seed`` changes all. A null text encodes like an empty one, to no pieces. Letters that the model lacks become bytes. ``decode_documents`` inverts this.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in small_batches(batches, SLICE_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64)
            keys = mix(mix(ids) + np.uint64(seed * 1_000_003))
            pieces, counts = encode_texts(model, texts, keys, dropout)
            offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(pieces, pa.int32()))],
                ["doc_id", "n_chars", "n_pieces", "piece_ids"],
            )

    return docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text").mapInArrow(run, "doc_id long, n_chars long, n_pieces long, piece_ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the text that its ``piece_ids`` give back, as ``text``. A null list gives a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in batches:
            texts = [None if not x.is_valid else decode_pieces(model, x.values.to_numpy(zero_copy_only=False)) for x in batch.column("piece_ids")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("text", StringType())]))


def sentencepiece(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` encoded with merge dropout, by the model in the folder that TOKENIZER_DIR names.

    decoded_sha256 is the hash of the text that the pieces give back. It equals that of the document's text.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    decoded = decode_documents(encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path), path)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")

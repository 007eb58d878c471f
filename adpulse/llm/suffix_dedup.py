"""Removal of byte passages that an earlier document already holds, found with suffix arrays.

A suffix array over a whole corpus fits no task, so the corpus is first cut along
its content: the smallest hash of 16 bytes in a 50-byte window is the window's
anchor, and windows that share an anchor form a segment. Equal windows have
equal anchors, so only segments of one anchor can share a window. Segments whose
anchor no other document holds are done. The rest meet by anchor and are sorted.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adpulse.llm.parts import BLOCKS, buckets_of, cut_into_parts, key_blocks, key_holders, ordered, read_holders
from adpulse.llm.words import Rolling, distinct, join_texts, letter_values, mix, text_slices

SLICE_BYTES = 1 << 20
GRAM = 16
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary"
SEGMENTS = "part int, bucket int, anchors binary, sizes binary, letters binary, owners binary, rows binary, starts binary, places binary"
SPANS = "part int, rows binary, starts binary, ends binary"


def _keys(codes: np.ndarray) -> np.ndarray:
    """Seven letters of 9 bits from each position on, as one sortable number."""
    padded = np.concatenate([codes, np.zeros(7, codes.dtype)]).astype(np.uint64)
    two = padded[:-1] << np.uint64(9) | padded[1:]
    four = two[:-2] << np.uint64(18) | two[2:]
    return (four[: len(codes)] << np.uint64(27)) | (two[4 : 4 + len(codes)] << np.uint64(9)) | padded[6 : 6 + len(codes)]


def _ends_inside(keys: np.ndarray) -> np.ndarray:
    """Whether one of the seven letters is the zero that ends a segment."""
    low = np.uint64(sum(1 << (9 * i) for i in range(7)))
    high = low << np.uint64(8)
    return ((keys - low) & ~keys & high) != 0


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` with their suffixes in order of at least ``depth`` letters, by two-stage sorting.

    Positions with fewer than ``depth`` letters left in their segment are left out, unless others need them.

    ``codes`` are letters from 1 to 256 in segments that a 0 ends; order counts up to that 0. Suffixes
    smaller than their successors are sorted directly. Each other suffix is then placed by a scan of
    the buckets of first letters: its successor's place gives its own.
    """
    n = len(codes)
    change = np.flatnonzero(np.append(codes[:-1] != codes[1:], True))
    turn = change[np.searchsorted(change, np.arange(n))]
    smaller = codes[turn] < np.append(codes, 1 << 9)[turn + 1]
    keys = _keys(codes)

    # A suffix is placed by its successor, so a segment's order ends with the first smaller one from its last whole window on.
    direct_ones = np.flatnonzero(smaller)
    ends = np.flatnonzero(codes == 0)
    starts = np.append(0, ends[:-1] + 1)
    stops = direct_ones[np.searchsorted(direct_ones, np.maximum(ends - depth, starts))]
    wanted = np.zeros(n + 1, np.int8)
    wanted[starts] += 1
    np.add.at(wanted, stops + 1, -1)
    at = np.flatnonzero(smaller & (np.cumsum(wanted, dtype=np.int8)[:-1] > 0))
    at = at[np.argsort(keys[at], kind="stable")]
    level = keys[at]
    fresh = np.append(True, level[1:] != level[:-1])
    done = 7
    tied = np.arange(len(at))
    group = np.cumsum(fresh)
    while done < depth and len(tied):
        lone = fresh & np.append(fresh[1:], True)
        stay = ~lone & ~_ends_inside(level)
        tied, group = tied[stay], group[stay]
        if not len(tied):
            break
        level = keys[np.minimum(at[tied] + done, n - 1)]
        order = np.lexsort((level, group))
        at[tied] = at[tied][order]
        level = level[order]
        fresh = np.append(True, (level[1:] != level[:-1]) | (group[1:] != group[:-1]))
        group = np.cumsum(fresh)
        done += 7

    letters = np.arange(258)
    direct = np.searchsorted(codes[at], letters)
    placed: list[list[np.ndarray]] = [[] for _ in letters]
    out = []
    for letter in np.unique(codes):
        queue, taken = placed[letter], 0
        while taken <= len(queue):
            last = taken == len(queue)
            found = at[direct[letter] : direct[letter + 1]] if last else queue[taken]
            taken += 1
            out.append(found)
            before = found[found > 0] - 1
            before = before[~smaller[before]]
            if len(before):
                first = codes[before]
                order = np.argsort(first, kind="stable")
                before, first = before[order], first[order]
                edges = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
                for low, high in zip(edges, np.append(edges[1:], len(first))):
                    placed[first[low]].append(before[low:high])
    return np.concatenate(out)


def _repeated_windows(letters: np.ndarray, sizes: np.ndarray, owners: np.ndarray, width: int) -> np.ndarray:
    """Positions in ``letters`` where a window starts that a segment of a smaller owner also holds."""
    ends = np.cumsum(sizes + 1)
    codes = np.zeros(ends[-1], np.int32)
    inside = np.ones(len(codes), bool)
    inside[ends - 1] = False
    codes[inside] = letters.astype(np.int32) + 1
    segment = np.repeat(np.arange(len(sizes)), sizes + 1)
    order = suffix_order(codes, width)
    order = order[ends[segment[order]] - 1 - order >= width]
    keys = _keys(codes)
    steps = [*range(0, width - 7, 7), width - 7]
    same = np.ones(max(len(order) - 1, 0), bool)
    for step in steps:
        near = np.flatnonzero(same)
        same[near] = keys[order[near] + step] == keys[order[near + 1] + step]
    heads = np.flatnonzero(np.append(True, ~same))[: len(order)]
    owner = owners[segment[order]]
    least = np.repeat(np.minimum.reduceat(owner, heads), np.diff(np.append(heads, len(order)))) if len(order) else owner
    found = order[owner > least]
    return found - segment[found]


def _anchors(table: pa.Table, width: int):
    """Runs of windows that share an anchor, slice by slice: texts, row offset, anchor, first and last window, row."""
    span = width - GRAM + 1
    for low, high in text_slices(table["text"], SLICE_BYTES):
        texts = join_texts(table["text"].slice(low, high - low))
        rolling = Rolling(letter_values(texts.buffer))
        least = mix(rolling.windows(GRAM))
        reach = 1
        while reach * 2 <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < span:
            least = np.minimum(least[: len(least) - span + reach], least[span - reach :])
        count = np.maximum(texts.last - texts.first - width + 1, 0)
        row = np.repeat(np.arange(len(texts)), count)
        at = np.arange(len(row)) + np.repeat(texts.first - np.cumsum(count) + count, count)
        keys = least[at]
        new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))) if len(at) else at
        # Least hashes are small numbers; mixed again, they spread evenly over the buckets.
        yield texts, rolling, low, mix(keys[new]), at[new], at[np.append(new[1:], len(at))[: len(new)] - 1], row[new]


def _bytes(values: np.ndarray, kind: type) -> bytes:
    return np.ascontiguousarray(values, kind).tobytes()


def _gather(buffer: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of ``buffer`` that begin at ``start``, one after another."""
    return buffer[np.arange(int(size.sum())) + np.repeat(start - np.cumsum(size) + size, size)]


def remove_repeated_bytes(docs: DataFrame, width: int = 50, part_bytes: int = 12 << 20) -> DataFrame:
    """Remove each byte covered by a ``width``-byte string that also starts in a document with a smaller id.

    Texts are UTF-8 bytes; strings never cross texts and are judged on the input. Returns (doc_id,
    n_bytes, n_removed, n_spans, kept_sha256, kept_bytes), one row for each input row. n_spans counts maximal removed runs.
    kept_bytes is binary, since a cut may fall inside a character. A null text counts as empty. Rows without an id count
    as later than all others, and rows with equal ids never remove each other's bytes. Other columns are ignored.
    ``part_bytes`` bounds the text that one task holds at once; ``width`` must be at least 24.
    """
    parts, n = cut_into_parts(docs, part_bytes)

    def send_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = [distinct(x[3]) for x in _anchors(table, width)]
        return key_blocks(key[0].as_py(), distinct(np.concatenate(found or [np.zeros(0, np.uint64)])), n)

    def send_segments(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        part = key[0].as_py()
        table, rank = ordered(table)
        slices = [(x[3], x[6] + x[2]) for x in _anchors(table, width)]
        anchors = np.concatenate([x[0] for x in slices] or [np.zeros(0, np.uint64)])
        rows = np.concatenate([x[1] for x in slices] or [np.zeros(0, np.int64)])
        held, first, which = np.unique(anchors, return_index=True, return_inverse=True)
        shared = read_holders(answers)[1].copy() if len(held) else np.zeros(0, bool)
        shared[which[rank[rows] != rank[rows[first]][which]]] = True
        shared = shared[which]
        got, before = [], 0
        for texts, rolling, low, key_, start, last, row in _anchors(table, width):
            use = shared[before : before + len(key_)]
            before += len(key_)
            start, end, row, key_ = start[use], last[use] + width, row[use], key_[use]
            content = mix(rolling.of(start, end) + (end - start).astype(np.uint64))
            _, one = np.unique(content, return_index=True)
            distinct = np.zeros(len(content), bool)
            distinct[one] = True
            letters = np.full(len(content), None, object)
            buffer = texts.buffer.tobytes()
            letters[one] = [buffer[a:b] for a, b in zip(start[one].tolist(), end[one].tolist())]
            got.append((content, key_, row + low, start - texts.first[row], end - start, letters))
        if not got:
            return pa.table({x.name: pa.array([], x.type) for x in segments_schema})
        content, key_, row, start, size, letters = (np.concatenate(x) for x in zip(*got))
        _, first, which = np.unique(content, return_index=True, return_inverse=True)
        owner = rank[row[first]]
        later = rank[row] > owner[which]
        out = [{"part": part, "bucket": -1 - part, "rows": _bytes(row[later], np.int32), "starts": _bytes(start[later], np.int32), "sizes": _bytes(size[later], np.int32)}]
        by_anchor = np.argsort(key_[first], kind="stable")
        place = np.empty(len(first), np.int64)
        place[by_anchor] = np.arange(len(first))
        first, owner = first[by_anchor], owner[by_anchor]
        own = np.flatnonzero(~later)
        own = own[np.argsort(place[which[own]], kind="stable")]
        own_place = place[which[own]]
        bucket = buckets_of(key_[first], n)
        edges = np.flatnonzero(np.diff(bucket, prepend=-1))
        for low, high in zip(edges, np.append(edges[1:], len(bucket))):
            use = first[low:high]
            a, b = np.searchsorted(own_place, [low, high])
            out.append(
                {
                    "part": part,
                    "bucket": int(bucket[low]),
                    "anchors": _bytes(key_[use], np.uint64),
                    "sizes": _bytes(size[use], np.int32),
                    "letters": b"".join(letters[use]),
                    "owners": _bytes(owner[low:high], np.int32),
                    "rows": _bytes(row[own[a:b]], np.int32),
                    "starts": _bytes(start[own[a:b]], np.int32),
                    "places": _bytes(own_place[a:b] - low, np.int32),
                }
            )
        return pa.Table.from_pylist(out, segments_schema)

    def sort_segments(table: pa.Table) -> pa.Table:
        blocks = table.to_pylist()
        if blocks[0]["bucket"] < 0:
            return _span_rows([(x["part"], *(np.frombuffer(x[c], np.int32) for c in ("rows", "starts", "sizes"))) for x in blocks])
        read = lambda column, kind: [np.frombuffer(x[column], kind) for x in blocks]
        anchors, sizes, owners, places = read("anchors", np.uint64), read("sizes", np.int32), read("owners", np.int32), read("places", np.int32)
        counts = np.array([len(x) for x in sizes])
        block = np.repeat(np.arange(len(blocks)), counts)
        owner = np.concatenate(owners).astype(np.int64) + (np.array([x["part"] for x in blocks], np.int64)[block] << 32)
        anchor, size = np.concatenate(anchors), np.concatenate(sizes).astype(np.int64)
        letters = np.concatenate(read("letters", np.uint8))
        start = np.cumsum(size) - size
        order = np.argsort(anchor, kind="stable")
        heads = np.flatnonzero(np.append(True, np.diff(anchor[order]) != 0))
        weight = np.cumsum(size[order])
        flags = np.zeros(len(letters), bool)
        low = 0
        while low < len(order):
            goal = (weight[low - 1] if low else 0) + SLICE_BYTES
            nearest = np.searchsorted(heads, np.searchsorted(weight, goal, side="right"), side="right") - 1
            high = int(heads[nearest]) if heads[nearest] > low else int(np.append(heads, len(order))[np.searchsorted(heads, low, side="right")])
            use = order[low:high]
            found = _repeated_windows(_gather(letters, start[use], size[use]), size[use], owner[use], width)
            sums = np.cumsum(size[use])
            which = np.searchsorted(sums, found, side="right")
            flags[start[use][which] + found - (sums - size[use])[which]] = True
            low = high
        edge = np.diff(flags.astype(np.int8), prepend=0, append=0)
        run_start, run_end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        segment = np.searchsorted(start, run_start, side="right") - 1
        shift, length = run_start - start[segment], run_end - run_start + width - 1
        out = []
        firsts = np.cumsum(counts) - counts
        for k, x in enumerate(blocks):
            a, b = np.searchsorted(segment, [firsts[k], firsts[k] + counts[k]])
            mine = segment[a:b] - firsts[k]
            rows, starts = np.frombuffer(x["rows"], np.int32), np.frombuffer(x["starts"], np.int32)
            low_, high_ = np.searchsorted(places[k], mine), np.searchsorted(places[k], mine, side="right")
            times = high_ - low_
            at = np.arange(int(times.sum())) + np.repeat(low_ - np.cumsum(times) + times, times)
            out.append((x["part"], rows[at], starts[at] + np.repeat(shift[a:b], times), np.repeat(length[a:b], times)))
        return _span_rows(out)

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        table, _ = ordered(table)
        column = lambda name: np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in spans[name]] or [np.zeros(0, np.int32)])
        row, start, end = column("rows"), column("starts"), column("ends")
        order = np.argsort(row, kind="stable")
        row, start, end = row[order], start[order], end[order]
        out, before = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes")}, 0
        for low, high in text_slices(table["text"], SLICE_BYTES):
            texts = join_texts(table["text"].slice(low, high - low))
            a, b = np.searchsorted(row, [low, high])
            edge = np.bincount(texts.first[row[a:b] - low] + start[a:b], minlength=len(texts.buffer) + 1).astype(np.int64)
            edge -= np.bincount(texts.first[row[a:b] - low] + end[a:b], minlength=len(texts.buffer) + 1)
            gone = np.cumsum(edge)[:-1] > 0
            runs = np.cumsum(np.append(0, gone & ~np.append(False, gone[:-1])))
            total = np.cumsum(np.append(0, gone))
            for a, b in zip(texts.first, texts.last):
                kept = texts.buffer[a:b][~gone[a:b]].tobytes()
                for k, v in zip(out, (int(b - a), int(total[b] - total[a]), int(runs[b] - runs[a]), hashlib.sha256(kept).hexdigest(), kept)):
                    out[k].append(v)
        return pa.table({"doc_id": table["doc_id"], **out})

    segments_schema = _schema(SEGMENTS)
    anchors = key_holders(parts.groupBy("part").applyInArrow(send_anchors, BLOCKS))
    segments = parts.groupBy("part").cogroup(anchors.groupBy("part")).applyInArrow(send_segments, SEGMENTS)
    spans = segments.groupBy("bucket").applyInArrow(sort_segments, SPANS)
    return parts.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(cut, RESULT)


def _span_rows(spans: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    spans = [x for x in spans if len(x[1])]
    return pa.table(
        {
            "part": pa.array([x[0] for x in spans], pa.int32()),
            "rows": pa.array([_bytes(x[1], np.int32) for x in spans], pa.binary()),
            "starts": pa.array([_bytes(x[2], np.int32) for x in spans], pa.binary()),
            "ends": pa.array([_bytes(x[2] + x[3], np.int32) for x in spans], pa.binary()),
        }
    )


def _schema(text: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in text.split(", "))])


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages of ``documents`` that an earlier document holds; see ``remove_repeated_bytes``."""
    return remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept_bytes")

"""Repair of chat conversations: the cheapest edits that leave user and assistant taking turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Each row may be kept, given the role that is due, or deleted, and empty turns may be
inserted. A bidirectional Dijkstra search over the lattice of (rows read, last role) finds the edits.

Rows are sorted once over all conversations and cut into blocks, which are searched on their own for every role
that may come before and after. A conversation with very many rows is thus repaired by many tasks. Only
the chosen edits (one letter a row) and the hash of the repaired text, which is sequential, pass through one task, as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import stored

BLOCK_BITS = 10
SPACES = " \t\n\x0b\f\r"
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
# The last turn of a repaired part: none yet, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The role that a new turn takes after each last turn.
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: The role that a kept turn must follow one of, by its initial.
KEPT = {"s": (SYSTEM, {NOTHING}), "u": (USER, {NOTHING, SYSTEM, ASSISTANT}), "a": (ASSISTANT, {USER})}
LEGAL = {"su", "ua", "au"}

REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
TURNS = "conv_id long, position long, role string, text string"


def _row_edits(symbol: str, last: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, new last role) of each way to deal with a row; see ``_symbol``."""
    yield "D", DELETE, last
    if not symbol.isdigit():
        extra = TRUNCATED if symbol.isupper() else 0
        role, after = KEPT.get(symbol.lower(), (NOTHING, ()))
        if last in after:
            yield "K", extra, role
        yield "R", REROLE + extra, DUE[last]


def cheapest_edits(rows: str, first: int, final: int) -> tuple[int, str] | None:
    """The cost and letters of the cheapest edits of ``rows`` that lead from role ``first`` to ``final``, if any do.

    Of equally cheap edits, the letters that sort first win. Keeping a row is free, so nodes of equal cost are settled in
    row order: then every label that can reach a node is known before the node passes its own on.
    """
    n = len(rows)
    ahead = {(0, first): (0, "")}
    behind = {(n, final): (0, "")}
    front, back = [(0, 0, first)], [(0, -n, final)]
    settled: set[tuple[int, int]] = set()
    left: set[tuple[int, int]] = set()
    best = None

    def meet(node: tuple[int, int]) -> None:
        nonlocal best
        if node in ahead and node in behind:
            cost = ahead[node][0] + behind[node][0]
            best = cost if best is None else min(best, cost)

    meet((0, first))
    # Equal sums go on, so that all cheapest crossings are finished.
    while front and back and (best is None or front[0][0] + back[0][0] <= best):
        if front[0][0] <= back[0][0]:
            cost, i, last = heappop(front)
            if (i, last) in left:
                continue
            left.add((i, last))
            letters = ahead[i, last][1]
            steps = [("I", INSERT, i, DUE[last])]
            if i < n:
                steps += [(letter, price, i + 1, role) for letter, price, role in _row_edits(rows[i], last)]
            for letter, price, j, role in steps:
                label = (cost + price, letters + letter)
                if (j, role) not in ahead or label < ahead[j, role]:
                    ahead[j, role] = label
                    heappush(front, (label[0], j, role))
                    meet((j, role))
        else:
            cost, i, last = heappop(back)
            i = -i
            if (i, last) in settled:
                continue
            settled.add((i, last))
            letters = behind[i, last][1]
            steps = [("I", INSERT, i, role) for role in DUE if DUE[role] == last]
            if i:
                steps += [
                    (letter, price, i - 1, role) for role in DUE for letter, price, to in _row_edits(rows[i - 1], role) if to == last
                ]
            for letter, price, j, role in steps:
                label = (cost + price, letter + letters)
                if (j, role) not in behind or label < behind[j, role]:
                    behind[j, role] = label
                    heappush(back, (label[0], -j, role))
                    meet((j, role))
    both = (node for node in ahead if node in behind)
    return min(((ahead[x][0] + behind[x][0], ahead[x][1] + behind[x][1]) for x in both), default=None)


@lru_cache(maxsize=50_000)
def _ways(rows: str) -> list[str | None]:
    """The cheapest edits for every pair of first and final role, as 'cost:letters'."""
    found = [cheapest_edits(rows, first, final) for first in DUE for final in DUE]
    return [f"{way[0]}:{way[1]}" if way else None for way in found]


def _chosen(blocks: list) -> tuple[int, str]:
    """Join the blocks of one conversation (in order) into its cheapest edits."""
    best = {NOTHING: (0, "")}
    for block in blocks:
        found: dict[int, tuple[int, str]] = {}
        for at, way in enumerate(block["ways"]):
            first, final = divmod(at, len(DUE))
            if way is not None and first in best:
                cost, _, letters = way.partition(":")
                label = (best[first][0] + int(cost), best[first][1] + letters)
                found[final] = min(found.get(final, label), label)
        best = found
    return min(best[last] for last in (NOTHING, ASSISTANT) if last in best)


def _symbol(initial: Column, must_go: Column, truncated: Column) -> Column:
    """One letter for a row: its role's initial (o: another role), upper case if truncated; a digit if it must go."""
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(must_go, F.lit("0")).when(truncated, F.upper(letter)).otherwise(letter)


def _with_edits(conversations: DataFrame) -> DataFrame:
    """Every row in order, behind one row a conversation that has its edits and counts, grouped for streaming."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("text", "role"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    # A short start of the text orders rows of one turn, so that range bounds stay small; equal rows may be parted anywhere.
    order = ["conv_id", "turn", "role", F.substring("text", 1, 32), F.xxhash64("text"), "_id"]
    rows = rows.withColumn("_id", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("at")), "conversation_rows")

    ending = F.rtrim("text", F.lit(SPACES))
    seen = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))
    marks = rows.select(
        "conv_id", "at", F.substring("role", 1, 1).alias("initial"), seen.alias("seen"), (ending == "").alias("blank"),
        (~F.substring(ending, -1, 1).isin(".", "!", "?")).alias("open"),
    )
    # The first of equal rows is found by aggregation, which no number of equal rows overloads.
    firsts = marks.groupBy("conv_id", "seen").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    repeated = ~F.col("blank") & F.col("is_first").isNull()
    truncated = ~F.col("blank") & F.col("is_first").isNotNull() & F.col("open")
    faults = marks.join(firsts, "at", "left").select(
        "conv_id", "at", F.shiftright("at", BLOCK_BITS).alias("block"), "blank", repeated.alias("duplicate"), truncated.alias("truncated"),
        _symbol(F.col("initial"), F.col("blank") | repeated, truncated).alias("symbol"),
    )
    counts = ["blank", "duplicate", "truncated"]
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "symbol"))), lambda x: x["symbol"]), "")
    blocks = faults.groupBy("conv_id", "block").agg(letters.alias("letters"), *(F.count_if(c).alias(c) for c in counts))
    ways = F.udf(_ways, "array<string>", useArrow=True)
    chosen = F.udf(_chosen, "struct<cost:long,audit:string>", useArrow=True)
    edits = (
        blocks.withColumn("ways", ways("letters"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("block", "ways"))).alias("blocks"), *(F.sum(c).alias(c) for c in counts))
        .select("conv_id", *counts, chosen("blocks").alias("edits"))
        .select("conv_id", *counts, "edits.*")
    )
    return rows.unionByName(edits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("at"))


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, dict | None, list[tuple[str, str]]]]:
    """Each conversation's edits, each of its rows (None at its end), and the repaired turns that the row leads to."""
    edits, at, last = None, 0, NOTHING

    def inserted() -> list[tuple[str, str]]:
        nonlocal at, last
        out = []
        while edits["audit"][at : at + 1] == "I":
            at, last = at + 1, DUE[last]
            out.append((ROLES[last], ""))
        return out

    for batch in batches:
        for row in batch.to_pylist():
            if row["at"] is None:
                if edits:
                    yield edits, None, inserted()
                edits, at, last = row, 0, NOTHING
                continue
            out = inserted()
            letter = edits["audit"][at]
            at += 1
            if letter == "K":
                last = KEPT[row["role"][0]][0]
                out.append((row["role"], row["text"]))
            elif letter == "R":
                last = DUE[last]
                out.append((ROLES[last], row["text"]))
            yield edits, row, out
    if edits:
        yield edits, None, inserted()


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (x.split() for x in REPORT.split(", "))])
    done: list[dict] = []
    digest = hashlib.sha256()
    lines = turns = illegal = 0
    low = high = role = None
    for edits, row, repaired in _replay(batches):
        for new_role, text in repaired:
            digest.update(f"{'\n' if lines else ''}{new_role}:{text}".encode())
            lines += 1
        if row:
            illegal += role is not None and role + row["role"][:1] not in LEGAL
            role = row["role"][:1]
            if row["turn"] is not None:
                turns += row["turn"] != high
                low, high = row["turn"] if low is None else low, row["turn"]
            continue
        gaps = 0 if low is None else high - low + 1 - turns
        done.append({name: edits.get(name) for name in schema.names} | {"gaps": gaps, "illegal": illegal, "repaired_sha256": digest.hexdigest()})
        digest = hashlib.sha256()
        lines = turns = illegal = 0
        low = high = role = None
        if len(done) == 1000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    yield pa.RecordBatch.from_pylist(done, schema)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    done: list[tuple] = []
    position = size = 0
    for edits, row, repaired in _replay(batches):
        for role, text in repaired:
            done.append((edits["conv_id"], position, role, text))
            position, size = position + 1, size + len(text) + 50
        position = position if row else 0
        if size > 1 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), schema.types)], schema=schema)
            done, size = [], 0
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), schema.types)], schema=schema)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: (conv_id, position from 0, role, text). See ``repair_report``."""
    return _with_edits(conversations).mapInArrow(_turns, TURNS)


def repair_report(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation of (conv_id, turn, role, text), and its cheapest repair: one row for each conv_id.

    Rows are taken by turn, those without one first, and within a turn by role and text. A row's first fault
    counts: ``blank`` (no text but white space), ``duplicate`` (role and text seen earlier) or ``truncated`` (the text
    doesn't end in a full stop, exclamation mark or question mark). ``gaps`` counts missing turn numbers and ``illegal``
    neighbouring roles that may not follow each other. ``audit`` has a letter for each edit: K keep, R new role, D delete,
    I insert; of the cheapest edits, those whose letters sort first. ``repaired_sha256`` is the hash of the repaired
    ``role:text`` lines. A null role or text counts as one space, a null conv_id is a conversation of its own, and an empty table gives no rows.
    """
    return _with_edits(conversations).mapInArrow(_report, REPORT)

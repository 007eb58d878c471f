"""Conversation repair against a plain search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from adpulse.llm import turn_repair
from adpulse.llm.turn_repair import NOTHING, cheapest_edits, repair_report, repaired_turns

SPACES = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, at long, cost string"


def plain_report(rows: list[tuple]) -> tuple:
    """Faults and the best repair of one conversation, by trying every edit of every row in turn."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACES)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    # Best (cost, letters, lines) by the last initial, with up to two inserted turns before each row and at the end.
    best = {"": (0, "", [])}

    def insert(best):
        for _ in range(2):
            for last, (cost, letters, lines) in list(best.items()):
                new = "a" if last == "u" else "u"
                way = (cost + 3, letters + "I", [*lines, ("user" if new == "u" else "assistant") + ":"])
                best[new] = min(best.get(new, way), way)
        return best

    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, letters, lines) in insert(best).items():
            ways = [(last, (cost + 4, letters + "D", lines))]
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                if role[:1] and role[:1] in follows[last]:
                    ways.append((role[:1], (cost + extra, letters + "K", [*lines, f"{role}:{text}"])))
                new = "a" if last == "u" else "u"
                ways.append((new, (cost + extra + 3, letters + "R", [*lines, ("user:" if new == "u" else "assistant:") + text])))
            for state, way in ways:
                after[state] = min(after.get(state, way), way)
        best = after
    cost, letters, lines = min(way for last, way in insert(best).items() if last in ("", "a"))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_chats() -> list[tuple]:
    rng = random.Random(3)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None, "User"]
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", None, "Is it?\n \t", "日本。", "x" * 9000 + "."]
    rows = []
    for conv in [None, *range(1, 160)]:
        for turn in range(rng.randint(1, 12)):
            text = rng.choice(texts) if rng.random() < 0.5 else f"Line {rng.random()}."
            rows.append((conv, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 2]), rng.choice(roles), text))
    return rows


def test_report_equals_plain_search(spark, monkeypatch):
    rows = made_up_chats()
    expected = {k: plain_report([r[1:] for r in g]) for k, g in groupby(rows, key=lambda r: r[0])}
    frame = spark.createDataFrame([(*r, 7, "clash") for r in rows], SCHEMA).repartition(4)
    for bits in (turn_repair.BLOCK_BITS, 1):  # With blocks of two rows, every conversation is put together from several.
        monkeypatch.setattr(turn_repair, "BLOCK_BITS", bits)
        got = {r[0]: tuple(r[1:]) for r in repair_report(frame).collect()}
        assert got == expected


def test_turns_have_the_reported_hash(spark):
    frame = spark.createDataFrame([(*r, 7, "clash") for r in made_up_chats()], SCHEMA)
    lines = F.array_sort(F.collect_list(F.struct("position", F.concat("role", F.lit(":"), "text").alias("line"))))
    hashes = repaired_turns(frame).groupBy("conv_id").agg(F.sha2(F.array_join(lines["line"], "\n"), 256).alias("h")).collect()
    report = {r["conv_id"]: r["repaired_sha256"] for r in repair_report(frame).collect()}
    assert hashes and all(report[r["conv_id"]] == r["h"] for r in hashes)
    assert all(report[k] == hashlib.sha256().hexdigest() for k in set(report) - {r["conv_id"] for r in hashes})


def test_long_conversation_and_empty_table(spark):
    rows = [(1, t // 3, "user", f"Say {t}." if t % 2 else "Again.") for t in range(5000)]
    got = repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [tuple(r[1:]) for r in got] == [plain_report([r[1:] for r in rows])]
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("rows, edits", [("", (0, "")), ("ua", (0, "KK")), ("uu", (3, "KR")), ("s", (4, "D")), ("au", (6, "IKKI")), ("0uA", (7, "DKK"))])
def test_known_edits(rows, edits):
    found = [cheapest_edits(rows, NOTHING, last) for last in (turn_repair.NOTHING, turn_repair.ASSISTANT)]
    assert min(way for way in found if way) == edits

"""Ranked search against scoring every document for every query, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from adpulse.llm import ranked_search
from adpulse.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score long, rank int, item_id string"
ITEMS = "item_id long, text string, doc_id long, score string"


def terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain_search(docs: list[tuple], items: list[tuple], most: int = 20) -> set[tuple]:
    vectors = [(i, terms(text)) for i, text in docs]
    n_docs = sum(bool(v) for _, v in vectors)
    length = sum(sum(v.values()) for _, v in vectors)
    df = Counter(t for _, v in vectors for t in v)
    out = set()
    for item, text in set(items):
        scored = []
        for i, v in vectors:
            m = 100 - 25 + 25 * sum(v.values()) * n_docs // max(length, 1)
            score = sum(
                c * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * v[t] // (1000 * v[t] + 12 * m))
                for t, c in terms(text).items() if v[t]
            )
            if score > 0:
                scored.append((-score, i is None, i))
        out |= {(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:most], 1)}
    return out


def made_up() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(8)
    words = [f"{rng.choice(['ab', 'Cd', 'é', '日本', '7'])}{int(rng.paretovariate(0.7)) % 300}" for _ in range(900)]
    say = lambda n: rng.choice([" ", ", ", "-", "\n"]).join(rng.choice(words) for _ in range(n))
    texts = [say(rng.randint(1, 60)) for _ in range(500)]
    texts += [texts[3]] * 30 + [texts[4] + " " + say(2) for _ in range(30)] + [None, "", " .,\t", say(20_000), "ab1 " * 500]
    docs = list(enumerate(texts)) + [(None, texts[3])]
    rng.shuffle(docs)
    items = [(i, say(rng.randint(1, 25))) for i in range(40)] + [(50, None), (51, ""), (52, "unseen-word"), (53, "ab1 ab1 AB1"), (None, texts[3])]
    return docs, items


def test_equals_scoring_all_documents(spark, monkeypatch):
    docs, items = made_up()
    frame = spark.createDataFrame([(*d, 1, 2, "clash") for d in docs], DOCS).repartition(3)
    queries = spark.createDataFrame([(*i, 5, "clash") for i in [*items, items[0]]], ITEMS)
    expected = plain_search(docs, items)
    got = best_documents(frame, queries).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    # Several blocks of queries, small trees and no documents scored together.
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 15)
    monkeypatch.setattr(ranked_search, "TREE_ROWS", 64)
    monkeypatch.setattr(ranked_search, "LEAF_ROWS", 1)
    assert {tuple(r) for r in best_documents(frame, queries, 3).collect()} == plain_search(docs, items, 3)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "one", 1, 2, "")], DOCS), spark.createDataFrame([(1, "one", 1, "")], ITEMS)
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in best_documents(docs, items).collect()] == list(plain_search([(1, "one")], [(1, "one")]))

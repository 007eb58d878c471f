"""Filters that keep whole documents: same decisions as the scores, with odd rows and clashing columns."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adpulse.llm.quality_classifier import keep_accepted, score_quality

SCHEMA = "doc_id long, text string, source string, lang string, site string, features string, row int"


def made_up_documents() -> list[tuple]:
    rng = random.Random(1)
    words = ["river", "stone", "garden", "window", "summer", "letter", "market", "paper"]
    rows = []
    for i in range(300):
        good = " ".join(rng.choice(words) for _ in range(40)) + "."
        junk = " ".join(rng.choice("#$%&") * 3 for _ in range(40))
        rows.append((i, junk if i % 3 == 0 else good, f"s{i % 4}" if i % 5 else None, "en" if i % 7 else None, "clash", "clash", i))
    return [*rows, (None, None, None, None, None, None, None), (900, "", "s1", "en", "x", "y", 1), rows[1]]


def test_kept_rows_are_the_accepted_ones(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(0, 300, 2)], "doc_id long, quality int")
    where = (F.col("source"), F.col("lang"))
    accepted = {r["doc_id"] for r in score_quality(docs, labels, *where).where("accepted").collect()}
    kept = keep_accepted(docs, labels, *where)
    assert kept.dtypes == docs.dtypes
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r) for r in kept.collect()), key=key) == sorted((r for r in rows if r[0] in accepted), key=key)
    assert {i for i in range(300) if i % 3} <= accepted and not accepted & set(range(0, 300, 3))
    assert keep_accepted(docs.limit(0), labels, *where).count() == 0

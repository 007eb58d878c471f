"""Language identification: held-out accuracy, slopes against differences, and odd rows, on made-up languages."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adpulse.llm.language_id import STRIDE, WINDOW, ByteNetwork, identify_languages, text_windows

SCHEMA = "doc_id long, text string, lang string, score double, lang_pred string"
SYLLABLES = {"aa": ["ba", "lo", "mi", "ter", "su"], "bb": ["che", "zor", "lo", "ni", "pra"], "cc": ["да", "но", "ми", "ter", "ка"]}


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def say(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    rows = [(i, say(rng, lang, rng.randint(3, 90)), lang) for i in range(600) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 34 !?", "bb"), (1003, say(rng, "bb", 30_000), None), (None, rows[0][1], "cc"), rows[5]]
    return [(*r, 9.0, "clash") for r in rows]


def test_held_out_accuracy_and_odd_rows(spark, rows):
    got = identify_languages(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    by_id = {r["doc_id"]: r for r in got}
    tested = [r for r in rows[:600] if held_out(r[0])]
    right = sum(by_id[r[0]]["lang_pred"] == r[2] for r in tested)
    assert len(tested) > 100 and right >= 0.97 * len(tested)
    assert [by_id[i]["lang_pred"] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "bb"]
    assert all(by_id[r[0]]["held_out"] == held_out(r[0]) for r in tested) and by_id[None]["held_out"] is False


def test_labels_of_held_out_texts_change_nothing(spark, rows):
    frame = spark.createDataFrame(rows[:200], SCHEMA)
    other = frame.withColumn("lang", F.when(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "aa").otherwise(F.col("lang")))
    assert sorted(identify_languages(frame).collect()) == sorted(identify_languages(other).collect())


def test_nothing_to_learn(spark, rows):
    frame = spark.createDataFrame(rows[:5], SCHEMA)
    assert {(r["lang_pred"], r["score"]) for r in identify_languages(frame.withColumn("lang", F.lit(None))).collect()} == {("und", 0.0)}
    assert identify_languages(frame.limit(0)).collect() == []


def test_windows_cover_whole_texts():
    texts = ["", "é", "a" * WINDOW, "".join(chr(97 + i % 26) for i in range(1000)), None]
    windows, text, length = text_windows(pa.array(texts))
    for i, t in enumerate(texts):
        data = (t or "").encode()
        found = [w[:n].tobytes() for w, n in zip(windows[text == i], length[text == i])]
        assert found[0] + b"".join(x[WINDOW - STRIDE :] for x in found[1:]) == data
    assert not windows[length == 0].any()


def test_slopes_match_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(["aa", "bb", "cc"])
    network.values = [v.astype(np.float64) for v in network.values]
    windows, labels = rng.integers(97, 100, (20, WINDOW)), rng.integers(0, 3, 20)
    loss = lambda: -np.log(network.probabilities(windows)[np.arange(20), labels]).mean()
    for value, slope in zip(network.values, network.slopes(windows, labels)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value[at] += 1e-6
        up = loss()
        value[at] -= 2e-6
        down = loss()
        value[at] += 1e-6
        assert slope[at] == pytest.approx((up - down) / 2e-6, rel=1e-3)

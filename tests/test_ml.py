"""Click model quality on the hold-out, and audience segments."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from adpulse.operators import ml as ops
from adpulse.plans import ml as jobs
from adpulse.sources.tables import ad_log


def _auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    allp = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    # Rank-sum (Mann-Whitney) AUC; tied scores share their average rank.
    i = 0
    ranks_pos = 0.0
    while i < len(allp):
        j = i
        while j < len(allp) and allp[j][0] == allp[i][0]:
            j += 1
        avg = (i + 1 + j) / 2
        ranks_pos += avg * sum(1 for t in allp[i:j] if t[1] == 1)
        i = j
    wins = ranks_pos - len(pos) * (len(pos) + 1) / 2
    return wins / (len(pos) * len(neg))


def _logloss(rows, p_of):
    eps = 1e-15
    return sum(-(y * math.log(max(p_of(p), eps)) + (1 - y) * math.log(max(1 - p_of(p), eps)))
               for y, p in rows) / len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_click_model_quality(spark, scale, scratch_dir):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    path = os.path.join(scratch_dir, "model")
    out = jobs.click_model(spark, d, model_path=path)
    rows = [(r["label"], r["p_click"]) for r in out.collect()]
    ex = ops.click_examples(ad_log(spark, d))
    assert len(rows) == ex.where("holdout").count()
    assert all(0.0 <= p <= 1.0 for _, p in rows)
    share = ex.where(~F.col("holdout")).agg(F.avg("label")).first()[0]
    assert _auc(rows) >= 0.60
    assert _logloss(rows, lambda p: p) <= 0.97 * _logloss(rows, lambda p: share)
    assert PipelineModel.load(path).transform(ex.limit(5)).count() == 5


def test_audience_segments(spark, data_dir):
    seg = jobs.audience_segments(spark, data_dir)
    users = jobs.user_profiles_of(spark, data_dir).select("user_id").distinct().count()
    assert seg.count() == users == seg.select("user_id").distinct().count()
    sizes = [r["count"] for r in seg.groupBy("segment").count().collect()]
    assert 1 < len(sizes) <= 8

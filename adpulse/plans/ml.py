"""Learning jobs: click probability and audience segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import ml as ops
from adpulse.plans.tagging import user_profiles_of
from adpulse.session import output_or_scratch
from adpulse.sources.tables import ad_log


def click_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on effective impressions/clicks and score the hold-out examples.

    The fitted pipeline is saved for scoring new events at ``model_path``
    (default: a new folder under the checkpoint root).
    """
    examples = ops.click_examples(ad_log(spark, data_dir))
    model = ops.train_click_model(examples)
    model.save(output_or_scratch(spark, model_path, "click_model"))
    return ops.score_clicks(model, examples.where("holdout"))


def audience_segments(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Each user's audience segment from the similarity of their tag sets."""
    return ops.audience_segments(user_profiles_of(spark, data_dir), k)

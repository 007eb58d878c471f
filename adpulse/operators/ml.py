"""Learning jobs: a click model and audience segments, with Spark ML.

Categorical features are hashed rather
than indexed, so no dictionary of values is collected to the driver and the
feature space is fixed however many apps, provinces or tags appear.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, FeatureHasher, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import exact_datetime_text
from adpulse.session import checkpoint_root

CLICK_FEATURES = [
    "adspacetype", "adspacetypename", "appid", "adplatformproviderid", "client",
    "devicetype", "networkmannername", "ispname", "provincename", "hour",
]
HASH_FEATURES = 1 << 18
# Tag sets are hashed into fewer buckets for clustering: k-means keeps dense
# centres, whose size is this many doubles per segment.
SEGMENT_FEATURES = 1 << 12


def click_examples(log: DataFrame) -> DataFrame:
    """Effective impressions and clicks with their label and string features.

    ``holdout`` marks examples whose sessionid ends in '0' or '8'.
    """
    ex = log.where((F.col("iseffective") == 1) & F.col("requestmode").isin(2, 3))
    hour = F.substring(exact_datetime_text(F.col("requestdate")), 12, 2)
    feats = [
        F.coalesce((hour if c == "hour" else F.col(c)).cast("string"), F.lit("<null>")).alias(c)
        for c in CLICK_FEATURES
    ]
    sid = F.coalesce(F.col("sessionid"), F.lit(""))
    return ex.select(
        "sessionid",
        (F.col("requestmode") == 3).cast("int").alias("label"),
        (sid.endswith("0") | sid.endswith("8")).alias("holdout"),
        *feats,
    )


def click_pipeline(reg_param: float = 0.01) -> Pipeline:
    hasher = FeatureHasher(inputCols=CLICK_FEATURES, outputCol="features", numFeatures=HASH_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg_param)
    return Pipeline(stages=[hasher, lr])


def train_click_model(examples: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    return click_pipeline(reg_param).fit(examples.where(~F.col("holdout")))


def score_clicks(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """``(sessionid, label, p_click)`` for each example."""
    scored = model.transform(examples)
    return scored.select("sessionid", "label", vector_to_array("probability")[1].alias("p_click"))


def audience_segments(profiles: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """``(user_id, segment)``: k-means over each user's L2-normalised hashed tag set.

    Tags are hashed before they are gathered, so a placeholder id with every
    tag still has at most ``SEGMENT_FEATURES`` entries.
    """
    bucket = F.pmod(F.xxhash64("tag"), F.lit(SEGMENT_FEATURES)).cast("string")
    sets = profiles.groupBy("user_id").agg(F.collect_set(bucket).alias("buckets"))
    # Fitting reads the sets once per pass; a checkpoint computes them once.
    checkpoint_root(profiles.sparkSession)
    sets = sets.checkpoint(eager=True)
    tf = CountVectorizerModel.from_vocabulary([str(i) for i in range(SEGMENT_FEATURES)], "buckets", "tf")
    norm = Normalizer(inputCol="tf", outputCol="features", p=2.0)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=10)
    model = Pipeline(stages=[tf, norm, km]).fit(sets)
    return model.transform(sets).select("user_id", F.col("segment").cast("int"))

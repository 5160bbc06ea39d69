"""Models based on authors' follower, friend and favourite counts."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, exp, lit, log1p, when

from pitchfeed.operators.authors import PROFILE_COUNTS, latest_profiles
from pitchfeed.workspace import materialize_with_count, materialize_with_metrics

log = logging.getLogger(__name__)


def predict_verified_probability(archive: DataFrame) -> tuple[DataFrame, float | None]:
    """Predict each author's probability of being verified from their counts; also return the test set ROC AUC.

    Profiles with a ``row_id`` divisible by 5 form the test set. If the training set lacks either class, every
    score is 0.5. If the test set lacks either class, the AUC is ``None``.
    """
    split, label = col("split"), col("label")
    labelled = (
        latest_profiles(archive)
        .withColumn("split", when(col("row_id") % 5 == 0, "test").otherwise("train"))
        .withColumn("label", col("verified").cast("double"))
    )
    has_both_classes = {
        name: F.max(when(split == name, label)) > F.min(when(split == name, label))
        for name in ("train", "test")
    }
    profiles, is_usable = materialize_with_metrics(
        labelled, "profiles", **has_both_classes
    )
    scored = profiles.withColumn("score", lit(0.5))
    if is_usable["train"]:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
            _with_features(profiles.filter(split == "train"))
        )
        terms = [
            float(weight) * log1p(name)
            for weight, name in zip(model.coefficients, PROFILE_COUNTS)
        ]
        scored = profiles.withColumn(
            "score", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
        )
    auc = None
    if is_usable["test"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            scored.filter(split == "test")
        )
    log.info("area under the ROC curve on held-out authors: %s", auc)
    return scored.select("user_name", "verified", "split", "score"), auc


def segment_authors(archive: DataFrame, segments: int = 4, seed: int = 0) -> DataFrame:
    """Return each author's counts and k-means ``segment``. Segments are numbered from 0 by minimum ``user_name``."""
    profiles, count = materialize_with_count(
        latest_profiles(archive).select("user_name", *PROFILE_COUNTS), "profiles"
    )
    if not count:
        return profiles.withColumn("segment", lit(0))
    features = _with_features(profiles)
    model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=1e-2, predictionCol="cluster"
    ).fit(features)
    clustered = model.transform(features)
    cluster_order = (
        clustered.groupBy("cluster")
        .agg(F.min("user_name").alias("first"))
        .orderBy("first")
        .take(segments)
    )
    segment = (
        array_position(lit([row["cluster"] for row in cluster_order]), col("cluster"))
        - 1
    )
    return clustered.select(*profiles.columns, segment.cast("int").alias("segment"))


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add a ``features`` vector of the counts, log-transformed because they span many orders of magnitude."""
    return profiles.withColumn(
        "features", array_to_vector(array(*[log1p(name) for name in PROFILE_COUNTS]))
    )

"""Classify which team a post is about, using team hashtags as training labels."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from pitchfeed.functions.tags import TEAM_KEYWORDS, extract_single_team
from pitchfeed.functions.text import has_retweet_prefix, tokenize
from pitchfeed.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

# Words are hashed into this many features, which bounds the model size regardless of the vocabulary.
_FEATURES = 2**20
# Every post has this feature exactly once, so its counts are the posts per class and its weight is the prior.
_PRIOR_FEATURE = -1
_SMOOTHING = 1.0


def predict_teams(archive: DataFrame) -> tuple[DataFrame, float | None]:
    """Score every non-retweet post with naive Bayes; also return the accuracy on held-out posts.

    Posts tagged with exactly one team are labelled, and those with a ``row_id`` divisible by 5 are held out.
    Hashtags and words containing a team keyword are excluded: they leak the label, and unlabelled posts lack them.
    Training is a single counting pass.
    """
    label = col("label")
    split = (
        when(label.isNull(), "unlabelled")
        .when(col("row_id") % 5 == 0, "test")
        .otherwise("train")
    )
    word = col("word")
    leaks_label = greatest(
        word.startswith("#"),
        *[word.contains(keyword) for keyword in TEAM_KEYWORDS.values()]
    )
    feature = when(word == "", _PRIOR_FEATURE).otherwise(
        pmod(xxhash64("word"), lit(_FEATURES))
    )
    features = (
        archive.filter(~has_retweet_prefix())
        .withColumn("label", extract_single_team())
        .withColumn("split", split)
        .withColumn("word", explode(array_append(array_distinct(tokenize()), "")))
        .filter(~leaks_label)
        .select("row_id", "label", "split", feature.alias("feature"))
    )
    weights = _log_odds(features.filter(col("split") == "train"))
    scored = (
        features.join(broadcast(weights), "feature", "left")
        .groupBy("row_id", "label", "split")
        .agg((1 / (1 + exp(-zeroifnull(F.sum("weight"))))).alias("rcb_probability"))
        .withColumn(
            "predicted", when(col("rcb_probability") >= 0.5, "RCB").otherwise("CSK")
        )
    )
    is_correct = when(col("split") == "test", (col("predicted") == label).cast("int"))
    predictions, metrics = materialize_with_metrics(
        scored, "team-predictions", accuracy=avg(is_correct)
    )
    log.info("team classifier accuracy on held-out posts: %s", metrics["accuracy"])
    return predictions, metrics["accuracy"]


def _log_odds(training: DataFrame) -> DataFrame:
    """Return ``feature, weight``, where the weight is the feature's contribution to the log odds of RCB over CSK."""
    rcb = col("rcb")
    csk = col("csk")
    is_word = col("feature") != _PRIOR_FEATURE
    counts, totals = materialize_with_metrics(
        training.groupBy("feature").agg(
            (count_if(col("label") == "RCB") + _SMOOTHING).alias("rcb"),
            (count_if(col("label") == "CSK") + _SMOOTHING).alias("csk"),
        ),
        "word-counts",
        rcb_words=F.sum(when(is_word, rcb)),
        csk_words=F.sum(when(is_word, csk)),
    )
    imbalance = (
        math.log(totals["rcb_words"] / totals["csk_words"])
        if totals["rcb_words"]
        else 0.0
    )
    return counts.select(
        "feature",
        (F.log(rcb / csk) - when(is_word, imbalance).otherwise(0)).alias("weight"),
    )

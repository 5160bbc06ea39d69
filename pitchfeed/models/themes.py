"""Topic modelling: find the themes that posts discuss and compare them by team and city.

Posts are short and almost always about one thing, so the model assumes a single theme per post: a mixture of
unigrams (Nigam et al., 2000), fitted by expectation maximisation (EM). The full vocabulary is hashed into a fixed
number of features. Each iteration makes one pass over the posts and collects only a feature-by-theme matrix.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    lit,
    log,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pitchfeed.functions.places import city_or_other
from pitchfeed.functions.tags import team_class
from pitchfeed.functions.text import has_retweet_prefix, plain_words
from pitchfeed.operators.columns import evaluate_once
from pitchfeed.operators.groups import get_top_n_per_group
from pitchfeed.workspace import materialize

_FEATURES = 2**20
# Sentinel feature ids for the rows that hold each theme's post count and log-likelihood contribution.
_POSTS, _LIKELIHOOD = -2, -1
_SMOOTHING = 0.1
_TOP_WORD_COUNT = 10


class _Mixture(NamedTuple):
    """The log prior of each theme, and the per-theme log probabilities of the sorted, observed ``features``."""

    features: np.ndarray
    prior: np.ndarray
    weights: np.ndarray


def find_themes(
    posts: DataFrame, themes: int = 8, tolerance: float = 1e-4, seed: int = 0
) -> DataFrame:
    """Return one row per theme, team and city combination that has posts. Themes are numbered by descending size.

    ``top_words`` are the theme's most distinctive words. ``share`` is the theme's fraction of the posts for that team
    and city, and ``lift`` divides it by the theme's fraction of all posts. Retweets, which only repeat other posts,
    and posts with only stop words are counted under a null theme. Fitting stops when an iteration's improvement falls
    below ``tolerance`` times the total improvement so far.
    """
    documents = materialize(_prepare_documents(posts), "theme-documents")
    mixture = _fit(
        documents.filter(size("features") > 0).select("features"),
        themes,
        tolerance,
        seed,
    )
    return _summarize_themes(
        materialize(_assign_components(documents, mixture), "themed-posts")
    )


def _prepare_documents(posts: DataFrame) -> DataFrame:
    """Return each post's ``team``, ``city``, distinct ``words`` excluding stop words, and their hashed ``features``."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    content_words = F.filter(
        array_distinct(plain_words()), lambda word: ~word.isin(stop_words)
    )
    docs = evaluate_once(
        posts, "words", when(~has_retweet_prefix(), content_words).otherwise(array())
    )
    features = transform("words", lambda word: pmod(F.hash(word), lit(_FEATURES)))
    return docs.select(
        team_class().alias("team"),
        city_or_other().alias("city"),
        "words",
        features.alias("features"),
    )


def _fit(encoded: DataFrame, themes: int, tolerance: float, seed: int) -> _Mixture:
    """Fit the mixture by EM from small random weights. The smoothed log-likelihood increases with every iteration."""
    observed = encoded.select(explode("features").alias("feature")).distinct().toArrow()
    features = np.sort(observed["feature"].to_numpy())
    mixture = _Mixture(
        features,
        np.zeros(themes),
        np.random.default_rng(seed).normal(0, 0.1, (len(features), themes)),
    )
    history = []
    while len(features) and not _has_converged(history[1:], tolerance):
        totals = _expected_counts(encoded, mixture)
        history.append(
            totals[1].sum() + _SMOOTHING * (mixture.prior.sum() + mixture.weights.sum())
        )
        sizes = totals[0] + _SMOOTHING
        feature_counts = totals[2:] + _SMOOTHING
        mixture = _Mixture(
            features,
            np.log(sizes / sizes.sum()),
            np.log(feature_counts / feature_counts.sum(axis=0)),
        )
    return mixture


def _has_converged(history: list[float], tolerance: float) -> bool:
    """Compare the latest gain with the total gain, since early gains from near-identical themes are also small."""
    return len(history) > 1 and history[-1] - history[-2] <= tolerance * (
        history[-1] - history[0]
    )


def _make_scorer(
    mixture: _Mixture,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Build a scorer that returns each feature's post index and weight row, and each post's joint log probabilities."""
    features, prior, weights = mixture

    def score(docs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        post_idx = np.repeat(np.arange(len(docs)), docs.value_lengths().to_numpy())
        row = np.searchsorted(features, docs.flatten().to_numpy())
        return (
            post_idx,
            row,
            prior
            + np.column_stack(
                [np.bincount(post_idx, w[row], len(docs)) for w in weights.T]
            ),
        )

    return score


def _expected_counts(encoded: DataFrame, mixture: _Mixture) -> np.ndarray:
    """Run the E-step: return each theme's posterior-weighted post count, log-likelihood and feature counts, as rows."""
    score = _make_scorer(mixture)
    feature_ids = np.concatenate([[_POSTS, _LIKELIHOOD], mixture.features])
    columns = [f"theme_{theme}" for theme in range(len(mixture.prior))]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(columns), len(feature_ids)))
        for batch in batches:
            post_idx, row, scores = score(batch["features"])
            log_likelihood = np.logaddexp.reduce(scores, axis=1)
            for theme_counts, posteriors in zip(
                counts, np.exp(scores.T - log_likelihood)
            ):
                theme_counts[:2] += posteriors.sum(), posteriors @ log_likelihood
                np.add.at(theme_counts[2:], row, posteriors[post_idx])
        nonzero = counts.any(axis=0)
        yield pa.record_batch(
            [feature_ids[nonzero], *counts[:, nonzero]], names=["feature", *columns]
        )

    schema = ", ".join(["feature bigint", *[f"{name} double" for name in columns]])
    feature, *sums = (
        encoded.mapInArrow(count_partition, schema)
        .groupBy("feature")
        .sum(*columns)
        .toArrow()
        .columns
    )
    totals = np.zeros((len(feature_ids), len(columns)))
    totals[np.searchsorted(feature_ids, feature.to_numpy())] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return totals


def _assign_components(documents: DataFrame, mixture: _Mixture) -> DataFrame:
    """Return ``team, city, words, component`` with each post's most likely component, or -1 if it has no words."""
    score = _make_scorer(mixture)

    @arrow_udf("bigint")
    def predict_component(docs: pa.Array) -> pa.Array:
        return pa.array(score(docs)[2].argmax(axis=1))

    component = when(size("features") > 0, predict_component("features")).otherwise(-1)
    return documents.select("team", "city", "words", component.alias("component"))


def _summarize_themes(assigned: DataFrame) -> DataFrame:
    """Aggregate posts by theme, team and city. The windows run on the aggregated rows, so their input is bounded."""
    post_count = col("posts")
    has_theme = col("component") >= 0
    counts = assigned.groupBy("component", "team", "city").agg(
        F.count("*").alias("posts")
    )
    with_sizes = counts.withColumn(
        "size", F.sum(post_count).over(Window.partitionBy("component"))
    )
    theme_id = (
        dense_rank().over(
            Window.partitionBy(has_theme).orderBy(desc("size"), "component")
        )
        - 1
    )
    share = post_count / F.sum(post_count).over(Window.partitionBy("team", "city"))
    return with_sizes.join(_top_words(assigned), "component", "left").select(
        when(has_theme, theme_id).alias("theme"),
        coalesce("top_words", array()).alias("top_words"),
        "team",
        "city",
        post_count,
        share.alias("share"),
        (share * assigned.count() / col("size")).alias("lift"),
    )


def _top_words(assigned: DataFrame) -> DataFrame:
    """Return ``component, top_words``, ranked by contribution to the component's KL divergence from all posts."""
    count = col("count")
    counts = (
        assigned.select("component", explode("words").alias("word"))
        .groupBy("component", "word")
        .count()
    )
    counts = materialize(
        counts.withColumn("everywhere", F.sum(count).over(Window.partitionBy("word"))),
        "theme-words",
    )
    totals = counts.groupBy("component").agg(F.sum(count).alias("total"))
    prob = count / col("total")
    corpus_prob = col("everywhere") / (counts.agg(F.sum(count)).first()[0] or 1)
    scored = counts.join(broadcast(totals), "component").withColumn(
        "typical", prob * log(prob / corpus_prob)
    )
    top_words = get_top_n_per_group(
        scored, ["component"], [desc("typical"), "word"], _TOP_WORD_COUNT
    )
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("component").agg(ranked_words.alias("top_words"))

"""ML models: quality on held-out data, data leakage, and behaviour with insufficient training data."""

import random
from datetime import datetime, timedelta
from itertools import combinations, islice, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from pitchfeed.functions.times import parse_time
from pitchfeed.models.forecast import backtest_last_week
from pitchfeed.models.profiles import predict_verified_probability, segment_authors
from pitchfeed.models.team_classifier import predict_teams
from pitchfeed.models.themes import find_themes
from pitchfeed.sources.tables import read_table
from tests.support import archive, rows


@pytest.fixture(scope="module")
def season(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.1", "tweets")


def make_profile(name, followers, verified="False"):
    counts = {
        "user_followers": str(followers),
        "user_friends": "1",
        "user_favourites": "2.0",
    }
    return {"user_name": name, "user_verified": verified} | counts


def test_team_classifier_meets_accuracy_threshold_on_test_split(season):
    predictions, accuracy = predict_teams(season)
    test_rows = rows(predictions.filter("split = 'test'"), "label", "predicted")
    assert accuracy == pytest.approx(
        np.mean([label == predicted for label, predicted in test_rows])
    )
    assert accuracy >= 0.67


def test_team_classifier_has_no_leakage_from_tags_or_test_split(spark):
    posts = [
        {"row_id": 1, "text": "red #bold GoRCB", "hashtags": "['RCB']"},
        {"row_id": 2, "text": "gold", "hashtags": "['CSK']"},
        {"row_id": 5, "text": "secret", "hashtags": "['CSK']"},
        {"row_id": 6, "text": "RED", "hashtags": "['RCB', 'CSK']"},
        {"row_id": 7, "text": "gold\n"},
        {"row_id": 8, "text": "#bold gorcb secret"},
        {"row_id": 9, "text": ""},
        {"row_id": 11, "text": "RT @a: red", "hashtags": "['RCB']"},
        {"row_id": 12, "text": None},
    ]
    predictions, _ = predict_teams(archive(spark, posts))
    probabilities = dict(rows(predictions, "row_id", "rcb_probability"))
    assert rows(predictions.filter("label IS NOT NULL"), "row_id", "split") == [
        (1, "train"),
        (2, "train"),
        (5, "test"),
    ]
    assert sorted(probabilities) == [1, 2, 5, 6, 7, 8, 9]
    assert (
        probabilities[6]
        > probabilities[8]
        == probabilities[9]
        == 0.5
        > probabilities[7]
    )


def test_verified_classifier_meets_auc_threshold_on_test_split(season):
    scores, auc = predict_verified_probability(season)
    test_rows = rows(scores.filter("split = 'test'"), "verified", "score")
    positives, negatives = (
        np.array([score for verified, score in test_rows if verified == label])
        for label in (True, False)
    )
    exact_auc = np.mean(
        (positives[:, None] > negatives) + (positives[:, None] == negatives) / 2
    )
    assert auc == pytest.approx(exact_auc, abs=0.005)
    assert exact_auc >= 0.78


def test_scores_default_to_half_with_single_class_training_data(spark):
    posts = [
        make_profile("a", 5, "True"),
        make_profile("a", 9),
        make_profile("a", "3.4K", "True"),
    ]
    posts += [make_profile(None, 1), make_profile("b", 9, "True")]
    scores, auc = predict_verified_probability(archive(spark, posts))
    assert rows(scores) == [("a", False, "train", 0.5), ("b", True, "test", 0.5)]
    assert auc is None


def test_segments_are_compact_converged_and_numbered_by_user_name(season):
    authors = rows(segment_authors(season))
    points = np.log1p([row[1:4] for row in authors])
    segments = np.array([row[4] for row in authors])
    assert list(dict.fromkeys(segments)) == [0, 1, 2, 3]
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert (
        distances[np.arange(len(points)), segments].sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


def test_identical_profiles_share_a_segment(spark):
    posts = [
        make_profile("c", 10**6),
        make_profile("b", 0),
        make_profile("a", 10**6),
        make_profile("d", "n/a"),
    ]
    assert rows(segment_authors(archive(spark, posts)), "user_name", "segment") == [
        ("a", 0),
        ("b", 1),
        ("c", 0),
    ]


def test_forecast_beats_mean_baseline(season):
    backtest = rows(backtest_last_week(season))
    start = backtest[0][0]
    in_previous_week = col("date").between(
        str(start - timedelta(days=7)), str(start - timedelta(seconds=1))
    )
    baseline = season.filter(in_previous_week & parse_time().isNotNull()).count() / 168
    assert len(backtest) == 168
    error = sum(abs(actual - forecast) for _, actual, forecast in backtest)
    assert error <= 0.85 * sum(abs(actual - baseline) for _, actual, _ in backtest)


def test_forecast_excludes_backtest_week_from_training(spark):
    posts = [
        {"date": "2022-05-01 23:59:59"},
        {"date": "2022-04-25 00:00:00"},
        {"date": "2022-04-25 00:59:59"},
        {},
    ]
    backtest = rows(backtest_last_week(archive(spark, posts)))
    assert [hour for hour, _, _ in backtest] == [
        datetime(2022, 4, 25) + timedelta(hours=n) for n in range(168)
    ]
    assert [actual for _, actual, _ in backtest] == [2, *[0] * 166, 1]
    assert {forecast for _, _, forecast in backtest} == {0}


def test_forecast_trains_on_full_history_and_is_robust_to_sparse_days(spark):
    dense_times = [
        datetime(2021, 5, 3) + timedelta(hours=hour) for hour in range(24)
    ] * 2
    sparse_times = [datetime(2022, 3, 1) + timedelta(days=day) for day in range(40)]
    posts = [
        {"date": str(time)}
        for time in [*dense_times, *sparse_times, datetime(2022, 5, 1)]
    ]
    monday_rows = rows(backtest_last_week(archive(spark, posts)))[:24]
    assert {forecast for _, _, forecast in monday_rows} == {2}


def test_finds_theme_outside_ten_thousand_most_frequent_words(spark):
    # Synthetic vocabulary: each of the 10,500 common words has a higher document frequency than any theme word.
    common_words = [
        "q" + "".join(letters)
        for letters in islice(product("abcdefghijklmnopqrstuvwxyz", repeat=3), 10_500)
    ]
    theme_words = ["spin", "wicket", "yorker", "googly", "maiden"]
    texts = [" ".join(common_words)] * 15 + [
        " ".join(words) for words in combinations(theme_words, 3)
    ] * 2
    themes = rows(
        find_themes(archive(spark, [{"text": text} for text in texts]), themes=2),
        "posts",
        "top_words",
    )
    assert [post_count for post_count, _ in themes] == [15, 20]
    assert set(themes[1][1]) == set(theme_words)


def test_finds_synthetic_themes_with_team_and_city_breakdown(spark):
    # Synthetic posts: each team's posts are sampled from a separate vocabulary.
    rng = random.Random(0)
    team_words = {
        "RCB": ["six", "cover", "drive", "century", "opener"],
        "CSK": ["spin", "wicket", "yorker", "over", "maiden"],
    }
    noise = " @someone #tag the"
    posts = [
        {
            "text": " ".join(rng.sample(team_words[team], 3)) + noise,
            "hashtags": team,
            "user_location": "Delhi",
        }
        for team in ["RCB"] * 120 + ["CSK"] * 80
    ]
    posts += [{"text": None}, {"text": "🏏"}, {"text": "RT @a: six cover drive"}]
    themes = rows(find_themes(archive(spark, posts), themes=2))
    assert [
        (theme, team, city, count, share)
        for theme, _, team, city, count, share, _ in themes
    ] == [
        (None, "none", "Other", 3, 1.0),
        (0, "RCB", "Delhi", 120, 1.0),
        (1, "CSK", "Delhi", 80, 1.0),
    ]
    assert set(themes[1][1]) == set(team_words["RCB"])

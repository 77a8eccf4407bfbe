"""Test reports against hand-computed values, using small inputs with ties, gaps and nulls."""

import math
from datetime import date, datetime

import pytest

from tests.helpers import assert_same_rows, table
from textinfer.functions.topics import ClassList
from textinfer.operators import run_reports, topic_quality, topic_reports
from textinfer.operators.encoding import length_percentiles
from textinfer.operators.summary_quality import measure_truncation_loss

CLASSES = ClassList(("A", "B"))
FIRST, SEVENTH, EIGHTH = (date(2025, 3, day) for day in (1, 7, 8))
NOON = datetime(2025, 3, 1, 12)
SETTINGS = ("base", 2, 3, True, True)


@pytest.fixture(scope="module")
def scored(spark):
    """Return scored tweets whose top topic is A for 1 and 2 (a tie-break) and B for 3 and 4."""
    rows = [
        (1, 7, datetime(2025, 3, 1, 0, 0), "#Sun #sun", "A", 0.625, 0.5),
        (2, None, datetime(2025, 3, 1, 23, 59), "#sun #rain", "B", 0.5, 0.5),
        (3, 7, datetime(2025, 3, 7, 5, 0), "# http://a/#b", "A", 0.5, 0.625),
        (4, 8, datetime(2025, 3, 8, 5, 0), "#rain", "B", 0.46875, 0.625),
    ]
    schema = """tweet_id bigint, author_id bigint, created_at timestamp_ntz, text string,
        labelled_topic string, a double, b double"""
    return table(spark, rows, schema)


@pytest.fixture(scope="module")
def runs(spark):
    rows = [("r1", NOON, *SETTINGS), ("r2", NOON, *SETTINGS)]
    rows.append(("idle", NOON, "base", None, 3, None, None))
    return table(spark, rows, "inference_runs")


@pytest.fixture(scope="module")
def log(spark):
    predictions = [
        (1, "r1", "x", "red fox", "red"),
        (1, "r1", "x", "red fox", "red"),
        (2, "r2", "x", "red fox", "Red dog, big dog"),
        (3, "r1", "y", "old text", "old text"),
        (4, "r1", "z", "some text", None),
        (5, "r2", "z", None, ""),
    ]
    rows = [
        (*ids, NOON, text, "", {"summary_text": summary})
        for *ids, text, summary in predictions
    ]
    return table(spark, rows, "prediction_log")


def test_top_tweets(scored):
    actual = topic_reports.get_top_tweets(
        scored.union(scored).coalesce(1), 2, CLASSES
    ).drop("text")
    expected = [
        ("A", 1, 1, 0.625),
        ("A", 2, 2, 0.5),
        ("B", 1, 3, 0.625),
        ("B", 2, 4, 0.625),
    ]
    assert_same_rows(actual, expected)


def test_daily_trend(scored):
    assert_same_rows(
        topic_reports.compute_daily_trend(scored, CLASSES),
        [
            (FIRST, "A", 2, 1.0, 0.5625, 1.0),
            (FIRST, "B", 0, 0.0, 0.5, 0.0),
            (SEVENTH, "A", 0, 0.0, 0.5, 2 / 3),
            (SEVENTH, "B", 1, 1.0, 0.625, 1 / 3),
            (EIGHTH, "A", 0, 0.0, 0.46875, 0.0),
            (EIGHTH, "B", 1, 1.0, 0.625, 1.0),
        ],
    )


def test_author_profiles(scored):
    expected = [(7, 2, 0.5625, 0.5625, "A", 0.5), (8, 1, 0.46875, 0.625, "B", 1.0)]
    assert_same_rows(topic_reports.build_author_profiles(scored, CLASSES), expected)


def test_hashtag_profiles(scored):
    expected = [("#sun", 2, 1, 0.5625, 0.5), ("#rain", 2, 1, 0.484375, 0.5625)]
    assert_same_rows(
        topic_reports.build_hashtag_profiles(scored.union(scored), CLASSES), expected
    )


def test_score_drift(scored):
    # 25 bins with additive smoothing of 0.5: B has two tweets in one bin, then one in another.
    counts = [(0.5, 2.5), (1.5, 0.5), *[(0.5, 0.5)] * 23]
    shares = [(new / 13.5, old / 14.5) for new, old in counts]
    drift = sum((new - old) * math.log(new / old) for new, old in shares)
    actual = topic_reports.compute_score_drift(scored, CLASSES).filter(
        "topic = 'B' AND earlier_tweets < 3"
    )
    assert_same_rows(actual, [(FIRST, "B", 2, 0, None), (SEVENTH, "B", 1, 2, drift)])


def test_confusion_matrix(scored):
    assert_same_rows(
        topic_quality.confusion_matrix(scored.filter("labelled_topic = 'A'"), CLASSES),
        [
            ("A", "A", 1, 0.5, 1.0),
            ("A", "B", 1, 0.5, 1.0),
            ("B", "A", 0, None, 0.0),
            ("B", "B", 0, None, 0.0),
        ],
    )


def test_roc_auc(scored):
    expected = [("A", 2, 2, 3.5 / 4), ("B", 2, 2, 2 / 4)]
    assert_same_rows(topic_quality.compute_roc_auc(scored, CLASSES), expected)


def test_best_thresholds(scored):
    expected = [("A", 0.5, 2, 3, 2, 4 / 5), ("B", 0.5, 2, 4, 2, 4 / 6)]
    assert_same_rows(topic_quality.find_best_thresholds(scored, CLASSES), expected)


def test_model_agreement(spark):
    rows = [("A", "B", "A"), ("A", "B", "C"), ("A", "B", None), ("B", "B", "B")]
    schema = "production_topic string, staging_topic string, labelled_topic string"
    expected = [("A", "B", 3, 2, 1, 0), ("B", "B", 1, 1, 1, 1)]
    assert_same_rows(
        topic_quality.compute_model_agreement(table(spark, rows, schema)), expected
    )


def test_length_report(log, runs):
    expected = [("r1", 3, 1, 1, 0, 1.5, 2), ("r2", 2, 0, 1, 1, 2.0, 4)]
    expected.append(("idle", 0, 0, None, 0, None, None))
    assert_same_rows(run_reports.build_length_report(log, runs), expected)


def test_variation_by_settings(log, runs):
    assert_same_rows(
        run_reports.variation_by_settings(log, runs), [(*SETTINGS, 2, 1, 1, 2, 1.0)]
    )


def test_unsupported_terms(log):
    expected = [
        (1, "r1", 1, [], 0.0),
        (2, "r2", 3, ["big", "dog"], 2 / 3),
        (3, "r1", 2, [], 0.0),
    ]
    assert_same_rows(run_reports.find_unsupported_terms(log), expected)


def test_pending_articles(spark, log):
    documents = {
        "x": "red fox",
        "y": "old text",
        "z": "some text",
        "v": "",
        "w": None,
        "gone": "a",
    }
    article_rows = [
        (key, "1", "train", 0, text, None) for key, text in documents.items()
    ]
    articles = table(spark, article_rows, "articles")
    updates = [
        (8, "y", False, "old text"),
        (9, "y", False, "new text"),
        (10, "gone", True, "a"),
    ]
    rows = [
        (n, key, NOON, NOON, withdrawn, text, None)
        for n, key, withdrawn, text in updates
    ]
    assert_same_rows(
        run_reports.find_pending_articles(
            articles, table(spark, rows, "article_updates"), log
        ),
        [("y", 9, 1, "stale"), ("z", None, 2, "failed"), ("v", None, 0, "never")],
    )


def test_run_ranking(spark, runs):
    rows = [("r1", "x", 1.0), ("r1", "x", 0.5), ("r1", "y", 0.25), ("r2", "x", 0.5)]
    rows.append(("idle", "x", 0.0))
    scores = table(spark, rows, "run_id string, article_id string, lcs_f1 double")
    ranked = run_reports.rank_runs(
        scores.selectExpr("*", "0D unigram_f1", "0D bigram_f1"), runs
    )
    assert_same_rows(
        ranked.select("run_id", "articles", "lcs_f1", "place"),
        [("r1", 2, 0.5, 1), ("r2", 1, 0.5, 1), ("idle", 1, 0.0, 3)],
    )


def test_length_percentiles(spark):
    lengths = table(
        spark, [("s", length) for length in (0, 5, 5, 90)], "source string, pieces int"
    )
    actual = length_percentiles(lengths, [25, 26, 75, 76]).select(
        "percentile", "pieces"
    )
    assert_same_rows(actual, [(25, 0), (26, 5), (75, 5), (76, 90)])


def test_truncation_loss(spark):
    texts = [
        ("a b c A d", "a c D e"),
        ("a b", "b"),
        ("a b c", None),
        (" ", ""),
        (None, "a"),
    ]
    articles = table(
        spark, [("id", "1", "test", 0, *pair) for pair in texts], "articles"
    )
    assert_same_rows(
        measure_truncation_loss(articles, 2), [("1", "test", 4, 2, 10, 4, 2, 1)]
    )

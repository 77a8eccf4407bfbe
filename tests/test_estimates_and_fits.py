from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import START_TIME
from tests.brute_force import TOPICS
from tests.helpers import assert_same_rows, get_physical_plan, table
from textinfer.functions.topics import TWEET_CLASSES, ClassList
from textinfer.jobs.topics import train_and_predict
from textinfer.models.topic_head import TopicHead
from textinfer.operators.calibration import (
    ConvergenceError,
    apply_calibration_curves,
    fit_calibration_curves,
)
from textinfer.operators.rows import sample_rows
from textinfer.operators.topic_reports import estimate_author_reach, with_top_topic
from textinfer.plans import topic_reports
from textinfer.plans.inputs import QueryInputs
from textinfer.sources.tables import read_table

TWO_CLASSES = ClassList(("A", "B"))
LABELLED_SCORES_SCHEMA = "labelled_topic string, a double, b double"


def tagged_tweets(spark, data_dir):
    inputs = QueryInputs(spark, data_dir)
    return with_top_topic(
        inputs.scored(inputs.labelled(inputs.tweets(), "left"))
    ).toPandas()


@pytest.fixture(scope="module")
def tweets(spark, medium_dir):
    return tagged_tweets(spark, medium_dir)


@pytest.fixture(scope="module")
def predictions(spark, medium_dir):
    return topic_reports.train_topic_head(spark, medium_dir)


def assert_is_optimum(curve, scores, is_positive) -> None:
    """Assert that the gradient is zero, which is sufficient as the objective is strictly convex."""
    x = 100 * (np.asarray(scores) - 0.5)
    y = np.where(is_positive, 1, -1)
    margins = y * (curve.slope * x + curve.intercept)
    residuals = y / (1 + np.exp(margins))
    assert (curve.examples, curve.positives) == (len(y), sum(is_positive))
    assert [curve.slope, curve.intercept] == pytest.approx(
        [residuals @ x, residuals.sum()], abs=1e-8
    )
    assert curve.log_loss == pytest.approx(np.logaddexp(0, -margins).mean(), abs=1e-9)


def test_sample_estimates_topic_shares(spark, medium_dir, tweets):
    query = topic_reports.estimate_topic_shares(spark, medium_dir)
    plan = get_physical_plan(query)
    rows = query.collect()

    assert plan.index("ArrowEvalPython") < plan.index("TakeOrderedAndProject")
    assert [row.topic for row in rows] == TOPICS
    assert sum(row.share for row in rows) == pytest.approx(1)
    for row in rows:
        assert (row.population, row.sampled) == (len(tweets), 2000)
        assert row.share == pytest.approx((tweets.topic == row.topic).mean(), abs=0.05)


def test_small_population_is_fully_scored(spark, awkward_dir, empty_dir):
    counts = Counter(tagged_tweets(spark, awkward_dir).topic)
    expected = [(topic, 60, 60, counts[topic] / 60) for topic in TOPICS]

    assert_same_rows(topic_reports.estimate_topic_shares(spark, awkward_dir), expected)
    expected_empty = [(topic, 0, 0, None) for topic in TOPICS]
    assert_same_rows(
        topic_reports.estimate_topic_shares(spark, empty_dir), expected_empty
    )


def test_sample_depends_on_seed_not_partitioning(spark):
    ids = spark.range(1000)
    sample = set(sample_rows(ids, 50, "id", seed=1).collect())

    assert set(sample_rows(ids.repartition(7), 50, "id", seed=1).collect()) == sample
    assert set(sample_rows(ids, 50, "id", seed=2).collect()) != sample


def assert_reach_is_close(reach_df, tweets) -> None:
    tweets = tweets.assign(day=tweets.created_at.dt.date)
    rows = reach_df.collect()
    assert len(rows) == tweets.groupby(["day", "topic"]).ngroups
    for row in rows:
        topic_tweets = tweets[tweets.topic == row.topic]
        day_tweets = topic_tweets[topic_tweets.day == row.day]
        week_tweets = topic_tweets[
            topic_tweets.day.between(row.day - timedelta(days=6), row.day)
        ]
        assert row.tweets == len(day_tweets)
        assert row.authors == pytest.approx(
            day_tweets.author_id.nunique(), rel=0.05, abs=2
        )
        assert row.week_authors == pytest.approx(
            week_tweets.author_id.nunique(), rel=0.05, abs=2
        )


def test_author_reach_with_null_authors_and_gaps_between_days(spark, awkward_dir):
    reach_df = topic_reports.topic_author_reach(spark, awkward_dir)
    assert_reach_is_close(reach_df, tagged_tweets(spark, awkward_dir))


def test_author_reach_with_many_authors(spark):
    scored = spark.range(300_000).selectExpr(
        "xxhash64(id) % 100000 AS author_id",
        f"TIMESTAMP_NTZ '{START_TIME}' + make_dt_interval(int(id % 10)) AS created_at",
        "id % 3 AS a",
        "1L AS b",
    )
    tweets_pdf = with_top_topic(scored, TWO_CLASSES).toArrow().to_pandas()
    assert_reach_is_close(estimate_author_reach(scored, TWO_CLASSES), tweets_pdf)


def test_calibration_converges_to_optimum(spark, medium_dir, tweets):
    labelled = tweets.dropna(subset="labelled_topic")
    curves = topic_reports.calibrate_topic_scores(spark, medium_dir).collect()

    assert sorted(curve.topic for curve in curves) == sorted(TOPICS)
    for curve in curves:
        scores = labelled[TWEET_CLASSES.columns[curve.topic]]
        assert_is_optimum(curve, scores, labelled.labelled_topic == curve.topic)


def test_mean_probability_matches_label_frequency(spark, medium_dir, tweets):
    rows = topic_reports.topic_probabilities(spark, medium_dir).toPandas()
    labelled = rows.merge(tweets, on="tweet_id", validate="1:1").dropna(
        subset="labelled_topic"
    )

    assert len(rows) == len(tweets)
    for topic, column in TWEET_CLASSES.columns.items():
        share = (labelled.labelled_topic == topic).mean()
        assert labelled[f"{column}_probability"].mean() == pytest.approx(
            share, abs=0.005
        )


def test_calibration_handles_separable_and_constant_scores(spark):
    rows = [("A", 0.698, 0.6)] * 500 + [("other", 0.458, 0.6)] * 3
    scored = table(spark, rows, LABELLED_SCORES_SCHEMA)
    curves = fit_calibration_curves(scored, TWO_CLASSES)
    curve_a, curve_b = sorted(curves.collect())

    assert_is_optimum(
        curve_a, [row[1] for row in rows], [row[0] == "A" for row in rows]
    )
    assert_is_optimum(curve_b, [0.6] * len(rows), [False] * len(rows))
    first_row = apply_calibration_curves(scored, curves, TWO_CLASSES).first()
    assert first_row.a_probability == pytest.approx(
        1 / (1 + np.exp(-19.8 * curve_a.slope - curve_a.intercept))
    )


@pytest.mark.parametrize("topics", ["ABA", "AA", "A", "AC"])
def test_calibration_requires_exactly_one_curve_per_topic(spark, topics):
    schema = "topic string, slope double, intercept double"
    curves = table(spark, [(topic, 1.0, 0.0) for topic in topics], schema)
    with pytest.raises(ValueError, match="exactly one curve"):
        apply_calibration_curves(
            table(spark, [], LABELLED_SCORES_SCHEMA), curves, TWO_CLASSES
        )


def test_calibration_without_examples(spark, empty_dir):
    expected = [(topic, 0, 0, 0.0, 0.0, None) for topic in TOPICS]
    assert_same_rows(topic_reports.calibrate_topic_scores(spark, empty_dir), expected)


def test_calibration_raises_if_it_does_not_converge(spark):
    scored = table(spark, [("A", 0.6, 0.5), ("B", 0.5, 0.6)], LABELLED_SCORES_SCHEMA)
    with pytest.raises(ConvergenceError):
        fit_calibration_curves(scored, TWO_CLASSES, tolerance=0.0, max_passes=2)


def test_trained_head_matches_or_beats_stored_model_on_test_split(predictions, tweets):
    rows = predictions.toPandas().merge(
        tweets, on=["tweet_id", "labelled_topic"], validate="1:1"
    )
    test_rows = rows[rows.role == "test"]
    accuracy = (test_rows.predicted_topic == test_rows.labelled_topic).mean()

    assert len(rows) == len(tweets)
    assert (rows.role == "test").equals(
        rows.labelled_topic.notna() & (rows.tweet_id % 5 == 0)
    )
    assert accuracy > test_rows.labelled_topic.value_counts(normalize=True).max() + 0.3
    assert accuracy >= (test_rows.topic == test_rows.labelled_topic).mean()
    assert test_rows.confidence.mean() == pytest.approx(accuracy, abs=0.15)
    assert (
        rows.confidence.between(0.2, 1).all()
        and rows.predicted_topic.isin(TOPICS).all()
    )
    assert rows.groupby("text").confidence.nunique().max() == 1


def test_held_out_labels_do_not_leak_into_training(
    spark, medium_dir, predictions, tmp_path
):
    inputs = QueryInputs(spark, medium_dir)
    corrupted_label = F.expr("if(tweet_id % 5 = 0, 5 - label, label)")
    labels = inputs.table("tweet_labels").withColumn("label", corrupted_label)
    new_predictions = train_and_predict(
        inputs.table("tweets"), labels, inputs.topic_model(), str(tmp_path)
    )

    assert_same_rows(
        new_predictions.drop("labelled_topic"), predictions.drop("labelled_topic")
    )
    assert TopicHead.load(spark, str(tmp_path / "head")).classes.topics == TOPICS
    report = {
        r.role: r.accuracy
        for r in read_table(spark, str(tmp_path / "accuracy")).collect()
    }
    assert report["test"] < 0.5 < report["train"]


def test_training_on_small_dataset_with_missing_class(spark, awkward_dir):
    rows = topic_reports.train_topic_head(spark, awkward_dir).collect()

    assert len(rows) == 60
    assert all(0.2 <= row.confidence <= 1 for row in rows)
    assert {row.predicted_topic for row in rows} <= set(TOPICS) - {"Politics"}


def test_training_without_labels_gives_uniform_probabilities(
    awkward, topic_model, tmp_path
):
    tweets = awkward.table("tweets")
    empty_labels = awkward.table("tweet_labels").limit(0)
    rows = train_and_predict(tweets, empty_labels, topic_model, str(tmp_path)).collect()
    assert {row[1:] for row in rows} == {("unlabelled", None, "Technology", 0.2)}
    with pytest.raises(FileExistsError, match="finished training run"):
        train_and_predict(
            tweets, awkward.table("tweet_labels"), topic_model, str(tmp_path)
        )

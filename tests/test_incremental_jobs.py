"""Tests for streaming jobs and daily incremental loads, with restarts, duplicates and late data."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_tables import START_TIME
from tests.helpers import (
    assert_same_rows,
    get_parquet_mtimes,
    count_records_read,
    table,
)
from textinfer.jobs.daily_scores import DailyScores, HourlyTopicCounts
from textinfer.operators.inference import score_topics
from textinfer.plans import streams, summaries
from textinfer.sources.tables import SCHEMAS
from textinfer.streaming import inboxes, inference
from textinfer.streaming.folders import read_file_stream


def tweets(spark, *ids_and_days):
    rows = [
        (
            tweet_id,
            None,
            START_TIME + timedelta(days=day),
            START_TIME,
            None,
            f"the text of tweet {tweet_id}",
        )
        for tweet_id, day in ids_and_days
    ]
    return table(spark, rows, "tweets").coalesce(1)


@pytest.fixture
def folders(tmp_path) -> list[str]:
    (tmp_path / "inbox").mkdir()
    return [str(tmp_path / name) for name in ("inbox", "output", "checkpoint")]


def test_streaming_summaries_match_batch(spark, awkward_dir):
    streamed_df = streams.stream_summarize_articles(spark, awkward_dir)
    batch_df = summaries.summarize_production_table(spark, awkward_dir)
    assert_same_rows(streamed_df, batch_df.select(streamed_df.columns))


def test_rows_are_processed_exactly_once_across_restarts(spark, topic_model, folders):
    input_dir, output_dir, checkpoint_dir = folders

    def run_stream():
        stream = read_file_stream(spark, input_dir, SCHEMAS["tweets"])
        udf = topic_model.predict
        inference.stream_inference(
            stream, udf, "text", None, output_dir, checkpoint_dir
        ).awaitTermination()

    tweets(spark, (1, 0), (2, 0)).write.parquet(f"{input_dir}/first")
    run_stream()
    tweets(spark, (2, 0), (3, -400)).write.parquet(f"{input_dir}/second")
    for backdated_file in get_parquet_mtimes(Path(input_dir, "second")):
        os.utime(backdated_file, (1e9, 1e9))
    run_stream()
    run_stream()

    all_tweets = tweets(spark, (1, 0), (2, 0), (2, 0), (3, -400))
    assert_same_rows(
        spark.read.parquet(output_dir), score_topics(all_tweets, "text", topic_model)
    )


def test_hourly_counts_recover_from_failure_between_table_writes(
    spark, topic_model, folders, monkeypatch
):
    input_dir, output_dir, checkpoint_dir = folders
    hourly = HourlyTopicCounts(spark, output_dir, topic_model)
    monkeypatch.setattr(inference, "MAX_FOLDERS", 1)

    def run_stream() -> dict[int, int]:
        stream = read_file_stream(spark, input_dir, SCHEMAS["tweets"])
        inference.count_topics(stream, hourly, checkpoint_dir).awaitTermination()
        daily_counts = hourly.read().groupBy("day").sum("tweets").collect()
        return {(day - START_TIME.date()).days: count for day, count in daily_counts}

    tweets(spark, (1, 0), (1, 0), (2, 1)).write.parquet(f"{input_dir}/first")
    assert run_stream() == {0: 1, 1: 1}

    tweets(spark, (1, 0), (3, 0), (4, -400)).write.parquet(f"{input_dir}/second")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(hourly.totals, "write", None)
        run_stream()
    assert run_stream() == {-400: 1, 0: 2, 1: 1}


def test_late_tweet_avoids_full_partition_scan(spark, topic_model, tmp_path):
    hourly = HourlyTopicCounts(spark, str(tmp_path), topic_model)
    large_day_df = spark.range(0, 1_000_000, 2).selectExpr(
        f"DATE '{START_TIME.date()}' AS day",
        "0 AS hour",
        "'Politics' AS topic",
        "0.5D AS score",
        "id AS tweet_id",
        "1 AS delivery",
    )
    hourly.seen.write(large_day_df)
    hourly.add(tweets(spark))
    late_df = tweets(spark, (777_777, 0))

    assert 0 < count_records_read(spark, lambda: hourly.add(late_df)) < 25_000
    counts = hourly.read().collect()
    assert sum(row.tweets for row in counts) == 500_001
    hourly.add(late_df)
    assert_same_rows(hourly.read(), counts)


def test_load_reads_source_once(spark, topic_model, tmp_path):
    scores = DailyScores(spark, str(tmp_path), topic_model)
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda: call_count.add(1) or True, "boolean"
    ).asNondeterministic()
    for load_id in range(2):
        scores.load(
            tweets(spark, (load_id, 0), (9, 1)).filter(counting_udf()), str(load_id)
        )
    assert call_count.value == 4


def test_each_tensor_is_either_accepted_or_quarantined(spark, awkward, folders):
    input_dir, output_dir, checkpoint_dir = folders
    tensors = awkward.table("encoder_inputs")
    tensors.write.parquet(f"{input_dir}/first")
    for _ in range(2):
        vocab_path = awkward.path("vocab_pieces")
        inboxes.follow_tensors(
            spark, input_dir, vocab_path, output_dir, checkpoint_dir
        ).awaitTermination()

    accepted = spark.read.parquet(f"{output_dir}/verdict=accepted")
    quarantined = spark.read.parquet(f"{output_dir}/verdict=quarantine")
    assert accepted.count() == accepted.filter("problem IS NULL").count() == 6
    assert quarantined.filter("problem IS NULL").isEmpty()
    assert_same_rows(accepted.union(quarantined).drop("problem"), tensors)


def test_load_writes_only_partitions_with_new_tweets(spark, topic_model, tmp_path):
    scores = DailyScores(spark, str(tmp_path), topic_model)
    scores.load(tweets(spark, (1, 0), (2, 1), (3, 2)), "first")
    mtimes_before = get_parquet_mtimes(tmp_path)
    second_batch = tweets(spark, (1, 0), (4, 1), (4, 1), (5, 3))
    scores.load(second_batch, "second")
    mtimes_after = get_parquet_mtimes(tmp_path)
    scores.load(second_batch, "second again")

    assert (
        mtimes_before.items()
        <= mtimes_after.items()
        == get_parquet_mtimes(tmp_path).items()
    )
    written_partitions = {
        path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()
    }
    assert written_partitions == {"day=2025-03-09", "day=2025-03-11"}
    report = (
        scores.report("second").orderBy("day").select("tweets", "added", "rewritten")
    )
    assert report.collect() == [
        (1, 0, False),
        (2, 1, True),
        (1, 0, False),
        (1, 1, True),
    ]

"""Tests for query plan properties that affect performance at scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import (
    assert_same_rows,
    get_optimized_plan,
    get_physical_plan,
    count_records_read,
    setting,
)
from textinfer import partitioning
from textinfer.operators.inference import score_topics
from textinfer.partitioning import (
    Reach,
    fits_in_bytes,
    lookup_join,
    repartition_if_small,
    anti_join,
)
from textinfer.plans import encoding, run_reports, summaries, topic_reports
from textinfer.session import get_shared_dir, work_folder
from textinfer.sources.files import scratch_table


def name_of(query) -> str:
    return query.__name__


@pytest.fixture
def large_inputs(spark, monkeypatch):
    """Disable small-table optimizations so that queries are planned as for large inputs."""
    monkeypatch.setattr(partitioning, "ROW_GROUP_BYTES", 1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def test_chained_models_run_once_per_text(spark, awkward_dir):
    plan = get_optimized_plan(summaries.summarize_and_tag_articles(spark, awkward_dir))
    assert (plan.count("summarize("), plan.count("encode_text(")) == (1, 2)


def test_filter_after_scoring_does_not_reevaluate_udf(awkward, topic_model):
    scored = score_topics(awkward.table("tweets"), "text", topic_model)
    filtered = scored.where("politics > 0.5 AND technology < 0.6 AND lang = 'en'")

    assert get_optimized_plan(filtered).count("encode_text(") == 1
    assert "EqualTo(lang,en)" in get_physical_plan(filtered)


def test_top_tweets_are_limited_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(topic_reports.top_tweets_per_topic(spark, awkward_dir))
    assert re.search("WindowGroupLimit.*20, Partial", plan)
    assert not re.search(
        "Sort|Exchange hashpartitioning|inline", plan.partition("MapInArrow")[2]
    )


@pytest.mark.parametrize(
    "query",
    [
        topic_reports.daily_topic_trend,
        topic_reports.author_topic_profiles,
        topic_reports.hashtag_topic_profiles,
        topic_reports.topic_author_reach,
        topic_reports.topic_score_drift,
        topic_reports.topic_confusion,
        topic_reports.compare_topic_model_versions,
    ],
    ids=name_of,
)
def test_numeric_reports_deduplicate_without_shuffling_text(
    spark, awkward_dir, large_inputs, query
):
    result = query(spark, awkward_dir)
    scoring_plan = (
        get_physical_plan(result)
        .partition("ArrowEvalPython")[2]
        .partition("FileScan")[0]
    )
    assert (
        "first(text" not in get_optimized_plan(result)
        and "Exchange" not in scoring_plan
    )


def test_building_batches_scans_tweets_once(spark, awkward_dir, monkeypatch):
    write_plans = []
    original_write = type(spark.range(0)).write
    write_spy = property(
        lambda df: write_plans.append(get_physical_plan(df)) or original_write.fget(df)
    )
    monkeypatch.setattr(type(spark.range(0)), "write", write_spy)
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        encoding.build_labelled_batches(spark, awkward_dir)
    assert "".join(write_plans).count("/tweets.parquet") == 1


def test_sample_and_population_count_share_scan(spark, awkward, awkward_dir):
    shares = topic_reports.estimate_topic_shares(spark, awkward_dir)
    assert (
        0
        < count_records_read(spark, shares.collect)
        <= 2 * awkward.table("tweets").count()
    )


def test_fits_in_bytes_measures_decoded_size(spark):
    df = spark.range(10).selectExpr(
        "array_repeat(0F, 100)", "array(struct(repeat('é', 50)))"
    )
    assert fits_in_bytes(df, 10_000) and not fits_in_bytes(df, 9000)


@pytest.mark.parametrize(
    "query", [encoding.shuffle_batches, run_reports.summary_backlog], ids=name_of
)
def test_plan_has_no_single_partition_exchange(spark, awkward_dir, large_inputs, query):
    assert "SinglePartition" not in get_physical_plan(query(spark, awkward_dir))


def test_small_table_is_repartitioned_across_all_cores(spark, awkward):
    num_partitions = (
        repartition_if_small(awkward.table("tweets"))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
    )
    assert num_partitions == min(
        spark.sparkContext.defaultParallelism, awkward.table("tweets").count()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_salts_skewed_key(spark, large_inputs, how):
    facts = spark.range(9000).selectExpr(
        "id", "if(id % 3 < 2, 7, nullif(id % 500, 5)) AS key"
    )
    dimension = spark.range(400).selectExpr("id AS key", "-id AS value")
    limits = {"max_broadcast_bytes": 0, "rows_per_salt": 50}
    joined = lookup_join(facts, dimension, "key", "id", how, **limits)

    assert_same_rows(joined, facts.join(dimension, "key", how))
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_ids = (
            joined.selectExpr("spark_partition_id() AS task", "value").toPandas().task
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.25


def test_lookup_join_without_skew_uses_plain_join(spark, large_inputs):
    facts = spark.range(20).selectExpr("id AS row", "id")
    dimension = spark.range(10)
    joined = lookup_join(facts, dimension, "id", "row", max_broadcast_bytes=0)
    assert joined.count() == 10 and "Broadcast" not in get_physical_plan(joined)


@pytest.mark.parametrize(
    ("listed", "pushed"),
    [
        (3, "In(id, [10,20,30])"),
        (2, "GreaterThanOrEqual(id,10), LessThanOrEqual(id,30)"),
    ],
)
def test_small_batch_pushes_down_key_filter_without_shuffle(
    spark, large_inputs, tmp_path, monkeypatch, listed, pushed
):
    monkeypatch.setattr(partitioning, "MAX_LISTED_KEYS", listed)
    spark.range(100).write.parquet(path := str(tmp_path / "table"))
    target_df = spark.read.parquet(path)
    batch_df = spark.range(10, 31, 10)
    pruned_df = Reach.of(batch_df, "id", "id").narrow(target_df)
    unmatched_df = anti_join(target_df, batch_df, "id")

    assert pushed in get_physical_plan(pruned_df)
    assert "SortMergeJoin" not in get_physical_plan(pruned_df) + get_physical_plan(
        unmatched_df
    )
    assert_same_rows(pruned_df, batch_df)
    assert_same_rows(pruned_df.union(unmatched_df), target_df)
    assert Reach.of(batch_df.limit(0), "id", "id").narrow(target_df).isEmpty()


def test_large_batch_keys_are_not_broadcast(spark, large_inputs, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_KEY_BYTES", 16)
    monkeypatch.setattr(partitioning, "MAX_LISTED_KEYS", 2)
    target_df = spark.range(100)
    batch_df = spark.range(10, 31, 10)
    pruned_df = Reach.of(batch_df, "id", "id").narrow(target_df)
    unmatched_df = anti_join(target_df, batch_df, "id")

    assert "Broadcast" not in get_physical_plan(pruned_df) + get_physical_plan(
        unmatched_df
    )
    assert_same_rows(pruned_df, spark.range(10, 31))
    assert_same_rows(unmatched_df.union(batch_df), target_df)


def test_work_folders_are_unique_and_under_shared_dir(spark):
    first = work_folder(spark, "job")
    second = work_folder(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_table_cleans_up_only_its_own_files(spark):
    shared_dir = Path(get_shared_dir(spark))
    entries_before = set(shared_dir.iterdir())
    with scratch_table(spark.range(5)) as df:
        assert df.count() == 5 and len(set(shared_dir.iterdir()) - entries_before) == 1
    assert set(shared_dir.iterdir()) == entries_before


def test_local_mode_reuses_one_temporary_shared_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_shared_dir(session) == get_shared_dir(session)
        and Path(checkpoint_dirs[-1]).is_dir()
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))

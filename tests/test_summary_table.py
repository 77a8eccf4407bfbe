import random

import pytest

from tests.awkward_tables import START_TIME
from tests.brute_force import read_rows
from tests.helpers import assert_same_rows, get_parquet_mtimes, table
from textinfer.jobs.summary_table import SummaryTable
from textinfer.models.summarizer import Summarizer
from textinfer.operators.inference import summarize
from textinfer.operators.revisions import get_current_articles
from textinfer.plans import streams, summaries
from textinfer.streaming.replay import split_by_arrival_time

PRODUCTION_MODEL = Summarizer(version=10)
COLUMNS = ("id", "update_id", "model_version", "words_read", "generated_summary")


@pytest.fixture(scope="module")
def updates(awkward_dir) -> list[dict]:
    return read_rows(awkward_dir, "article_updates")


@pytest.fixture(scope="module")
def originals(awkward_dir) -> dict[str, dict]:
    defaults = {"update_id": None, "withdrawn": False}
    return {row["id"]: row | defaults for row in read_rows(awkward_dir, "articles")}


@pytest.fixture(scope="module")
def winners(updates) -> dict[str, dict]:
    sorted_updates = sorted(
        updates, key=lambda row: (row["edited_at"], row["update_id"])
    )
    return {row["id"]: row for row in sorted_updates}


def compute_expected_rows(spark, articles, model=PRODUCTION_MODEL):
    """Return the expected summary table rows for the given article versions."""
    active_rows = [
        (a["id"], a["update_id"], a["document"]) for a in articles if not a["withdrawn"]
    ]
    documents_df = table(
        spark, active_rows, "id string, update_id bigint, document string"
    )
    return summarize(documents_df, "document", model, "id").select(*COLUMNS)


def test_arrival_batches_are_ordered_and_complete(awkward, updates):
    batches = [
        df.collect()
        for df in split_by_arrival_time(awkward.table("article_updates"), 3)
    ]
    arrival_times = [sorted(row.received_at for row in batch) for batch in batches]
    assert all(arrival_times) and sum(arrival_times, []) == sorted(
        row["received_at"] for row in updates
    )


def test_append_keeps_earliest_record_per_new_id(
    spark, awkward_dir, updates, originals
):
    arrivals = sorted(
        updates, key=lambda row: (row["received_at"], row["update_id"]), reverse=True
    )
    earliest_by_id = {row["id"]: row for row in arrivals if not row["withdrawn"]}
    expected = compute_expected_rows(spark, (earliest_by_id | originals).values())
    assert_same_rows(summaries.append_new_summaries(spark, awkward_dir), expected)


def test_repeated_append_adds_no_rows_and_rewrites_no_files(spark, awkward, tmp_path):
    summary_table = SummaryTable(spark, str(tmp_path))
    summary_table.append_new(awkward.table("article_updates"), PRODUCTION_MODEL)
    rows = summary_table.current().collect()
    mtimes_before = get_parquet_mtimes(tmp_path)
    summary_table.append_new(
        awkward.table("article_updates"), Summarizer(seed=1, version=11)
    )

    assert_same_rows(summary_table.current(), rows)
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()


def test_merge_applies_inserts_updates_and_deletes(
    spark, awkward_dir, originals, winners
):
    expected = compute_expected_rows(spark, (originals | winners).values())
    assert_same_rows(summaries.merge_revised_summaries(spark, awkward_dir), expected)


def test_merge_is_order_independent_and_idempotent(spark, updates, winners, tmp_path):
    shuffled = [
        tuple(row.values()) for row in random.Random(3).sample(updates, len(updates))
    ]
    summary_table = SummaryTable(spark, str(tmp_path))
    for start in (0, 1, 2, 0):
        summary_table.merge(
            table(spark, shuffled[start::3], "article_updates"), PRODUCTION_MODEL
        )
    assert_same_rows(
        summary_table.current().select(*COLUMNS),
        compute_expected_rows(spark, winners.values()),
    )


def test_merge_reuses_summary_when_text_is_unchanged(
    spark, awkward, originals, tmp_path
):
    summary_table = SummaryTable(spark, str(tmp_path))
    summary_table.add_articles(
        awkward.table("articles").filter("id = '0024'"), PRODUCTION_MODEL
    )
    before = summary_table.current().first()
    update = (
        5,
        "0024",
        START_TIME,
        START_TIME,
        False,
        originals["0024"]["document"],
        None,
    )
    # Use a different seed so that rerunning inference would produce a different summary.
    summary_table.merge(
        table(spark, [update], "article_updates"), Summarizer(seed=1, version=10)
    )

    after = summary_table.current().first()
    assert (after.update_id, after.generated_summary) == (5, before.generated_summary)


def test_small_merge_reads_and_compacts_only_affected_bucket(
    spark, awkward, originals, tmp_path
):
    articles_df = awkward.table("articles")
    SummaryTable(spark, str(tmp_path), buckets=4).add_articles(
        articles_df, PRODUCTION_MODEL
    )
    summary_table = SummaryTable(spark, str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path)
    target_bucket = (
        f"bucket={summary_table.storage.read().filter("id = '0024'").first().bucket}"
    )
    other_files = {
        path: path.read_bytes()
        for path in mtimes_before
        if path.parent.name != target_bucket
    }
    for path, content in other_files.items():
        # Corrupt the other buckets so that any attempt to read them fails.
        path.write_bytes(content[::-1])
    update = (5, "0024", START_TIME, START_TIME, False, "A new text.", None)
    summary_table.merge(table(spark, [update], "article_updates"), PRODUCTION_MODEL)
    summary_table.compact()
    for path, content in other_files.items():
        path.write_bytes(content)

    assert len(other_files) == 3 and not summary_table.storage.scattered(1)
    assert {
        path.parent.name
        for path in get_parquet_mtimes(tmp_path).keys() - mtimes_before.keys()
    } == {target_bucket}
    revised = originals["0024"] | {"update_id": 5, "document": "A new text."}
    expected = compute_expected_rows(spark, (originals | {"0024": revised}).values())
    assert_same_rows(summary_table.current().select(*COLUMNS), expected)


def test_streaming_merge_keeps_latest_update_per_article(spark, awkward_dir, winners):
    result_df = streams.stream_merge_summaries(spark, awkward_dir)
    withdrawn = [row for row in winners.values() if row["withdrawn"]]

    assert_same_rows(
        result_df.filter("NOT withdrawn").select(*COLUMNS),
        compute_expected_rows(spark, winners.values()),
    )
    assert_same_rows(
        result_df.filter("withdrawn"),
        [(row["id"], row["update_id"], True, 10, None, None) for row in withdrawn],
    )


def test_model_promotion_replaces_only_outdated_summaries(
    spark, awkward_dir, originals
):
    expected = []
    for row in compute_expected_rows(spark, originals.values()).collect():
        is_outdated = originals[row.id]["corpus_version"] != "1.2.0"
        expected.append((row.id, 1 if is_outdated else 10, is_outdated, *row[2:]))
    assert_same_rows(
        summaries.resummarize_after_promotion(spark, awkward_dir), expected
    )


def test_model_promotion_preserves_revisions(
    spark, awkward, originals, winners, tmp_path
):
    articles_df = awkward.table("articles")
    updates_df = awkward.table("article_updates")
    summary_table = SummaryTable(spark, str(tmp_path))
    promoted_model = Summarizer(seed=1, version=12)
    summary_table.add_articles(articles_df, PRODUCTION_MODEL)
    summary_table.merge(updates_df, PRODUCTION_MODEL)

    with pytest.raises(LookupError, match=r"\d+ summaries stay outdated"):
        summary_table.resummarize(articles_df, promoted_model)
    assert summary_table.current().filter("id = '0020'").first().model_version == 10
    for _ in range(2):
        summary_table.resummarize(
            get_current_articles(articles_df, updates_df), promoted_model
        )
    expected = compute_expected_rows(
        spark, (originals | winners).values(), promoted_model
    )
    assert_same_rows(
        summary_table.current().filter("previous_version = 10").select(*COLUMNS),
        expected,
    )

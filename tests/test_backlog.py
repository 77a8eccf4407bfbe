import pytest

from tests.awkward_tables import START_TIME
from tests.helpers import assert_same_rows, table
from textinfer.jobs.backlog import summarize_backlog


def test_backlog_is_appended_to_shared_prediction_log(spark, awkward, tmp_path):
    articles_path, updates_path, log_path = (
        str(tmp_path / name) for name in ("articles", "updates", "log")
    )
    texts_by_id = {
        "done": "Old news.",
        "new": "Fresh news.",
        "blank": " ",
        "edited": "First.",
    }
    rows = [
        (article_id, "1", "train", 0, text, None)
        for article_id, text in texts_by_id.items()
    ]
    table(spark, rows, "articles").write.parquet(articles_path)

    def append_update(update_id: int, article_id: str, text: str) -> None:
        update = (update_id, article_id, START_TIME, START_TIME, False, text, None)
        table(spark, [update], "article_updates").write.parquet(updates_path, "append")

    def append_prediction(prediction_id: int, article_id: str, text: str) -> None:
        prediction = (
            prediction_id,
            "other",
            article_id,
            START_TIME,
            text,
            "",
            {"summary_text": "theirs"},
        )
        table(spark, [prediction], "prediction_log").write.parquet(log_path, "append")

    def run_job(run_id: str, path: str = log_path) -> None:
        summarize_backlog(
            spark,
            articles_path,
            updates_path,
            path,
            awkward.path("model_versions"),
            run_id,
        )

    append_update(1, "edited", "Second.")
    append_prediction(1, "edited", "First.")
    append_prediction(
        spark.sql("SELECT xxhash64('one', 'new')").first()[0], "done", "Old news."
    )
    run_job("one")
    run_job("one")
    append_update(2, "done", "Changed.")
    append_prediction(2, "done", "Changed.")
    run_job("two")

    log_df = spark.read.parquet(log_path)
    assert (
        log_df.select("prediction_id").distinct().count()
        == log_df.dropna().count()
        == 7
    )
    appended_df = log_df.filter("run_id != 'other'")
    assert_same_rows(
        appended_df.select("run_id", "article_id", "input_text", "response.*"),
        [
            ("one", "new", "Fresh news.", "Fresh news."),
            ("one", "edited", "Second.", "Second."),
            ("one", "blank", " ", ""),
            ("two", "blank", " ", ""),
        ],
    )
    with pytest.raises(ValueError, match="does not match"):
        run_job("three", articles_path)

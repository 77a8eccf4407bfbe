import pytest

from tests.helpers import assert_same_rows
from textinfer import cli
from textinfer.jobs.daily_scores import DailyScores, HourlyTopicCounts
from textinfer.jobs.summaries import read_summary_log
from textinfer.jobs.summary_table import SummaryTable
from textinfer.models.store import read_manifest
from textinfer.models.topic_model import TopicModel
from textinfer.plans import summaries
from textinfer.sources.tables import read_table


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str, *flags: str, **options) -> None:
        option_args = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        cli.main([command, *flags, *option_args])

    return run_command


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_command_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--spark" not in capsys.readouterr().out


def test_run_query_writes_named_query_result(spark, run, awkward_dir, tmp_path):
    run("run-query", name="truncation_loss", data_dir=awkward_dir, output_path=tmp_path)

    expected_df = summaries.truncation_loss(spark, awkward_dir)
    assert_same_rows(read_table(spark, str(tmp_path)), expected_df)
    with pytest.raises(LookupError, match="choose from"):
        run("run-query", name="work_folder", data_dir=awkward_dir)


def test_options_are_parsed_to_declared_types(spark, run, awkward, tmp_path):
    paths = {"input_path": awkward.path("articles"), "log_path": tmp_path}
    run(
        "summarize-split",
        "--no-do-sample",
        run_id="short",
        min_length=2,
        max_length=4,
        **paths,
    )

    row = read_summary_log(spark, str(tmp_path)).first()
    assert (row.min_length, row.max_length, row.truncation, row.do_sample) == (
        2,
        4,
        True,
        False,
    )


def test_packaged_model_scores_match_in_batch_and_streaming(
    spark, run, awkward, tmp_path
):
    model_path = tmp_path / "model"
    input_path = str(tmp_path / "inbox")
    awkward.table("tweets").write.parquet(input_path)
    run(
        "package-topic-model",
        weights_path=awkward.path("model_weights"),
        model_uri="topic_model/2",
        vocabulary_path=awkward.path("vocab_pieces"),
        emoji_path=awkward.path("emoji_names"),
        model_path=model_path,
    )
    batch_path, stream_path, rescored_path, checkpoint_path = (
        str(tmp_path / f"folder-{i}") for i in range(4)
    )
    run(
        "score-table",
        input_path=input_path,
        model_path=model_path,
        output_path=batch_path,
    )
    run(
        "follow-tweets",
        inbox=input_path,
        model=model_path,
        output_path=stream_path,
        checkpoint=checkpoint_path,
    )
    paths = {
        "input_path": batch_path,
        "model_path": model_path,
        "output_path": rescored_path,
    }
    run("apply-model", text_column="normalized", **paths)

    assert_same_rows(read_table(spark, stream_path), read_table(spark, batch_path))
    rescored_df = read_table(spark, rescored_path).select(
        "tweet_id", "normalized", "prediction.*"
    )
    assert_same_rows(rescored_df, read_table(spark, batch_path))


def test_summary_table_accepts_batch_loads_and_streaming_updates(
    spark, run, awkward, tmp_path
):
    input_path = str(tmp_path / "inbox")
    table_path = str(tmp_path / "table")
    awkward.table("article_updates").write.parquet(input_path)
    common_options = {
        "registry_path": awkward.path("model_versions"),
        "table_path": table_path,
    }
    run(
        "update-summaries",
        action="add-articles",
        input_path=awkward.path("articles"),
        **common_options,
    )
    run(
        "follow-updates",
        inbox=input_path,
        checkpoint=tmp_path / "state",
        **common_options,
    )

    expected_df = summaries.merge_revised_summaries(spark, awkward.data_dir)
    current_df = SummaryTable(spark, table_path).current()
    assert_same_rows(current_df.select(expected_df.columns), expected_df)


def test_daily_scores_reconcile_with_hourly_counts(spark, run, awkward, tmp_path):
    model_path, input_path, daily_path, hourly_path = (
        str(tmp_path / f"folder-{i}") for i in range(4)
    )
    awkward.topic_model("topic_model/2").save(spark, model_path)
    awkward.table("tweets").filter("tweet_id <= 10").write.parquet(input_path)
    run(
        "load-daily-scores",
        tweets=input_path,
        model=model_path,
        table_path=daily_path,
        load_name="first",
    )
    paths = {
        "inbox": input_path,
        "output_path": hourly_path,
        "checkpoint": tmp_path / "state",
    }
    run("follow-topic-counts", model=model_path, **paths)

    model = TopicModel.load(spark, model_path)
    scores_df = DailyScores(spark, daily_path, model).storage.read()
    assert scores_df.count() == 10
    assert_same_rows(
        HourlyTopicCounts(spark, hourly_path, model)
        .read()
        .groupBy("day")
        .sum("tweets"),
        scores_df.groupBy("day").count(),
    )


def test_streamed_articles_are_summarized(spark, run, awkward, tmp_path):
    input_path = str(tmp_path / "inbox")
    output_path = str(tmp_path / "output")
    awkward.table("articles").write.parquet(input_path)
    paths = {
        "inbox": input_path,
        "output_path": output_path,
        "checkpoint": tmp_path / "state",
    }
    run("follow-articles", registry_path=awkward.path("model_versions"), **paths)

    expected_df = summaries.summarize_production_table(spark, awkward.data_dir)
    assert_same_rows(read_table(spark, output_path), expected_df)


def test_published_encoder_has_tensor_signature(spark, run, awkward, tmp_path):
    weights_path = awkward.path("model_weights")
    run(
        "publish-encoder",
        weights_path=weights_path,
        model_uri="topic_model/1",
        model_path=tmp_path,
    )

    signature = read_manifest(spark, str(tmp_path), "encoder").signature
    assert [field.length for field in signature.inputs + signature.outputs] == [
        64,
        64,
        768,
    ]

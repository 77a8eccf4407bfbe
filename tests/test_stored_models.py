"""Tests for saved model signatures and model registry lookup by name and stage."""

import pytest

from tests.brute_force import read_rows
from tests.helpers import assert_same_rows, table
from textinfer.jobs.any_model import score_by_name
from textinfer.models.signature import Field, SignatureError
from textinfer.models.summarizer import Summarizer
from textinfer.operators.inference import model_udf, score_topics
from textinfer.operators.stored_models import publish_model
from textinfer.streaming.inboxes import follow_by_name

TENSOR_SCHEMA = "input_ids array<int>, attention_mask array<int>"
IDS, MASK = list(range(64)), [1] * 9 + [0] * 55


@pytest.mark.parametrize("method", ["predict", "token_states"])
def test_invalid_tensors_return_null_without_affecting_valid_rows(
    spark, awkward, method
):
    invalid_rows = [
        (None, [1] * 64),
        (IDS[::-1], None),
        (IDS[1:], MASK),
        ([None, *IDS[1:]], MASK),
    ]
    invalid_rows += [([4096, *IDS[1:]], MASK), (IDS, [0] * 64), (IDS, [2, *MASK[1:]])]
    output_col = getattr(awkward.encoder("topic_model/2"), method)()

    def run_model(rows: list[tuple]) -> list:
        return [
            row[0]
            for row in table(spark, rows, TENSOR_SCHEMA)
            .coalesce(1)
            .select(output_col)
            .collect()
        ]

    [baseline], nulls = run_model([(IDS, MASK)]), [None] * len(invalid_rows)
    assert baseline and run_model([*invalid_rows, (IDS, MASK), *invalid_rows]) == [
        *nulls,
        baseline,
        *nulls,
    ]
    assert run_model(invalid_rows[:2]) == [None, None]


def test_text_models_infer_signature_from_example(spark, awkward, tmp_path):
    example = table(spark, [("Ferries run again.",)], "post string")
    signature = publish_model(
        awkward.topic_model("topic_model/2"), example, str(tmp_path / "topics")
    )
    assert signature.inputs == (Field("post", "string"),)
    assert signature.outputs[-1] == Field("health_wellness", "double")

    publish_model(Summarizer(), example, str(tmp_path / "summaries"))
    model = model_udf(spark, str(tmp_path / "summaries"))
    assert model.apply(example).first().generated_summary == "Ferries run again."
    with pytest.raises(SignatureError, match="'post' is missing"):
        model.apply(example.toDF("text"))
    with pytest.raises(SignatureError, match="must be string"):
        model.apply(spark.range(1).toDF("post"))


def test_promotion_changes_model_version_used_by_jobs(spark, awkward, tmp_path):
    models_dir = str(tmp_path / "models")
    input_dir = str(tmp_path / "inbox")
    tweets = table(
        spark, [(1, "solar power"), (2, None)], "tweet_id bigint, text string"
    )
    tweets.write.parquet(input_dir)
    expected = {}
    for version in (1, 2):
        model = awkward.topic_model(uri := f"topic_model/{version}")
        model.save(spark, f"{models_dir}/{uri}")
        scored = score_topics(tweets, "text", model).collect()
        expected[version] = [(key, uri, version, *scores) for key, _, *scores in scored]

    def write_registry(v2_stage: str) -> str:
        entries = [("topic_model", 1, "Production"), ("topic_model", 2, v2_stage)]
        entries.append(("other", 3, "Production"))
        rows = [
            (f"{name}/{n}", name, n, stage, "base", *[None] * 4)
            for name, n, stage in entries
        ]
        table(spark, rows, "model_versions").write.parquet(
            path := str(tmp_path / v2_stage)
        )
        return path

    def run_job(registry_path: str, output_name: str, stage: str = "Production"):
        args = (
            input_dir,
            registry_path,
            models_dir,
            "topic_model",
            str(tmp_path / output_name),
        )
        return score_by_name(spark, *args, stage=stage, key="tweet_id")

    old_registry = write_registry("Staging")
    new_registry = write_registry("Production")
    first_result = run_job(old_registry, "first")
    assert_same_rows(run_job(new_registry, "second"), expected[2])
    assert_same_rows(run_job(new_registry, "by-number", "1"), expected[1])
    assert_same_rows(first_result, expected[1])
    with pytest.raises(LookupError, match="no version in stage 'Staging'"):
        run_job(new_registry, "none", "Staging")

    output_dir = str(tmp_path / "streamed")
    state_dir = str(tmp_path / "state")
    schema = "tweet_id bigint, text string"
    query = follow_by_name(
        spark,
        input_dir,
        schema,
        new_registry,
        models_dir,
        "topic_model",
        output_dir,
        state_dir,
    )
    query.awaitTermination()
    assert_same_rows(spark.read.parquet(output_dir).drop("text"), expected[2])

import importlib
import math
import shutil

import numpy as np
import onnxruntime
import pandas as pd
import pytest
from onnxruntime.datasets import get_example
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.brute_force import reference_tanh_gelu, read_rows
from tests.helpers import assert_same_rows, evaluate_expression, setting, table
from textinfer.functions import vectors
from textinfer.functions.topics import TWEET_CLASSES, ClassList
from textinfer.jobs.topics import score_table
from textinfer.jobs.tweets import embed_tensors
from textinfer.models import sharing
from textinfer.models.custom import CustomModel, save_custom_model
from textinfer.models.encoder import TokenEmbeddings, activate
from textinfer.models.signature import Field, Signature, SignatureError
from textinfer.models.store import read_manifest
from textinfer.models.summarizer import Summarizer
from textinfer.operators.encoding import encode_fixed_length
from textinfer.operators.inference import (
    batch_inference,
    custom_model_udf,
    model_udf,
    score_topics,
    score_vectors,
)
from textinfer.plans.inputs import QueryInputs
from textinfer.sources.tables import read_table

TEXT_TO_VALUE_SIGNATURE = Signature(
    (Field("text", "string"),), (Field("value", "double"),)
)

PRIVATE_MODULE_SOURCE = """
from textinfer.models.custom import CustomModel

def measure(text):
    return float(len(text))

class Lengths(CustomModel):
    def predict(self, texts):
        return texts.map(measure).to_frame("value")
"""


@pytest.fixture(scope="module")
def texts(spark):
    return table(spark, zip(EDGE_CASE_TEXTS), "text string")


@pytest.fixture(scope="module")
def scores(texts, topic_model):
    return score_topics(texts, None, topic_model).collect()


@pytest.fixture
def remote_folder(spark, tmp_path) -> str:
    """Return a ViewFs URI for ``tmp_path`` to simulate a non-local Hadoop file system."""
    mount_table = f"mount{abs(hash(tmp_path))}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./shared"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/shared"


def test_activation_matches_reference(spark):
    values = [*np.linspace(-6, 6, 501), -1e300, 1e300]
    [sql_result] = evaluate_expression(
        spark, vectors.tanh_gelu("value"), [values], "array<double>"
    )
    np.testing.assert_allclose(
        sql_result, reference_tanh_gelu(values), atol=1e-15, rtol=0
    )
    np.testing.assert_allclose(
        activate(np.array([values]))[0], sql_result, atol=1e-15, rtol=0
    )


def test_duplicate_label_uses_score_at_last_index(spark):
    label_expr = vectors.label_scores("value", TWEET_CLASSES.names)
    [row] = evaluate_expression(
        spark, label_expr, [[0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6]], "array<double>"
    )
    assert list(row.asDict().items()) == list(
        zip(TWEET_CLASSES.topics, [0.0, 0.4, 0.2, 0.3, 0.5])
    )


def test_dense_layer_returns_null_on_dimension_mismatch(spark):
    layer_expr = vectors.dense_layer("value", [[1.0, 2.0], [0.0, -1.0]], [0.5, 0.0])
    inputs = [[3.0, 4.0], [3.0], None]
    assert evaluate_expression(spark, layer_expr, inputs, "array<float>") == [
        [11.5, -4.0],
        None,
        None,
    ]


@pytest.mark.parametrize("names", [("One", "One"), ("A b", "a-b")])
def test_class_list_rejects_duplicate_column_names(names):
    with pytest.raises(ValueError, match="distinct column names"):
        ClassList(names)


def test_layerwise_scoring_matches_fused_model(texts, topic_model, slow_model, scores):
    pooled_expr = vectors.pool_first_token("states.state")
    dense_expr = vectors.dense_layer(
        pooled_expr, slow_model.dense[:6], slow_model.bias[:6]
    )
    outputs_df = (
        encode_fixed_length(texts.dropna(), "text", topic_model.tokenizer)
        .withColumn("states", topic_model.encoder.token_states())
        .select("text", F.expr(vectors.tanh_gelu(dense_expr)).alias("outputs"))
    )
    expected = [row for row in scores if row.text is not None]
    assert_same_rows(score_vectors(outputs_df, "outputs").drop("outputs"), expected)


def test_scores_are_bounded_and_independent_of_batch_size(
    spark, texts, topic_model, scores
):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        assert set(
            score_topics(texts.repartition(3), None, topic_model).collect()
        ) == set(scores)
    assert all(
        0.4576 < s < 0.6988 for text, *row in scores if text is not None for s in row
    )


def test_invalid_tensors_are_quarantined_unchanged(spark, awkward, tmp_path):
    model_path, output_path, quarantine_path = (
        str(tmp_path / name) for name in ("model", "out", "quarantine")
    )
    awkward.encoder("topic_model/2").save(spark, model_path)
    tensors_path = awkward.path("encoder_inputs")
    vocab_path = awkward.path("vocab_pieces")
    embed_tensors(
        spark, tensors_path, model_path, vocab_path, output_path, quarantine_path
    )

    valid_df = read_table(spark, output_path)
    invalid_df = awkward.table("encoder_inputs").join(
        valid_df, "example_id", "left_anti"
    )
    assert valid_df.count() == 6
    assert_same_rows(read_table(spark, quarantine_path).drop("problem"), invalid_df)
    signature = read_manifest(spark, model_path).signature
    assert [field.length for field in signature.inputs + signature.outputs] == [
        64,
        64,
        64,
    ]


def test_packaged_topic_model_is_self_contained(
    spark, awkward_dir, texts, scores, tmp_path
):
    source_dir = shutil.copytree(awkward_dir, tmp_path / "tables")
    QueryInputs(spark, str(source_dir)).topic_model().save(
        spark, str(tmp_path / "model")
    )
    source_dir.rename(tmp_path / "elsewhere")
    moved_path = str((tmp_path / "model").rename(tmp_path / "moved"))

    assert_same_rows(batch_inference(texts, model_udf(spark, moved_path)), scores)
    with pytest.raises(ValueError, match="of kind 'topic_model'"):
        Summarizer.load(spark, moved_path)
    with pytest.raises(SignatureError, match="must be string"):
        tweets_path = f"{awkward_dir}/tweets.parquet"
        score_table(
            spark,
            tweets_path,
            moved_path,
            str(tmp_path / "out"),
            text_column="author_id",
        )


def test_model_above_broadcast_threshold_is_read_from_files(
    awkward, texts, scores, monkeypatch
):
    monkeypatch.setattr(sharing, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(score_topics(texts, None, awkward.topic_model()), scores)


def test_rejects_model_path_inaccessible_to_executors(spark, tmp_path):
    sharing.validate_mounted_path(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="shared storage"):
        sharing.validate_mounted_path(spark, str(tmp_path / "elsewhere"))


def test_raises_on_missing_weights(awkward, texts):
    with pytest.raises(ValueError, match="must have rows"):
        score_topics(texts, None, awkward.topic_model("topic_model/99"))


def test_raises_when_vocabulary_exceeds_embedding_table():
    with pytest.raises(ValueError, match="3 token rows"):
        TokenEmbeddings(np.ones((3, 2))).pool(
            np.array([[0, 3]]), np.array([[True, True]])
        )


def test_custom_model_bundles_artifacts_and_loads_once(spark, tmp_path, remote_folder):
    class ScaledLengthModel(CustomModel):
        loads = 0

        def load(self, artifacts):
            self.factor = float(artifacts["factor"].read_text())
            type(self).loads += 1

        def prepare(self, texts):
            return texts.map(len)

        def predict(self, lengths):
            return lengths * self.factor * self.loads

        def format(self, outputs):
            return pd.DataFrame({"ignored": 0, "value": outputs})

    (factor_file := tmp_path / "factor.txt").write_text("1.5")
    path = f"{remote_folder}/model"
    save_custom_model(
        spark,
        path,
        ScaledLengthModel(),
        TEXT_TO_VALUE_SIGNATURE,
        {"factor": str(factor_file)},
    )
    factor_file.write_text("0")
    inputs = [None, "ab", None, ""] * 400
    input_df = table(
        spark, zip(inputs, range(len(inputs))), "body string, id int"
    ).coalesce(1)

    result_df = batch_inference(input_df, model_udf(spark, path)).drop("id")
    assert_same_rows(
        result_df,
        [(text, None if text is None else 1.5 * len(text)) for text in inputs],
    )


def test_custom_model_bundles_its_module_code(spark, tmp_path, monkeypatch):
    (tmp_path / "private_model.py").write_text(PRIVATE_MODULE_SOURCE)
    monkeypatch.syspath_prepend(tmp_path)
    model = importlib.import_module("private_model").Lengths()

    udf = custom_model_udf(spark, model, TEXT_TO_VALUE_SIGNATURE)
    assert batch_inference(table(spark, [("abc",)], "text string"), udf).collect() == [
        ("abc", 3.0)
    ]


def test_custom_model_raises_on_row_count_mismatch(spark, texts):
    class RowDroppingModel(CustomModel):
        def predict(self, texts):
            return pd.DataFrame({"value": [0.0] * (len(texts) - 1)})

    udf = custom_model_udf(spark, RowDroppingModel(), TEXT_TO_VALUE_SIGNATURE)
    with pytest.raises(PythonException, match="rows and returned"):
        batch_inference(texts.coalesce(1), udf).collect()


def test_custom_model_runs_onnx_inference(spark):
    class OnnxSigmoidModel(CustomModel):
        def load(self, artifacts):
            self.network = onnxruntime.InferenceSession(artifacts["network"])

        def predict(self, texts):
            tensors = (np.full((3, 4, 5), len(text), np.float32) for text in texts)
            outputs = (self.network.run(["y"], {"x": tensor})[0] for tensor in tensors)
            return pd.DataFrame({"value": [output.flat[0] for output in outputs]})

    artifacts = {"network": get_example("sigmoid.onnx")}
    udf = custom_model_udf(
        spark, OnnxSigmoidModel(), TEXT_TO_VALUE_SIGNATURE, artifacts
    )
    [row] = batch_inference(table(spark, [("ab",)], "text string"), udf).collect()
    assert row.value == pytest.approx(1 / (1 + math.exp(-2)), abs=1e-6)

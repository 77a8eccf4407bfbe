"""Train a topic head on a frozen encoder in two passes, regardless of dataset size.

The head uses linear discriminant analysis (LDA) with covariance shrinkage, which has a closed-form
solution. The first pass sums second moments of the pooled hidden states, so the states are never
shuffled or collected. The second pass calibrates the head's probabilities with temperature scaling
(Guo et al., 2017).
"""

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.functions.sql import literal
from textinfer.functions.topics import TWEET_CLASSES, ClassList
from textinfer.models.batches import from_matrix, to_matrix
from textinfer.models.encoder import VECTOR_BATCH_ROWS, Encoder
from textinfer.models.sharing import ship_package
from textinfer.models.tokenizer import Tokenizer
from textinfer.models.topic_head import TopicHead
from textinfer.sources.files import scratch_table

logger = logging.getLogger(__name__)

# Cap the task count: each task shuffles one full matrix, however few rows it processed.
MAX_AGGREGATION_TASKS = 10_000

MIN_SHRINKAGE = 0.1
TEMPERATURES = tuple(2 ** (step / 2) for step in range(-1, 9))

# Avoids division by zero for topics with no examples, and a singular covariance for identical ones.
_EPSILON = 1e-9


def _sum_matrices(
    df: DataFrame, matrix_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the square matrix computed for each batch, first per partition and then by matrix row."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            matrix_fn(batch.slice(start, VECTOR_BATCH_ROWS))
            for batch in batches
            for start in range(0, len(batch), VECTOR_BATCH_ROWS)
        )
        if isinstance(partial_sum, np.ndarray):
            row_indices = pa.array(range(len(partial_sum)), pa.int32())
            yield pa.record_batch(
                {"place": row_indices, "sums": from_matrix(partial_sum, row_indices)}
            )

    ship_package(df.sparkSession)
    summed_rows = (
        df.coalesce(MAX_AGGREGATION_TASKS)
        .mapInArrow(sum_partition, "place int, sums array<double>")
        .groupBy("place")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias(
                "sums"
            )
        )
        .toArrow()
        .sort_by("place")["sums"]
        .combine_chunks()
    )
    return to_matrix(summed_rows, len(summed_rows))


def _fit_linear_discriminant(
    moments: np.ndarray, num_topics: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit LDA weights and biases from summed outer products of [one-hot topic, hidden state]."""
    class_counts = np.diag(moments)[:num_topics] + _EPSILON
    class_sums = moments[:num_topics, num_topics:]
    gram_matrix = moments[num_topics:, num_topics:]
    num_examples = class_counts.sum()
    num_features = len(gram_matrix)
    means = class_sums / class_counts[:, None]
    covariance = (gram_matrix - means.T @ class_sums) / num_examples
    # Shrink more when there are few examples per dimension, as the covariance estimate is noisier.
    shrinkage = max(num_features / (num_features + num_examples), MIN_SHRINKAGE)
    shrinkage_target = np.eye(num_features) * (
        np.trace(covariance) / num_features + _EPSILON
    )
    weights = np.linalg.solve(
        (1 - shrinkage) * covariance + shrinkage * shrinkage_target, means.T
    ).T
    return (
        weights,
        np.log(class_counts / num_examples) - (weights * means).sum(axis=1) / 2,
    )


def _find_best_temperature(logits_df: DataFrame) -> float:
    """Return the temperature that minimizes the log loss of ``logits`` against ``target``."""
    loss_exprs = (
        f"avg(ln(aggregate(gaps, 0D, (total, gap) -> total + exp(gap / {t}))) - gaps[target] / {t})"
        for t in map(literal, TEMPERATURES)
    )
    shifted_logits_expr = (
        "transform(logits, logit -> logit - array_max(logits)) AS gaps"
    )
    return TEMPERATURES[
        np.argmin(
            logits_df.selectExpr("target", shifted_logits_expr)
            .selectExpr(*loss_exprs)
            .first()
        )
    ]


def train_head(
    labelled_df: DataFrame,
    tokenizer: Tokenizer,
    encoder: Encoder,
    classes: ClassList = TWEET_CLASSES,
) -> TopicHead:
    """Train a topic head on the ``text`` and ``labelled_topic`` columns."""
    broadcast_tokens = encoder.share_tokens()
    length = encoder.length
    num_topics = len(classes.topics)
    plain_tokenizer = tokenizer.plain()

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        pooled_states = broadcast_tokens.value.pool(
            *plain_tokenizer.tensors(batch["text"], length)
        )
        features = np.hstack(
            [np.eye(num_topics)[batch["target"].to_numpy()], pooled_states]
        )
        return features.T @ features

    target_expr = (
        f"int(array_position({literal(classes.topics)}, labelled_topic)) - 1 AS target"
    )
    prepared_df = (
        labelled_df.selectExpr("text", target_expr)
        .filter("text IS NOT NULL AND target >= 0")
        .withColumn("text", tokenizer.prepared("text"))
    )
    with scratch_table(prepared_df) as examples_df:
        moments = _sum_matrices(examples_df, compute_moments)
        if not moments.size:
            logger.warning(
                "no labelled examples; the head finds all topics equally likely"
            )
            return TopicHead(
                classes, np.zeros((num_topics, encoder.width)), np.zeros(num_topics)
            )
        weights, bias = _fit_linear_discriminant(moments, num_topics)
        logits = encoder.project_text("text", plain_tokenizer, weights, bias)
        temperature = _find_best_temperature(examples_df.withColumn("logits", logits))
    return TopicHead(classes, weights / temperature, bias / temperature)


def assign_splits(tweets_df: DataFrame, test_every: int = 5) -> DataFrame:
    """Add ``role``: unlabelled, test if the id is divisible by ``test_every``, otherwise train."""
    split_expr = f"""CASE WHEN labelled_topic IS NULL THEN 'unlabelled'
                    WHEN tweet_id % {test_every} = 0 THEN 'test'
                    ELSE 'train' END"""
    return tweets_df.withColumn("role", F.expr(split_expr))


def accuracy_by_split(predictions_df: DataFrame) -> DataFrame:
    """Compute accuracy and mean confidence for the train and test splits."""
    return (
        predictions_df.filter("labelled_topic IS NOT NULL")
        .groupBy("role")
        .agg(
            F.expr("count(*) AS tweets"),
            F.expr("avg(int(predicted_topic = labelled_topic)) AS accuracy"),
            F.expr("avg(confidence) AS mean_confidence"),
        )
    )

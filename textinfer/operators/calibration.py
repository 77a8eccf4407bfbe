"""Platt scaling (Platt, 1999) to calibrate the topic model's narrow-range scores as probabilities.

Each topic gets a logistic curve with a unit ridge penalty. The curves are fitted by Newton's
method: a single aggregation over the labelled rows computes the next step for all topics.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from textinfer.functions.sql import (
    parse_exprs,
    identifier,
    literal,
    struct_array_literal,
)
from textinfer.functions.topics import TWEET_CLASSES, ClassList
from textinfer.functions.vectors import sigmoid
from textinfer.sources.files import scratch_table

CURVES_SCHEMA = (
    "topic string, examples bigint, positives bigint, slope double, intercept double, "
    "log_loss double"
)

# Floating-point sums vary slightly with task order, so ignore relative loss increases this small.
_LOSS_TOLERANCE = 1e-10


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the maximum number of passes."""


def _rescale_score(score: str) -> str:
    """Return SQL that centers a score at 0.5 and scales it to percentage points."""
    return f"(100 * ({score} - 0.5D))"


@dataclass
class _CurveFitState:
    """Optimizer state for a topic's slope and intercept. Each pass evaluates ``point + step``."""

    point: np.ndarray = field(default_factory=lambda: np.zeros(2))
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    objective: float = np.inf
    examples: int = 0
    positives: int = 0
    log_loss: float | None = None

    def advance(self, stats: Row) -> None:
        candidate = self.point + self.step
        objective = stats.loss + candidate @ candidate / 2
        if not objective <= self.objective * (1 + _LOSS_TOLERANCE):
            self.step = self.step / 2
            return
        gradient = np.array(stats.gradient) + candidate
        self.step = -np.linalg.solve(np.array(stats.hessian) + np.eye(2), gradient)
        self.point, self.objective = candidate, objective
        self.examples, self.positives = stats.examples, stats.positives
        self.log_loss = stats.loss / stats.examples


def _aggregate_loss_and_derivatives(
    labelled_df: DataFrame, curves: dict[str, _CurveFitState], classes: ClassList
) -> list[Row]:
    """Collect one row per topic with the total loss, gradient and Hessian."""
    topic_examples = struct_array_literal(
        {
            "topic": literal(topic),
            "x": _rescale_score(identifier(classes.columns[topic])),
            "y": f"int(labelled_topic = {literal(topic)})",
        }
        for topic in curves
    )
    params = literal([(curve.point + curve.step).tolist() for curve in curves.values()])
    return (
        labelled_df.selectExpr(f"posexplode({topic_examples}) AS (place, example)")
        .selectExpr(
            "example.*", f"{params}[place][0] * example.x + {params}[place][1] AS z"
        )
        .selectExpr("*", f"{sigmoid('z')} AS p")
        .groupBy("topic")
        .agg(
            *parse_exprs(
                "count(*) AS examples",
                "sum(y) AS positives",
                "sum(greatest(z, 0) - y * z + log1p(exp(-abs(z)))) AS loss",
                "array(sum((p - y) * x), sum(p - y)) AS gradient",
                """array(array(sum(p * (1 - p) * x * x), sum(p * (1 - p) * x)),
                         array(sum(p * (1 - p) * x), sum(p * (1 - p)))) AS hessian""",
            )
        )
        .collect()
    )


def fit_calibration_curves(
    labelled_df: DataFrame,
    classes: ClassList = TWEET_CLASSES,
    tolerance: float = 1e-9,
    max_passes: int = 100,
) -> DataFrame:
    """Fit and return one curve per topic from scored rows that all have a ``labelled_topic``."""
    curves = {topic: _CurveFitState() for topic in classes.topics}
    with scratch_table(
        labelled_df.select("labelled_topic", *classes.quoted_columns)
    ) as staged_df:
        examples_df = staged_df.dropna()
        for _ in range(max_passes):
            for stats in _aggregate_loss_and_derivatives(examples_df, curves, classes):
                curves[stats.topic].advance(stats)
            if all(np.abs(curve.step).max() < tolerance for curve in curves.values()):
                break
        else:
            raise ConvergenceError(
                f"calibration did not converge in {max_passes} passes"
            )
    rows = [
        {
            "topic": topic,
            "examples": curve.examples,
            "positives": curve.positives,
            "slope": curve.point[0] + curve.step[0],
            "intercept": curve.point[1] + curve.step[1],
            "log_loss": curve.log_loss,
        }
        for topic, curve in curves.items()
    ]
    return labelled_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows), CURVES_SCHEMA
    )


def apply_calibration_curves(
    scored_df: DataFrame, curves_df: DataFrame, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Append ``<score column>_probability`` per topic, using ``fit_calibration_curves`` output."""
    rows = curves_df.take(len(classes.topics) + 1)
    curves = {row.topic: row for row in rows}
    if len(rows) > len(curves) or curves.keys() != set(classes.topics):
        raise ValueError(f"need exactly one curve for each of {classes.topics}")
    probability_exprs = []
    for topic, column in classes.columns.items():
        slope = literal(curves[topic].slope)
        intercept = literal(curves[topic].intercept)
        logit = f"{slope} * {_rescale_score(identifier(column))} + {intercept}"
        probability_exprs.append(
            f"{sigmoid(logit)} AS {identifier(f'{column}_probability')}"
        )
    return scored_df.selectExpr("*", *probability_exprs)

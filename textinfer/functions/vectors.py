"""Individual layers of the topic model, as SQL expressions over array columns."""

import math
from collections.abc import Sequence

from textinfer.functions.sql import let, literal, record

# Taylor coefficients of (Φ(t) - 1/2) / t in powers of t², where Φ is the standard normal
# CDF. They are accurate to double precision for |t| <= 1, which covers the range of tanh.
NORMAL_CDF_SERIES = tuple(
    (-1) ** n / (2**n * math.factorial(n) * (2 * n + 1) * math.sqrt(2 * math.pi))
    for n in range(14)
)


def pool_first_token(hidden_states: str) -> str:
    """Return the first token's hidden state, which represents the whole text."""
    return f"get({hidden_states}, 0)"


def dense_layer(
    vector: str, weights: Sequence[Sequence[float]], bias: Sequence[float]
) -> str:
    """Apply a dense layer; null if the vector has the wrong size or a null or non-finite element.

    Intended for layers with few outputs. ``Encoder.apply_head`` is faster for a wide layer.
    """
    input_dim = len(weights[0])
    all_finite = "forall(inputs, input -> abs(input) < double('inf'))"
    products = "zip_with(inputs, coefficients, (input, weight) -> input * weight)"
    output = f"aggregate({products}, {literal(bias)}[place], (total, product) -> total + product)"
    outputs = f"transform({literal(weights)}, (coefficients, place) -> {output})"
    return let(
        "inputs",
        vector,
        f"if(array_size(inputs) = {input_dim} AND {all_finite}, {outputs}, NULL)",
    )


def tanh_gelu(vector: str) -> str:
    """Apply tanh followed by the exact GELU element-wise: t · Φ(t) with t = tanh(element)."""
    coefficients = literal(NORMAL_CDF_SERIES[::-1])
    cdf = f"0.5D + t * aggregate({coefficients}, 0D, (total, term) -> total * t * t + term)"
    return f"transform(transform({vector}, element -> tanh(element)), t -> t * ({cdf}))"


def sigmoid(value: str) -> str:
    """Compute the logistic function in double precision, returning null for NaN."""
    return f"nanvl(1 / (1 + exp(-double({value}))), NULL)"


def sigmoid_scores(vector: str) -> str:
    """Apply the sigmoid element-wise, without thresholding or normalizing across elements."""
    return f"transform({vector}, element -> {sigmoid('element')})"


def label_scores(vector: str, labels: Sequence[str]) -> str:
    """Map the leading elements to struct fields named by ``labels``, dropping the rest.

    A duplicate label takes the value at its last index that is within the vector's bounds.
    """
    fields: dict[str, str] = {}
    for index, label in enumerate(labels):
        fallback = fields.get(label, "NULL")
        fields[label] = f"if(array_size(scores) > {index}, scores[{index}], {fallback})"
    return let("scores", vector, record(fields))

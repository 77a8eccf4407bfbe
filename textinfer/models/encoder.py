"""Text encoder: token embeddings, first-token pooling and a dense head.

A token's hidden state is its embedding plus the mean embedding of all unmasked tokens. The first
token's hidden state passes through a dense layer, tanh and GELU.

Pooling and the dense layer are both linear, so the layer is folded into the embedding table once
instead of being applied to every text. Scoring six classes then sums 6 values per token, not 768.
"""

import functools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textinfer.functions.sql import literal
from textinfer.functions.vectors import NORMAL_CDF_SERIES
from textinfer.models.batches import to_list_array, batch_udf, from_matrix, to_matrix
from textinfer.models.sharing import SharedHandle, share_table
from textinfer.models.signature import Field, Signature
from textinfer.models.store import Manifest, read_manifest, save_model
from textinfer.models.tokenizer import Tokenizer

INPUT_LENGTH = 64

WEIGHTS_SCHEMA = "tensor string, row_index bigint, weights array<float>"

# Batch sizes by output per row: a few scores, a full-width vector, or one vector per token.
SCORE_BATCH_ROWS = 5000
VECTOR_BATCH_ROWS = 1024
STATE_BATCH_ROWS = 64

# Process wide matrices in blocks of about this many values, so each block fits in the CPU cache.
_BLOCK_VALUES = 24_000


def input_fields(length: int = INPUT_LENGTH) -> tuple[Field, Field]:
    """Return the signature fields for the encoder's two input tensors."""
    return Field("input_ids", "array<int>", length), Field(
        "attention_mask", "array<int>", length
    )


def _block_slices(num_rows: int, width: int) -> list[slice]:
    step = max(1, _BLOCK_VALUES // max(width, 32))
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def activate(outputs: np.ndarray) -> np.ndarray:
    """Apply tanh followed by the exact GELU."""
    result = np.empty(outputs.shape)
    for block in _block_slices(*outputs.shape):
        t = np.tanh(outputs[block])
        squared, series = t * t, np.zeros(t.shape)
        for coefficient in reversed(NORMAL_CDF_SERIES):
            series += coefficient
            series *= squared
        result[block] = t / 2 + series
    return result


class TokenEmbeddings:
    """An embedding table with one row per token id, and a bias added after pooling."""

    def __init__(self, embeddings: np.ndarray, bias: np.ndarray | float = 0.0) -> None:
        # Append a zero row for masked positions to look up.
        self.rows = np.vstack([embeddings, np.zeros(embeddings.shape[1])])
        self.bias = bias

    def sound_rows(
        self, id_lists: pa.Array, masks: pa.Array, length: int
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Validate a batch of input tensors.

        Return each row's index among the valid rows (null if invalid), followed by the id and
        mask matrices of the valid rows.
        """
        length_ok = pc.and_(
            *(pc.equal(pc.list_value_length(a), length) for a in (id_lists, masks))
        )
        is_valid = length_ok.fill_null(False).to_numpy(zero_copy_only=False)
        ids, mask = (
            lists.filter(is_valid)
            .flatten()
            .fill_null(-1)
            .to_numpy()
            .reshape(-1, length)
            for lists in (id_lists, masks)
        )
        in_range = (ids >= 0) & (ids < len(self.rows) - 1) & (mask >= 0)
        values_ok = in_range.all(axis=1) & (mask.max(axis=1) == 1)
        is_valid[np.flatnonzero(is_valid)] = values_ok
        return (
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid),
            ids[values_ok],
            mask[values_ok] == 1,
        )

    def mean(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the mean embedding of each text's unmasked tokens.

        Embeddings are summed in position order, so a text's result does not depend on its batch.
        """
        padding_index = len(self.rows) - 1
        if np.any((ids < 0) | (ids >= padding_index)):
            raise ValueError(f"ids must fit the encoder's {padding_index} token rows")
        total = np.zeros((len(ids), self.rows.shape[1]))
        lookup_ids = np.where(mask, ids, padding_index)
        for block in _block_slices(*total.shape):
            for ids_at_position in lookup_ids[block].T:
                total[block] += self.rows.take(ids_at_position, axis=0)
        total /= mask.sum(axis=1, keepdims=True)
        return total

    def pool(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return self.rows[ids[:, 0]] + self.mean(ids, mask) + self.bias


def _load_tensor(weights: pa.Table, name: str) -> np.ndarray:
    rows = weights.filter(pc.field("tensor") == name).sort_by("row_index")
    if not rows.num_rows or not np.array_equal(
        rows["row_index"], np.arange(rows.num_rows)
    ):
        raise ValueError(f"tensor {name!r} must have rows numbered from 0 without gaps")
    values = rows["weights"].combine_chunks()
    return to_matrix(values, len(values[0])).astype(np.float64)


def _load_token_embeddings(weights: pa.Table) -> TokenEmbeddings:
    return TokenEmbeddings(_load_tensor(weights, "token"))


def _load_dense_layer(weights: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    dense = _load_tensor(weights, "dense")
    return dense, _load_tensor(weights, "bias")[0, : len(dense)]


def fold_layer(
    weights: pa.Table, layer: tuple[np.ndarray, np.ndarray] | None = None
) -> TokenEmbeddings:
    """Fold a linear layer, by default the encoder's dense layer, into the token embeddings."""
    matrix, bias = layer or _load_dense_layer(weights)
    return TokenEmbeddings(_load_tensor(weights, "token") @ matrix.T, bias)


@dataclass(frozen=True)
class Encoder:
    """A text encoder backed by a DataFrame of weights.

    ``weights`` has one row per matrix row of the ``token``, ``dense`` and ``bias`` tensors. If
    ``outputs`` is set, only that many leading elements of the output vector are computed.
    """

    KIND = "encoder"

    weights: DataFrame
    length: int = INPUT_LENGTH
    outputs: int | None = None

    @classmethod
    def from_table(cls, model_weights: DataFrame, model_uri: str) -> "Encoder":
        return cls(
            model_weights.filter(f"model_uri = {literal(model_uri)}").drop("model_uri")
        )

    @functools.cached_property
    def width(self) -> int:
        """The dimension of a hidden state."""
        return self.weights.selectExpr("array_size(weights)").first()[0]

    @functools.cached_property
    def signature(self) -> Signature:
        num_outputs = self.weights.filter("tensor = 'dense'").count()
        if not num_outputs:
            raise ValueError("the encoder has no dense layer")
        return Signature(
            input_fields(self.length), (Field("vector", "array<double>", num_outputs),)
        )

    @functools.cached_property
    def vocabulary_size(self) -> int:
        return self.weights.filter("tensor = 'token'").count()

    def save(
        self, spark: SparkSession, path: str, signature: Signature | None = None
    ) -> None:
        manifest = Manifest(self.KIND, signature or self.signature)
        save_model(spark, path, manifest, self.weights.write.parquet)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        manifest = read_manifest(spark, path, cls.KIND)
        weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{path}/{manifest.folder}")
        return cls(weights, manifest.signature.inputs[0].length)

    @functools.cached_property
    def _folded(self) -> SharedHandle:
        if self.outputs is None:
            return share_table(self.weights, fold_layer)
        pruned_df = self.weights.filter(
            f"tensor != 'dense' OR row_index < {self.outputs}"
        )
        return share_table(pruned_df, fold_layer)

    def leading_layer(self, outputs: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and biases of the dense layer's first ``outputs`` units."""
        layer_df = self.weights.filter(
            f"tensor IN ('dense', 'bias') AND row_index < {outputs}"
        )
        return _load_dense_layer(layer_df.toArrow())

    def share_tokens(self) -> SharedHandle:
        """Distribute the raw token embeddings, which pool to the first token's hidden state."""
        return share_table(
            self.weights.filter("tensor = 'token'"), _load_token_embeddings
        )

    def predict(self, ids: str = "input_ids", mask: str = "attention_mask") -> Column:
        """Return the output vector for each row, or null if its input tensors are invalid."""
        embeddings, length = self._folded, self.length

        def embed_tensors(id_lists: pa.Array, masks: pa.Array) -> pa.Array:
            valid_indices, token_ids, token_mask = embeddings.value.sound_rows(
                id_lists, masks, length
            )
            return from_matrix(
                activate(embeddings.value.pool(token_ids, token_mask)), valid_indices
            )

        embed_udf = batch_udf(
            embed_tensors, "array<double>", VECTOR_BATCH_ROWS, wide=True
        )
        return embed_udf(F.expr(ids), F.expr(mask))

    def embed_text(self, text: str, tokenizer: Tokenizer) -> Column:
        """Tokenize a text and return its output vector."""
        return self._pool_text(
            text, tokenizer, self._folded, activate, wide=self.outputs is None
        )

    def project_text(
        self, text: str, tokenizer: Tokenizer, matrix: np.ndarray, bias: np.ndarray
    ) -> Column:
        """Apply the given linear layer, instead of the encoder's head, to a text's pooled state."""
        fold = functools.partial(fold_layer, layer=(matrix, bias))
        embeddings = share_table(self.weights.filter("tensor = 'token'"), fold)
        return self._pool_text(text, tokenizer, embeddings, np.asarray, wide=False)

    def _pool_text(
        self,
        text: str,
        tokenizer: Tokenizer,
        embeddings: SharedHandle,
        activation: Callable[[np.ndarray], np.ndarray],
        wide: bool,
    ) -> Column:
        length = self.length

        def encode_text(texts: pa.Array) -> pa.Array:
            return from_matrix(
                activation(embeddings.value.pool(*tokenizer.tensors(texts, length))),
                texts,
            )

        batch_size = VECTOR_BATCH_ROWS if wide else SCORE_BATCH_ROWS
        return batch_udf(encode_text, "array<double>", batch_size, wide=wide)(
            tokenizer.prepared(text)
        )

    def token_states(
        self, ids: str = "input_ids", mask: str = "attention_mask"
    ) -> Column:
        """Return the position, id and hidden state of the first token and every unmasked token.

        Rows with invalid input tensors yield null.
        """
        embeddings = self.share_tokens()
        length = self.length

        def encode_tokens(id_lists: pa.Array, masks: pa.Array) -> pa.Array:
            valid_indices, token_ids, token_mask = embeddings.value.sound_rows(
                id_lists, masks, length
            )
            selected = token_mask | (np.arange(length) == 0)
            rows, positions = np.nonzero(selected)
            states = (
                embeddings.value.rows[token_ids[selected]]
                + embeddings.value.mean(token_ids, token_mask)[rows]
            )
            selected_ids = pa.array(token_ids[selected])
            records = pa.StructArray.from_arrays(
                [
                    positions.astype(np.int32),
                    selected_ids,
                    from_matrix(states, selected_ids),
                ],
                names=["position", "input_id", "state"],
            )
            return to_list_array(records, selected.sum(axis=1)).take(valid_indices)

        result_type = (
            "array<struct<position: int, input_id: int, state: array<double>>>"
        )
        encode_udf = batch_udf(encode_tokens, result_type, STATE_BATCH_ROWS, wide=True)
        return encode_udf(F.expr(ids), F.expr(mask))

    def apply_head(self, vector: str) -> Column:
        """Apply the dense head to a pooled state, returning ``dense_output`` and ``activated``.

        Both fields are null unless the state has the expected length and only finite values.
        """
        layer = share_table(self.weights.filter("tensor != 'token'"), _load_dense_layer)

        def dense_head(vectors: pa.Array) -> pa.Array:
            matrix, bias = layer.value
            width = matrix.shape[1]
            full_width = pc.if_else(
                pc.equal(pc.list_value_length(vectors), width), vectors, None
            )
            states = (
                full_width.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            )
            is_finite = np.isfinite(states).all(axis=1)
            is_valid = full_width.is_valid().to_numpy(zero_copy_only=False)
            is_valid[np.flatnonzero(is_valid)] = is_finite
            inputs = pc.if_else(is_valid, vectors, None)
            outputs = states[is_finite] @ matrix.T + bias
            return pa.StructArray.from_arrays(
                [from_matrix(outputs, inputs), from_matrix(activate(outputs), inputs)],
                names=["dense_output", "activated"],
            )

        result_type = "struct<dense_output: array<double>, activated: array<double>>"
        return batch_udf(dense_head, result_type, VECTOR_BATCH_ROWS, wide=True)(
            F.expr(vector)
        )

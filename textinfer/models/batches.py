"""Running a function over Arrow batches, and converting those batches to and from numpy."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from textinfer.models.sharing import ship_package


def batch_udf(
    function: Callable[..., pa.Array],
    result_type: str | DataType,
    max_rows: int = 10_000,
    *,
    wide: bool = False,
) -> Callable[..., Column]:
    """A column function that maps one Arrow array per argument to one array of results.

    ``function`` gets at most ``max_rows`` rows at a time. Results that are ``wide``, far larger
    than their inputs, are sent back slice by slice; such a column needs a worker of its own.
    """
    ship_package(SparkSession.active())

    def results(columns: Sequence[pa.Array]) -> Iterator[pa.Array]:
        for start in range(0, len(columns[0]), max_rows):
            yield function(*(column.slice(start, max_rows) for column in columns))

    def together(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(results(columns))

    def one_by_one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from results(batch if isinstance(batch, tuple) else [batch])

    wrapper = one_by_one if wide else together
    wrapper.__name__ = function.__name__
    return F.arrow_udf(wrapper, result_type)


def split_words(texts: pa.Array, limit: int | None = None) -> pa.ListArray:
    """The words of each text, or those inside a window of ``limit``. A null text has none."""
    trimmed = pc.utf8_trim_whitespace(texts.cast(pa.string()))
    with_words = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    words = pc.utf8_split_whitespace(with_words, max_splits=limit)
    if limit is not None:
        words = pc.list_slice(words, 0, limit)
    return to_list_array(words.flatten(), list_sizes(words))


def list_sizes(lists: pa.Array) -> np.ndarray:
    """The length of each list, with 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(
    values: pa.Array | np.ndarray, sizes: np.ndarray, nulls: pa.Array | None = None
) -> pa.ListArray:
    """Cut flat values into consecutive lists of the given sizes."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=nulls)


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """The non-null lists as the rows of a matrix."""
    present = lists.drop_null()
    if np.any(list_sizes(present) != width):
        raise ValueError(f"expected arrays of {width} values")
    return present.flatten().to_numpy().reshape(len(present), width)


def from_matrix(matrix: np.ndarray, inputs: pa.Array) -> pa.ListArray:
    """One list per input: null for a null input, otherwise the next row of the matrix."""
    present = inputs.is_valid().to_numpy(zero_copy_only=False)
    return to_list_array(
        matrix.reshape(-1), present * matrix.shape[1], inputs.is_null()
    )

"""Skew-resistant detection of duplicate keys.

Each task flags the duplicates it sees locally. Only its first occurrence of a hot key is shuffled
unsalted, to be matched with those of other tasks; later occurrences get a per-batch salt.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

REPEAT_KEY_SCHEMA = "key bigint, salt int, repeated boolean"


def sort_deterministically(df: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task produces the same batches and salts."""
    return df.sortWithinPartitions(df.columns)


def compute_slice_salt(batch: pa.RecordBatch) -> np.int32:
    """Return a nonzero salt derived from the batch's document IDs."""
    return np.int32(
        xxhash.xxh32_intdigest(batch["doc_id"].to_numpy().tobytes()) >> 1 | 1
    )


class RepeatedKeyCache:
    """Per-task cache of the keys that were repeated in the previous batch."""

    def __init__(self) -> None:
        self._busy: list[pa.RecordBatch] = []

    def first_occurrences(
        self, rows: pa.RecordBatch
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the index (negative if cached) and row of each ``key``'s first known occurrence."""
        combined = pa.concat_batches([*self._busy, rows])
        n_cached = len(combined) - len(rows)
        codes = combined["key"].dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        first_indices = np.flatnonzero(is_first)[codes[n_cached:]]
        self._busy = [combined.take(np.unique(first_indices[~is_first[n_cached:]]))]
        return first_indices - n_cached, combined.take(first_indices)

    def salted(self, keys: np.ndarray, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return the ``REPEAT_KEY_SCHEMA`` columns for the 64-bit keys of one batch."""
        keys = keys.view(np.int64)
        first_indices, _ = self.first_occurrences(pa.record_batch({"key": keys}))
        is_duplicate = first_indices != np.arange(len(keys))
        repeated = is_duplicate.copy()
        repeated[first_indices[is_duplicate & (first_indices >= 0)]] = True
        return [keys, is_duplicate * compute_slice_salt(batch), repeated]


def filter_repeated_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose key occurs more than once. Requires the ``REPEAT_KEY_SCHEMA`` columns."""
    is_repeated_expr = "repeated OR count(*) OVER (PARTITION BY key, salt) > 1 AS again"
    return (
        df.selectExpr("*", is_repeated_expr)
        .filter("again")
        .drop("salt", "repeated", "again")
    )

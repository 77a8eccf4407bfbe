"""Size-aware helpers for repartitioning, broadcast joins and salting."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from textinfer.functions.sql import identifier, literal

MEGABYTE = 1024 * 1024

# Typical size of a Parquet row group, the smallest unit that a scan can assign to a task.
ROW_GROUP_BYTES = 128 * MEGABYTE

MAX_BROADCAST_JOIN_BYTES = 10 * MEGABYTE
MAX_BROADCAST_KEY_BYTES = 32 * MEGABYTE
MAX_LISTED_KEYS = 1000
ROWS_PER_SALT = 500
MAX_SALTS = 50_000

# A key outside the 10,000 most frequent has under 0.01% of the rows, so it is not salted.
MAX_SALTED_KEYS = 10_000


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources from file metadata alone.

    A source of unknown size is treated as larger than any limit.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def _value_size_expr(value: str, data_type: DataType) -> str:
    """Return SQL estimating a value's memory size: eight bytes plus any variable-length payload."""
    match data_type:
        case StringType() | BinaryType():
            payload_size = f"octet_length({value})"
        case ArrayType(elementType=NumericType()):
            payload_size = f"8L * array_size({value})"
        case ArrayType(elementType=element_type):
            payload_size = f"aggregate({value}, 0L, (n, item) -> n + {_value_size_expr('item', element_type)})"
        case StructType():
            field_sizes = (
                _value_size_expr(f"{value}.{identifier(f.name)}", f.dataType)
                for f in data_type
            )
            payload_size = " + ".join(field_sizes)
        case MapType():
            payload_size = f"octet_length(string({value}))"
        case _:
            return "8L"
    return f"(8L + coalesce({payload_size}, 0))"


def fits_in_bytes(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the rows, once decompressed and decoded, fit within ``max_bytes``."""
    row_size_expr = " + ".join(
        _value_size_expr(identifier(field.name), field.dataType) for field in df.schema
    )
    input_df = df.coalesce(1) if estimate_input_bytes(df) <= max_bytes else df
    return input_df.selectExpr(
        f"coalesce(sum({row_size_expr}), 0) <= {max_bytes}"
    ).collect()[0][0]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame across all cores if its scan would leave some idle.

    A few small files can take minutes of model inference. Large inputs are returned unchanged, so
    this never adds a shuffle at scale.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_input_bytes(df) >= num_cores * ROW_GROUP_BYTES
        or len(df.inputFiles()) >= num_cores
    ):
        return df
    return df.repartition(num_cores)


@dataclass(frozen=True)
class Reach:
    """The ``partitions`` and keys of a stored table that an incoming batch affects."""

    partitions: list
    keys: DataFrame
    scan_filter: Column
    can_broadcast: bool

    @classmethod
    def of(cls, batch_df: DataFrame, key: str, partition_col: str) -> "Reach":
        """Profile a batch in one aggregation.

        ``partition_col`` must have low cardinality, such as a date.
        """
        keys_df = batch_df.select(key)
        key_bytes = F.expr(
            f"sum({_value_size_expr(identifier(key), keys_df.schema[0].dataType)})"
        )
        stats_df = batch_df.agg(
            F.collect_set(partition_col),
            F.count(key),
            key_bytes,
            F.min(key),
            F.max(key),
        )
        partitions, key_count, key_bytes, min_key, max_key = stats_df.first()
        if key_count <= MAX_LISTED_KEYS:
            in_list = (
                ", ".join(literal(row[0]) for row in keys_df.dropna().collect())
                or "NULL"
            )
            return cls(
                partitions, keys_df, F.expr(f"{identifier(key)} IN ({in_list})"), False
            )
        range_filter = F.col(key).between(min_key, max_key)
        return cls(
            partitions, keys_df, range_filter, key_bytes <= MAX_BROADCAST_KEY_BYTES
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prune rows that cannot match the batch, before a join.

        Small key sets are pushed down as an IN list and larger ones as a range, so the scan skips
        most of a file that is sorted by key. If the keys are small enough to broadcast, a semi
        join leaves only matching rows to shuffle.
        """
        filtered_df = df.filter(self.scan_filter)
        if self.can_broadcast:
            return filtered_df.join(
                F.broadcast(self.keys), self.keys.columns, "left_semi"
            )
        return filtered_df


def _prepare_join_keys(df: DataFrame, key: str) -> DataFrame:
    """Select the join keys, hinted for a broadcast join if small, else a shuffle hash join."""
    keys_df = df.select(key)
    if fits_in_bytes(keys_df, MAX_BROADCAST_KEY_BYTES):
        return F.broadcast(keys_df)
    return keys_df.distinct().hint("shuffle_hash")


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``other_df``, shuffling only if its keys can't be broadcast."""
    return df.join(_prepare_join_keys(other_df, key), key, "left_semi")


def prefilter_by_keys(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Filter like ``semi_join`` if the keys can be broadcast; otherwise return ``df`` unchanged."""
    keys_df = other_df.select(key)
    if fits_in_bytes(keys_df, MAX_BROADCAST_KEY_BYTES):
        return df.join(F.broadcast(keys_df), key, "left_semi")
    return df


def anti_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is in ``other_df``, shuffling only if its keys can't be broadcast."""
    return df.join(_prepare_join_keys(other_df, key), key, "left_anti")


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    row_id_col: str,
    how: str = "inner",
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_JOIN_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with one row per key.

    A small dimension is broadcast. Otherwise rows are counted per key and hot keys are salted:
    their fact rows are hashed on ``row_id_col`` into buckets of about ``rows_per_salt`` rows (more
    for keys capped at ``MAX_SALTS``), and the dimension row is replicated once per bucket.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    if estimate_input_bytes(dim_df) <= max_broadcast_bytes and fits_in_bytes(
        dim_df, max_broadcast_bytes
    ):
        return fact_df.join(F.broadcast(dim_df), key, how)
    hot_keys = (
        fact_df.groupBy(key)
        .agg(F.expr("count(*) AS _rows"))
        .filter(f"_rows > {rows_per_salt}")
        .orderBy(F.desc("_rows"), key)
        .limit(MAX_SALTED_KEYS)
        .select(
            key,
            F.expr(f"int(least(ceil(_rows / {rows_per_salt}), {MAX_SALTS})) AS _salts"),
        )
        .toArrow()
    )
    if not hot_keys.num_rows:
        return fact_df.join(dim_df, key, how)
    hot_keys_df = F.broadcast(fact_df.sparkSession.createDataFrame(hot_keys))

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys_df, key, "left")
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_salts")
        )

    fact_salt_expr = (
        f"int(pmod(xxhash64({identifier(row_id_col)}), coalesce(_salts, 1)))"
    )
    dim_salt_expr = "explode(sequence(0, coalesce(_salts, 1) - 1))"
    joined_df = with_salt(fact_df, fact_salt_expr).join(
        with_salt(dim_df, dim_salt_expr), [key, "_salt"], how
    )
    return joined_df.drop("_salt")

"""Prepare model examples by attaching labels and building shuffled mini-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.functions.sql import identifier
from textinfer.functions.topics import TWEET_CLASSES, ClassList

# Examples are ranked within 2**16 hash-range shards to spread the sort evenly across tasks.
SHARD_BITS = 16


def get_latest_labels(
    labels: DataFrame, key: str, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Return each key's latest ``label`` that is a valid class index. Ties go to the lowest."""
    return (
        labels.filter(f"label >= 0 AND label < {len(classes.names)}")
        .groupBy(key)
        .agg(F.expr("max_by(label, struct(labeled_at, -label)) AS label"))
    )


def attach_labels(
    df: DataFrame,
    labels: DataFrame | None,
    key: str,
    default: int = 0,
    classes: ClassList = TWEET_CLASSES,
) -> DataFrame:
    """Append ``labels`` and ``has_label``, using ``default`` for unlabelled rows."""
    if labels is None:
        return df.selectExpr("*", f"{default}L AS labels", "false AS has_label")
    latest_df = get_latest_labels(labels, key, classes).withColumnRenamed(
        "label", "_label"
    )
    return df.join(latest_df, key, "left").selectExpr(
        "* EXCEPT (_label)",
        f"coalesce(_label, {default}L) AS labels",
        "_label IS NOT NULL AS has_label",
    )


def attach_topics(
    df: DataFrame,
    labels: DataFrame,
    key: str,
    how: str,
    classes: ClassList = TWEET_CLASSES,
) -> DataFrame:
    """Append the annotated topic as ``labelled_topic``. An inner join drops unlabelled rows."""
    topics_df = get_latest_labels(labels, key, classes).selectExpr(
        identifier(key), f"{classes.topic_of('label')} AS labelled_topic"
    )
    return df.join(topics_df, key, how)


def shuffle_batches(
    df: DataFrame, key: str, batch_size: int = 1, seed: int = 0, epochs: int = 1
) -> DataFrame:
    """Assign rows with a unique ``key`` to mini-batches, reshuffling for each epoch.

    Appends ``epoch``, ``batch_id``, ``slot`` and the number of ``batches``. Only the last batch of
    an epoch may be partial. Rows are ordered by a hash of the seed, epoch and key. A row's position
    is its rank within its hash-range shard plus the row count of all preceding shards, which avoids
    a global sort and is deterministic across retries.
    """
    if batch_size < 1 or epochs < 1:
        raise ValueError("batch_size and epochs must be at least 1")
    hashed_df = (
        df.selectExpr("*", f"explode(sequence(0, {epochs - 1})) AS epoch")
        .selectExpr("*", f"xxhash64({seed}L, epoch, {identifier(key)}) AS _draw")
        .selectExpr("*", f"shiftright(_draw, {64 - SHARD_BITS}) AS _shard")
    )
    shard_offsets_df = (
        hashed_df.groupBy("epoch", "_shard")
        .count()
        .selectExpr(
            "epoch",
            "_shard",
            "sum(count) OVER (PARTITION BY epoch ORDER BY _shard) - count AS _before",
            "sum(count) OVER (PARTITION BY epoch) AS _examples",
        )
    )
    rank = f"row_number() OVER (PARTITION BY epoch, _shard ORDER BY _draw, {identifier(key)})"
    return (
        hashed_df.join(shard_offsets_df.hint("shuffle_hash"), ["epoch", "_shard"])
        .selectExpr("*", f"_before + {rank} - 1 AS _place")
        .selectExpr(
            "* EXCEPT (_draw, _shard, _before, _examples, _place)",
            f"_place DIV {batch_size} AS batch_id",
            f"int(_place % {batch_size}) AS slot",
            f"(_examples + {batch_size - 1}) DIV {batch_size} AS batches",
        )
    )

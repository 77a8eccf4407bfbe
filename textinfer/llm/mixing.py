"""Weighted mixing of data sources, implemented in pure Spark SQL.

Each source's documents are shuffled and packed into contiguous blocks of a fixed number of words.
Every block sampled from a source is assigned a random output shard, so per-shard counts are
multinomial while totals stay exact. A source's slots are numbered across shards, mapped to block
indexes by a keyed permutation per epoch, and joined to the blocks by index. All randomness comes
from seeded hashes, so reruns and retries are deterministic. Only document sizes are shuffled until
the text is requested.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textinfer.functions.sql import parse_exprs, let, literal
from textinfer.llm.tables import column, materialize_result
from textinfer.llm.words import NOT_SPACE
from textinfer.partitioning import repartition_if_small

# The sources table is ranked in a single task and broadcast, so larger inputs are rejected.
MAX_SOURCES = 100_000

_WORD_PATTERN = literal(f"{NOT_SPACE}+")
_SHUFFLE_ROUNDS = 24
_DRAWS_PER_ROW = 10_000
_SLOTS_PER_TASK = 1_000_000


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Return a column that looks up each source's weight by name, defaulting to 0."""
    cases = (
        f"WHEN source <=> {literal(name)} THEN {float(w)}D"
        for name, w in weights.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 0D END")


def round_robin_weights(*weights: float) -> Column:
    """Return a column that cycles through the given weights in source order."""
    return F.expr(f"{literal(weights)}[source_no % {len(weights)}]")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    renamed = F.broadcast(sources.withColumnRenamed("source", "name"))
    return df.join(renamed, F.expr("source <=> name")).drop("name")


def _compute_source_targets(
    totals: DataFrame, weight: Column, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate the volume by weight, redistributing any excess over a source's cap.

    Sources are exhausted in order of their cap-to-weight ratio. Assuming all sources before a given
    one are exhausted yields a candidate rate in words per unit weight; the maximum is the true rate.
    """
    source_index = F.expr("row_number() OVER (ORDER BY source NULLS LAST) - 1")
    window_spec = "ORDER BY try_divide(cap, weight), source_no ROWS BETWEEN"
    allocated = (
        f"sum(cap) OVER ({window_spec} UNBOUNDED PRECEDING AND CURRENT ROW) - cap"
    )
    remaining_weight = (
        f"sum(weight) OVER ({window_spec} CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    rate = f"try_divide({literal(float(volume))} * sum(source_size) OVER () - ({allocated}), {remaining_weight})"
    return (
        totals.withColumn("source_no", source_index)
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "cap",
            F.expr(f"if(weight > 0, {literal(float(max_epochs))} * source_size, 0)"),
        )
        .withColumn("rate", F.expr(rate))
        .withColumn("target", F.expr("least(cap, weight * max(rate) OVER ())"))
        .withColumn("quota", F.expr("least(bigint(round(target)), floor(cap))"))
        .drop("cap", "rate")
    )


def _pack_into_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return one row per block a document overlaps, with its ``start`` offset in the source.

    Offsets use a two-level prefix sum, each level about the square root of the document count.
    """
    sort_key = f"xxhash64({seed}, doc_id)"
    docs = _join_sources(sizes.filter("size > 0"), sources).selectExpr(
        "doc_id", "size", "source_no", f"pmod({sort_key}, ceil(sqrt(n_docs))) AS lane"
    )
    bucket_start = (
        "sum(words) OVER (PARTITION BY source_no ORDER BY lane) - words AS lane_start"
    )
    buckets = docs.groupBy("source_no", "lane").agg(F.sum("size").alias("words"))
    offset_in_bucket = f"sum(size) OVER (PARTITION BY source_no, lane ORDER BY {sort_key}, doc_id) - size"
    blocks = f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    return (
        docs.join(buckets.selectExpr("*", bucket_start), ["source_no", "lane"])
        .selectExpr(
            "source_no", "doc_id", "size", f"lane_start + {offset_in_bucket} AS start"
        )
        .selectExpr("*", f"explode({blocks}) AS block")
    )


def permute_index(index: str, size: str, key: str) -> str:
    """Build SQL for a keyed swap-or-not permutation of 0 to ``size - 1`` (Hoang et al., 2012)."""
    partner = f"pmod(shiftright(xxhash64({key}, step), 1) - x, {size})"
    swap = f"if(xxhash64({key}, step, greatest(x, {partner})) < 0, {partner}, x)"
    return f"aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), (x, step) -> {swap})"


def _slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return ``shard, slot, source_no, epoch, block, length`` for every block in the mix.

    A source's partial block comes last in each epoch, and its final draw is truncated to its quota.
    """
    blocks_per_epoch = f"((source_size + {block_words - 1}) div {block_words})"
    remainder_blocks = f"(quota % source_size + {block_words - 1}) div {block_words}"
    active_sources = sources.filter("quota > 0").selectExpr(
        "source_no",
        "source_size",
        "quota",
        f"xxhash64({seed}, source) AS source_key",
        f"(quota div source_size) * {blocks_per_epoch} + {remainder_blocks} AS n_draws",
    )
    total_draws = active_sources.agg(F.sum("n_draws")).first()[0] or 1
    n_shards = math.ceil(total_draws / shard_blocks)
    n_partitions = max(
        total_draws // _SLOTS_PER_TASK,
        sources.sparkSession.sparkContext.defaultParallelism,
    )

    draws = (
        f"explode(sequence(base, least(base + {_DRAWS_PER_ROW}, n_draws) - 1)) AS draw"
    )
    shard_counts = (
        active_sources.selectExpr(
            "*", f"explode(sequence(0, n_draws - 1, {_DRAWS_PER_ROW})) AS base"
        )
        .repartition(n_partitions, "source_no", "base")
        .selectExpr("*", draws)
        .groupBy(
            *active_sources.columns,
            F.expr(f"pmod(xxhash64(source_key, draw), {n_shards}) AS shard"),
        )
        .count()
    )
    full_blocks = f"(source_size div {block_words})"
    permuted_index = permute_index("turn", full_blocks, "source_key, epoch")
    remaining_words = (
        f"least(source_size, quota - epoch * source_size) - turn * {block_words}"
    )
    shard_window = (
        "PARTITION BY shard ORDER BY xxhash64(draw, source_key), source_no, draw"
    )
    return (
        shard_counts.selectExpr(
            "*", "sum(count) OVER (PARTITION BY source_no ORDER BY shard) AS drawn"
        )
        .repartition(n_partitions, "shard")
        .selectExpr("*", "explode(sequence(drawn - count, drawn - 1)) AS draw")
        .selectExpr(
            "*",
            f"draw div {blocks_per_epoch} AS epoch",
            f"draw % {blocks_per_epoch} AS turn",
        )
        .selectExpr(
            "shard",
            f"row_number() OVER ({shard_window}) - 1 AS slot",
            "source_no",
            "epoch",
            f"if(turn < {full_blocks}, {permuted_index}, turn) AS block",
            f"least({remaining_words}, {block_words}) AS length",
        )
    )


@dataclass(frozen=True)
class Mixture:
    """A mixing plan. ``sources`` holds each source's size, weight and target.

    ``pieces`` maps document spans to blocks: ``n_words`` words of ``doc_id``, starting at
    ``first_word``, are placed at ``offset`` in ``slot`` of ``shard`` during the given ``epoch``.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source``; ``taken`` includes repeats."""
        sampled_words = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        joined = _join_sources(self.sizes, self.sources).join(
            sampled_words, "doc_id", "left"
        )
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def texts(self) -> DataFrame:
        """Return the pieces with ``source`` and ``text``, shuffling and splitting each document once."""
        pieces_by_doc = self.pieces.groupBy("doc_id").agg(
            F.collect_list(F.struct("*")).alias("pieces")
        )
        is_first = "row_number() OVER (PARTITION BY doc_id ORDER BY version) = 1"
        joined = self.docs.join(pieces_by_doc.hint("merge"), "doc_id").withColumn(
            "chosen", F.expr(is_first)
        )
        piece_text = (
            "array_join(slice(words, int(p.first_word + 1), int(p.n_words)), ' ')"
        )
        pieces_with_text = let(
            "words",
            f"regexp_extract_all(text, {_WORD_PATTERN}, 0)",
            f"transform(pieces, p -> struct(p AS piece, {piece_text} AS text))",
        )
        exploded = joined.filter("chosen").selectExpr(
            "source", f"inline({pieces_with_text})"
        )
        return exploded.select("piece.*", "source", "text")

    def blocks(self) -> DataFrame:
        """Return ``shard, slot, source, n_words, doc_ids, text``, joining documents with line feeds."""
        parts = "sort_array(collect_list(struct(offset, doc_id, text))) AS parts"
        grouped = self.texts().repartition("shard").groupBy("shard", "slot", "source")
        return grouped.agg(*parse_exprs("sum(n_words) AS n_words", parts)).select(
            "shard",
            "slot",
            "source",
            "n_words",
            F.col("parts.doc_id").alias("doc_ids"),
            F.array_join("parts.text", "\n").alias("text"),
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 16_384,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``volume`` times the total word count, in shards of about ``shard_blocks`` blocks.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no``, for example
    ``pow("source_size", 0.5)``. ``source_no`` is the zero-based source index in code point order,
    nulls last. Null and negative weights are treated as 0. No word is sampled more than
    ``ceil(max_epochs)`` times, and a source's shortfall is redistributed to the others by weight.
    Each source contributes its target, rounded to a whole word.

    Words are split on ASCII whitespace, and a text may span any number of blocks. Null and blank
    texts have size 0, and a null source is treated like any other. Rows with a null ID are dropped,
    and rows that share an ID are deduplicated deterministically.
    """
    if min(block_words, shard_blocks) < 1 or min(volume, max_epochs) < 0:
        raise ValueError(
            "block and shard sizes must be positive, and amounts not negative"
        )
    rows = docs.select(
        column(key).cast("bigint").alias("doc_id"),
        column(source).cast("string").alias("source"),
        column(text).cast("string").alias("text"),
    )
    rows = rows.filter("doc_id IS NOT NULL").selectExpr(
        "*", "xxhash64(source, text) AS version"
    )
    with_sizes = repartition_if_small(rows).selectExpr(
        "*", f"bigint(nvl(regexp_count(text, {_WORD_PATTERN}), 0)) AS size"
    )
    deduplicated = with_sizes.groupBy("doc_id").agg(
        F.expr("min(struct(version, source, size)) AS row")
    )
    sizes = materialize_result(
        deduplicated.select("doc_id", "row.source", "row.size"), "mix-sizes"
    )

    totals = sizes.groupBy("source").agg(
        *parse_exprs("sum(size) AS source_size", "count(*) AS n_docs")
    )
    if totals.count() > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources")
    sources = materialize_result(
        _compute_source_targets(totals, weight, volume, max_epochs), "mix-sources"
    )

    # Force a sort-merge join: Spark would estimate slots from the small sources table and broadcast it.
    slots = _slots(sources, block_words, shard_blocks, seed).hint("merge")
    block_start = f"block * {block_words}"
    piece_start = f"greatest(start, {block_start})"
    piece_end = f"least(start + size, {block_start} + length)"
    pieces = slots.join(
        _pack_into_blocks(sizes, sources, block_words, seed), ["source_no", "block"]
    )
    pieces = pieces.filter(f"{piece_start} < {piece_end}").selectExpr(
        "shard",
        "slot",
        f"{piece_start} - {block_start} AS offset",
        "epoch",
        "doc_id",
        f"{piece_start} - start AS first_word",
        f"{piece_end} - {piece_start} AS n_words",
    )
    return Mixture(rows, sizes, sources, pieces)

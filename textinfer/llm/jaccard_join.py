"""Exact Jaccard similarity join on word shingles, using parity sketches.

1. Documents with identical shingle sets form an equivalence class, represented by its minimum id.
2. Blocks of each sketch serve as blocking keys within a size band. Unique keys are pruned first,
   then each document's most frequent keys, as far as the pigeonhole principle allows. This removes
   boilerplate from the join without losing any similar pair.
3. Documents that still share a key form a candidate group, which is split into task-sized tiles.
   Within a tile, pairs are pruned by Hamming distance and the rest are verified on their actual words.

Connected components can skip pairs that are already connected, so a large group of near-duplicates
takes linear time. Only documents that share most of their text but fall below the threshold require
pairwise comparison, tile by tile.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.functions.sql import parse_exprs, literal
from textinfer.llm import repeats
from textinfer.llm.components import connected_components
from textinfer.llm.parity_sketch import (
    BAND_BITS,
    JaccardSimilarity,
    symmetric_difference_lower_bound,
)
from textinfer.llm.tables import (
    Columns,
    Workspace,
    ddl_to_arrow_schema,
    select_id_and_text,
    salted_join,
    materialize_result,
    map_slices,
    scratch_space,
)
from textinfer.partitioning import repartition_if_small, semi_join

# Approximate limits on documents and shingles per chunk. A tile compares two chunks of a group.
CHUNK_DOCS = 500
CHUNK_SHINGLES = 200_000

_PAIRS_SCHEMA = "doc_id bigint, other_id bigint, similarity double"


def _digest_shingle_sets(batch: pa.RecordBatch, measure: JaccardSimilarity) -> Columns:
    shingle_sets = measure.hashed_sets(batch["text"])
    digests = [
        xxhash.xxh3_128_digest(shingle_sets.hashes[start:end])
        for start, end in pairwise(shingle_sets.bounds)
    ]
    return [batch["doc_id"], shingle_sets.sizes, digests]


def _generate_blocking_keys(
    batch: pa.RecordBatch, measure: JaccardSimilarity, memory: repeats.RepeatedKeyCache
) -> Columns:
    keys, doc_indices = measure.keys(measure.hashed_sets(batch["text"]))
    return [*memory.salted(keys, batch), batch["doc_id"].take(doc_indices)]


def _assign_equivalence_classes(
    texts: DataFrame, measure: JaccardSimilarity, workspace: Workspace
) -> DataFrame:
    """Return ``doc_id, n_shingles, class_id``. Each document with no shingles gets its own class."""
    compute_digests = partial(_digest_shingle_sets, measure=measure)
    schema = "doc_id bigint, n_shingles bigint, digest binary"
    digests = workspace.store(
        map_slices(repartition_if_small(texts), compute_digests, schema)
    )
    min_ids = (
        digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    joined = salted_join(digests, min_ids, "digest", how="left")
    return joined.selectExpr(
        "doc_id", "n_shingles", "coalesce(first, doc_id) AS class_id"
    )


def _chunks(docs: str, shingles: str) -> str:
    """Build a SQL expression for the number of chunks, given total document and shingle counts."""
    chunks_by_shingles = f"least({shingles} / {CHUNK_SHINGLES}, {docs} / 2)"
    return f"int(ceil(greatest({docs} / {CHUNK_DOCS}, {chunks_by_shingles})))"


def _build_candidate_groups(
    texts: DataFrame,
    classes: DataFrame,
    measure: JaccardSimilarity,
    workspace: Workspace,
) -> DataFrame:
    """Return ``group, chunks, doc_id, n_shingles``, where any two similar classes share a group.

    Keys with the same minimum document id are merged into one group, so near-duplicates, which share
    most of their keys, are compared only a few times instead of once per key.
    """
    sorted_texts = repeats.sort_deterministically(repartition_if_small(texts))
    schema = f"{repeats.REPEAT_KEY_SCHEMA}, doc_id bigint"
    generate_keys = partial(
        _generate_blocking_keys, measure=measure, memory=repeats.RepeatedKeyCache()
    )
    keys = map_slices(sorted_texts, generate_keys, schema)
    band = f"int(key & {(1 << BAND_BITS) - 1})"
    max_pruned_keys = f"{literal(measure.spare_keys.tolist())}[{band}]"
    shared_keys = workspace.store(
        repeats.filter_repeated_keys(keys)
        .join(classes.filter("doc_id = class_id").hint("merge"), "doc_id")
        .withColumn("n_keys", F.expr(f"count(*) OVER (PARTITION BY doc_id, {band})"))
        .filter(f"n_keys > {max_pruned_keys}")
        .select("key", "doc_id", "n_shingles")
    )
    key_counts = shared_keys.groupBy("key").agg(
        *parse_exprs("count(*) AS n_docs", "min(doc_id) AS group")
    )
    frequency_window = f"PARTITION BY doc_id, {band} ORDER BY n_docs DESC, key"
    members = workspace.store(
        salted_join(shared_keys, key_counts.filter("n_docs > 1"), "key")
        .withColumn("place", F.expr(f"row_number() OVER ({frequency_window})"))
        .filter(f"place > {max_pruned_keys}")
        .select("group", "doc_id", "n_shingles")
        .distinct()
    )
    chunks_expr = f"{_chunks('count(*)', 'sum(n_shingles)')} AS chunks"
    group_sizes = members.groupBy("group").agg(
        *parse_exprs("count(*) AS n_docs", chunks_expr)
    )
    return workspace.store(
        salted_join(members, group_sizes.filter("n_docs > 1").drop("n_docs"), "group")
    )


def _links(
    tile: pa.Table, measure: JaccardSimilarity, labels: np.ndarray
) -> Iterator[tuple]:
    """Yield a tile's similar row pairs and their similarity, skipping pairs whose current labels match."""
    texts = tile["text"].combine_chunks()
    chunk_ids = tile["chunk"].to_numpy()
    hashed_sets = measure.hashed_sets(texts)
    all_rows = np.arange(len(tile))
    sizes = hashed_sets.sizes
    width = measure.width(hashed_sets.sizes.max())
    sketches = hashed_sets.sketch(all_rows, np.full(len(tile), width))[0].reshape(
        -1, width
    )
    left_rows, right_rows = (
        all_rows[chunk_ids == tile[side][0].as_py()] for side in ("low", "high")
    )
    is_same_chunk = tile["low"][0] == tile["high"][0]
    shingle_cache: dict[int, set] = {}
    for row in left_rows:
        candidates = right_rows[right_rows > row] if is_same_chunk else right_rows
        candidates = candidates[labels[candidates] != labels[row]]
        distances = symmetric_difference_lower_bound(
            sketches[row], sketches[candidates]
        )
        for other in candidates[
            measure.allows(sizes[row] + sizes[candidates], distances)
        ]:
            if labels[other] == labels[row]:
                continue
            for uncached_row in {row, other} - shingle_cache.keys():
                shingle_cache[uncached_row] = measure.exact_set(
                    texts[uncached_row].as_py()
                )
            total_size = len(shingle_cache[row]) + len(shingle_cache[other])
            overlap = len(shingle_cache[row] & shingle_cache[other])
            if overlap and measure.allows(total_size, total_size - 2 * overlap):
                yield row, other, overlap / (total_size - overlap)


def _find_tile_components(tile: pa.Table, measure: JaccardSimilarity) -> Columns:
    """Map each label to the minimum label connected to it in the tile, omitting unchanged labels."""
    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    for row, other, _ in _links(tile, measure, labels):
        min_label, max_label = sorted((labels[row], labels[other]))
        labels[labels == max_label] = min_label
    return [initial_labels[initial_labels != labels], labels[initial_labels != labels]]


def _find_tile_pairs(tile: pa.Table, measure: JaccardSimilarity) -> Columns:
    ids = tile["label"].to_numpy()
    pairs = [
        (*sorted((ids[a], ids[b])), similarity)
        for a, b, similarity in _links(tile, measure, ids)
    ]
    return [[pair[field] for pair in pairs] for field in range(3)]


def _compare_tiles(
    tiles: DataFrame, texts: DataFrame, compare: Callable, fields: str
) -> DataFrame:
    """Join tile members to their texts and apply ``compare`` to each ``group, low, high`` tile."""
    schema = ddl_to_arrow_schema(fields)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return pa.table(compare(tile), schema=schema)

    tiles_with_text = tiles.join(texts.hint("merge"), "doc_id").selectExpr(
        "group", "low", "high", "chunk", "label", "binary(text) AS text"
    )
    return tiles_with_text.groupBy("group", "low", "high").applyInArrow(
        compare_tile, fields
    )


def _build_single_chunk_tiles(groups: DataFrame) -> DataFrame:
    """Build one tile per chunk. Large groups are hash-partitioned twice so their chunks overlap."""
    replicated = groups.withColumn(
        "cut", F.expr("explode(sequence(0, if(chunks > 1, 1, 0)))")
    )
    chunk = F.expr("cut * chunks + pmod(xxhash64(doc_id, group, cut), chunks)")
    return replicated.withColumns(
        {"label": F.col("doc_id"), "chunk": chunk, "low": chunk, "high": chunk}
    )


def _build_chunk_pair_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair of group members, except pairs where both are ``settled``."""
    count_exprs = (
        f"{_chunks(f'count_if({condition})', f'sum(if({condition}, n_shingles, 0))')} AS {alias}"
        for condition, alias in (
            ("NOT settled", "open_chunks"),
            ("settled", "settled_chunks"),
        )
    )
    chunk_counts = (
        members.groupBy("group")
        .agg(*parse_exprs(*count_exprs))
        .filter("open_chunks > 0")
    )
    bucket = "pmod(xxhash64(doc_id), if(settled, settled_chunks, open_chunks))"
    chunk_pairs = salted_join(members, chunk_counts, "group").selectExpr(
        "*",
        f"if(settled, open_chunks, 0) + {bucket} AS chunk",
        "explode(sequence(0, open_chunks + if(settled, 0, settled_chunks) - 1)) AS partner",
    )
    return chunk_pairs.selectExpr(
        "*", "least(chunk, partner) low", "greatest(chunk, partner) high"
    )


def _flag_largest_component(
    groups: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return members of multi-component groups, flagging the largest component as ``settled``."""
    labelled = groups.join(components, "doc_id", "left")
    labelled = workspace.store(
        labelled.withColumn("label", F.coalesce("component_id", "doc_id"))
    )
    agg_exprs = parse_exprs(
        "max(struct(count, label)).label AS largest", "count(*) AS n_labels"
    )
    group_stats = (
        labelled.groupBy("group", "label").count().groupBy("group").agg(*agg_exprs)
    )
    members = salted_join(labelled, group_stats.filter("n_labels > 1"), "group")
    return workspace.store(members.withColumn("settled", F.expr("label = largest")))


def find_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, n_shingles, component_id, class_id`` per row.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its set
    of ``shingle_words``-word shingles; a shorter document is a single shingle. Two documents match
    if their Jaccard similarity is at least ``threshold``, using exact arithmetic. ``component_id`` is
    the minimum id in the connected component, and ``class_id`` the minimum id with an identical set.

    Texts may be of any length. Null or blank texts have no shingles and no matches. Rows with a null
    id are dropped. Rows that share an id are treated as one document, and all of them are returned.
    """
    measure = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = select_id_and_text(docs, key, text)
    with scratch_space(docs.sparkSession) as workspace:
        classes = workspace.store(
            _assign_equivalence_classes(texts, measure, workspace)
        )
        groups = _build_candidate_groups(texts, classes, measure, workspace)
        find_edges = partial(
            _compare_tiles,
            texts=workspace.store(semi_join(texts, groups, "doc_id")),
            compare=partial(_find_tile_components, measure=measure),
            fields="doc_id bigint, component_id bigint",
        )
        components = connected_components(
            find_edges(_build_single_chunk_tiles(groups)), workspace
        )
        if not (large_groups := groups.filter("chunks > 1")).isEmpty():
            tiles = _build_chunk_pair_tiles(
                _flag_largest_component(large_groups, components, workspace)
            )
            components = connected_components(
                components.unionByName(find_edges(tiles)), workspace
            )
        class_components = components.withColumnRenamed("doc_id", "class_id")
        result = salted_join(
            classes, class_components, "class_id", how="left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, class_id) AS component_id",
            "class_id",
        )
        return materialize_result(result, "near-duplicates")


class SimilarPairs(NamedTuple):
    """``classes`` holds ``doc_id, n_shingles, class_id``; ``pairs`` holds pairs of similar class ids."""

    classes: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, as ``doc_id < other_id`` and ``similarity``.

    Matching follows the same rules as ``find_near_duplicates``. Prefer that function for
    deduplication, since the number of pairs in a near-duplicate group is quadratic in its size.
    """
    measure = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = select_id_and_text(docs, key, text)
    with scratch_space(docs.sparkSession) as workspace:
        classes = materialize_result(
            _assign_equivalence_classes(texts, measure, workspace), "shingle-classes"
        )
        groups = _build_candidate_groups(texts, classes, measure, workspace)
        tiles = _build_chunk_pair_tiles(
            groups.selectExpr("*", "doc_id AS label", "false AS settled")
        )
        compare = partial(_find_tile_pairs, measure=measure)
        pairs = _compare_tiles(
            tiles, semi_join(texts, groups, "doc_id"), compare, _PAIRS_SCHEMA
        )
        return SimilarPairs(
            classes, materialize_result(pairs.distinct(), "similar-pairs")
        )

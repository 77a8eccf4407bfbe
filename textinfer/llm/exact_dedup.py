"""Whitespace-insensitive exact deduplication with an incrementally maintained index.

The index keeps one cuckoo filter per shard of live digests. A filter miss means the text is new,
so its content needs no further comparison. Hits are verified against the content stored for that
digest, so neither a false positive nor a hash collision can merge different texts.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from textinfer.functions.sql import parse_exprs
from textinfer.llm.cuckoo import CuckooFilter
from textinfer.llm.tables import (
    Columns,
    Workspace,
    column,
    empty_table,
    select_id_and_text,
    salted_join,
    materialize_result,
    map_slices,
    scratch_space,
)
from textinfer.models.sharing import ship_package
from textinfer.partitioning import lookup_join, anti_join
from textinfer.session import work_folder

DIGESTS_PER_SHARD = 500_000

_WHITE_SPACE = b" \t\n\v\f\r"

# An entry is a distinct text, keyed by its SHA-256 followed by the id of one source document.
_DIGEST_EXPR = "substr(entry, 1, 32)"
_MEMBERS_SCHEMA = "doc_id bigint, n_chars int, entry binary"
_ENTRIES_SCHEMA = "entry binary, content binary, shard int"
_FILTERS_SCHEMA = "shard int, slots binary"


class _ContentHasher:
    """Assigns each row an entry id, omitting content already seen in this or the previous batch.

    Rows that carry content are candidate entries, flagged by ``is_offer``.
    """

    def __init__(self) -> None:
        self._recent: dict[bytes, bytes] = {}

    def digest_slice(self, batch: pa.RecordBatch) -> Columns:
        previous, self._recent = self._recent, {}
        entries, contents = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            content = (text or b"").translate(None, _WHITE_SPACE)
            cached_entry = self._recent.get(content) or previous.get(content)
            entry = cached_entry or hashlib.sha256(content).digest() + doc_id.to_bytes(
                8, signed=True
            )
            self._recent[content] = entry
            entries.append(entry)
            contents.append(None if cached_entry else content)
        is_candidate = [content is not None for content in contents]
        return [batch["doc_id"], batch["n_chars"], entries, contents, is_candidate]


def _load_filter(rows: pa.Table) -> CuckooFilter:
    return (
        CuckooFilter(rows["slots"][0].as_py())
        if len(rows)
        else CuckooFilter.holding([])
    )


def _serialize_filter(shard: pa.Scalar, cuckoo_filter: CuckooFilter | None) -> pa.Table:
    slots = pa.array(
        [None if cuckoo_filter is None else bytes(cuckoo_filter)], pa.binary()
    )
    return pa.table({"shard": pa.array([shard]), "slots": slots})


def _probe_shard(offers: pa.Table, stored: pa.Table) -> pa.Table:
    """Return the digests that hit the stored filter or a filter of earlier digests in this load."""
    stored_filter = _load_filter(stored)
    incoming_filter = CuckooFilter.holding([])
    hits, misses = set(), []
    for digest in offers["digest"].to_pylist():
        if digest in stored_filter or digest in incoming_filter:
            hits.add(digest)
            continue
        misses.append(digest)
        if not incoming_filter.add(digest):
            incoming_filter = CuckooFilter.holding(misses)
    return pa.table({"digest": pa.array(sorted(hits), pa.binary())})


def _add_to_shard(key: tuple[pa.Scalar], added: pa.Table, stored: pa.Table) -> pa.Table:
    """Add digests to a shard's filter. The returned ``slots`` is null on overflow."""
    shard_filter = _load_filter(stored)
    return _serialize_filter(
        key[0],
        (
            shard_filter
            if all(map(shard_filter.add, added["digest"].to_pylist()))
            else None
        ),
    )


def _remove_from_shard(
    key: tuple[pa.Scalar], removed: pa.Table, stored: pa.Table
) -> pa.Table:
    shard_filter = _load_filter(stored)
    for digest in removed["digest"].to_pylist():
        shard_filter.remove(digest)
    return _serialize_filter(key[0], shard_filter)


def _build_shard(key: tuple[pa.Scalar], live: pa.Table) -> pa.Table:
    return _serialize_filter(key[0], CuckooFilter.holding(live["digest"].to_pylist()))


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of a corpus's live documents, grouped by text. Updates return a new index.

    ``members`` has one row per document, ``entries`` one per distinct text, and ``filters`` one per
    shard. Intermediate tables are written to ``work``; ``save`` persists the index separately.
    """

    work: Workspace
    shards: int
    members: DataFrame
    entries: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, work: Workspace | None = None) -> Self:
        tables = (
            empty_table(spark, schema)
            for schema in (_MEMBERS_SCHEMA, _ENTRIES_SCHEMA, _FILTERS_SCHEMA)
        )
        return cls(work or Workspace(work_folder(spark, "digest-index")), 1, *tables)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, work: Workspace | None = None
    ) -> Self:
        ship_package(spark)
        return cls(
            work or Workspace(work_folder(spark, "digest-index")),
            spark.read.parquet(f"{path}/layout").first().shards,
            spark.read.schema(_MEMBERS_SCHEMA).parquet(f"{path}/members"),
            spark.read.schema(_ENTRIES_SCHEMA).parquet(f"{path}/entries"),
            spark.read.schema(_FILTERS_SCHEMA).parquet(f"{path}/filters"),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory.

        Entries are partitioned by shard, so inserts read content only from shards with filter hits.
        """
        self.members.write.parquet(f"{path}/members")
        self.entries.repartition("shard").write.partitionBy("shard").parquet(
            f"{path}/entries"
        )
        self.filters.write.parquet(f"{path}/filters")
        layout = self.members.sparkSession.sql(f"SELECT {self.shards} AS shards")
        layout.write.parquet(f"{path}/layout")

    def _with_shard(self, df: DataFrame, digest: str = _DIGEST_EXPR) -> DataFrame:
        return df.withColumn(
            "shard", F.expr(f"int(pmod(xxhash64({digest}), {self.shards}))")
        )

    def _digests_by_shard(self, entries: DataFrame) -> GroupedData:
        digests = self._with_shard(entries).selectExpr(
            "shard", f"{_DIGEST_EXPR} AS digest"
        )
        return digests.groupBy("shard")

    def _against_filters(
        self, entries: DataFrame, func: Callable, fields: str
    ) -> DataFrame:
        cogrouped = self._digests_by_shard(entries).cogroup(
            self.filters.groupBy("shard")
        )
        return self.work.store(cogrouped.applyInArrow(func, fields))

    def _built_from(self, entries: DataFrame) -> DataFrame:
        return self.work.store(
            self._digests_by_shard(entries).applyInArrow(_build_shard, _FILTERS_SCHEMA)
        )

    def _with_room_for(self, num_new: int) -> Self:
        """Reshard the index if adding ``num_new`` entries would make shards too large for a task."""
        spark = self.entries.sparkSession
        num_entries = self.entries.count()
        required_shards = math.ceil((num_entries + num_new) / DIGESTS_PER_SHARD)
        if num_entries and required_shards <= self.shards:
            return self
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        resharded = replace(
            self, shards=max(2 * required_shards - 1, shuffle_partitions)
        )
        filters = (
            resharded._built_from(self.entries)
            if num_entries
            else empty_table(spark, _FILTERS_SCHEMA)
        )
        return replace(
            resharded, entries=resharded._with_shard(self.entries), filters=filters
        )

    def _verify(
        self, offers: DataFrame, hits: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Verify filter hits by comparing content.

        Returns a mapping from each hit candidate to its canonical entry, and the new entries.
        """
        hit_shards = (
            self._with_shard(hits, "digest").agg(F.collect_set("shard")).first()[0]
        )
        existing = self.entries.filter(F.col("shard").isin(hit_shards))
        texts = existing.selectExpr("entry", "content", "false AS is_new").unionByName(
            offers.selectExpr("entry", "content", "true AS is_new")
        )
        texts = texts.withColumn("digest", F.expr(_DIGEST_EXPR))
        hit_entries = self.work.store(lookup_join(texts, hits, "digest", "entry"))
        canonical_col = F.min(
            F.struct("is_new", F.col("entry").alias("original"))
        ).alias("oldest")
        canonical = hit_entries.groupBy("digest", F.col("content").alias("same")).agg(
            canonical_col
        )
        canonical = self.work.store(canonical.select("digest", "same", "oldest.*"))
        matched = salted_join(
            hit_entries.filter("is_new").drop("is_new"), canonical, "digest", "entry"
        )
        return (
            matched.filter("content = same").select("entry", "original").distinct(),
            canonical.filter("is_new").selectExpr(
                "original AS entry", "same AS content"
            ),
        )

    def insert(
        self, docs: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> Self:
        """Add documents. To replace one, delete it first."""
        texts = select_id_and_text(docs, key, text)
        texts = texts.withColumn("n_chars", F.expr("coalesce(length(text), 0)"))
        schema = f"{_MEMBERS_SCHEMA}, content binary, is_offer boolean"
        hashed = self.work.store(
            map_slices(texts, _ContentHasher().digest_slice, schema)
        )
        candidates = hashed.filter("is_offer").selectExpr(
            "entry", "content", f"{_DIGEST_EXPR} AS digest"
        )
        index = self._with_room_for(candidates.count())
        hits = index._against_filters(candidates, _probe_shard, "digest binary")
        matches, unmatched = index._verify(candidates, hits)

        resolved = salted_join(hashed.drop("content"), matches, "entry", how="left")
        members = resolved.selectExpr(
            "doc_id", "n_chars", "coalesce(original, entry) AS entry"
        )
        new_entries = (
            anti_join(candidates, hits, "digest").drop("digest").unionByName(unmatched)
        )
        entries = index.entries.unionByName(index._with_shard(new_entries))
        filters = index._against_filters(new_entries, _add_to_shard, _FILTERS_SCHEMA)
        if (
            overflowed_shards := filters.filter("slots IS NULL")
            .agg(F.collect_set("shard"))
            .first()[0]
        ):
            rebuilt_filters = index._built_from(
                entries.filter(F.col("shard").isin(overflowed_shards))
            )
            filters = filters.filter("slots IS NOT NULL").unionByName(rebuilt_filters)
        members = index.members.unionByName(self.work.store(members))
        return replace(index, members=members, entries=entries, filters=filters)

    def delete(self, doc_ids: DataFrame, *, key: str = "doc_id") -> Self:
        """Remove documents and any entries left unreferenced. Unknown ids are ignored."""
        ids_to_delete = doc_ids.select(column(key).cast("bigint").alias("doc_id"))
        members = self.work.store(anti_join(self.members, ids_to_delete, "doc_id"))
        referenced = members.select("entry").distinct()
        orphaned = self.work.store(
            self.entries.select("entry").join(referenced, "entry", "left_anti")
        )
        return replace(
            self,
            members=members,
            entries=anti_join(self.entries, orphaned, "entry"),
            filters=self._against_filters(
                orphaned, _remove_from_shard, _FILTERS_SCHEMA
            ),
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every live document."""
        keep_id_expr = "min(struct(-n_chars, doc_id)).doc_id AS keep_id"
        group_stats = self.members.groupBy("entry").agg(
            *parse_exprs(keep_id_expr, "count(*) AS group_size")
        )
        return salted_join(self.members, group_stats, "entry").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id = keep_id AS kept",
            f"lower(hex({_DIGEST_EXPR})) AS text_sha256",
        )


def find_exact_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs``.

    Texts are duplicates if they are identical after removing ASCII whitespace, and the digest is
    computed on that normalized form. Null is treated as empty, and there is no length limit. Each
    group keeps the text with the most code points, breaking ties by smallest id. Rows with a null
    id are dropped. Repeated input rows are counted and returned once per occurrence.
    """
    with scratch_space(docs.sparkSession) as workspace:
        index = DigestIndex.empty(docs.sparkSession, workspace).insert(
            docs, key=key, text=text
        )
        return materialize_result(index.groups(), "exact-copies")

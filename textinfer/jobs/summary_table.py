"""Incrementally maintain a table of summaries as articles and models change."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textinfer.functions.sql import literal
from textinfer.functions.text import digest
from textinfer.jobs.summaries import load_registered_summarizer
from textinfer.models.summarizer import Summarizer
from textinfer.operators.inference import summarize
from textinfer.operators.revisions import (
    articles_to_updates,
    get_current_articles,
    get_first_arrivals,
    get_latest_updates,
)
from textinfer.partitioning import (
    MEGABYTE,
    Reach,
    estimate_input_bytes,
    repartition_if_small,
    semi_join,
    anti_join,
)
from textinfer.sources.tables import read_table
from textinfer.sources.versioned import VersionedTable

SCHEMA = """id string, update_id bigint, edited_at timestamp_ntz, withdrawn boolean,
    document_digest binary, previous_version int, model_version int, words_read int,
    generated_summary string"""

# By default, a new table gets one bucket per this many bytes of its initial load.
LOAD_BYTES_PER_BUCKET = 4096 * MEGABYTE
MIN_BUCKETS, MAX_BUCKETS = 8, 32_768


class SummaryTable:
    """A merge-on-read table with one row per article and atomic, idempotent writes.

    Rows are hash-bucketed and sorted by id. An update reads only the affected buckets and appends
    its rows as a numbered revision, which ``compact`` later merges with the existing rows.

    A withdrawn article leaves a tombstone, so a late-arriving older edit cannot restore it.
    ``previous_version`` is the model version whose summary was replaced after a promotion.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self.storage = VersionedTable(
            spark, path, f"{SCHEMA}, revision int, bucket int", "bucket"
        )
        self._buckets = buckets

    def read(self) -> DataFrame:
        """Return the latest row for each article, including tombstones."""
        return self._newest(self.storage.read())

    def current(self) -> DataFrame:
        return self.read().filter("NOT withdrawn")

    def add_articles(self, articles: DataFrame, model: Summarizer) -> None:
        """Summarize and insert articles that are not yet in the table."""
        self._append_missing(articles_to_updates(articles), model)

    def append_new(self, updates: DataFrame, model: Summarizer) -> None:
        """Summarize and insert the first update for each new id; existing rows are unchanged."""
        self._append_missing(get_first_arrivals(updates), model)

    def merge(self, updates: DataFrame, model: Summarizer) -> None:
        """Upsert the updates, including withdrawals, that are newer than the stored rows.

        If the document and model version are unchanged, reuse the summary and skip inference.
        """
        existing = self._rows_for(updates).selectExpr("id", "struct(*) AS stored")
        unchanged = f"""document_digest = stored.document_digest
                        AND stored.model_version <=> {literal(model.version)}"""
        changes = (
            get_latest_updates(updates)
            .join(existing, "id", "left")
            .filter(
                "struct(edited_at, update_id) > struct(stored.edited_at, stored.update_id)"
            )
            .withColumn("document", F.expr("if(withdrawn, NULL, document)"))
            .withColumn("document_digest", F.expr(digest("document")))
            .withColumn("kept", F.expr(f"if({unchanged}, stored, NULL)"))
            .withColumn("document", F.expr("if(kept IS NULL, document, NULL)"))
        )
        self._revise(
            summarize(changes, "document", model, "id").selectExpr(
                "* EXCEPT (document, stored, kept, words_read, generated_summary, summary_words)",
                "kept.previous_version",
                "coalesce(kept.words_read, words_read) AS words_read",
                "coalesce(kept.generated_summary, generated_summary) AS generated_summary",
            )
        )

    def resummarize(self, documents: DataFrame, model: Summarizer) -> None:
        """Regenerate summaries produced by a different model version.

        ``documents`` has one ``document`` per ``id``. A summary is replaced only if the document
        matches the stored digest, so a stale source cannot revert a revision. If outdated summaries
        remain, the regenerated ones are still committed and a ``LookupError`` reports the count.
        """
        is_outdated = f"NOT model_version <=> {literal(model.version)}"
        outdated = (
            self.current()
            .filter(is_outdated)
            .drop("previous_version", "words_read", "generated_summary")
            .withColumnRenamed("model_version", "previous_version")
        )
        joined = semi_join(documents.select("id", "document"), outdated, "id").join(
            outdated, "id"
        )
        self._revise(
            _add_summaries(
                joined.filter(f"{digest('document')} <=> document_digest"), model
            )
        )
        if num_outdated := self.current().filter(is_outdated).count():
            raise LookupError(
                f"{num_outdated} summaries stay outdated: their current text was not given"
            )

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite buckets spanning more than ``max_folders`` folders, merging their revisions."""
        if buckets := self.storage.scattered(max_folders):
            self._write(self._newest(self.storage.read(buckets)), replace=True)

    def _bucket(self, df: DataFrame) -> Column:
        """Return the bucket expression. The bucket count is fixed by the first write."""
        self._buckets = self.storage.notes.get("buckets", self._buckets)
        if self._buckets is None:
            input_bytes = estimate_input_bytes(df) if df.inputFiles() else 0
            self._buckets = min(
                max(input_bytes // LOAD_BYTES_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS
            )
        return F.expr(f"int(pmod(xxhash64(id), {self._buckets}))").alias("bucket")

    def _write(self, df: DataFrame, revision: int = 0, replace: bool = False) -> None:
        bucketed = df.select("*", F.lit(revision).alias("revision"), self._bucket(df))
        clustered = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "id"
        )
        has_revisions = bool(revision) or self.storage.notes.get("revised", False)
        self.storage.write(
            clustered, replace=replace, buckets=self._buckets, revised=has_revisions
        )

    def _revise(self, df: DataFrame) -> None:
        self._write(df, revision=self.storage.version + 1)

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest revision per id. Base rows are only filtered, never aggregated."""
        records = df.drop("bucket")
        if self.storage.notes.get("revised"):
            revisions = records.filter("revision > 0")
            latest = revisions.groupBy("id").agg(
                F.expr("max_by(struct(*), revision) AS last")
            )
            unrevised = anti_join(records.filter("revision = 0"), revisions, "id")
            records = latest.select("last.*").unionByName(unrevised)
        return records.drop("revision")

    def _rows_for(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose ids occur in ``df``. May also include other rows."""
        ids = df.select("id", self._bucket(df))
        if not self.storage.version:
            return self.read()
        scan_scope = Reach.of(ids, "id", "bucket")
        return self._newest(scan_scope.narrow(self.storage.read(scan_scope.partitions)))

    def _append_missing(self, candidates: DataFrame, model: Summarizer) -> None:
        missing = candidates.join(
            self._rows_for(candidates), "id", "left_anti"
        ).selectExpr(
            "*",
            f"{digest('document')} AS document_digest",
            "int(NULL) AS previous_version",
        )
        self._write(_add_summaries(missing, model))


def _add_summaries(df: DataFrame, model: Summarizer) -> DataFrame:
    return summarize(df, "document", model, "id").drop("document", "summary_words")


def update_summaries(
    spark: SparkSession,
    action: str,
    input_path: str,
    registry_path: str,
    table_path: str,
    *,
    model_name: str = "summarizer",
    stage: str = "Production",
    seed: int = 0,
    exports: str | None = None,
    updates_path: str | None = None,
    buckets: int = 0,
) -> DataFrame:
    """Apply one input batch to a summary table.

    ``action`` is add-articles or resummarize for a table of articles, and append-new or merge for
    a table of updates. If updates have been merged, resummarize also needs them, via
    ``updates_path``. ``buckets`` applies only to a new table; 0 derives it from the input size.
    """
    table = SummaryTable(spark, table_path, buckets or None)
    actions = {
        "add-articles": table.add_articles,
        "resummarize": table.resummarize,
        "append-new": table.append_new,
        "merge": table.merge,
    }
    if action not in actions:
        raise ValueError(f"action must be one of {sorted(actions)}, not {action!r}")
    model = load_registered_summarizer(
        spark, registry_path, model_name, stage, seed, exports
    )
    input_df = repartition_if_small(read_table(spark, input_path))
    if updates_path and action == "resummarize":
        input_df = get_current_articles(input_df, read_table(spark, updates_path))
    actions[action](input_df, model)
    return table.current()

"""Write results as plain tables that any reader of the format can open.

Data is written to a hidden staging directory and renamed into place once complete, so an
interrupted job is safe to rerun. Existing data is never deleted: an overwritten table is moved to
a hidden ``_replaced-*`` sibling directory. Concurrent writers are not supported.
"""

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textinfer.sources import files

# These formats have their own transaction log, so they are written without staging.
TRANSACTIONAL_FORMATS = ("delta",)
SELF_DESCRIBING_FORMATS = ("parquet", "orc")

_PENDING_APPEND_FOLDER = "_appending"


def require_matching_schema(
    actual: StructType, expected: StructType, path: str
) -> None:
    """Raise ValueError if the schemas differ in column names or types."""
    actual_types, expected_types = (
        {f.name: f.dataType.simpleString() for f in s} for s in (actual, expected)
    )
    if actual_types != expected_types:
        raise ValueError(
            f"{path}: {actual.simpleString()} does not match {expected.simpleString()}"
        )


def _list_visible_names(spark: SparkSession, path: str) -> list[str]:
    names = (
        files.list_names_with_prefix(spark, path, "")
        if files.exists(spark, path)
        else []
    )
    return [name for name in names if not name.startswith(("_", "."))]


def _overwrite(df: DataFrame, path: str, table_format: str) -> None:
    spark = df.sparkSession
    if any(not name.startswith("part-") for name in _list_visible_names(spark, path)):
        raise FileExistsError(f"{path} holds something other than a result table")
    parent, _, name = files.qualified(spark, path).rpartition("/")
    with files.own_folder(spark, f"{parent}/_draft") as staging_dir:
        df.write.save(f"{staging_dir}/rows", table_format)
        if files.exists(spark, path):
            files.move(
                spark, path, f"{parent}/_replaced-{quote(name)}-{uuid.uuid4().hex}"
            )
        files.move(spark, f"{staging_dir}/rows", path)


def rollback_interrupted_append(spark: SparkSession, path: str) -> None:
    """Roll back an interrupted append by moving the files it added to a hidden directory."""
    if files.exists(spark, pending_dir := f"{path}/{_PENDING_APPEND_FOLDER}"):
        for name in files.read_bytes(spark, f"{pending_dir}/_names").decode().split():
            if files.exists(spark, f"{path}/{name}"):
                files.move(spark, f"{path}/{name}", f"{pending_dir}/{name}")
        files.move(spark, pending_dir, f"{path}/_stopped-{uuid.uuid4().hex}")


def _append_marker_path(path: str, load_id: str) -> str:
    return f"{path}/_appended-{quote(load_id, safe='')}"


def was_appended(spark: SparkSession, path: str, load_id: str) -> bool:
    return files.exists(spark, _append_marker_path(path, load_id))


def _append(df: DataFrame, path: str, table_format: str, load_id: str) -> None:
    spark = df.sparkSession
    pending_dir = f"{path}/{_PENDING_APPEND_FOLDER}"
    rollback_interrupted_append(spark, path)
    if was_appended(spark, path, load_id):
        return
    existing_names = _list_visible_names(spark, path)
    if any("=" in name for name in existing_names):
        raise ValueError(
            f"{path} is partitioned; append to the folder of one partition"
        )
    if existing_names and table_format in SELF_DESCRIBING_FORMATS:
        require_matching_schema(
            df.schema, spark.read.load(path, table_format).schema, path
        )
    with files.own_folder(spark, f"{path}/_draft") as staging_dir:
        df.write.save(f"{staging_dir}/rows", table_format)
        staged_names = _list_visible_names(spark, f"{staging_dir}/rows")
        files.write_bytes_atomically(
            spark, f"{staging_dir}/rows/_names", " ".join(staged_names).encode()
        )
        files.move(spark, f"{staging_dir}/rows", pending_dir)
    for name in staged_names:
        files.move(spark, f"{pending_dir}/{name}", f"{path}/{name}")
    files.move(spark, pending_dir, _append_marker_path(path, load_id))


def write_results(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    table_format: str = "parquet",
    load_id: str | None = None,
) -> DataFrame:
    """Append to or overwrite a table, then read it back and return it.

    Appends with a ``load_id`` are idempotent: repeating the same load has no effect.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    reader = df.sparkSession.read
    if table_format in TRANSACTIONAL_FORMATS:
        txn_options = {"txnAppId": load_id, "txnVersion": 0} if load_id else {}
        df.write.save(path, table_format, mode, **txn_options)
        return reader.load(path, table_format)
    if mode == "append":
        _append(df, path, table_format, load_id or uuid.uuid4().hex)
    else:
        _overwrite(df, path, table_format)
    return reader.load(path, table_format, df.schema)

"""Distribute code and model data to executors, loading it once per worker process."""

import functools
import uuid
import weakref
import zipfile
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textinfer.partitioning import MEGABYTE, fits_in_bytes
from textinfer.session import is_local_mode, work_folder
from textinfer.sources import files

MAX_BROADCAST_BYTES = 64 * MEGABYTE

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


class SharedHandle(Protocol):
    """A lightweight handle whose ``value`` is available inside tasks, like a broadcast variable."""

    @property
    def value(self) -> Any: ...


@dataclass(frozen=True)
class _SharedFileHandle:
    location: str
    fetched: bool
    load: Callable[[Path], Any] = field(compare=False)

    @property
    def value(self) -> Any:
        return _load_cached(self)


@functools.lru_cache(maxsize=8)
def _load_cached(handle: _SharedFileHandle) -> Any:
    return handle.load(
        Path(SparkFiles.get(handle.location) if handle.fetched else handle.location)
    )


def validate_mounted_path(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileNotFoundError`` if a local path is not visible to the executors."""
    path_exists = F.udf(lambda: Path(path).exists(), "boolean").asNondeterministic()
    if (
        not spark.range(spark.sparkContext.defaultParallelism)
        .filter(~path_exists())
        .isEmpty()
    ):
        raise FileNotFoundError(
            f"executors cannot see {path}; move it to shared storage"
        )


def share_files(
    spark: SparkSession, path: str, load: Callable[[Path], Any]
) -> SharedHandle:
    """Distribute an immutable file or directory, calling ``load`` on it once per worker.

    ``load`` receives a local path. A ``file:`` path must be mounted on every node, which is
    validated up front on a cluster. Any other path is downloaded by each executor.
    """
    location = files.qualified(spark, path)
    if location.startswith("file:"):
        local_path = location.removeprefix("file:")
        if not is_local_mode(spark):
            validate_mounted_path(spark, local_path)
        return _SharedFileHandle(local_path, False, load)
    spark.sparkContext.addFile(location, recursive=True)
    return _SharedFileHandle(Path(location).name, True, load)


def share_table(df: DataFrame, build: Callable[[pa.Table], Any]) -> SharedHandle:
    """Make the result of calling ``build`` on a table of model data available in tasks.

    For a small table, the result is built once on the driver and broadcast. A large table is
    written to shared storage, and each worker builds the result from there.
    """
    spark = df.sparkSession
    if fits_in_bytes(df, MAX_BROADCAST_BYTES):
        return spark.sparkContext.broadcast(build(df.toArrow()))
    staging_dir = work_folder(spark, "model-table")
    df.write.parquet(staging_dir)
    return share_files(
        spark, staging_dir, lambda local_path: build(pq.read_table(local_path))
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was submitted via ``--py-files``."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    # Spark serves this directory to the executors, and removes it when the application ends.
    path = Path(
        SparkFiles.getRootDirectory(), f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(path, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    sc.addPyFile(path.as_uri())
    _contexts_with_package.add(sc)

"""A partitioned Parquet table that uses commit markers to make writes atomic.

Each write goes to a new directory, then commits a numbered JSON marker that lists the active
directories::

    scores/
      version-00000002.json
      _data/_write=00000001-<random>/day=2025-03-03/
      _data/_write=00000002-<random>/day=2025-03-03/

An interrupted write is not referenced by any marker, so it is safe to retry. A plain Parquet reader
fails on the marker files, which prevents it from reading superseded rows as current data.
Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from textinfer.sources import files
from textinfer.sources.results import require_matching_schema


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class VersionedTable:
    """A table at ``path`` with one directory per write and ``partition_by`` value."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.schema = StructType.fromDDL(schema)
        self._marker = {"version": 0, "folders": [], "notes": {}}
        if latest_marker_path := files.find_last_glob_match(
            spark, f"{path}/version-*.json"
        ):
            self._marker = json.loads(files.read_bytes(spark, latest_marker_path))

    def _current(self) -> dict:
        while files.exists(
            self.spark,
            next_marker_path := self._marker_path(self._marker["version"] + 1),
        ):
            self._marker = json.loads(files.read_bytes(self.spark, next_marker_path))
        return self._marker

    def _marker_path(self, version: int) -> str:
        return f"{self.path}/version-{version:08d}.json"

    @property
    def version(self) -> int:
        """The current version, equal to the number of committed writes."""
        return self._current()["version"]

    @property
    def notes(self) -> dict:
        """The commit metadata, merged across all writes."""
        return self._current()["notes"]

    def _folders(self, after: int) -> list[str]:
        return [
            name
            for name in self._current()["folders"]
            if name > f"_write={after + 1:08d}"
        ]

    def partitions(self, after: int = 0) -> Counter[str]:
        """Count the active directories per partition written after version ``after``."""
        return Counter(map(_parse_partition_value, self._folders(after)))

    def scattered(self, max_folders: int) -> list[str]:
        return [
            name for name, count in self.partitions().items() if count > max_folders
        ]

    def read(
        self, partitions: Iterable[object] | None = None, after: int = 0
    ) -> DataFrame:
        """Read the rows written after version ``after``, optionally limited to ``partitions``."""
        selected = None if partitions is None else set(map(str, partitions))
        folders = (
            f
            for f in self._folders(after)
            if selected is None or _parse_partition_value(f) in selected
        )
        paths = [f"{self.path}/_data/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        schema = StructType([*self.schema]).add("_write", StringType())
        df = self.spark.read.load(
            paths, "parquet", schema, basePath=f"{self.path}/_data"
        )
        return df.select(self.schema.names)

    def write(self, df: DataFrame, *, replace: bool = False, **notes: object) -> None:
        """Append rows, or overwrite their partitions if ``replace``. Data files are immutable."""
        require_matching_schema(df.schema, self.schema, self.path)
        current = self._current()
        version = current["version"] + 1
        folder = f"_write={version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(
            target := f"{self.path}/_data/{folder}", partitionBy=self.partition_by
        )
        written_partitions = files.list_names_with_prefix(
            self.spark, target, f"{self.partition_by}="
        )
        replaced_values = (
            set(map(_parse_partition_value, written_partitions)) if replace else ()
        )
        folders = [
            f
            for f in current["folders"]
            if _parse_partition_value(f) not in replaced_values
        ]
        folders += [f"{folder}/{partition}" for partition in written_partitions]
        marker = {
            "version": version,
            "folders": folders,
            "notes": current["notes"] | notes,
        }
        files.write_bytes_atomically(
            self.spark, self._marker_path(version), json.dumps(marker).encode()
        )

"""SparkSession setup and the shared directory for intermediate job data."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # SQL errors already include the query text, so expensive Python call-site capture adds little.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Inference takes seconds per megabyte of text, so limit coalescing of small shuffle partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with externally created sessions."""
    builder = SparkSession.builder.appName("textinfer")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(extra_conf or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder that lasts
    as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="textinfer-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back. The files are not cleaned up."""
    spark = df.sparkSession
    df.write.parquet(path := work_folder(spark, prefix))
    return spark.read.schema(df.schema).parquet(path)

"""A file-based text corpus, partitioned by version and split."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from textinfer.sources import files

CURRENT_VERSION = "1.2.0"
SPLITS = ("train", "validation", "test")

SPLIT_SCHEMA = "id string, row_no bigint, document string, summary string"


def write_corpus(articles: DataFrame, path: str, file_format: str = "json") -> None:
    """Write all articles to a new directory, as JSON Lines by default."""
    articles.write.save(path, file_format, partitionBy=["corpus_version", "split"])


def read_corpus(
    spark: SparkSession, path: str, version: str, split: str, file_format: str = "json"
) -> DataFrame:
    """Read one split without listing the files of other splits."""
    version_dir = _find_partition_dir(spark, path, "corpus_version", version)
    split_dir = _find_partition_dir(spark, version_dir, "split", split)
    return spark.read.load(split_dir, file_format, SPLIT_SCHEMA)


def _find_partition_dir(
    spark: SparkSession, parent: str, column: str, value: str
) -> str:
    prefix = f"{column}="
    dirs_by_value = {
        unquote(name.removeprefix(prefix)): name
        for name in files.list_names_with_prefix(spark, parent, prefix)
    }
    if value not in dirs_by_value:
        raise LookupError(
            f"unknown {column} {value!r}; {parent} has {sorted(dirs_by_value)}"
        )
    return f"{parent}/{dirs_by_value[value]}"

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.helpers import assert_same_rows, get_parquet_mtimes, table
from textinfer.sources import files
from textinfer.sources.corpus import read_corpus, write_corpus
from textinfer.sources.results import write_results
from textinfer.sources.run_log import log_predictions, read_run_log
from textinfer.sources.tables import read_table
from textinfer.sources.versioned import VersionedTable

SCHEMA = "id int, part string"


def rows(spark, *values):
    return table(spark, values, SCHEMA)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_native_readers_see_appends_and_overwrites(spark, path, file_format):
    write_results(rows(spark, (1, "a")), path, "append", file_format)
    combined_df = write_results(rows(spark, (2, None)), path, "append", file_format)
    assert_same_rows(spark.read.load(path, file_format), [(1, "a"), (2, None)])

    write_results(combined_df.filter("id = 1"), path, "overwrite", file_format)
    assert_same_rows(spark.read.load(path, file_format), [(1, "a")])


def test_append_preserves_externally_written_rows(spark, path):
    spark.range(100).write.parquet(path)
    assert write_results(spark.range(100, 105), path, "append").count() == 105
    assert_same_rows(spark.read.parquet(path), spark.range(105))
    assert read_table(spark, path).count() == 105


def test_overwrite_never_deletes_existing_data(spark, tmp_path, path):
    write_results(rows(spark, (1, "a")), path)
    write_results(rows(spark, (2, "b")), path)
    [backup_dir] = tmp_path.glob("_*")
    assert_same_rows(
        spark.read.parquet(*map(str, get_parquet_mtimes(backup_dir))), [(1, "a")]
    )

    with pytest.raises(FileExistsError, match="other than a result table"):
        write_results(rows(spark, (1, "a")), str(tmp_path))


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_failed_write_leaves_table_unchanged(spark, path, mode):
    write_results(spark.range(3), path)
    failing_df = spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('stopped')) AS id"
    )

    with pytest.raises(PySparkException):
        write_results(failing_df, path, mode)
    assert_same_rows(spark.read.parquet(path), spark.range(3))


@pytest.mark.parametrize(
    ("mode", "moves"), [("append", 3), ("append", 4), ("overwrite", 1)]
)
def test_retry_after_failure_between_renames_is_idempotent(
    spark, path, monkeypatch, mode, moves
):
    write_results(spark.range(3), path)
    new_df = spark.range(3, 7, numPartitions=2)
    allowed_moves = iter([files.move] * moves)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "move", lambda *args: next(allowed_moves, None)(*args))
        write_results(new_df, path, mode, load_id="load/1")

    for _ in range(2):
        write_results(new_df, path, mode, load_id="load/1")
    assert_same_rows(
        spark.read.parquet(path), spark.range(7) if mode == "append" else new_df
    )


def test_invalid_writes_are_rejected(spark, tmp_path, path):
    write_results(rows(spark, (1, "a")), path)
    rows(spark, (1, "a")).write.parquet(
        partitioned_path := str(tmp_path / "parted"), partitionBy="part"
    )

    with pytest.raises(ValueError, match="does not match"):
        write_results(spark.range(1), path, "append")
    with pytest.raises(ValueError, match="is partitioned"):
        write_results(rows(spark), partitioned_path, "append")
    with pytest.raises(ValueError, match="mode must be"):
        write_results(rows(spark), path, "ignore")
    with pytest.raises(ValueError, match="does not match"):
        VersionedTable(spark, str(tmp_path / "versions"), SCHEMA, "part").write(
            spark.range(1)
        )


def test_versioned_write_replaces_only_affected_partitions(spark, path):
    versioned_table = VersionedTable(spark, path, SCHEMA, "part")
    assert versioned_table.read().isEmpty()
    versioned_table.write(rows(spark, (1, "01"), (2, "b")), source="first")
    snapshot_df = versioned_table.read()
    other_reader = VersionedTable(spark, path, SCHEMA, "part")
    versioned_table.write(rows(spark, (3, "b"), (4, "c")), replace=True)
    versioned_table.write(rows(spark, (5, "c")))

    assert_same_rows(snapshot_df, [(1, "01"), (2, "b")])
    assert_same_rows(other_reader.read(), [(1, "01"), (3, "b"), (4, "c"), (5, "c")])
    assert_same_rows(versioned_table.read(["b", "absent"]), [(3, "b")])
    assert_same_rows(versioned_table.read(after=2), [(5, "c")])
    assert (versioned_table.scattered(1), versioned_table.notes) == (
        ["c"],
        {"source": "first"},
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        spark.read.schema(SCHEMA).parquet(path).collect()


def test_write_interrupted_before_commit_marker_can_be_retried(
    spark, path, monkeypatch
):
    versioned_table = VersionedTable(spark, path, SCHEMA, "part")
    versioned_table.write(rows(spark, (1, "a")))
    with monkeypatch.context() as patch:
        patch.setattr(files, "move", lambda *_: None)
        versioned_table.write(rows(spark, (2, "a")))

    assert versioned_table.read().count() == 1
    versioned_table.write(rows(spark, (2, "a")))
    assert_same_rows(versioned_table.read(), [(1, "a"), (2, "a")])


def test_run_log_accepts_runs_with_different_columns_and_settings(spark, tmp_path):
    predictions = table(
        spark, [(1, "in", None, "Shorten:")], "n int, a string, b string, c string"
    )
    columns = {"key": "n", "input_column": "a", "output_column": "b"}
    log_predictions(predictions, str(tmp_path), "plain", {}, **columns)
    log_predictions(
        predictions,
        str(tmp_path),
        "prompted",
        {"top_p": 0.9},
        prompt_column="c",
        **columns,
    )

    assert read_run_log(spark, str(tmp_path)).orderBy("run_id").collect() == [
        ("plain", "1", "in", None, "", {}),
        ("prompted", "1", "in", None, "Shorten:", {"top_p": "0.9"}),
    ]


def test_read_corpus_scans_only_requested_partition(spark, awkward, tmp_path):
    articles = awkward.table("articles")
    path = str(tmp_path / "corpus")
    write_corpus(articles, path)
    split_df = read_corpus(spark, path, "1.10", "train")

    assert all(
        "corpus_version=1.10/split=train/" in name for name in split_df.inputFiles()
    )
    expected = articles.filter("corpus_version = '1.10' AND split = 'train'")
    assert_same_rows(split_df, expected.select(split_df.columns))
    with pytest.raises(LookupError, match="unknown corpus_version '1.1'"):
        read_corpus(spark, path, "1.1", "train")
    with pytest.raises(LookupError, match="unknown split 'Train'"):
        read_corpus(spark, path, "1.10", "Train")

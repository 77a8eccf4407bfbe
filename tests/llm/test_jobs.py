"""End-to-end tests for the corpus CLI commands. All texts are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_arrow_table
from tests.llm.corpus import edited, generate_words
from textinfer import cli
from textinfer.llm import jobs

TEXT_SCHEMA = "doc_id bigint, text string"


@pytest.fixture
def stored(tmp_path):
    def write_parquet(rows, schema=TEXT_SCHEMA, name="docs"):
        pq.write_table(
            make_arrow_table(rows, schema), path := tmp_path / f"{name}.parquet"
        )
        return path

    return write_parquet


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, **options):
        jobs.main(
            [
                command,
                *(
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in options.items()
                ),
            ]
        )

    return run_command


@pytest.fixture
def result_of(spark, run, tmp_path):
    def run_and_collect(command, column, **options):
        run(command, output_path=tmp_path / "out", **options)
        return dict(
            spark.read.parquet(str(tmp_path / "out")).select("doc_id", column).collect()
        )

    return run_and_collect


def test_removes_exact_and_near_duplicates(stored, result_of):
    words = generate_words(1, 100)
    texts = [" ".join(words), "  ".join(words), " ".join(edited(words, 1, 1)), None]
    docs_path = stored(enumerate(texts))
    assert result_of("dedup-exact", "text", docs=docs_path).keys() == {1, 2, 3}
    assert result_of("dedup-near", "text", docs=docs_path, threshold=0.85) == {
        0: texts[0],
        3: None,
    }


def test_removes_duplicate_lines_and_passages(stored, result_of):
    docs_path = stored([(1, "a b c\nfirst"), (2, "a b c\nsecond")])
    assert result_of("dedup-lines", "text", docs=docs_path, max_edits=0)[2] == "second"
    deduped_texts = result_of("dedup-passages", "text", docs=docs_path, window=3)
    assert deduped_texts == {1: "a b c first", 2: "second"}


def test_update_index_applies_upserts_and_deletes(spark, stored, run, tmp_path):
    run(
        "update-index",
        docs=stored(enumerate(["a", "a", "b", "b"])),
        output_path=tmp_path / "1",
    )
    run(
        "update-index",
        docs=stored([(0, "c"), (4, "b"), (5, "c")], name="load"),
        withdrawn_path=stored([(2,), (99,)], "doc_id bigint", "withdrawn"),
        index_path=tmp_path / "1",
        output_path=tmp_path / "2",
    )
    initial_df, updated_df = (
        spark.read.parquet(f"{tmp_path}/{version}/groups") for version in "12"
    )
    assert dict(initial_df.select("doc_id", "keep_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 2,
    }
    assert dict(updated_df.select("doc_id", "keep_id").collect()) == {
        0: 0,
        1: 1,
        3: 3,
        4: 3,
        5: 0,
    }


def test_decontaminate_removes_benchmark_passages(stored, result_of):
    docs_path = stored(
        [(1, "Who wrote it"), (2, "é one, who wrote it, two three four"), (3, None)]
    )
    benchmark_path = stored(
        [(1, "who wrote it?")], "item_id bigint, text string", "benchmark"
    )
    clean_texts = result_of(
        "decontaminate",
        "text",
        docs=docs_path,
        benchmark=benchmark_path,
        min_percent=50,
    )
    assert clean_texts == {2: "é one, , two three four", 3: None}


def test_tags_languages_token_counts_and_licenses(stored, run, result_of, tmp_path):
    docs_path = stored(
        [(1, "abab ab", "aa"), (2, "xyz", "xx")], f"{TEXT_SCHEMA}, lang string"
    )
    model_path = tmp_path / "model"
    vocabulary_path = tmp_path / "pieces.txt"
    vocabulary_path.write_text("ab\n##ab\n")
    run("fit-languages", docs=docs_path, model_path=model_path)
    languages = result_of(
        "tag-languages", "language.lang", docs=docs_path, model_path=model_path
    )
    token_counts = result_of(
        "tag-token-counts",
        "tokens.n_tokens",
        docs=docs_path,
        vocabulary_path=vocabulary_path,
    )
    assert (languages, token_counts) == ({1: "aa", 2: "xx"}, {1: 3, 2: 1})
    assert result_of("tag-licenses", "licenses", docs=docs_path).keys() == {1, 2}


def test_pages_round_trip_through_archive(spark, stored, run, tmp_path):
    page = (1, "http://example.org/", "<p>é</p>")
    pages_path = stored([page], "page_id bigint, url string, html string", "pages")
    run("archive-pages", pages=pages_path, archive_path=tmp_path / "archive")
    run(
        "read-captures", archive_path=tmp_path / "archive", output_path=tmp_path / "out"
    )
    (capture,) = spark.read.parquet(str(tmp_path / "out")).collect()
    assert (capture.target_uri, capture.response.payload.decode()) == page[1:]


def test_mix_samples_sources_by_weight(spark, stored, run, tmp_path):
    rows = [
        (n, " ".join(generate_words(n, 40)), source) for n, source in enumerate("aabbc")
    ]
    docs_path = stored(rows, f"{TEXT_SCHEMA}, source string")
    output_path = tmp_path / "out"
    run(
        "mix",
        docs=docs_path,
        weights='{"a": 3, "b": 1}',
        volume=0.5,
        block_words=8,
        output_path=output_path,
    )
    blocks = spark.read.parquet(str(output_path)).collect()
    assert Counter(b.source for b in blocks for _ in b.text.split()) == {
        "a": 75,
        "b": 25,
    }

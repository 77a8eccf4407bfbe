from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import make_arrow_table, get_parquet_mtimes
from tests.llm.corpus import documents, edited, generate_words
from textinfer.llm.tables import materialize_result
from textinfer.session import get_shared_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_QUESTION = generate_words("question", 20)


@pytest.fixture
def data_dir(tmp_path) -> str:
    benchmark_table = make_arrow_table(
        [(1, " ".join(BENCHMARK_QUESTION))], "item_id bigint, text string"
    )
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    texts = {n: " ".join(generate_words(n, 150)) for n in range(60)}
    texts |= {
        60: " ".join(generate_words(60, 20_000) + BENCHMARK_QUESTION),
        100: None,
        101: "12345",
        102: texts[1] + "\n",
        103: " ".join(edited(generate_words(2, 150), 2, 1)),
        104: " ".join(generate_words(104, 100) + BENCHMARK_QUESTION),
    }
    rows = [(n, text, "xx", [None, "a", "b"][n % 3], None) for n, text in texts.items()]
    rows += [rows[5], (105, "жило " * 99, None, "a", 0)]
    rows.append((None, " ".join(generate_words(-1, 99)), "xx", "a", 0))
    docs_df = documents(spark, rows, SCHEMA)
    dropped_ids_by_stage = []
    input_rows = docs_df.collect()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize_result(stage(spark, docs_df, data_dir), name)
        output_rows = docs_df.collect()
        for row in output_rows:
            input_rows.remove(row)
        assert docs_df.dtypes == input_dtypes
        dropped_ids_by_stage.append({row.doc_id for row in input_rows})
        input_rows = output_rows
    assert dropped_ids_by_stage == [{100, 101, 105}, {1, 5, None}, {103}, {104}]

    segments = corpus_pipeline.mix_to_weights(spark, docs_df, data_dir).collect()
    words_by_doc = {row.doc_id: row.text.split() for row in input_rows}
    for segment in segments:
        assert (
            segment.text.split()
            == words_by_doc[segment.doc_id][segment.first_word :][: segment.n_words]
        )
    assert (
        abs(
            sum(s.n_words for s in segments)
            - 1.5 * sum(map(len, words_by_doc.values()))
        )
        < 2
    )


def test_run_leaves_no_intermediate_corpus_copies(spark, data_dir):
    rows = [(n, " ".join(generate_words(n, 100)), "xx", "a", None) for n in range(20)]
    pq.write_table(make_arrow_table(rows, SCHEMA), f"{data_dir}/documents.parquet")
    shared_dir = Path(get_shared_dir(spark))
    existing_files = get_parquet_mtimes(shared_dir)
    segments = corpus_pipeline.run(spark, data_dir).collect()
    new_files = get_parquet_mtimes(shared_dir).keys() - existing_files
    assert sum(segment.n_words for segment in segments) == 3000
    assert (
        len({path.parent for path in new_files if "text" in pq.read_schema(path).names})
        == 1
    )


def test_empty_corpus_returns_empty_result(spark, data_dir):
    pq.write_table(make_arrow_table([], SCHEMA), f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()

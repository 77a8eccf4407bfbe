from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.awkward_tables import generate_text
from tests.helpers import assert_same_rows, get_physical_plan, setting, table
from textinfer.jobs.summaries import (
    read_summary_log,
    get_run_model_path,
    summarize_split,
    summarize_table,
    summarize_whole_documents,
    validate_staging,
)
from textinfer.models.custom import save_custom_model
from textinfer.models.extractive import WeightedWords
from textinfer.models.generation import SummarySettings
from textinfer.models.signature import SignatureError
from textinfer.models.store import read_manifest
from textinfer.models.summarizer import Summarizer
from textinfer.models.writer import BaseSummaryModel
from textinfer.operators.inference import batch_inference, model_udf, summarize
from textinfer.operators.summary_quality import with_overlap_metrics
from textinfer.plans import summaries
from textinfer.sources.tables import read_table


@pytest.fixture(scope="module")
def articles(awkward_dir) -> dict[str, dict]:
    return {row["id"]: row for row in brute_force.read_rows(awkward_dir, "articles")}


@pytest.fixture(scope="module")
def production(spark, awkward_dir) -> dict:
    return {
        r.id: r
        for r in summaries.summarize_production_table(spark, awkward_dir).collect()
    }


def assert_valid_summary(row, document: str | None, config=SummarySettings()) -> None:
    if document is None:
        assert (row.words_read, row.generated_summary) == (None, None)
        return
    input_words = document.split()[: 512 if config.truncation else None]
    words = row.generated_summary.split()
    remaining = iter(input_words)
    assert row.words_read == len(input_words)
    assert row.generated_summary == " ".join(words)
    assert min(config.min_length, len(input_words)) <= len(words) <= config.max_length
    assert all(word in remaining for word in words)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.none() | st.text("aAbÉé.!? \n ", max_size=80), max_size=5))
def test_sentence_selection_matches_reference(documents):
    config = SummarySettings(3, 6, truncation=True, do_sample=False)
    words = WeightedWords(pa.array(documents, pa.string()), truncation=True)
    results = words.summarize(np.zeros(len(documents)), config)
    assert [result and result["summary_text"] for result in results.to_pylist()] == [
        document and brute_force.extractive_summary(document, 3, 6)
        for document in documents
    ]


def test_sentence_sampling_is_proportional_to_score():
    documents = pa.array(["a. b. b. b."] * 20_000)
    results = WeightedWords(documents, True).summarize(
        np.arange(20_000), SummarySettings(1, 1)
    )
    samples = results.field("summary_text").to_pylist()
    assert samples.count("a.") / len(samples) == pytest.approx(1 / 10, abs=0.01)


@pytest.mark.parametrize("bounds", [(0, 5), (6, 5), (None, 5), (1, 5, None)])
def test_rejects_invalid_settings(bounds):
    with pytest.raises(ValueError, match="min_length"):
        SummarySettings(*bounds)


def test_production_table_preserves_rows_and_adds_summaries(production, articles):
    assert production.keys() == articles.keys()
    for key, row in production.items():
        assert articles[key].items() <= row.asDict().items()
        assert row.model_version == 10
        assert_valid_summary(row, row.document)

    long_rows = [row for row in production.values() if (row.words_read or 0) > 200]
    prefix_rows = [
        r
        for r in long_rows
        if " ".join(r.document.split()).startswith(r.generated_summary)
    ]
    assert len(prefix_rows) < len(long_rows) / 4


def test_sampling_is_independent_of_partitioning_and_batch_size(
    spark, awkward, production
):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        articles_df = awkward.table("articles").drop("summary").repartition(3)
        actual = summarize(articles_df, "document", Summarizer(), "id").collect()
    assert all(
        row.generated_summary == production[row.id].generated_summary for row in actual
    )


def test_preview_applies_limit_before_inference(spark, awkward_dir, production):
    preview_df = summaries.preview_production_rows(spark, awkward_dir)
    plan = get_physical_plan(preview_df)
    rows = preview_df.collect()

    assert plan.index("ArrowEvalPython") < plan.index("GlobalLimit")
    assert len({row.id for row in rows}) == len(rows) == 10
    assert all(
        row.asDict().items() <= production[row.id].asDict().items() for row in rows
    )


def test_different_seeds_produce_different_candidates(spark, awkward_dir, articles):
    candidates = {}
    for row in summaries.summarize_sampled(spark, awkward_dir).collect():
        assert_valid_summary(row, articles[row.id]["document"])
        candidates.setdefault(row.id, {})[row.seed] = row.generated_summary

    assert all(candidates[key].keys() == {1, 2, 3} for key in articles)
    long_ids = [
        key
        for key, row in articles.items()
        if len((row["document"] or "").split()) > 200
    ]
    assert sum(len(set(candidates[key].values())) > 1 for key in long_ids) > 0.8 * len(
        long_ids
    )


def test_each_model_version_uses_its_registered_settings(spark, awkward_dir, articles):
    versions = {
        row["model_version"]: row
        for row in brute_force.read_rows(awkward_dir, "model_versions")
        if row["model_name"] == "summarizer"
    }
    rows = summaries.summarize_with_stored_versions(spark, awkward_dir).collect()

    assert (
        len({(row.id, row.model_version) for row in rows})
        == len(rows)
        == 4 * len(articles)
    )
    for row in rows:
        config = SummarySettings(
            row.min_length, row.max_length, row.truncation, row.do_sample
        )
        document = articles[row.id]["document"]
        assert asdict(config).items() <= versions[row.model_version].items()
        assert_valid_summary(row, document, config)
        if document and not row.do_sample:
            window = 512 if row.truncation else None
            expected = brute_force.extractive_summary(
                document, row.min_length, row.max_length, window
            )
            assert row.generated_summary == expected


def test_summarizer_save_load_round_trip(spark, awkward, tmp_path):
    model = Summarizer(SummarySettings(5, 9), seed=3, version=2)
    path = str(tmp_path)
    model.save(spark, path)
    model.save(spark, path)
    documents_df = awkward.table("articles").select("document", "id")

    assert Summarizer.load(spark, path) == model
    assert_same_rows(
        batch_inference(
            documents_df, model_udf(spark, path), output="generated_summary"
        ),
        documents_df.withColumn("generated_summary", model.predict("document")),
    )
    with pytest.raises(FileExistsError):
        Summarizer().save(spark, path)


def test_production_job_is_idempotent(spark, awkward, production, tmp_path):
    awkward.table("articles").write.orc(source := str(tmp_path / "in"))
    paths = source, awkward.path("model_versions"), str(tmp_path / "out")
    summarize_table(spark, *paths, table_format="orc")
    assert_same_rows(
        summarize_table(spark, *paths, table_format="orc"), production.values()
    )


def test_production_job_rejects_invalid_arguments(spark, awkward, tmp_path):
    registry = awkward.path("model_versions")
    output = str(tmp_path / "out")
    with pytest.raises(LookupError, match="no version in stage 'Retired'"):
        summarize_table(
            spark, awkward.path("articles"), registry, output, stage="Retired"
        )
    with pytest.raises(LookupError, match="no model named"):
        summarize_table(
            spark, awkward.path("articles"), registry, output, model_name="other"
        )
    with pytest.raises(SignatureError, match="'document' is missing"):
        summarize_table(spark, awkward.path("tweets"), registry, output)
    assert not any(tmp_path.iterdir())


def test_logged_run_pairs_outputs_with_inputs(spark, awkward_dir, production):
    run_params = ("", "frequent-sentences", 20, 40, True, True)
    assert_same_rows(
        summaries.summarize_split_and_log_run(spark, awkward_dir),
        [
            ("run_1", row.id, row.document, row.generated_summary, *run_params)
            for row in production.values()
            if (row.corpus_version, row.split) == ("1.2.0", "train")
        ],
    )


def test_runs_are_isolated_in_shared_log(spark, awkward, tmp_path):
    paths = awkward.path("articles"), str(tmp_path)
    first_run = summarize_split(spark, *paths, "007").collect()
    second_run = summarize_split(
        spark, *paths, "a/b=c *", split="test", max_length=25
    ).collect()
    summarize_split(spark, *paths, "007")

    assert first_run and second_run
    assert_same_rows(read_summary_log(spark, str(tmp_path)), first_run + second_run)
    manifest = read_manifest(spark, get_run_model_path(str(tmp_path), "a/b=c *"))
    assert manifest.settings["settings"]["max_length"] == 25 and manifest.input_example
    assert [field.data_type for field in manifest.signature.outputs] == ["string"]
    with pytest.raises(ValueError, match="other settings"):
        summarize_split(spark, *paths, "007", do_sample=False)
    with pytest.raises(ValueError, match="was started for .* split = 'train'"):
        summarize_split(spark, *paths, "007", split="test")
    with pytest.raises(ValueError, match="was started for corpus_version = '1.2.0'"):
        summarize_split(spark, *paths, "007", corpus_version="1.10")
    with pytest.raises(LookupError, match="no split 'trian'"):
        summarize_split(spark, *paths, "008", split="trian")
    assert spark.read.parquet(f"{tmp_path}/predictions").count() == len(
        first_run + second_run
    )


def test_staging_validation_scores_generated_summaries(
    spark, awkward_dir, articles, production
):
    rows = summaries.validate_staging_summarizer(spark, awkward_dir).collect()

    assert len({(row.id, row.stage) for row in rows}) == len(rows) == 2 * len(articles)
    for row in rows:
        document = articles[row.id]["document"]
        reference = articles[row.id]["summary"]
        assert row.model_version == {"Production": 10, "Staging": 11}[row.stage]
        if row.stage == "Staging":
            assert_valid_summary(row, document, SummarySettings(45, 60, False, False))
        else:
            assert row.generated_summary == production[row.id].generated_summary
        assert row.reference_terms == (
            None if reference is None else len(brute_force.terms(reference))
        )
        if document is None or reference is None:
            assert row.unigram_f1 is None
        else:
            term_lists = map(brute_force.terms, (row.generated_summary, reference))
            assert row.unigram_f1 == pytest.approx(brute_force.clipped_f1(*term_lists))


def test_staging_validation_writes_report(spark, awkward, tmp_path):
    paths = (
        awkward.path("articles"),
        awkward.path("model_versions"),
        str(tmp_path / "rows"),
    )
    by_stage = (
        validate_staging(spark, *paths, str(tmp_path / "report"))
        .toPandas()
        .groupby("stage")
    )
    report = read_table(spark, str(tmp_path / "report")).collect()

    assert len(report) == 2
    for row in report:
        stage_pdf = by_stage.get_group(row.stage)
        assert row.unigram_f1 == pytest.approx(stage_pdf.unigram_f1.mean())
        word_counts = stage_pdf.generated_summary.str.split().str.len()
        assert row.mean_words == pytest.approx(word_counts.mean())


def test_overlap_metrics_match_reference(spark):
    pairs = [
        (generate_text(size, size), generate_text(size + 1, size * 7 % 90))
        for size in range(90)
    ]
    expected = []
    for pair in pairs:
        left, right = map(brute_force.terms, pair)
        bigrams = (list(zip(terms, terms[1:])) for terms in (left, right))
        lcs_f1 = 2 * brute_force.lcs_length(left, right) / max(len(left + right), 1)
        expected.append(
            (
                *pair,
                brute_force.clipped_f1(left, right),
                brute_force.clipped_f1(*bigrams),
                lcs_f1,
            )
        )
    pairs_df = table(
        spark, [*pairs, (None, "a")], "generated_summary string, summary string"
    )
    assert_same_rows(
        with_overlap_metrics(pairs_df), [*expected, (None, "a", None, None, None)]
    )


def test_registered_version_uses_exported_custom_model(spark, awkward, tmp_path):
    class LastWordsModel(BaseSummaryModel):
        batch_size = 2

        def write(self, documents, seeds, settings):
            return [
                " ".join(text.split(" ")[-settings.max_length :]) for text in documents
            ]

    base_model = awkward.registered("summarizer").newest("Production").hf_model_name
    save_custom_model(
        spark,
        export_path := str(tmp_path / base_model),
        LastWordsModel(),
        Summarizer.signature,
    )
    paths = (
        awkward.path("articles"),
        awkward.path("model_versions"),
        str(tmp_path / "out"),
    )
    result_df = summarize_table(spark, *paths, exports=str(tmp_path)).select(
        "id", "generated_summary"
    )

    documents_df = awkward.table("articles").select("id", "document")
    rows = documents_df.collect()
    expected = [
        (key, text and " ".join(text.split()[:512][-40:])) for key, text in rows
    ]
    assert_same_rows(result_df, expected)
    assert_same_rows(
        model_udf(spark, export_path).apply(documents_df).drop("document"), expected
    )


def reference_multi_round_summary(document: str | None, window: int) -> tuple:
    if document is None:
        return None, None, None, None
    text, chunk_counts = document, []
    while not chunk_counts or chunk_counts[-1] > 1:
        words = text.split()
        chunks = [
            " ".join(words[i : i + window]) for i in range(0, len(words) or 1, window)
        ]
        chunk_counts.append(len(chunks))
        text = " ".join(
            brute_force.extractive_summary(chunk, window=None) for chunk in chunks
        )
    return len(document.split()), chunk_counts[0], len(chunk_counts), text


@pytest.mark.parametrize("window", [128, 512])
def test_multi_round_summarization_matches_reference(spark, awkward, tmp_path, window):
    documents = awkward.table("articles").select("id", "document").collect()
    paths = awkward.path("articles"), str(tmp_path)
    result_df = summarize_whole_documents(spark, *paths, window=window)
    assert_same_rows(
        result_df,
        [
            (key, *reference_multi_round_summary(text, window))
            for key, text in documents
        ],
    )


def test_multi_round_summarization_raises_if_window_is_not_shortened(
    spark, awkward, tmp_path
):
    with pytest.raises(ValueError, match="does not shorten"):
        summarize_whole_documents(
            spark, awkward.path("articles"), str(tmp_path), window=10
        )

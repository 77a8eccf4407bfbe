"""A summarizer and its inference settings, using extractive summarization or a custom model."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache, partial
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from textinfer.functions.sql import parse_exprs
from textinfer.models.batches import batch_udf
from textinfer.models.custom import PackagedModel
from textinfer.models.extractive import WeightedWords
from textinfer.models.generation import RESULT_TYPE, SummarySettings
from textinfer.models.signature import Field, Signature
from textinfer.models.store import Manifest, read_manifest, save_model
from textinfer.sources import files

EXTRACTIVE_NAME = "frequent-sentences"
BATCH_ROWS = 512

SIGNATURE = Signature(
    (Field("document", "string"),), (Field("generated_summary", "string"),)
)
INPUT_EXAMPLE = "The harbour reopened on Monday. Ferries had been idle since the storm."


@dataclass(frozen=True)
class Summarizer:
    """Generates summaries with the saved ``BaseSummaryModel`` in the ``export`` directory.

    If ``export`` is not set, it falls back to extractive summarization (see ``extractive``).
    """

    KIND = "summarizer"
    signature = SIGNATURE

    settings: SummarySettings = SummarySettings()
    seed: int = 0
    version: int | None = None
    name: str = EXTRACTIVE_NAME
    export: str | None = None

    @classmethod
    def from_version(
        cls, version: Row, seed: int = 0, exports_dir: str | None = None
    ) -> "Summarizer":
        """Create a summarizer from a registered model version.

        ``exports_dir`` contains one exported model per base model name.
        """
        settings = SummarySettings(
            version.min_length,
            version.max_length,
            version.truncation,
            version.do_sample,
        )
        model = cls(settings, seed, version.model_version)
        return (
            model.written_by(f"{exports_dir}/{version.hf_model_name}")
            if exports_dir
            else model
        )

    def written_by(self, export_path: str) -> "Summarizer":
        """Return a copy that uses a saved ``BaseSummaryModel`` and is named after its directory."""
        return replace(self, name=PurePosixPath(export_path).name, export=export_path)

    def save(
        self, spark: SparkSession, path: str, signature: Signature = SIGNATURE
    ) -> None:
        config = asdict(self)
        export_path = config.pop("export")
        copy_export = partial(files.copy, spark, export_path) if export_path else None
        save_model(
            spark,
            path,
            Manifest(self.KIND, signature, config, INPUT_EXAMPLE),
            copy_export,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Summarizer":
        manifest = read_manifest(spark, path, cls.KIND)
        config = {
            **manifest.settings,
            "settings": SummarySettings(**manifest.settings["settings"]),
        }
        return cls(
            **config, export=f"{path}/{manifest.folder}" if manifest.folder else None
        )

    def result(self, document: str, key: str | None = None) -> Column:
        """Return a struct of ``summary_text``, ``input_length`` and ``summary_length``.

        Sampling is seeded by ``key``. Without a key, identical documents get identical summaries.
        """
        return build_results_column([self], document, key)["model_0"]

    def predict(self, document: str, key: str | None = None) -> Column:
        """Return only the summary text."""
        return self.result(document, key)["summary_text"]


EXTRACTIVE_SUMMARIZER = Summarizer(SummarySettings(do_sample=False))


def build_results_column(
    models: Sequence[Summarizer], document: str, key: str | None = None
) -> Column:
    """Return a struct with each model's ``result`` in fields ``model_0``, ``model_1`` and so on.

    Each document is sent to Python and split into words once, regardless of the number of models.
    """
    spark = SparkSession.active()
    model_handles = [
        model.export and PackagedModel.load(spark, model.export).model
        for model in models
    ]
    all_settings = [model.settings for model in models]
    result_type = pa.struct({f"model_{i}": RESULT_TYPE for i in range(len(models))})

    def summarize(documents: pa.Array, *row_seeds: pa.Array) -> pa.Array:
        get_weighted_words = cache(partial(WeightedWords, documents))
        results = [
            (
                handle.value.results(documents, seeds.to_numpy(), settings)
                if handle
                else get_weighted_words(settings.truncation).summarize(
                    seeds.to_numpy(), settings
                )
            )
            for handle, settings, seeds in zip(model_handles, all_settings, row_seeds)
        ]
        return pa.StructArray.from_arrays(results, result_type.names)

    seed_exprs = (
        (
            f"xxhash64({model.seed}L, {key or document})"
            if model.settings.do_sample
            else "0L"
        )
        for model in models
    )
    return batch_udf(summarize, from_arrow_type(result_type), BATCH_ROWS)(
        *parse_exprs(document, *seed_exprs)
    )

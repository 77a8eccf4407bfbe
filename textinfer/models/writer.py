"""Support for custom summarization models, such as pretrained transformers."""

import abc

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from textinfer.models.batches import list_sizes, split_words
from textinfer.models.custom import CustomModel
from textinfer.models.generation import INPUT_WINDOW, RESULT_TYPE, SummarySettings


class BaseSummaryModel(CustomModel):
    """Base class for custom summarization models.

    Subclass it, save the model with ``save_custom_model``, and set ``export`` to its directory.
    """

    @abc.abstractmethod
    def write(
        self, documents: list[str], seeds: list[int], settings: SummarySettings
    ) -> list[str]:
        """Generate one summary per document.

        Use each row's seed for sampling so that retries are deterministic.
        """

    def predict(self, prepared: pd.Series) -> pd.DataFrame:
        results = self.results(
            pa.array(prepared), np.zeros(len(prepared), int), SummarySettings()
        )
        return pd.DataFrame(
            {"generated_summary": results.field("summary_text").to_pylist()}
        )

    def results(
        self, documents: pa.Array, seeds: np.ndarray, settings: SummarySettings
    ) -> pa.Array:
        """Return one result struct per document. Null and blank documents skip the model."""
        input_words = split_words(
            documents, INPUT_WINDOW if settings.truncation else None
        )
        texts = pc.binary_join(input_words, " ")
        indices = np.flatnonzero(list_sizes(input_words))
        summaries = [""] * len(documents)
        for start in range(0, len(indices), self.batch_size):
            batch = indices[start : start + self.batch_size]
            generated = self.write(
                texts.take(batch).to_pylist(), seeds[batch].tolist(), settings
            )
            for index, summary in zip(batch, generated, strict=True):
                summaries[index] = summary
        summary_array = pa.array(summaries, pa.string())
        fields = [
            summary_array,
            list_sizes(input_words),
            list_sizes(split_words(summary_array)),
        ]
        return pa.StructArray.from_arrays(
            fields, RESULT_TYPE.names, mask=documents.is_null()
        )

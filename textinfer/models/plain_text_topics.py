"""A topic model for plain text, which also serves as the reference ``CustomModel`` example."""

from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from textinfer.functions.topics import TWEET_CLASSES, ClassList
from textinfer.models.custom import CustomModel
from textinfer.models.encoder import INPUT_LENGTH, activate, fold_layer
from textinfer.models.tokenizer import SpecialTokenIds, BytePairEncoder, to_tensors


class PlainTextTopicModel(CustomModel):
    """Scores raw text, without tweet normalization.

    Requires the ``vocabulary`` and ``weights`` artifacts, both in Parquet.
    """

    batch_size = 4096

    def __init__(self, model_uri: str, classes: ClassList = TWEET_CLASSES) -> None:
        self.model_uri = model_uri
        self.classes = classes

    def load(self, artifacts: Mapping[str, Path]) -> None:
        self.splitter = BytePairEncoder(pq.read_table(artifacts["vocabulary"]))
        model_filter = [("model_uri", "=", self.model_uri)]
        self.table = fold_layer(
            pq.read_table(artifacts["weights"], filters=model_filter)
        )

    def prepare(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        return to_tensors(
            self.splitter, pa.array(texts), SpecialTokenIds(), INPUT_LENGTH
        )

    def predict(self, inputs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return activate(self.table.pool(*inputs)[:, : len(self.classes.names)])

    def format(self, outputs: np.ndarray) -> pd.DataFrame:
        scores = 1 / (1 + np.exp(-outputs))
        last_index_by_name = {name: i for i, name in enumerate(self.classes.names)}
        columns = self.classes.columns
        return pd.DataFrame(
            {columns[name]: scores[:, i] for name, i in last_index_by_name.items()}
        )

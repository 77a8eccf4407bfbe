"""Package a user-defined Python model for batch inference on any text DataFrame."""

import abc
import functools
import inspect
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textinfer.functions.sql import identifier
from textinfer.models.batches import batch_udf
from textinfer.models.sharing import SharedHandle, share_files
from textinfer.models.signature import Signature
from textinfer.models.store import Manifest, read_manifest, save_model
from textinfer.sources import files

_CODE_FILE = "model.pickle"
_ARTIFACTS_FOLDER = "artifacts"


class CustomModel(abc.ABC):
    """Base class for user-defined models.

    ``load`` runs once per worker; ``prepare``, ``predict`` and ``format`` run once per batch.
    """

    batch_size = 256

    def load(self, artifacts: Mapping[str, Path]) -> None:
        """Load the model's artifacts, keyed by the names they were saved under."""

    def prepare(self, texts: pd.Series) -> Any:
        """Preprocess a batch of non-null texts into the input for ``predict``."""
        return texts

    @abc.abstractmethod
    def predict(self, inputs: Any) -> Any:
        """Run inference on a preprocessed batch."""

    def format(self, outputs: Any) -> pd.DataFrame:
        """Return one row per text, in input order, with the signature's output columns."""
        return outputs


def _serialize_model(model: CustomModel) -> bytes:
    """Pickle the model and its module by value, so executors do not need the module installed."""
    module = inspect.getmodule(type(model))
    cloudpickle.register_pickle_by_value(module)
    try:
        return cloudpickle.dumps(model)
    finally:
        cloudpickle.unregister_pickle_by_value(module)


def save_custom_model(
    spark: SparkSession,
    path: str,
    model: CustomModel,
    signature: Signature,
    artifacts: Mapping[str, str] | None = None,
    input_example: str | None = None,
) -> None:
    """Save a model that has not been loaded yet, with a copy of each artifact file or directory."""
    artifacts = artifacts or {}

    def write_files(folder: str) -> None:
        files.write_bytes_atomically(
            spark, f"{folder}/{_CODE_FILE}", _serialize_model(model)
        )
        for name, source in artifacts.items():
            files.copy(spark, source, f"{folder}/{_ARTIFACTS_FOLDER}/{name}")

    settings = {"artifacts": sorted(artifacts), "batch_size": model.batch_size}
    manifest = Manifest(PackagedModel.KIND, signature, settings, input_example)
    save_model(spark, path, manifest, write_files)


def _load_custom_model(artifact_names: list[str], folder: Path) -> CustomModel:
    model = cloudpickle.loads((folder / _CODE_FILE).read_bytes())
    model.load({name: folder / _ARTIFACTS_FOLDER / name for name in artifact_names})
    return model


@dataclass(frozen=True)
class PackagedModel:
    """A saved ``CustomModel``. Executors read its files directly from storage.

    The model's code is stored as a pickle, so load only models that you trust.
    """

    KIND = "custom"

    signature: Signature
    model: SharedHandle
    batch_size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PackagedModel":
        manifest = read_manifest(spark, path, cls.KIND)
        loader = functools.partial(_load_custom_model, manifest.settings["artifacts"])
        model = share_files(spark, f"{path}/{manifest.folder}", loader)
        return cls(manifest.signature, model, manifest.settings["batch_size"])

    def predict(self, text: str) -> Column:
        """Return a struct of the signature's outputs. Null text skips the model and yields null."""
        model_handle = self.model
        result_type = StructType.fromDDL(
            ", ".join(
                f"{identifier(f.name)} {f.data_type}" for f in self.signature.outputs
            )
        )
        schema = to_arrow_schema(result_type)

        def run_custom_model(texts: pa.Array) -> pa.Array:
            non_null = texts.drop_null()
            if not len(non_null):
                return pa.nulls(len(texts), pa.struct(schema))
            model = model_handle.value
            pdf = model.format(model.predict(model.prepare(non_null.to_pandas())))
            if len(pdf) != len(non_null):
                raise ValueError(
                    f"the model got {len(non_null)} rows and returned {len(pdf)}"
                )
            results = pa.RecordBatch.from_pandas(
                pdf, schema, nthreads=1
            ).to_struct_array()
            is_null = texts.is_null().to_numpy(zero_copy_only=False)
            return results.take(pa.array((~is_null).cumsum() - 1, mask=is_null))

        return batch_udf(run_custom_model, result_type, self.batch_size, wide=True)(
            F.expr(text)
        )

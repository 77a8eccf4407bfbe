"""Model persistence: a directory with a ``model.json`` manifest and optional model files."""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from textinfer.models.signature import Signature
from textinfer.sources import files

MANIFEST_FILE = "model.json"


@dataclass(frozen=True)
class Manifest:
    """Metadata for a saved model. ``folder`` holds its files and is relative to the model path."""

    kind: str
    signature: Signature
    settings: dict = field(default_factory=dict)
    input_example: str | None = None
    folder: str | None = None


def model_exists(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{MANIFEST_FILE}")


def save_model(
    spark: SparkSession,
    path: str,
    manifest: Manifest,
    write_files: Callable[[str], None] | None = None,
) -> None:
    """Save a model, writing the manifest last so that an interrupted save is safe to retry.

    A model does not exist until its manifest is written, and is immutable afterwards. Overwriting
    one raises ``FileExistsError``, unless there are no files to write and the manifest is identical.
    """
    if model_exists(spark, path):
        if write_files is None and read_manifest(spark, path) == manifest:
            return
        raise FileExistsError(f"{path} already holds a model")
    if write_files is not None:
        manifest = replace(manifest, folder=f"files-{uuid.uuid4().hex}")
        write_files(f"{path}/{manifest.folder}")
    content = json.dumps(asdict(manifest), indent=2).encode()
    files.write_bytes_atomically(spark, f"{path}/{MANIFEST_FILE}", content)


def read_manifest(spark: SparkSession, path: str, kind: str | None = None) -> Manifest:
    """Read the manifest of the model at ``path``, checking that it matches ``kind`` if given."""
    data = json.loads(files.read_bytes(spark, f"{path}/{MANIFEST_FILE}"))
    if kind is not None and data["kind"] != kind:
        raise ValueError(f"{path} holds a model of kind {data['kind']!r}, not {kind!r}")
    return Manifest(**{**data, "signature": Signature.from_json(data["signature"])})

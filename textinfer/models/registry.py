"""Look up model versions in the model registry table."""

from pyspark.sql import DataFrame, Row

from textinfer.functions.sql import literal

MAX_VERSIONS = 10_000


class RegisteredModel:
    """A snapshot of one model's versions, so that later promotions do not affect a running job."""

    def __init__(self, model_versions: DataFrame, name: str) -> None:
        rows = model_versions.filter(f"model_name = {literal(name)}").take(
            MAX_VERSIONS + 1
        )
        if len(rows) > MAX_VERSIONS:
            raise ValueError(f"model {name!r} has more than {MAX_VERSIONS} versions")
        if not rows:
            raise LookupError(f"no model named {name!r} is registered")
        self.name = name
        self.versions: list[Row] = sorted(rows, key=lambda row: row.model_version)

    def _highest(self, candidates: list[Row], description: str) -> Row:
        if not candidates:
            raise LookupError(f"model {self.name!r} has no version {description}")
        return min(candidates, key=lambda row: (-row.model_version, row.model_uri))

    def newest(self, stage: str) -> Row:
        """Return the highest version in a stage, breaking ties by the lowest ``model_uri``."""
        return self._highest(
            [v for v in self.versions if v.stage == stage], f"in stage {stage!r}"
        )

    def resolve(self, stage_or_version: str | int) -> Row:
        """Return the latest version in the given stage, or the version with the given number."""
        if not str(stage_or_version).isdecimal():
            return self.newest(stage_or_version)
        version = int(stage_or_version)
        return self._highest(
            [v for v in self.versions if v.model_version == version], str(version)
        )

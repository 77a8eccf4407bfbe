"""Settings, result schema and deterministic random sampling shared by all summarizers."""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa

# Both lengths are measured in words.
RESULT_TYPE = pa.struct(
    {
        "summary_text": pa.string(),
        "input_length": pa.int32(),
        "summary_length": pa.int32(),
    }
)

INPUT_WINDOW = 512


@dataclass(frozen=True)
class SummarySettings:
    """Summary length limits, and whether to truncate input to ``INPUT_WINDOW`` and to sample."""

    min_length: int = 20
    max_length: int = 40
    truncation: bool = True
    do_sample: bool = True

    def __post_init__(self) -> None:
        if None in asdict(self).values() or not 0 < self.min_length <= self.max_length:
            raise ValueError(
                f"need all settings, and 0 < min_length <= max_length: {self}"
            )


def seeded_uniform(seeds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return uniform values in (0, 1] at the given positions of each seed's SplitMix64 stream.

    A row's stream depends only on its seed, so partitioning, batching and retries cannot
    change a sampled summary.
    """
    state = seeds.astype(np.uint64) + positions.astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> np.uint64(31))) + 1.0) / 2.0**64

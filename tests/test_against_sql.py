"""Compare every query that has an exact result with an independent DuckDB implementation."""

from functools import partial

import pytest
from textinfer.plans import (
    summaries,
)


def test_read_corpus_split_raises_on_empty_corpus(spark, empty_dir):
    with pytest.raises(LookupError, match="unknown corpus_version"):
        summaries.read_corpus_split(spark, empty_dir)

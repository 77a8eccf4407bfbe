"""Text inference on Spark: summarization, tweet normalization, subword encoding, topic scoring."""

__version__ = "0.1.0"

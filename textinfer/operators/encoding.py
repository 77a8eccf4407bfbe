"""Encode text as model input, and measure vocabulary coverage and sequence lengths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.functions.encoding import pad_and_mask, truncate_ids
from textinfer.functions.sql import parse_exprs, identifier, literal
from textinfer.functions.text import word_count
from textinfer.models.encoder import INPUT_LENGTH
from textinfer.models.generation import INPUT_WINDOW
from textinfer.models.signature import resolve_text_column
from textinfer.models.tokenizer import Tokenizer
from textinfer.operators.rows import with_result

LENGTH_PERCENTILES = (50, 75, 90, 95, 99)


def with_subword_ids(
    df: DataFrame, text: str | None, tokenizer: Tokenizer, output: str = "ids"
) -> DataFrame:
    """Append the subword IDs of a text column, without truncation or special tokens."""
    return with_result(
        df, output, tokenizer.ids(identifier(resolve_text_column(df, text)))
    )


def encode_fixed_length(
    df: DataFrame,
    text: str | None,
    tokenizer: Tokenizer,
    max_length: int = INPUT_LENGTH,
) -> DataFrame:
    """Append ``input_ids`` and ``attention_mask`` of size ``max_length``, plus ``truncated``."""
    special_tokens = tokenizer.markers
    input_ids = truncate_ids(
        "_ids", max_length, special_tokens.begin, special_tokens.end
    )
    return (
        with_subword_ids(df, text, tokenizer, "_ids")
        .withColumn(
            "_tensors", F.expr(pad_and_mask(input_ids, max_length, special_tokens.pad))
        )
        .selectExpr(
            "* EXCEPT (_ids, _tensors)",
            "_tensors.*",
            f"array_size(_ids) > {max_length - 2} AS truncated",
        )
    )


def truncate_to_window(
    df: DataFrame, text: str | None, tokenizer: Tokenizer, window: int = INPUT_WINDOW
) -> DataFrame:
    """Append summarizer ``input_ids`` and the total (``pieces``) and ``dropped`` subword counts.

    The window size includes the EOS token. No BOS token or padding is added.
    """
    return with_subword_ids(df, text, tokenizer, "_ids").selectExpr(
        "* EXCEPT (_ids)",
        f"{truncate_ids('_ids', window, None, tokenizer.markers.end)} AS input_ids",
        "array_size(_ids) AS pieces",
        f"array_size(_ids) - least(array_size(_ids), {window - 1}) AS dropped",
    )


def coverage_by_language(
    tweets: DataFrame, tokenizer: Tokenizer, max_length: int = INPUT_LENGTH
) -> DataFrame:
    """Report subwords per word, unknown subwords, truncation and padding for each language."""
    max_subwords = max_length - 2
    prepared_df = tweets.select("lang", tokenizer.prepared("text").alias("text"))
    per_tweet_df = with_subword_ids(prepared_df, "text", tokenizer.plain()).selectExpr(
        "lang",
        f"{word_count('text')} AS words",
        "array_size(ids) AS pieces",
        f"array_size(array_remove(ids, {tokenizer.markers.unknown})) AS known",
    )
    return per_tweet_df.groupBy("lang").agg(
        *parse_exprs(
            "count(*) AS tweets",
            "sum(words) AS words",
            "sum(pieces) AS pieces",
            "sum(pieces - known) AS unknown_pieces",
            f"count_if(pieces > {max_subwords}) AS truncated",
            "try_divide(sum(pieces), sum(words)) AS pieces_per_word",
            f"sum(greatest({max_subwords} - pieces, 0)) / ({max_length} * count(*)) AS padding_share",
        )
    )


def length_percentiles(
    lengths_df: DataFrame, percentiles: Sequence[int] = LENGTH_PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of ``pieces`` per ``source`` from a histogram of the lengths."""
    return (
        lengths_df.groupBy("source", "pieces")
        .count()
        .selectExpr(
            "source",
            "pieces",
            "sum(count) OVER (PARTITION BY source ORDER BY pieces) AS at_most",
            "sum(count) OVER (PARTITION BY source) AS texts",
        )
        .selectExpr("*", f"explode({literal(percentiles)}) AS percentile")
        .filter("100 * at_most >= percentile * texts")
        .groupBy("source", "percentile", "texts")
        .agg(F.expr("min(pieces) AS pieces"))
    )

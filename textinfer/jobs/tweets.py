"""Jobs that normalize, encode and embed tables of tweets and tensors."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from textinfer.functions.sql import literal
from textinfer.models.encoder import INPUT_LENGTH, Encoder
from textinfer.models.tokenizer import Tokenizer, collect_emoji_names
from textinfer.operators.encoding import encode_fixed_length
from textinfer.operators.examples import attach_labels, shuffle_batches
from textinfer.operators.inference import embed_text
from textinfer.operators.normalization import normalize_tweets
from textinfer.operators.rows import deduplicate_tweets
from textinfer.operators.signatures import check_encoder_inputs, get_vocabulary_size
from textinfer.operators.stored_models import publish_model
from textinfer.partitioning import repartition_if_small
from textinfer.sources.files import scratch_table
from textinfer.sources.results import write_results
from textinfer.sources.tables import read_known_table, read_table

EXAMPLE_TEXT = "This is a test"


def tweet_tokenizer(
    spark: SparkSession, vocabulary_path: str, emoji_path: str
) -> Tokenizer:
    """Build a tokenizer that normalizes tweets and encodes them as subword ids."""
    emoji_names = collect_emoji_names(
        read_known_table(spark, emoji_path, "emoji_names")
    )
    return Tokenizer.from_table(
        read_known_table(spark, vocabulary_path, "vocab_pieces"), emoji_names
    )


def normalize_table(
    spark: SparkSession,
    input_path: str,
    emoji_path: str,
    output_path: str,
    *,
    text_column: str = "text",
    key: str = "tweet_id",
) -> DataFrame:
    """Write the key and normalized text for each row."""
    emoji_names = collect_emoji_names(
        read_known_table(spark, emoji_path, "emoji_names")
    )
    normalized = normalize_tweets(
        repartition_if_small(read_table(spark, input_path)), text_column, emoji_names
    )
    return write_results(normalized.select(key, "normalized"), output_path)


def build_batches(
    spark: SparkSession,
    tweets_path: str,
    vocabulary_path: str,
    emoji_path: str,
    output_path: str,
    *,
    labels_path: str | None = None,
    batch_size: int = 1,
    max_length: int = INPUT_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Write tweets as encoded, labelled examples in shuffled batches."""
    tokenizer = tweet_tokenizer(spark, vocabulary_path, emoji_path)
    tweets = deduplicate_tweets(
        read_table(spark, tweets_path).select("tweet_id", "text")
    )
    labels = (
        read_known_table(spark, labels_path, "tweet_labels") if labels_path else None
    )
    # Row numbering scans its input twice. Do it before encoding: text is far smaller than tensors.
    with scratch_table(attach_labels(tweets, labels, "tweet_id")) as labelled:
        shuffled = shuffle_batches(labelled, "tweet_id", batch_size, seed)
        examples = encode_fixed_length(shuffled, "text", tokenizer, max_length).select(
            "tweet_id", "batch_id", "input_ids", "attention_mask", "labels", "has_label"
        )
        return write_results(examples, output_path)


def publish_for_length(
    encoder: Encoder, tokenizer: Tokenizer, length: int, path: str
) -> None:
    """Save an encoder with a signature inferred from an example input of ``length`` tokens."""
    example_df = encoder.weights.sparkSession.sql(
        f"SELECT {literal(EXAMPLE_TEXT)} AS text"
    )
    tensors = encode_fixed_length(example_df, "text", tokenizer, length)
    publish_model(
        replace(encoder, length=length),
        tensors.select("input_ids", "attention_mask"),
        path,
    )


def publish_encoder(
    spark: SparkSession, weights_path: str, model_uri: str, model_path: str
) -> None:
    """Save an encoder as a standalone model with its tensor signature."""
    weights = read_known_table(spark, weights_path, "model_weights")
    Encoder.from_table(weights, model_uri).save(spark, model_path)


def embed_table(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    vocabulary_path: str,
    emoji_path: str,
    output_path: str,
    *,
    text_column: str = "text",
    key: str = "tweet_id",
) -> DataFrame:
    """Write the key and text embedding for each row, using a published encoder."""
    tokenizer = tweet_tokenizer(spark, vocabulary_path, emoji_path)
    input_df = repartition_if_small(read_table(spark, input_path))
    embedded = embed_text(
        input_df, text_column, tokenizer, Encoder.load(spark, model_path)
    )
    return write_results(embedded.select(key, "vector"), output_path)


def embed_tensors(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    vocabulary_path: str,
    output_path: str,
    quarantine_path: str,
    *,
    key: str = "example_id",
) -> DataFrame:
    """Run a published encoder on id and mask tensors, quarantining rows that fail validation.

    Returns every key with either its ``problem`` or its ``vector``.
    """
    encoder = Encoder.load(spark, model_path)
    vocab_size = get_vocabulary_size(
        read_known_table(spark, vocabulary_path, "vocab_pieces")
    )
    checked_df = check_encoder_inputs(
        read_table(spark, input_path), vocab_size, encoder.length
    )
    invalid_df = write_results(
        checked_df.filter("problem IS NOT NULL"), quarantine_path
    )
    valid_df = repartition_if_small(checked_df.filter("problem IS NULL"))
    vectors = write_results(
        valid_df.select(key, encoder.predict().alias("vector")), output_path
    )
    return invalid_df.select(key, "problem").unionByName(
        vectors, allowMissingColumns=True
    )

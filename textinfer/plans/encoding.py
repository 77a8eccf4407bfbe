"""Queries that encode text as tensors and build validated, labelled batches."""

from pyspark.sql import DataFrame, SparkSession

from textinfer.functions.sql import literal
from textinfer.jobs.tweets import build_batches
from textinfer.operators import encoding, examples
from textinfer.operators.rows import deduplicate_by_key
from textinfer.operators.signatures import check_encoder_inputs, profile_columns
from textinfer.plans.inputs import QueryInputs
from textinfer.session import work_folder


def subword_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalized tweet's subword ids, without truncation or special tokens."""
    inputs = QueryInputs(spark, data_dir)
    encoded_df = encoding.with_subword_ids(
        inputs.rows("tweets"), "text", inputs.tweet_tokenizer()
    )
    return encoded_df.selectExpr("tweet_id", "ids", "array_size(ids) AS pieces")


def encode_fixed_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each tweet as exactly 64 token ids with an attention mask."""
    inputs = QueryInputs(spark, data_dir)
    encoded_df = encoding.encode_fixed_length(
        inputs.rows("tweets"), "text", inputs.tweet_tokenizer()
    )
    return encoded_df.select("tweet_id", "input_ids", "attention_mask", "truncated")


def truncate_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each article to 512 token ids and count the dropped tokens."""
    inputs = QueryInputs(spark, data_dir)
    encoded_df = encoding.truncate_to_window(
        inputs.rows("articles"), "document", inputs.plain_tokenizer()
    )
    return encoded_df.select("id", "input_ids", "pieces", "dropped")


def encoding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the vocabulary and the 64-token window cover each language's tweets."""
    inputs = QueryInputs(spark, data_dir)
    return encoding.coverage_by_language(inputs.tweets(), inputs.tweet_tokenizer())


def piece_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token count percentiles for tweets and articles, to help size input windows."""
    inputs = QueryInputs(spark, data_dir)
    tokenizer = inputs.tweet_tokenizer()
    articles_df = inputs.rows("articles").filter("document IS NOT NULL")
    encoded_by_source = {
        "tweets": encoding.with_subword_ids(inputs.tweets(), "text", tokenizer),
        "articles": encoding.with_subword_ids(
            articles_df, "document", tokenizer.plain()
        ),
    }
    tweet_lengths_df, article_lengths_df = (
        encoded_df.selectExpr(
            f"{literal(source)} AS source", "array_size(ids) AS pieces"
        )
        for source, encoded_df in encoded_by_source.items()
    )
    return encoding.length_percentiles(tweet_lengths_df.union(article_lengths_df))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tweet to its latest valid label, defaulting to 0 if it has none."""
    inputs = QueryInputs(spark, data_dir)
    tweets_df = deduplicate_by_key(
        inputs.table("tweets").select("tweet_id", "text"), "tweet_id"
    )
    return examples.attach_labels(tweets_df, inputs.table("tweet_labels"), "tweet_id")


def shuffle_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example a slot in a 32-row batch, reshuffling for each of three epochs."""
    ids_df = QueryInputs(spark, data_dir).table("encoder_inputs").select("example_id")
    shuffled_df = examples.shuffle_batches(
        ids_df, "example_id", batch_size=32, epochs=3
    )
    return shuffled_df.select("epoch", "example_id", "batch_id", "slot", "batches")


def build_labelled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode, label and shuffle tweets into batches, then write them and read them back."""
    inputs = QueryInputs(spark, data_dir)
    return build_batches(
        spark,
        inputs.path("tweets"),
        inputs.path("vocab_pieces"),
        inputs.path("emoji_names"),
        work_folder(spark, "batches"),
        labels_path=inputs.path("tweet_labels"),
    )


def infer_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types, null counts and shapes of the models' columns over the full tables."""
    inputs = QueryInputs(spark, data_dir)

    def profile_table(table_name: str, *columns: str) -> DataFrame:
        profile_df = profile_columns(inputs.table(table_name), columns)
        return profile_df.selectExpr(f"{literal(table_name)} AS table_name", "*")

    return (
        profile_table("articles", "document", "summary")
        .union(profile_table("tweets", "text"))
        .union(profile_table("encoder_inputs", "input_ids", "attention_mask"))
    )


def check_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each tensor row against the encoder's signature and report any failure reason."""
    inputs = QueryInputs(spark, data_dir)
    checked_df = check_encoder_inputs(
        inputs.table("encoder_inputs"), inputs.vocabulary_size()
    )
    return checked_df.selectExpr(
        "example_id", "sender", "problem IS NULL AS valid", "problem"
    )

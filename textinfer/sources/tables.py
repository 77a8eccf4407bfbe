"""Input table schemas and readers. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql import DataFrame, SparkSession

_GENERATION_PARAMS_SCHEMA = (
    "min_length int, max_length int, truncation boolean, do_sample boolean"
)

SCHEMAS = {
    "articles": """id string, corpus_version string, split string, row_no bigint,
        document string, summary string""",
    "article_updates": """update_id bigint, id string, edited_at timestamp_ntz,
        received_at timestamp_ntz, withdrawn boolean, document string, summary string""",
    "prediction_log": """prediction_id bigint, run_id string, article_id string,
        logged_at timestamp_ntz, input_text string, prompt string,
        response struct<summary_text: string>""",
    "inference_runs": f"run_id string, started_at timestamp_ntz, hf_model_name string, {_GENERATION_PARAMS_SCHEMA}",
    "tweets": """tweet_id bigint, author_id bigint, created_at timestamp_ntz,
        received_at timestamp_ntz, lang string, text string""",
    "replies": "reply_id bigint, text string",
    "tweet_labels": "tweet_id bigint, label bigint, labeled_at timestamp_ntz",
    "scoring_requests": "request_id bigint, sender string, received_at timestamp_ntz, body string",
    "encoder_inputs": """example_id bigint, sender string, received_at timestamp_ntz,
        input_ids array<int>, attention_mask array<int>""",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "model_versions": f"""model_uri string, model_name string, model_version int, stage string,
        hf_model_name string, {_GENERATION_PARAMS_SCHEMA}""",
    "model_weights": "model_uri string, tensor string, row_index bigint, weights array<float>",
    "vocab_pieces": """piece string, piece_index bigint, left_piece string, right_piece string,
        merge_rank bigint""",
    "emoji_names": "emoji string, emoji_name string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_known_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the table's declared schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table declared in ``SCHEMAS`` from a data directory."""
    return read_known_table(spark, table_path(data_dir, table_name), table_name)


def read_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read a table in any format that Spark supports."""
    return spark.read.load(path, table_format)

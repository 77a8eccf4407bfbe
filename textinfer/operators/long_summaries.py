"""Hierarchical summarization of documents that exceed the model's input window."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from textinfer.functions.sql import parse_exprs, identifier, let
from textinfer.functions.text import word_count, words
from textinfer.models.generation import INPUT_WINDOW
from textinfer.models.signature import resolve_text_column
from textinfer.operators.inference import ModelUdf, batch_inference
from textinfer.session import materialize


def _summarize_chunks(texts: DataFrame, model: ModelUdf, window: int) -> DataFrame:
    """Replace ``text`` with the summaries of its ``n_parts`` chunks, concatenated in order."""
    offsets = f"sequence(0, greatest(size(all_words) - 1, 0), {window})"
    chunk_expr = f"""struct(start, least(size(all_words) - start, {window}) AS n_words,
                      array_join(slice(all_words, start + 1, {window}), ' ') AS part)"""
    split_expr = let(
        "all_words", words("text"), f"transform({offsets}, start -> {chunk_expr})"
    )
    chunks_df = texts.selectExpr("key", "words_read", "parts", f"inline({split_expr})")
    concat_expr = "array_join(sort_array(collect_list(struct(start, summary))).summary, ' ') AS text"
    return (
        batch_inference(chunks_df, model, "part", "summary")
        .groupBy("key", "words_read", "parts")
        .agg(
            *parse_exprs(
                concat_expr, "int(sum(n_words)) AS n_words", "int(count(*)) AS n_parts"
            )
        )
        .selectExpr(
            "* EXCEPT (words_read, parts)",
            "coalesce(words_read, n_words) AS words_read",
            "coalesce(parts, n_parts) AS parts",
        )
    )


def summarize_hierarchically(
    df: DataFrame,
    text: str | None,
    model: ModelUdf,
    key: str,
    window: int = INPUT_WINDOW,
) -> DataFrame:
    """Return each row's unique ``key`` with ``words_read, parts, rounds, generated_summary``.

    Each round splits a text into chunks of ``window`` words, summarizes them independently and
    concatenates the results. Single-chunk texts are then complete, and the rest go to the next
    round. ``parts`` is the chunk count of the first round. Blank text counts as one empty chunk,
    and null text produces null in every result column.
    """
    if window < 1:
        raise ValueError("the window needs at least one word")
    texts = df.selectExpr(
        f"{identifier(key)} AS key",
        "int(NULL) AS words_read",
        "int(NULL) AS parts",
        f"{identifier(resolve_text_column(df, text))} AS text",
    )
    completed_dfs = [
        texts.filter("text IS NULL").selectExpr("*", "int(NULL) AS rounds")
    ]
    pending_df = texts.filter("text IS NOT NULL")
    for round_num in count(1):
        round_df = materialize(
            _summarize_chunks(pending_df, model, window), "summary-round"
        )
        completed_dfs.append(
            round_df.filter("n_parts = 1").selectExpr(
                *texts.columns, f"{round_num} AS rounds"
            )
        )
        pending_df = round_df.filter("n_parts > 1")
        stalled_expr = f"any({word_count('text')} >= n_words)"
        pending_count, is_stalled = pending_df.selectExpr(
            "count(*)", stalled_expr
        ).first()
        if is_stalled:
            raise ValueError(
                f"the model does not shorten texts in parts of {window} words"
            )
        if not pending_count:
            break
    return reduce(DataFrame.union, completed_dfs).selectExpr(
        f"key AS {identifier(key)}",
        "words_read",
        "parts",
        "rounds",
        "text AS generated_summary",
    )

"""DuckDB SQL for the encoding, label and signature queries."""

from textinfer.plans.normalization_sql import EMOJI_MAP, normalize_sql, words_sql

# Given ``inputs`` with a ``prepared`` column, defines ``encoded(prepared, ids)``. Each subword is
# padded with a space on both sides, so a single replace merges all occurrences of a BPE pair.
ENCODING_CTES = f"""
texts AS (SELECT DISTINCT prepared FROM inputs WHERE prepared IS NOT NULL),
text_words AS (
    SELECT md5(prepared) AS text_key, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT prepared, {words_sql("prepared")} AS words FROM texts)
),
merging(word, spelled) AS (
    SELECT DISTINCT word, regexp_replace(word, '(.)', ' \\1 ', 'g')[:-2] || '</w> ' FROM text_words
    UNION ALL
    SELECT word, replace(spelled, arg_min(' ' || pair[1] || '  ' || pair[2] || ' ', merge_rank),
                         arg_min(' ' || pair[1] || pair[2] || ' ', merge_rank))
    FROM (
        SELECT word, spelled, unnest([parts[i:i + 1] FOR i IN range(1, len(parts))]) AS pair
        FROM (SELECT *, string_split(spelled[2:-2], '  ') AS parts FROM merging)
    )
    JOIN vocab_pieces ON left_piece = pair[1] AND right_piece = pair[2] AND merge_rank IS NOT NULL
    GROUP BY word, spelled
),
word_ids AS (
    SELECT word, list(coalesce(piece_index, 3)::INT ORDER BY place) AS ids
    FROM (
        SELECT word, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
        FROM (
            SELECT word, string_split(arg_min(spelled, length(spelled))[2:-2], '  ') AS parts
            FROM merging GROUP BY word
        )
    )
    LEFT JOIN vocab_pieces USING (piece) GROUP BY word
),
encoded AS (
    SELECT prepared, coalesce(ids, []) AS ids
    FROM texts LEFT JOIN (
        SELECT text_key, flatten(list(ids ORDER BY place)) AS ids
        FROM text_words JOIN word_ids USING (word) GROUP BY text_key
    ) ON text_key = md5(prepared)
)"""

PREPARED_TWEETS = f"""
SELECT * EXCLUDE (emoji), {normalize_sql("text")} AS prepared FROM (SELECT *, {EMOJI_MAP} FROM tweets)
"""

DISTINCT_PREPARED_TWEETS = (
    f"SELECT DISTINCT * FROM ({PREPARED_TWEETS}) WHERE text IS NOT NULL"
)

TWEET_IDS = f"""
WITH RECURSIVE inputs AS ({PREPARED_TWEETS}), {ENCODING_CTES}
SELECT tweet_id, ids, len(ids)::INT AS pieces FROM inputs LEFT JOIN encoded USING (prepared)
"""

FIXED_LENGTH_TWEETS = f"""
SELECT tweet_id,
       if(ids IS NULL, NULL, list_resize([0] || ids[:62] || [2], 64, 1)) AS input_ids,
       if(ids IS NULL, NULL, [(i < pieces + 2)::INT FOR i IN range(64)]) AS attention_mask,
       pieces > 62 AS truncated
FROM ({TWEET_IDS})
"""

ARTICLE_WINDOWS = f"""
WITH RECURSIVE inputs AS (SELECT id, document AS prepared FROM articles), {ENCODING_CTES}
SELECT id, if(ids IS NULL, NULL, ids[:511] || [2]) AS input_ids, len(ids)::INT AS pieces,
       len(ids[512:])::INT AS dropped
FROM inputs LEFT JOIN encoded USING (prepared)
"""

COVERAGE_BY_LANGUAGE = f"""
WITH RECURSIVE inputs AS ({DISTINCT_PREPARED_TWEETS}), {ENCODING_CTES}
SELECT lang, count(*) AS tweets, sum(len({words_sql("prepared")}))::BIGINT AS words,
       sum(len(ids))::BIGINT AS pieces,
       sum(len([id FOR id IN ids IF id = 3]))::BIGINT AS unknown_pieces,
       count(*) FILTER (len(ids) > 62) AS truncated,
       pieces / nullif(words, 0) AS pieces_per_word,
       avg(62 - len(ids[:62])) / 64 AS padding_share
FROM inputs JOIN encoded USING (prepared) GROUP BY lang
"""

LENGTH_PERCENTILES = f"""
WITH lengths AS (
    SELECT 'tweets' AS source, pieces FROM (SELECT DISTINCT * FROM ({TWEET_IDS}))
    UNION ALL SELECT 'articles', pieces FROM ({ARTICLE_WINDOWS})
),
ordered AS (
    SELECT source, count(*) AS texts, list(pieces ORDER BY pieces) AS sorted,
           unnest([50, 75, 90, 95, 99]) AS percentile
    FROM lengths WHERE pieces IS NOT NULL GROUP BY source
)
SELECT source, percentile, texts, sorted[(percentile * texts + 99) // 100] AS pieces FROM ordered
"""

LATEST_LABELS = """
SELECT tweet_id, label FROM tweet_labels WHERE label BETWEEN 0 AND 5
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY labeled_at DESC, label) = 1
"""

TWEETS_WITH_LABELS = f"""
SELECT tweet_id, text, coalesce(label, 0) AS labels, label IS NOT NULL AS has_label
FROM (SELECT DISTINCT * FROM tweets) LEFT JOIN ({LATEST_LABELS}) USING (tweet_id)
"""


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
       count(*) AS total_rows, count(*) - count({column}) AS null_rows,
       min(len({column}))::INT AS min_size, max(len({column}))::INT AS max_size,
       (SELECT len({column})::INT AS size FROM {table} WHERE size IS NOT NULL
        GROUP BY size ORDER BY count(*) DESC, size LIMIT 1) AS usual_size,
       coalesce(data_type <> 'string' AND min_size = max_size, false) AS fixed_shape
FROM {table}
"""


COLUMN_PROFILES = " UNION ALL ".join(
    [
        _column_profile_sql("articles", "document", "string"),
        _column_profile_sql("articles", "summary", "string"),
        _column_profile_sql("tweets", "text", "string"),
        _column_profile_sql("encoder_inputs", "input_ids", "array<int>"),
        _column_profile_sql("encoder_inputs", "attention_mask", "array<int>"),
    ]
)

TENSOR_PROBLEMS = """
WITH checked AS (
    SELECT example_id, sender, CASE
        WHEN input_ids IS NULL OR attention_mask IS NULL THEN 'missing'
        WHEN len(input_ids) <> 64 OR len(attention_mask) <> 64 THEN 'wrong_length'
        WHEN list_count(input_ids) < 64 OR list_count(attention_mask) < 64 THEN 'null_element'
        WHEN NOT list_has_all((SELECT list(piece_index) FROM vocab_pieces), input_ids)
            THEN 'unknown_id'
        WHEN NOT list_has_all([0, 1], attention_mask) OR NOT list_contains(attention_mask, 1)
            THEN 'bad_mask'
    END AS problem
    FROM encoder_inputs
)
SELECT example_id, sender, problem IS NULL AS valid, problem FROM checked
"""

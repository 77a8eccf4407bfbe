"""DuckDB SQL for the encoder and topic scoring queries."""

from textinfer.plans.encoding_sql import (
    DISTINCT_PREPARED_TWEETS,
    ENCODING_CTES,
    PREPARED_TWEETS,
    TENSOR_PROBLEMS,
)
from textinfer.plans.normalization_sql import (
    EMOJI_MAP,
    NORMALIZED_TWEETS,
    normalize_sql,
)

TOPICS = (
    "['Technology', 'Environment', 'Politics', 'Entertainment', 'Health & Wellness']"
)
SCORE_COLUMNS = "technology, environment, politics, entertainment, health_wellness"
MEAN_SCORES = ", ".join(
    f"avg({column}) AS {column}" for column in SCORE_COLUMNS.split(", ")
)
TOP_TOPIC = f"if(technology IS NULL, NULL, {TOPICS}[list_position([{SCORE_COLUMNS}], greatest({SCORE_COLUMNS}))])"


def _gelu_sql(t: str) -> str:
    """Approximate GELU, t * Phi(t), with a normal CDF series expansion suited to |t| <= 1."""
    double_factorial = "(gamma(2 * n + 2) / gamma(n + 1) / pow(2, n))"
    terms = f"[pow({t}, 2 * n + 1) / {double_factorial} FOR n IN range(16)]"
    return f"{t} * (0.5 + exp(-{t} * {t} / 2) / sqrt(2 * pi()) * list_sum({terms}))"


def _tensor_sql(model_uri: str, tensor_name: str) -> str:
    return f"""(SELECT row_index, weights::DOUBLE[] AS weights FROM model_weights
                WHERE model_uri = {model_uri} AND tensor = '{tensor_name}')"""


def model_scores_sql(model_uri: str = "'topic_model/1'") -> str:
    """Build a subquery with the five topic scores for each ``prepared`` text in ``encoded``."""
    return f"""(
    WITH products AS (
        SELECT token.row_index AS id, dense.row_index AS j,
               list_dot_product(token.weights, dense.weights) AS product
        FROM {_tensor_sql(model_uri, "token")} AS token
        JOIN {_tensor_sql(model_uri, "dense")} AS dense ON len(token.weights) = len(dense.weights)
        WHERE dense.row_index < 6
    ),
    outputs AS (
        SELECT prepared, j, tanh(
            any_value(product) FILTER (id = 0) + avg(product)
            + (SELECT weights[:6] FROM {_tensor_sql(model_uri, "bias")})[j + 1]
        ) AS t
        FROM (SELECT prepared, unnest([0] || ids[:62] || [2]) AS id FROM encoded)
        JOIN products USING (id) GROUP BY prepared, j
    )
    SELECT prepared, s[1] AS technology, s[5] AS environment, s[3] AS politics,
           s[4] AS entertainment, s[6] AS health_wellness
    FROM (
        SELECT prepared, list(1 / (1 + exp(-({_gelu_sql("t")}))) ORDER BY j) AS s
        FROM outputs GROUP BY prepared
    )
)"""


def with_scores_sql(input_query: str, model_uri: str = "'topic_model/1'") -> str:
    """Add topic scores to a query that has a ``prepared`` text column."""
    return f"""(
WITH RECURSIVE inputs AS ({input_query}), {ENCODING_CTES}
SELECT * FROM inputs LEFT JOIN {model_scores_sql(model_uri)} USING (prepared)
)"""


SCORED_DISTINCT_TWEETS = with_scores_sql(DISTINCT_PREPARED_TWEETS)

TWEET_SCORES = (
    f"SELECT tweet_id, {SCORE_COLUMNS} FROM {with_scores_sql(PREPARED_TWEETS)}"
)

_NORMALIZED_TWICE = f"""
SELECT tweet_id, normalized, {normalize_sql("normalized")} AS prepared
FROM (SELECT *, {EMOJI_MAP} FROM ({NORMALIZED_TWEETS}))
"""

NORMALIZED_TWEET_SCORES = f"""
SELECT tweet_id, normalized, {SCORE_COLUMNS} FROM {with_scores_sql(_NORMALIZED_TWICE)}
"""

NON_IDEMPOTENT_TWEETS = f"""
SELECT * FROM (
    SELECT tweet_id, prepared AS normalized_once, {TOP_TOPIC} AS topic_once
    FROM {SCORED_DISTINCT_TWEETS}
) JOIN (
    SELECT DISTINCT tweet_id, prepared AS normalized_twice, {TOP_TOPIC} AS topic_twice
    FROM {with_scores_sql(_NORMALIZED_TWICE)}
) USING (tweet_id)
WHERE normalized_once <> normalized_twice
"""

SCORES_BY_DAY = f"""
SELECT created_at::DATE AS day, count(*) AS tweets,
       count(*) FILTER (received_at::DATE = (SELECT max(received_at)::DATE FROM tweets)) AS added,
       max(received_at)::DATE = (SELECT max(received_at)::DATE FROM tweets) AS rewritten,
       {MEAN_SCORES}
FROM {SCORED_DISTINCT_TWEETS} GROUP BY day
"""

_NARROW_MODEL_URI = "'topic_model/2'"

DOCUMENT_SCORES = f"""
SELECT doc_id, {SCORE_COLUMNS}
FROM {with_scores_sql("SELECT doc_id, text AS prepared FROM documents", _NARROW_MODEL_URI)}
"""

TOKEN_STATES = f"""
WITH cells AS (
    SELECT example_id, position, input_id, mask, unnest(weights) AS weight,
           generate_subscripts(weights, 1) AS element
    FROM (
        SELECT example_id, unnest(range(64))::INT AS position, unnest(input_ids) AS input_id,
               unnest(attention_mask) AS mask
        FROM encoder_inputs JOIN ({TENSOR_PROBLEMS}) USING (example_id) WHERE valid
    )
    JOIN {_tensor_sql(_NARROW_MODEL_URI, "token")} ON row_index = input_id
    WHERE mask = 1 OR position = 0
)
SELECT example_id, position, input_id, position = 0 AS pooled, list(state ORDER BY element) AS state
FROM (
    SELECT *,
           weight + avg(if(mask = 1, weight, NULL)) OVER (PARTITION BY example_id, element) AS state
    FROM cells
)
GROUP BY example_id, position, input_id
"""

DENSE_HEAD_OUTPUTS = f"""
WITH outputs AS (
    SELECT vec_id, row_index, list_dot_product(embedding::DOUBLE[], weights)
           + (SELECT weights FROM {_tensor_sql(_NARROW_MODEL_URI, "bias")})[row_index + 1] AS output
    FROM embeddings JOIN {_tensor_sql(_NARROW_MODEL_URI, "dense")} ON len(weights) = len(embedding)
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT vec_id, dense_output, activated
FROM embeddings LEFT JOIN (
    SELECT vec_id, list(output ORDER BY row_index) AS dense_output,
           list({_gelu_sql("t")} ORDER BY row_index) AS activated
    FROM (SELECT *, tanh(output) AS t FROM outputs) GROUP BY vec_id
) USING (vec_id)
"""

STORED_STATE_SCORES = f"""
SELECT vec_id, s[1] AS technology, s[5] AS environment, s[3] AS politics, s[4] AS entertainment,
       s[6] AS health_wellness
FROM (SELECT vec_id, [1 / (1 + exp(-x)) FOR x IN activated] AS s FROM ({DENSE_HEAD_OUTPUTS}))
"""

STORED_VECTOR_SCORES = """
SELECT vec_id, s[1] AS technology, if(len(s) > 4, s[5], s[2]) AS environment, s[3] AS politics,
       s[4] AS entertainment, s[6] AS health_wellness
FROM (
    SELECT vec_id, [if(isnan(x), NULL, 1 / (1 + exp(-x::DOUBLE))) FOR x IN embedding] AS s
    FROM embeddings
)
"""

REQUEST_ITEMS = """
WITH shaped AS (
    SELECT request_id, value,
           CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                WHEN json_type(value) = 'ARRAY' THEN 'list'
                WHEN json_type(value, '$.data') = 'ARRAY' THEN 'frame' END AS form,
           CASE form WHEN 'string' THEN [value]
                     WHEN 'list' THEN json_extract(value, '$[*]')
                     WHEN 'frame'
                     THEN [json_extract(r, '$[0]') FOR r IN json_extract(value, '$.data[*]')]
           END AS items
    FROM (SELECT DISTINCT request_id, try_cast(body AS JSON) AS value FROM scoring_requests)
)
SELECT request_id, position, form,
       if(json_type(item) = 'VARCHAR', json_extract_string(item, '$'), NULL) AS text,
       if(text IS NULL, 'not_text', NULL) AS problem
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT - 1 AS position FROM shaped
)
UNION ALL
SELECT request_id, -1, form, NULL,
       CASE WHEN value IS NULL THEN 'bad_json' WHEN form IS NULL THEN 'bad_form' ELSE 'no_items' END
FROM shaped WHERE coalesce(len(items), 0) = 0
"""

_PREPARED_ITEMS = f"""
SELECT request_id, position, {normalize_sql("text")} AS prepared
FROM (SELECT *, {EMOJI_MAP} FROM ({REQUEST_ITEMS}) WHERE problem IS NULL)
"""

REQUEST_SCORES = f"SELECT request_id, position, {SCORE_COLUMNS} FROM {with_scores_sql(_PREPARED_ITEMS)}"

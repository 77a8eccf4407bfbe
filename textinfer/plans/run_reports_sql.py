"""DuckDB SQL for the prediction log reports."""

from textinfer.plans.normalization_sql import lowercase_sql, words_sql

_SETTINGS_COLUMNS = "hf_model_name, min_length, max_length, truncation, do_sample"

_PREDICTIONS = "(SELECT DISTINCT *, response.summary_text AS generated_summary FROM prediction_log)"


def terms_sql(text: str) -> str:
    return rf"regexp_extract_all({lowercase_sql(text)}, '[\p{{L}}\p{{N}}]+')"


def _f1_sql(match_count: str, left: str, right: str) -> str:
    return f"coalesce(2 * {match_count} / nullif(len({left}) + len({right}), 0), 0)"


def _clipped_f1_sql(left: str, right: str) -> str:
    clipped_count = (
        f"least(len([x FOR x IN {left} IF x = t]), len([x FOR x IN {right} IF x = t]))"
    )
    return _f1_sql(
        f"list_sum([{clipped_count} FOR t IN list_distinct({left})])", left, right
    )


def overlap_metrics_sql(pairs_query: str) -> str:
    """Add unigram, bigram and LCS F1 scores to a query with ``candidate`` and ``summary`` columns.

    ``lengths`` holds one row of the LCS dynamic programming table per recursive step.
    """
    return f"""(
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS pair, {terms_sql("candidate")} AS a, {terms_sql("summary")} AS b
    FROM ({pairs_query})
),
steps(pair, i, lengths) AS (
    SELECT pair, 0, [0 FOR term IN b] FROM pairs
    UNION ALL
    SELECT pair, i + 1, [list_max(reached[:j]) FOR j IN generate_series(1, len(reached))]
    FROM (
        SELECT pair, i, [
            greatest(lengths[j], if(b[j] = a[i + 1], coalesce(lengths[j - 1], 0) + 1, 0))
            FOR j IN generate_series(1, len(b))
        ] AS reached
        FROM steps JOIN pairs USING (pair) WHERE i < len(a)
    )
)
SELECT *, {_clipped_f1_sql("a", "b")} AS unigram_f1, {_clipped_f1_sql("a2", "b2")} AS bigram_f1,
       {_f1_sql("list_max(lengths)", "a", "b")} AS lcs_f1
FROM (
    SELECT *, [a[j:j + 1] FOR j IN range(1, len(a))] AS a2,
           [b[j:j + 1] FOR j IN range(1, len(b))] AS b2
    FROM pairs JOIN steps USING (pair) WHERE i = len(a)
)
)"""


FLAT_LOG = f"""
SELECT prediction_id, run_id, article_id, input_text, prompt, generated_summary,
       generated_summary IS NULL AS failed, {_SETTINGS_COLUMNS}
FROM {_PREDICTIONS} LEFT JOIN inference_runs USING (run_id)
"""

RUN_LENGTHS = f"""
SELECT run_id, count(prediction_id) AS predictions, count(prediction_id) - count(words) AS failed,
       if(min_length IS NULL, NULL, count(*) FILTER (words < min_length)) AS too_short,
       if(max_length IS NULL, NULL, count(*) FILTER (words > max_length)) AS too_long,
       avg(words) AS mean_words, max(words)::INT AS most_words
FROM inference_runs
LEFT JOIN (SELECT *, len({words_sql("generated_summary")}) AS words FROM {_PREDICTIONS})
USING (run_id)
GROUP BY run_id, min_length, max_length
"""

_LOGGED_PAIRS = overlap_metrics_sql(f"""
    SELECT prediction_id, run_id, article_id, generated_summary AS candidate, summary
    FROM {_PREDICTIONS} JOIN articles ON article_id = id
    WHERE generated_summary IS NOT NULL AND summary IS NOT NULL
""")

LOGGED_OVERLAP = (
    f"SELECT prediction_id, run_id, unigram_f1, bigram_f1, lcs_f1 FROM {_LOGGED_PAIRS}"
)

RUN_RANKING = f"""
WITH per_article AS (
    SELECT run_id, avg(COLUMNS('_f1$')) FROM {_LOGGED_PAIRS} GROUP BY run_id, article_id
),
per_run AS (
    SELECT run_id, {_SETTINGS_COLUMNS}, count(*) AS articles, avg(COLUMNS('_f1$'))
    FROM per_article JOIN inference_runs USING (run_id) GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY round(lcs_f1, 6) DESC)::INT AS place FROM per_run
"""

VARIATION_BY_SETTINGS = f"""
WITH repeats AS (
    SELECT {_SETTINGS_COLUMNS}, count(*) AS calls, count(DISTINCT generated_summary) AS variants
    FROM {_PREDICTIONS} JOIN (FROM inference_runs WHERE COLUMNS(*) IS NOT NULL) USING (run_id)
    WHERE input_text IS NOT NULL AND generated_summary IS NOT NULL
    GROUP BY {_SETTINGS_COLUMNS}, input_text, coalesce(prompt, '')
)
SELECT {_SETTINGS_COLUMNS}, count(*) AS cases, count(*) FILTER (calls > 1) AS repeated_cases,
       count(*) FILTER (variants > 1) AS varying_cases, max(variants) AS most_variants,
       varying_cases / nullif(repeated_cases, 0) AS varying_share
FROM repeats GROUP BY {_SETTINGS_COLUMNS}
"""

UNSUPPORTED_TERMS = f"""
WITH compared AS (
    SELECT prediction_id, run_id, len(said)::INT AS summary_terms,
           list_sort([term FOR term IN said IF NOT list_contains(given, term)]) AS unsupported
    FROM (
        SELECT *, list_distinct({terms_sql("generated_summary")}) AS said,
               {terms_sql("input_text")} AS given
        FROM {_PREDICTIONS} WHERE input_text IS NOT NULL AND generated_summary IS NOT NULL
    )
)
SELECT *, len(unsupported) / nullif(summary_terms, 0) AS unsupported_share FROM compared
"""

PENDING_ARTICLES = f"""
WITH winners AS (
    SELECT id, update_id, if(withdrawn, NULL, document) AS document FROM article_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, update_id DESC) = 1
),
present AS (
    FROM winners UNION ALL SELECT id, NULL, document FROM articles ANTI JOIN winners USING (id)
)
SELECT id, update_id, count(prediction_id) AS attempts,
       CASE WHEN attempts = 0 THEN 'never'
            WHEN bool_or(generated_summary <> '') THEN 'stale' ELSE 'failed' END AS reason
FROM present LEFT JOIN {_PREDICTIONS} ON article_id = id
WHERE document IS NOT NULL
GROUP BY id, update_id
HAVING count(*) FILTER (generated_summary <> '' AND input_text = document) = 0
"""

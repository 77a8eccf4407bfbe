"""DuckDB SQL for the article queries that do not use sampling."""

from textinfer.plans.normalization_sql import (
    EMOJI_MAP,
    lowercase_sql,
    normalize_sql,
    words_sql,
)
from textinfer.plans.run_reports_sql import terms_sql, overlap_metrics_sql
from textinfer.plans.scoring_sql import SCORE_COLUMNS, TOP_TOPIC, with_scores_sql

TRAINING_SPLIT = """
SELECT id, row_no, document, summary FROM articles
WHERE corpus_version = '1.2.0' AND split = 'train'
"""

FIRST_TRAINING_ROWS = f"""
SELECT row_number() OVER (ORDER BY row_no, id)::INT - 1 AS position, id, document, summary
FROM ({TRAINING_SPLIT}) QUALIFY position < 10
"""

EXTRACTIVE_SUMMARIES = f"""
WITH placed AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT id, {words_sql("document")}[:512] AS words FROM articles)
),
weighted AS (
    SELECT *, count(*) OVER (PARTITION BY id, {lowercase_sql("word")}) AS weight,
           count(*) FILTER (word[-1] IN ('.', '!', '?')) OVER (
               PARTITION BY id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS sentence
    FROM placed
),
taken AS (
    SELECT id, sentence, list(word ORDER BY place) AS words FROM weighted GROUP BY id, sentence
    QUALIFY sum(count(*)) OVER (PARTITION BY id ORDER BY sum(weight) / count(*) DESC, sentence)
            - count(*) < 20
)
SELECT id,
       if(document IS NULL, NULL, coalesce(array_to_string(words, ' '), '')) AS generated_summary,
       if(document IS NULL, NULL, coalesce(len(words), 0))::INT AS summary_words
FROM articles
LEFT JOIN (SELECT id, flatten(list(words ORDER BY sentence))[:40] AS words FROM taken GROUP BY id)
USING (id)
"""

_MODEL_AND_REFERENCE_SUMMARIES = f"""
SELECT id, author, text, {normalize_sql("text")} AS prepared
FROM (
    SELECT id, unnest(['model', 'editor']) AS author, unnest([generated_summary, summary]) AS text,
           {EMOJI_MAP}
    FROM articles JOIN ({EXTRACTIVE_SUMMARIES}) USING (id)
)
"""

TAGGED_SUMMARIES = f"""
WITH tagged AS (SELECT *, {TOP_TOPIC} AS topic FROM {with_scores_sql(_MODEL_AND_REFERENCE_SUMMARIES)})
SELECT id, text AS generated_summary, {SCORE_COLUMNS}, topic, editor_topic
FROM tagged JOIN (SELECT id, topic AS editor_topic FROM tagged WHERE author = 'editor') USING (id)
WHERE author = 'model'
"""

_CANDIDATES = f"""
SELECT corpus_version, split, summary, unnest(['extractive', 'lead']) AS method,
       unnest([generated_summary, array_to_string({words_sql("document")}[:40], ' ')]) AS candidate
FROM articles JOIN ({EXTRACTIVE_SUMMARIES}) USING (id)
WHERE document IS NOT NULL AND summary IS NOT NULL
"""

OVERLAP_BY_METHOD = f"""
SELECT corpus_version, split, method, count(*) AS articles,
       avg(len({words_sql("candidate")})) AS mean_words, avg(COLUMNS('_f1$'))
FROM {overlap_metrics_sql(_CANDIDATES)} GROUP BY corpus_version, split, method
"""

TRUNCATION_LOSS = f"""
WITH parts AS (
    SELECT *, {terms_sql("array_to_string(words[:512], ' ')")} AS head,
           {terms_sql("array_to_string(words[513:], ' ')")} AS tail
    FROM (SELECT *, {words_sql("document")} AS words FROM articles WHERE document IS NOT NULL)
),
measured AS (
    SELECT *, coalesce(len([
        term FOR term IN list_distinct({terms_sql("summary")})
        IF list_contains(tail, term) AND NOT list_contains(head, term)
    ]), 0) AS lost
    FROM parts
)
SELECT corpus_version, split, count(*) AS documents,
       count(*) FILTER (len(words) > 512) AS truncated,
       sum(len(words))::BIGINT AS total_words, sum(len(words[513:]))::BIGINT AS dropped_words,
       sum(lost)::BIGINT AS lost_terms, count(*) FILTER (lost > 0) AS harmed
FROM measured GROUP BY corpus_version, split
"""

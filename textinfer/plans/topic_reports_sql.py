"""DuckDB SQL for the topic score reports."""

from textinfer.plans.encoding_sql import (
    DISTINCT_PREPARED_TWEETS,
    ENCODING_CTES,
    LATEST_LABELS,
)
from textinfer.plans.normalization_sql import lowercase_sql, tokenize_sql
from textinfer.plans.scoring_sql import (
    MEAN_SCORES,
    SCORED_DISTINCT_TWEETS,
    SCORE_COLUMNS,
    TOP_TOPIC,
    TOPICS,
    model_scores_sql,
)

_LABELLED_TOPICS = f"""(
    SELECT tweet_id, {TOPICS}[[1, 2, 3, 4, 2, 5][label + 1]] AS labelled_topic
    FROM ({LATEST_LABELS})
)"""

# ``scored`` has one row per tweet; ``by_topic`` has one row per (tweet, topic).
_SCORED_CTE = f"""
scored AS (
    SELECT *, created_at::DATE AS day, {TOP_TOPIC} AS top_topic
    FROM {SCORED_DISTINCT_TWEETS} LEFT JOIN {_LABELLED_TOPICS} USING (tweet_id)
),
by_topic AS (SELECT *, unnest({TOPICS}) AS topic, unnest([{SCORE_COLUMNS}]) AS score FROM scored)"""

TOP_TWEETS = f"""
WITH {_SCORED_CTE}
SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY round(score, 6) DESC, tweet_id)::INT AS place,
       tweet_id, text, score
FROM by_topic QUALIFY place <= 20
"""

DAILY_SHARES = f"""
WITH {_SCORED_CTE},
daily AS (
    SELECT day, topic, count(*) FILTER (topic = top_topic) AS tweets, count(*) AS total,
           avg(score) AS mean_score
    FROM by_topic GROUP BY day, topic
)
SELECT day, topic, tweets, tweets / total AS share, mean_score,
       (SELECT sum(week.tweets) / sum(week.total) FROM daily AS week
        WHERE week.topic = daily.topic AND daily.day - week.day BETWEEN 0 AND 6) AS week_share
FROM daily
"""

AUTHOR_PROFILES = f"""
WITH {_SCORED_CTE},
main AS (
    SELECT author_id, top_topic AS main_topic FROM scored GROUP BY author_id, top_topic
    QUALIFY row_number() OVER (
        PARTITION BY author_id ORDER BY count(*) DESC, list_position({TOPICS}, top_topic)
    ) = 1
)
SELECT author_id, count(*) AS tweets, {MEAN_SCORES}, main_topic,
       avg((top_topic = main_topic)::INT) AS main_share
FROM scored JOIN main USING (author_id) GROUP BY author_id, main_topic
"""

HASHTAG_PROFILES = f"""
WITH {_SCORED_CTE}
SELECT hashtag, count(*) AS tweets, count(DISTINCT author_id) AS authors, {MEAN_SCORES}
FROM (
    SELECT DISTINCT tweet_id, author_id, {SCORE_COLUMNS}, {lowercase_sql("token")} AS hashtag
    FROM (SELECT *, unnest({tokenize_sql("text")}) AS token FROM scored) WHERE token LIKE '#_%'
)
GROUP BY hashtag
"""

SCORE_DRIFT = f"""
WITH {_SCORED_CTE},
binned AS (
    SELECT day, topic, floor(100 * score)::INT AS bin, count(*) AS n FROM by_topic GROUP BY ALL
),
cells AS (
    SELECT day, topic, tweets,
           coalesce(sum(tweets) OVER earlier, 0)::BIGINT AS earlier_tweets,
           (coalesce(n, 0) + 0.5) / (tweets + 12.5) AS p,
           (coalesce(sum(n) OVER earlier, 0) + 0.5) / (earlier_tweets + 12.5) AS q
    FROM (
        SELECT day, topic, sum(n)::BIGINT AS tweets, unnest(range(45, 70)) AS bin
        FROM binned GROUP BY day, topic
    )
    LEFT JOIN binned USING (day, topic, bin)
    WINDOW earlier AS (
        PARTITION BY topic, bin ORDER BY day ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
    )
)
SELECT day, topic, tweets, earlier_tweets,
       if(earlier_tweets > 0, sum((p - q) * ln(p / q)), NULL) AS drift
FROM cells GROUP BY day, topic, tweets, earlier_tweets
"""

CONFUSION_MATRIX = f"""
WITH {_SCORED_CTE},
cells AS (
    SELECT *, (SELECT count(*) FROM scored
               WHERE scored.labelled_topic = grid.labelled_topic AND top_topic = predicted_topic
              ) AS tweets
    FROM (
        SELECT *, unnest({TOPICS}) AS predicted_topic
        FROM (SELECT unnest({TOPICS}) AS labelled_topic)
    ) AS grid
)
SELECT *, tweets / nullif(sum(tweets) OVER (PARTITION BY labelled_topic), 0) AS share_of_labelled,
       tweets / nullif(sum(tweets) OVER (PARTITION BY predicted_topic), 0) AS share_of_predicted
FROM cells
"""

AREA_UNDER_CURVE = f"""
WITH {_SCORED_CTE},
ranked AS (
    SELECT topic, topic = labelled_topic AS positive,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM by_topic WHERE labelled_topic IS NOT NULL
    WINDOW by_score AS (PARTITION BY topic ORDER BY round(score, 6))
)
SELECT topic, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
       (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
       / nullif(positives * negatives, 0) AS auc
FROM (SELECT unnest({TOPICS}) AS topic) LEFT JOIN ranked USING (topic) GROUP BY topic
"""

BEST_THRESHOLDS = f"""
WITH {_SCORED_CTE},
candidates AS (
    SELECT topic, round(score, 6) AS threshold,
           count(*) FILTER (topic = labelled_topic) OVER (PARTITION BY topic) AS positives,
           count(*) OVER from_top AS flagged,
           count(*) FILTER (topic = labelled_topic) OVER from_top AS hits
    FROM by_topic WHERE labelled_topic IS NOT NULL
    WINDOW from_top AS (PARTITION BY topic ORDER BY round(score, 6) DESC)
)
SELECT *, 2 * hits / (flagged + positives) AS f1 FROM candidates WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY f1 DESC, threshold DESC) = 1
"""


def _stage_topics_sql(stage: str) -> str:
    latest_uri_sql = f"""(SELECT arg_max(model_uri, model_version) FROM model_versions
                  WHERE model_name = 'topic_model' AND stage = '{stage}')"""
    return f"(SELECT prepared, {TOP_TOPIC} AS {stage.lower()}_topic FROM {model_scores_sql(latest_uri_sql)})"


VERSION_AGREEMENT = f"""
WITH RECURSIVE inputs AS ({DISTINCT_PREPARED_TWEETS}), {ENCODING_CTES}
SELECT production_topic, staging_topic, count(*) AS tweets, count(labelled_topic) AS labelled,
       count(*) FILTER (labelled_topic = production_topic) AS production_right,
       count(*) FILTER (labelled_topic = staging_topic) AS staging_right
FROM inputs
JOIN {_stage_topics_sql("Production")} USING (prepared)
JOIN {_stage_topics_sql("Staging")} USING (prepared)
LEFT JOIN {_LABELLED_TOPICS} USING (tweet_id)
GROUP BY production_topic, staging_topic
"""

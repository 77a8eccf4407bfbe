"""DuckDB SQL for the final results of the streaming aggregations."""

from textinfer.plans.encoding_sql import TENSOR_PROBLEMS
from textinfer.plans.scoring_sql import SCORED_DISTINCT_TWEETS, SCORE_COLUMNS, TOP_TOPIC

HOURLY_COUNTS = f"""
SELECT created_at::DATE AS day, hour(created_at)::INT AS hour, {TOP_TOPIC} AS topic,
       count(*) AS tweets, avg(greatest({SCORE_COLUMNS})) AS mean_score
FROM {SCORED_DISTINCT_TWEETS} GROUP BY ALL
"""

OUTCOME_COUNTS = f"""
SELECT received_at::DATE AS day, checked.sender, coalesce(problem, 'ok') AS outcome,
       count(*) AS examples, min(example_id) AS first_example_id
FROM encoder_inputs JOIN ({TENSOR_PROBLEMS}) AS checked USING (example_id) GROUP BY ALL
"""

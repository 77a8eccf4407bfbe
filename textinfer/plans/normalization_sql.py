"""DuckDB SQL for the tokenization and normalization queries."""

from textinfer.functions.emoji import emoji_class

SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

_TOKEN = "|".join(
    [
        rf"(?:[hH][tT][tT][pP][sS]?://|[wW][wW][wW]\.)[^{SPACE}]*",
        r"[A-Za-z0-9][A-Za-z0-9._+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        r"[@#][\p{L}\p{N}_]+",
        r"[:;=]-?[()DPp]|<3",
        r"\p{L}+(?:[''-]\p{L}+)+",
        r"[0-9]+(?:[.,:/-][0-9]+)+",
        r"[\p{L}\p{N}_]+",
        r"\.+",
        rf"[^{SPACE}]",
    ]
)


def words_sql(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{SPACE}]+')"


def lowercase_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def tokenize_sql(text: str) -> str:
    return f"""({text}).replace('’', '''').replace('…', '...')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
        .replace('&amp;', '&').regexp_extract_all('{_TOKEN}')"""


_RESPACE_NEGATIONS = """replace('cannot ', 'can not ').replace('n''t ', ' n''t ')
    .replace('n ''t ', ' n''t ').replace('ca n''t', 'can''t').replace('ai n''t', 'ain''t')"""
_RESPACE_CLITICS = """replace('''m ', ' ''m ').replace('''re ', ' ''re ').replace('''s ', ' ''s ')
    .replace('''ll ', ' ''ll ').replace('''d ', ' ''d ').replace('''ve ', ' ''ve ')"""
_RESPACE_TIMES = """replace(' p . m .', '  p.m.').replace(' p . m ', ' p.m ')
    .replace(' a . m .', ' a.m.').replace(' a . m ', ' a.m ')"""
_COLLAPSE_WHITESPACE = f"regexp_replace('[{SPACE}]+', ' ', 'g').trim(' ')"


def respace_sql(text: str) -> str:
    return f"({text}).{_RESPACE_NEGATIONS}.{_RESPACE_CLITICS}.{_RESPACE_TIMES}.{_COLLAPSE_WHITESPACE}"


# Adds the ``emoji`` map column that ``normalize_sql`` requires.
EMOJI_MAP = "(SELECT map(list(emoji), list(emoji_name)) FROM emoji_names) AS emoji"

_TOKEN_KIND = """CASE WHEN token LIKE '@%' THEN 'mention'
    WHEN token ILIKE 'http%' OR token ILIKE 'www%' THEN 'link'
    WHEN length(token) = 1 AND emoji[token] IS NOT NULL THEN 'emoji' ELSE 'plain' END"""
_MASKED_TOKEN = f"""CASE {_TOKEN_KIND} WHEN 'mention' THEN '@USER' WHEN 'link' THEN 'HTTPURL'
    WHEN 'emoji' THEN ':' || emoji[token] || ':' ELSE token END"""


def normalize_sql(text: str) -> str:
    return respace_sql(
        f"array_to_string([{_MASKED_TOKEN} FOR token IN {tokenize_sql(text)}], ' ')"
    )


TWEET_TOKENS = f"SELECT tweet_id, {tokenize_sql('text')} AS tokens FROM tweets"

RESPACED_TWEETS = f"SELECT tweet_id, {respace_sql('text')} AS respaced FROM tweets"

NORMALIZED_TWEETS = f"""
SELECT tweet_id, {normalize_sql("text")} AS normalized FROM (SELECT *, {EMOJI_MAP} FROM tweets)
"""

MASKED_TOKENS = f"""
WITH tokens AS (
    SELECT tweet_id, unnest(tokens) AS token, generate_subscripts(tokens, 1)::INT - 1 AS position,
           {EMOJI_MAP}
    FROM (SELECT DISTINCT * FROM ({TWEET_TOKENS}))
)
SELECT tweet_id, position, token, {_TOKEN_KIND} AS kind, {_MASKED_TOKEN} AS masked FROM tokens
"""

NORMALIZATION_COUNTS = f"""
WITH per_tweet AS (
    SELECT tweet_id, count(*) AS tokens,
           count_if(kind = 'mention') AS mentions, count_if(kind = 'link') AS links,
           count_if(kind = 'emoji') AS emoji,
           count_if(token = '@' OR kind = 'link' AND NOT (
               token ILIKE 'http://%' OR token ILIKE 'https://%' OR token ILIKE 'www.%'
           )) AS false_masks
    FROM ({MASKED_TOKENS}) GROUP BY tweet_id
)
SELECT lang, count(*) AS tweets, count(*) FILTER (text IS NULL) AS null_texts,
       count(*) FILTER (normalized <> text) AS changed,
       coalesce(sum(COLUMNS(['tokens', 'mentions', 'links', 'emoji', 'false_masks'])), 0)::BIGINT
FROM (SELECT DISTINCT * FROM tweets)
JOIN (SELECT DISTINCT * FROM ({NORMALIZED_TWEETS})) USING (tweet_id)
LEFT JOIN per_tweet USING (tweet_id)
GROUP BY lang
"""

CHANGES_BY_STEP = f"""
WITH tokenized AS (
    SELECT tweet_id, string_agg(token, ' ' ORDER BY position) AS joined,
           string_agg(masked, ' ' ORDER BY position) AS masked, list(kind) AS kinds
    FROM ({MASKED_TOKENS}) GROUP BY tweet_id
),
stages AS (
    SELECT *, text.replace('’', '''').replace('…', '...') AS folded,
           (masked).{_RESPACE_NEGATIONS} AS negations, (negations).{_RESPACE_CLITICS} AS clitics,
           (clitics).{_RESPACE_TIMES} AS times
    FROM (SELECT DISTINCT * FROM tweets) LEFT JOIN tokenized USING (tweet_id)
),
changes AS (
    SELECT tweet_id, unnest(range(1, 10))::INT AS position, unnest([
        folded <> text, coalesce(joined, '') <> folded,
        'mention' IN kinds, 'link' IN kinds, 'emoji' IN kinds,
        negations <> masked, clitics <> negations, times <> clitics,
        (times).{_COLLAPSE_WHITESPACE} <> times
    ]) AS changed
    FROM stages
)
SELECT position, step, count(*) FILTER (changed) AS changed,
       min(tweet_id) FILTER (changed) AS first_tweet_id
FROM (
    SELECT unnest(range(1, 10))::INT AS position, unnest([
        'fold_punctuation', 'tokenize', 'mask_mentions', 'mask_urls', 'name_emoji',
        'split_negations', 'split_clitics', 'join_meridiem', 'collapse_whitespace'
    ]) AS step
)
LEFT JOIN changes USING (position) GROUP BY position, step
"""

UNMAPPED_EMOJI = f"""
SELECT symbol, count(DISTINCT tweet_id) AS tweets, min(tweet_id) AS first_tweet_id
FROM (SELECT tweet_id, unnest(regexp_extract_all(text, '{emoji_class()}')) AS symbol FROM tweets)
WHERE symbol NOT IN (SELECT emoji FROM emoji_names) GROUP BY symbol
"""

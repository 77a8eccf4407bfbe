"""Edge-case test tables. All texts, handles and addresses are synthetic."""

import json
import math
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table
from textinfer.sources.tables import SCHEMAS, table_path

MODEL_TABLE_NAMES = ("model_versions", "model_weights", "vocab_pieces", "emoji_names")

# Just before midnight UTC, and shortly before a DST transition in the test session's time zone.
START_TIME = datetime(2025, 3, 8, 23, 58)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x1c\x85\xa0\u2028\u3000",
    "\u200b",
    "@sam @ httpd WWW.example.test HTTPS://example.test/a?b=1… sam@example.test www@example.test",
    "I can’t go, we cannot stay, they don't know, Can't go, it ain't so, don 't go, DON'T, don't",
    "I'm sure you're told it's fine; we'll say they'd know we've left shouldn't've ",
    "at 5 p.m. or 9 a.m today, 7 p . m sharp, 6 a.m",
    "&lt;3 &amp;lt; &amp;amp; &quot;it&#39;s&quot; &nbsp; &",
    "😂😂 😢 ☀\ufe0f 👍🏽 👩\u200d💻 1\ufe0f\u20e3 è e\u0301 ½ 𝐀𝐁 İ \u212a",
    "#Tag #tag #TAG #É #é # #1 https://example.test/#inside",
    "1,200.50 3.5.x 24/7 2025-03-14 a-b-c' _x_ :-) ;p =D ... . ..",
    "<s> </s> <unk> the</w> ${home} \\ ` '",
    "a" * 700,
    "ooooo ououou " + "the quick brown fox " * 200,
    "привет мир こんにちは",
]

_WORDS = [
    f"{stem}{number}" for stem in ("dam", "Dam", "É", "é") for number in range(12)
]


def generate_text(seed: int, num_words: int, sentence_length: int = 9) -> str:
    rng = random.Random(seed)
    endings = [".", "!", "?"] + [""] * (3 * sentence_length)
    return " ".join(rng.choice(_WORDS) + rng.choice(endings) for _ in range(num_words))


DOCUMENTS = [
    *EDGE_CASE_TEXTS,
    *(
        generate_text(size, size)
        for size in (1, 19, 20, 21, 40, 41, 300, 511, 512, 513, 1500)
    ),
    "\n  " + generate_text(1, 600).replace(" ", " \xa0\t") + " only-in-the-TAIL\r\n",
    "One two three four five. " * 60,
    'He said "stop". A back\\slash,\u2028a <b>tag</b> and a \x00 byte.',
    *(generate_text(seed, 260) for seed in range(12)),
    generate_text(0, 260),
]

REQUEST_BODIES = [
    *(json.dumps(text) for text in EDGE_CASE_TEXTS),
    json.dumps(EDGE_CASE_TEXTS, ensure_ascii=False),
    json.dumps(
        {"columns": ["text", "n"], "data": [[text, 1] for text in EDGE_CASE_TEXTS]}
    ),
    *(
        None,
        "",
        " ",
        "text=hello",
        '["cut off',
        '["a"] trailing',
        '["a"]]',
        '"a","b"',
        "['a']",
    ),
    *(
        "17",
        "true",
        "{}",
        '{"data": "[]"}',
        '{"data": {"0": ["a"]}}',
        '{"Data": [["a"]]}',
    ),
    *("[]", '{"data": []}', '{"a": 1, "a": 2}', ' "17" ', '"[\\"a\\"]"'),
    '[17, "17", null, true, ["a"], {"a": "b"}, "", "end", "s"]',
    '{"data": [[], "a", null, [1, "a"], [["a"]], {"0": "a"}, ["kept", 1], "[\\"a\\"]"]}',
]


def _timestamp_at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def _make_tweet_rows() -> list[tuple]:
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 12) for seed in range(30)),
    ]
    rows = [
        (
            i,
            (None, 7, 7, i)[i % 4],
            _timestamp_at(i**2 * 5),
            _timestamp_at(i**2 * 5 if i % 6 else 19_000),
            (None, "en", "EN")[i % 3],
            text,
        )
        for i, text in enumerate(texts)
    ]
    null_text_row = (-5, 1, START_TIME, START_TIME, "xx", None)
    return [*rows, null_text_row, *[rows[10]] * 30, rows[0]]


def _make_label_rows() -> list[tuple]:
    valid = [
        (tweet_id, tweet_id * 7 % 6, START_TIME)
        for tweet_id in range(10, 62)
        if tweet_id * 7 % 6 != 2
    ]
    tied = [
        (4, 5, _timestamp_at(1)),
        (4, 3, _timestamp_at(1)),
        (4, 3, _timestamp_at(1)),
        (4, 0, START_TIME),
    ]
    invalid_latest = [
        (5, 4, START_TIME),
        (5, 6, _timestamp_at(1)),
        (5, None, _timestamp_at(2)),
        (6, -1, START_TIME),
    ]
    return [*valid, *tied, *invalid_latest, (0, 1, START_TIME), (999, 1, START_TIME)]


def _make_article_rows() -> list[tuple]:
    summaries = [
        None,
        "",
        "only in the tail dam1 dam1 DAM2",
        generate_text(5, 25),
        "𝐀𝐁 ½ a a a",
    ]
    return [
        (
            f"{i:04d}",
            ("1.2.0", "1.2.0", "1.2.0", "1.10")[i % 4],
            "test" if i % 7 == 6 else "train",
            -(i // 2),
            document,
            summaries[i % 5],
        )
        for i, document in enumerate(DOCUMENTS)
    ]


def _make_update_rows() -> list[tuple]:
    """Build update rows from (article id, edited minute, received minute, withdrawn, document)."""
    edits = [
        *(
            ("0020", minute % 9, minute * 5, False, generate_text(minute, 60))
            for minute in range(20)
        ),
        ("0021", 5, 5, True, "meaningless"),
        ("0021", 1, 90, False, "late and older than the withdrawal"),
        ("0022", 1, 1, True, None),
        ("0022", 2, 80, False, "back again"),
        ("0023", 1, 1, False, None),
        ("0024", 1, 70, False, DOCUMENTS[24]),
        ("new-1", 1, 1, True, None),
        ("new-2", 9, 10, False, generate_text(1, 30)),
        ("new-2", 3, 10, False, generate_text(2, 30)),
        ("new-3", 1, 1, True, None),
        ("new-3", 1, 99, False, "tied with its withdrawal"),
    ]
    rows = [
        (
            i,
            article_id,
            _timestamp_at(edited_minute),
            _timestamp_at(received_minute),
            withdrawn,
            document,
            None,
        )
        for i, (
            article_id,
            edited_minute,
            received_minute,
            withdrawn,
            document,
        ) in enumerate(edits)
    ]
    return [*rows, *rows[::3]]


def _make_run_rows() -> list[tuple]:
    return [
        ("sampled", START_TIME, "m", 3, 20, True, True),
        ("sampled-again", START_TIME, "m", 3, 20, True, True),
        ("greedy", START_TIME, "m", 3, 20, True, False),
        ("unset", START_TIME, None, None, None, None, None),
        ("idle", START_TIME, "m", 3, None, True, True),
    ]


def _make_prediction_rows() -> list[tuple]:
    run_ids = ("sampled", "sampled-again", "greedy", "unset", "unknown")
    texts = [
        None,
        "",
        " ",
        "dam1 dam1 dam1 DAM2 made-up É1 𝐀𝐁 ｚ",
        generate_text(5, 25),
        generate_text(6, 90),
    ]
    responses = [None, *({"summary_text": text} for text in texts)]
    article_ids = ("0023", "0023", "0022", "0024", "0028", "0001", "gone", None)
    rows = [
        (
            i,
            run_ids[i % 5],
            article_ids[i % 8],
            START_TIME,
            (DOCUMENTS[24], DOCUMENTS[28] + " ", None)[i % 3],
            (None, "", "Shorten:", None)[i // 3 % 4],
            responses[i % 7],
        )
        for i in range(120)
    ]
    return [
        *rows,
        *rows[::4],
        (500, "greedy", "0030", START_TIME, DOCUMENTS[30], "", responses[2]),
    ]


def _tensors() -> list[tuple]:
    ids = [0, 9, 9, 4095, 2] + [1] * 59
    mask = [1] * 5 + [0] * 59
    pairs = [
        (ids, mask),
        (ids[::-1], mask[::-1]),
        (ids, [1] * 64),
        (None, mask),
        (ids[:3], None),
        ([], []),
        (ids + [None], mask),
        ([None, 9999] + ids[2:], mask),
        (ids, mask[:-1] + [None]),
        (ids[:-1] + [4096], mask),
        ([-1] + ids[1:], [2] * 64),
        (ids, [2] + mask[1:]),
        (ids, mask[:-1] + [-1]),
        (ids, [0] * 64),
    ]
    return [
        (i, (None, "app")[i % 2], _timestamp_at(i), *pair)
        for i, pair in enumerate(pairs * 2)
    ]


def _make_embedding_rows() -> list[tuple]:
    valid = [math.sin(i) for i in range(64)]
    invalid = [[value] + valid[1:] for value in (None, math.nan, math.inf, -math.inf)]
    truncated = [valid[:size] for size in range(7)]
    trailing_null = [0.0, 1.0, 2.0, 3.0, None]
    vectors = [
        valid,
        None,
        *invalid,
        [x * 1e6 for x in valid],
        *truncated,
        trailing_null,
    ]
    return list(enumerate([*vectors, valid + [1.0], valid[::-1]]))


def _write(output_dir: Path, models_dir: str, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        target_path = table_path(str(output_dir), name)
        if name in MODEL_TABLE_NAMES:
            shutil.copyfile(table_path(models_dir, name), target_path)
        else:
            pq.write_table(make_arrow_table(tables.get(name, []), schema), target_path)
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, models_dir: str) -> str:
    requests = [(i, None, START_TIME, body) for i, body in enumerate(REQUEST_BODIES)]
    tables = {
        "tweets": _make_tweet_rows(),
        "tweet_labels": _make_label_rows(),
        "articles": _make_article_rows(),
        "article_updates": _make_update_rows(),
        "inference_runs": _make_run_rows(),
        "prediction_log": _make_prediction_rows(),
        "scoring_requests": [*requests, *requests[::2]],
        "encoder_inputs": _tensors(),
        "documents": list(enumerate(DOCUMENTS)),
        "embeddings": _make_embedding_rows(),
    }
    return _write(output_dir, models_dir, tables)


def write_empty_tables(output_dir: Path, models_dir: str) -> str:
    return _write(output_dir, models_dir, {})

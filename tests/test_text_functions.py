"""Tests for text expressions. All handles, addresses and phone numbers are fictitious."""

import html
import random
import sys
import time

import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, evaluate_expression, table
from textinfer.functions import text, tweets
from textinfer.functions.social_grammar import decode_entities, tokenize_social_text
from textinfer.functions.sql import literal, look_up
from textinfer.operators.normalization import find_unmapped_emoji
from textinfer.plans.normalization import tokenize_tweets_full_grammar

EMOJI_NAMES = {"😢": "crying_face", "☀": "sun"}


def assert_expression_results(spark, expression: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def generate_random_texts(count: int) -> list[str]:
    parts = [
        *"aZé𝐀7½_@#.'-:;=()<>/,+&’…😢\u0301 ",
        *(
            "  ",
            "\n",
            "\xa0",
            "http",
            "://",
            "WWW",
            "a@b.c",
            "amp;",
            "&lt;",
            "3",
            "n't",
            "p",
            "m",
        ),
    ]
    rng = random.Random(1)
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(count)]


@pytest.mark.parametrize(
    "value", ["it's", "a\\b\\", "${spark.app.name}", "\\%\\_", "\n😢", ""]
)
def test_literal_round_trips_special_characters(spark, value):
    assert evaluate_expression(spark, literal(value), [None]) == [value]


def test_look_up_matches_exact_keys_only(spark):
    cases = {"a": "1", "ab": "2", "á": "3", "abc": None, "": None, None: None}
    assert_expression_results(
        spark, look_up("value", {"a": "1", "ab": "2", "á": "3"}), cases
    )


def test_whitespace_splitting_matches_python_split(spark):
    all_chars = "x".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    assert evaluate_expression(spark, text.words("value"), [all_chars]) == [
        all_chars.split()
    ]


def test_collapse_whitespace(spark):
    texts = generate_random_texts(3000)
    collapsed = evaluate_expression(spark, text.collapse_whitespace("value"), texts)
    assert collapsed == [" ".join(value.split()) for value in texts]


def test_truncate_input(spark):
    cases = {
        "\n a\tb  c d e": "a b c",
        "a b c d": "a b c",
        "a b ": "a b",
        " ": "",
        None: None,
    }
    assert_expression_results(spark, text.truncate_input("value", 3), cases)


def test_extract_terms_lowercases_ascii_only(spark):
    cases = {
        "Éa-B_½ 𝐀x😢\N{KELVIN SIGN}": ["Éa", "b", "½", "𝐀x", "\N{KELVIN SIGN}"],
        "": [],
    }
    assert_expression_results(spark, text.extract_terms("value"), cases)


def test_extract_output(spark):
    results = [
        {"summary_text": "x"},
        {"summary_text": ""},
        {"summary_text": None},
        None,
    ]
    outputs = evaluate_expression(
        spark, text.extract_output("value"), results, "struct<summary_text: string>"
    )
    assert outputs == ["x", "", None, None]


def test_fold_punctuation(spark):
    assert_expression_results(
        spark,
        tweets.fold_punctuation("value"),
        {"it’s so…‘": "it's so...‘", None: None},
    )


def test_tokenizer_takes_longest_match_of_first_matching_rule(spark):
    texts = generate_random_texts(20_000)
    assert evaluate_expression(spark, tweets.tokenize_tweets("value"), texts) == list(
        map(brute_force.tokenize, texts)
    )


@pytest.mark.parametrize("tokenize", [tweets.tokenize_tweets, tokenize_social_text])
def test_long_tokens_do_not_cause_stack_overflow(spark, tokenize):
    suffix_by_prefix = {"a": "-a", "1": ".1", "a@b": ".c", "www": ".a"}
    tokens = [prefix + suffix * 50_000 for prefix, suffix in suffix_by_prefix.items()]
    assert evaluate_expression(spark, tokenize("value"), tokens) == [
        [token] for token in tokens
    ]


@pytest.mark.parametrize("tokenize", [tweets.tokenize_tweets, tokenize_social_text])
def test_long_email_character_run_tokenizes_in_linear_time(spark, tokenize):
    email = "s" * 65 + "@example.test"
    texts = ["a." * 200_000 + separator + email for separator in ("@nobody ", ",")]
    start_time = time.perf_counter()
    tokens = evaluate_expression(spark, tokenize("value"), texts)
    # Rescanning the rest of the run for each token is quadratic and would take about 15 minutes.
    assert time.perf_counter() - start_time < 30
    assert tokens == [
        ["a", "."] * 200_000 + [separator, email] for separator in ("@nobody", ",")
    ]


def test_tokenizer_matches_reference_on_long_email_character_runs(spark):
    parts = [*"aZ17..--+_" * 25, *"@@#é',: …", "www.", "@b.c", ":-D"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=400)) for _ in range(2000)]
    texts += ["".join(rng.choices(parts[:10], k=400)) for _ in range(200)]
    tokens = evaluate_expression(spark, tweets.tokenize_tweets("value"), texts)
    assert tokens == list(map(brute_force.tokenize, texts))


def test_tokenizer_preserves_emails_of_any_length_in_long_text(spark):
    filler = " ".join(generate_random_texts(1000))
    texts = [
        f"{filler} .{'a' * size}@example.test" for size in (1, 63, 64, 65, 66, 5000)
    ]
    tokens = evaluate_expression(spark, tweets.tokenize_tweets("value"), texts)
    assert tokens == list(map(brute_force.tokenize, texts))


def test_token_masking(spark):
    cases = {
        "@sam": "@USER",
        "@": "@USER",
        "sam@example.test": "sam@example.test",
        "HTTPS://example.test/a": "HTTPURL",
        "wWw.example.test": "HTTPURL",
        "httpd": "HTTPURL",
        "hot": "hot",
        "#spark": "#spark",
        "è": "è",
        "😢": ":crying_face:",
        "😂": "😂",
        "☀\ufe0f": "☀\ufe0f",
    }
    stepwise_expr = tweets.name_emoji(
        tweets.mask_urls(tweets.mask_mentions("value")), EMOJI_NAMES
    )
    assert evaluate_expression(
        spark, stepwise_expr, [list(cases)], "array<string>"
    ) == [list(cases.values())]
    assert_expression_results(spark, tweets.mask_token("value", EMOJI_NAMES), cases)


def test_normalize_spacing(spark):
    cases = {
        "we cannot stay": "we can not stay",
        "we cannot": "we cannot",
        "they don't know": "they do n't know",
        "they don't": "they don't",
        "don 't go": "do n't go",
        "we can't go": "we can't go",
        "Can't go": "Ca n't go",
        "it ain't so": "it ain't so",
        "DON'T stop": "DON'T stop",
        "I'm sure you're told it's fine": "I 'm sure you 're told it 's fine",
        "we'll say they'd know we've left": "we 'll say they 'd know we 've left",
        "at 5 p . m . sharp": "at 5 p.m. sharp",
        "at 5 p . m today": "at 5 p.m today",
        "at 9 a . m .": "at 9 a.m.",
        "at 9 a . m today": "at 9 a.m today",
        "at 9 a . m": "at 9 a . m",
    }
    assert_expression_results(spark, tweets.normalize_spacing("value"), cases)


def test_normalize_tweet(spark):
    cases = {
        "@Ann it’s 5 p.m. &amp; I can’t…😢": "@USER it 's 5 p.m. & I can't ... :crying_face:",
        "sole ☀\ufe0f\xa0https://example.test/x… #now": "sole :sun: \ufe0f HTTPURL #now",
        " \n": "",
        None: None,
    }
    assert_expression_results(
        spark, tweets.normalize_tweet("value", EMOJI_NAMES), cases
    )


def test_normalize_tweet_matches_stepwise_pipeline(spark):
    masked_expr = tweets.mask_urls(
        tweets.mask_mentions(tweets.tokenize_tweets("value"))
    )
    stepwise_expr = tweets.normalize_spacing(
        f"array_join({tweets.name_emoji(masked_expr, EMOJI_NAMES)}, ' ')"
    )
    words = [
        "so",
        "hot",
        "Httpd",
        "wwwow",
        "ww",
        "cannot",
        "ca",
        "n't",
        "p",
        ".",
        "m",
        "é",
        "😢",
    ]
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices([*words, noise], k=8))
        for noise in generate_random_texts(10_000)
    ]
    texts.append("so " * 100_000)

    fused_expr = tweets.normalize_tweet("value", EMOJI_NAMES)
    assert evaluate_expression(spark, fused_expr, texts) == evaluate_expression(
        spark, stepwise_expr, texts
    )


def test_find_unmapped_emoji_uses_unicode_emoji_property(spark):
    rows = [
        (1, "‼ ⁉↔ aℹb 〰 ◻ 😢\U0001f3fd\U0001f3fd"),
        (2, "° № ┌ \ufffd #1* ☀ ‼"),
        (3, None),
    ]
    unmapped_df = find_unmapped_emoji(
        table(spark, rows * 2, "tweet_id int, text string"), EMOJI_NAMES
    )
    assert_same_rows(
        unmapped_df, [("‼", 2, 1), *((symbol, 1, 1) for symbol in "⁉↔ℹ〰◻\U0001f3fd")]
    )


def test_html_entities_are_decoded_exactly_once(spark):
    named = [f"a&{name}b" for name in html.entities.html5 if name.endswith(";")]
    numeric = [
        "&#39;",
        "&#x1F622;",
        "&#X41;",
        "&#146;",
        "&#0;",
        "&#xD800;",
        "&#9999999;",
    ]
    edge_cases = ["&amp;lt;", "&&amp;&", "&nosuch;", "&#;", "a & b", ""]
    texts = named + numeric + edge_cases
    assert evaluate_expression(spark, decode_entities("value"), texts) == list(
        map(html.unescape, texts)
    )


def test_full_grammar(spark):
    cases = {
        "call (212) 555-0142, +44 20 7946 0000!": "call|(212) 555-0142|,|+44 20 7946 0000|!",
        "or 1 212 555 0142 or 555-0142": "or|1 212 555 0142|or|555-0142",
        "+442079460000, +39 02 12345678 or 020 7946 0000": (
            "+442079460000|,|+39 02 12345678|or|020 7946 0000"
        ),
        "+44 (0)20 7946 0000 2 times; +1 (212) 555-0142; 01632 960123": (
            "+44 (0)20 7946 0000|2|times|;|+1 (212) 555-0142|;|01632 960123"
        ),
        "+123456789012345678 03-04-2025 10 1234 5678 9012": (
            "+|123456789012345678|03-04-2025|10|1234|5678|9012"
        ),
        "spiegel.de cbc.ca, x.ai abc.net.au. SHOP.ZZ end.Then a.m": (
            "spiegel.de|cbc.ca|,|x.ai|abc.net.au|.|SHOP.ZZ|end|.|Then|a|.|m"
        ),
        "see example.com/a?b=1, (www.example.test/x_(y)).": (
            "see|example.com/a?b=1|,|(|www.example.test/x_(y)|)|."
        ),
        "over.it was example.it/x mail a.b@example.org": (
            "over|.|it|was|example.it/x|mail|a.b@example.org"
        ),
        ">:( :'( :-/ 8-) (: </3 ^_^ o.O :)))": ">:(|:'(|:-/|8-)|(:|</3|^_^|o.O|:)))",
        "top3\ufe0f\u20e3:Pら": "top|3\ufe0f\u20e3|:P|ら",
        "note:Do (it): <30": "note|:|Do|(|it|)|:|<|30",
        "👩\u200d💻👍🏽🇮🇹🇫🇷☀\ufe0f1\ufe0f\u20e3": "👩\u200d💻|👍🏽|🇮🇹|🇫🇷|☀\ufe0f|1\ufe0f\u20e3",
        "café's #café हिन्दी": "café's|#café|हिन्दी",
        "<b>up</b> --> -3.5 &hearts;&nbsp;it&rsquo;s\u200b": "<b>|up|</b>|-->|-3.5|♥|it's",
    }
    assert_expression_results(
        spark, f"array_join({tokenize_social_text('value')}, '|')", cases
    )


def test_full_grammar_preserves_visible_characters(spark, medium_dir):
    def remove_invisible_chars(value: str) -> str:
        return "".join(value.translate({0x200B: None, 0x200D: None}).split())

    tokens_by_id = dict(tokenize_tweets_full_grammar(spark, medium_dir).collect())
    for tweet in brute_force.read_rows(medium_dir, "tweets"):
        tokens = tokens_by_id[tweet["tweet_id"]]
        if tweet["text"] is None:
            assert tokens is None
        else:
            expected = html.unescape(tweet["text"]).translate(
                {0x2019: "'", 0x2026: "..."}
            )
            assert remove_invisible_chars("".join(tokens)) == remove_invisible_chars(
                expected
            )
            assert all(token == token.strip() != "" for token in tokens)

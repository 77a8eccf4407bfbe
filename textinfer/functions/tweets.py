"""Tweet normalization: tokenize, mask mentions and URLs, demojize and split contractions."""

from collections.abc import Mapping

from textinfer.functions.sql import let, literal, look_up
from textinfer.functions.text import WHITE_SPACE, collapse_whitespace, replace_all

# The placeholders that the topic model's vocabulary expects.
MENTION_MASK = "@USER"
LINK_MASK = "HTTPURL"

# Typographic punctuation and its ASCII equivalent.
PUNCTUATION_REPLACEMENTS = (("’", "'"), ("…", "..."))

# HTML entities found in raw tweets. The ampersand is decoded last to avoid double decoding.
COMMON_ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&amp;", "&"),
)

# Spacing rules for negations, clitics and times that match the vocabulary, applied in this order.
NEGATION_RULES = (
    ("cannot ", "can not "),
    ("n't ", " n't "),
    ("n 't ", " n't "),
    ("ca n't", "can't"),
    ("ai n't", "ain't"),
)
CLITIC_RULES = (
    ("'m ", " 'm "),
    ("'re ", " 're "),
    ("'s ", " 's "),
    ("'ll ", " 'll "),
    ("'d ", " 'd "),
    ("'ve ", " 've "),
)
MERIDIEM_RULES = (
    (" p . m .", "  p.m."),
    (" p . m ", " p.m "),
    (" a . m .", " a.m."),
    (" a . m ", " a.m "),
)

# Token patterns. Possessive quantifiers prevent regex stack overflows on very long tokens.
WORD_CHARACTER = r"[\p{L}\p{N}_]"
LINK_START = r"(?i:https?://|www\.)"
HANDLE_OR_HASHTAG = rf"[@#]{WORD_CHARACTER}++"
EMOTICON = r"[:;=]-?[()DPp]|<3"

# EMAIL would rescan a run such as a.a.a. for every token, taking quadratic time. Instead, each run
# is checked once, and if no domain follows, a sentinel is inserted about every 64 characters,
# between punctuation and a word. Only the email local part stops at sentinels, which are removed
# after matching. The ellipsis is a safe sentinel because fold_punctuation has already replaced it.
SCAN_SENTINEL = "…"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._+-]"
_DOMAIN_LABEL = f"(?:{SCAN_SENTINEL}?[A-Za-z0-9-]++)++"
_AT_DOMAIN = rf"@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++"
_LONG_NON_EMAIL_RUN = rf"(?<!{_EMAIL_LOCAL_CHAR})(?={_EMAIL_LOCAL_CHAR}{{64}})(?!{_EMAIL_LOCAL_CHAR}*+{_AT_DOMAIN})"
_BEFORE_SENTINEL = (
    rf"(?:{_LONG_NON_EMAIL_RUN}|\G(?!^)){_EMAIL_LOCAL_CHAR}{{64,}}?[.+-](?=\w)"
)

EMAIL = f"[A-Za-z0-9]{_EMAIL_LOCAL_CHAR}*+{_AT_DOMAIN}"
COMPOUND_WORD = rf"\p{{L}}++(?:['-]{SCAN_SENTINEL}?\p{{L}}++)++"
COMPOUND_NUMBER = f"[0-9]++(?:[.,:/-]{SCAN_SENTINEL}?[0-9]++)++"
# Fast path: letters before a space can only be a word. Most tokens match, which halves the work.
SIMPLE_WORD = r"\p{L}++(?= )"

# In priority order: the first pattern that matches at a position produces the token.
TOKEN_PATTERNS = (
    SIMPLE_WORD,
    rf"{LINK_START}[^{WHITE_SPACE}]*+",
    EMAIL,
    HANDLE_OR_HASHTAG,
    EMOTICON,
    COMPOUND_WORD,
    COMPOUND_NUMBER,
    rf"{WORD_CHARACTER}++",
    r"\.++",
    rf"[^{WHITE_SPACE}]",
)

# Consecutive simple words that need no masking. Normalization treats them as a single token.
_UNMASKED_WORD = r"(?![hHwW][tTwW])[A-Za-z]++(?= )"
_UNMASKED_WORDS = f"{_UNMASKED_WORD}(?: {_UNMASKED_WORD})*+"


def fold_punctuation(text: str) -> str:
    """Replace curly apostrophes and ellipsis characters with their ASCII equivalents."""
    return replace_all(text, PUNCTUATION_REPLACEMENTS)


def scan_tokens(text: str, kinds: tuple[str, ...]) -> str:
    """Extract all tokens matching ``kinds`` in linear time. Apply ``fold_punctuation`` first."""
    with_sentinels = (
        f"regexp_replace({text}, {literal(_BEFORE_SENTINEL)}, '$0{SCAN_SENTINEL}')"
    )
    pattern = literal(f"[ {SCAN_SENTINEL}]?+({'|'.join(kinds)})")
    cleaned = f"transform(found, piece -> replace(piece, '{SCAN_SENTINEL}'))"
    tokens = f"if(contains(concat_ws('', found), '{SCAN_SENTINEL}'), {cleaned}, found)"
    return let("found", f"regexp_extract_all({with_sentinels}, {pattern}, 1)", tokens)


def tokenize_tweets(text: str, kinds: tuple[str, ...] = TOKEN_PATTERNS) -> str:
    """Decode common HTML entities, normalize punctuation and tokenize, preserving case."""
    decoded = replace_all(text, COMMON_ENTITIES, needs="&")
    return scan_tokens(fold_punctuation(decoded), kinds)


def _is_mention(token: str) -> str:
    return f"startswith({token}, '@')"


def _is_link(token: str) -> str:
    """Match by prefix only, so ``httpd`` is a link. A first-letter check usually skips the regex."""
    return f"(contains('hHwW', left({token}, 1)) AND {token} RLIKE '^(?i:http|www)')"


def _emoji_name(token: str, emoji_names: Mapping[str, str]) -> str:
    shortcodes = {emoji: f":{name}:" for emoji, name in emoji_names.items()}
    return f"if({token} > '~', {look_up(token, shortcodes)}, NULL)"


def mask_mentions(tokens: str) -> str:
    """Mask every token that starts with ``@``, including a bare ``@``."""
    return f"transform({tokens}, token -> if({_is_mention('token')}, '{MENTION_MASK}', token))"


def mask_urls(tokens: str) -> str:
    """Mask every token that starts with ``http`` or ``www``, ignoring case."""
    return (
        f"transform({tokens}, token -> if({_is_link('token')}, '{LINK_MASK}', token))"
    )


def name_emoji(tokens: str, emoji_names: Mapping[str, str]) -> str:
    """Replace each emoji in ``emoji_names`` with its ``:name:`` shortcode."""
    return f"transform({tokens}, token -> coalesce({_emoji_name('token', emoji_names)}, token))"


def mask_token(token: str, emoji_names: Mapping[str, str]) -> str:
    """Apply mention masking, URL masking and emoji replacement to a single token."""
    return f"""CASE WHEN {_is_mention(token)} THEN '{MENTION_MASK}'
                    WHEN {_is_link(token)} THEN '{LINK_MASK}'
                    ELSE coalesce({_emoji_name(token, emoji_names)}, {token}) END"""


def classify_token(token: str, emoji_names: Mapping[str, str]) -> str:
    """Return the ``mask_token`` rule that applies: mention, link, emoji or plain."""
    return f"""CASE WHEN {_is_mention(token)} THEN 'mention'
                    WHEN {_is_link(token)} THEN 'link'
                    WHEN {_emoji_name(token, emoji_names)} IS NOT NULL THEN 'emoji'
                    ELSE 'plain' END"""


def is_false_mask(token: str) -> str:
    """Check for a masking false positive: a masked token that is neither a handle nor a URL."""
    is_url = f"{token} RLIKE {literal('^' + LINK_START)}"
    return f"({token} = '@' OR ({_is_link(token)} AND NOT {is_url}))"


def split_negations(text: str) -> str:
    """Split off ``n't`` and split ``cannot``, except at the very end of the text."""
    expanded = replace_all(text, NEGATION_RULES[:1])
    return replace_all(expanded, NEGATION_RULES[1:], needs="'t")


def split_clitics(text: str) -> str:
    """Split off clitics such as ``'s`` and ``'ll`` when followed by a space."""
    return replace_all(text, CLITIC_RULES, needs="'")


def join_meridiem(text: str) -> str:
    """Rejoin an a.m. or p.m. that was split by tokenization."""
    return replace_all(text, MERIDIEM_RULES, needs=". m ")


def _apply_spacing_rules(text: str) -> str:
    return join_meridiem(split_clitics(split_negations(text)))


def normalize_spacing(text: str) -> str:
    """Split negations and clitics, rejoin a.m./p.m. and collapse whitespace."""
    return collapse_whitespace(_apply_spacing_rules(text))


def normalize_tokens(tokens: str, emoji_names: Mapping[str, str]) -> str:
    """Return the normalized text of an already tokenized tweet."""
    masked = f"transform({tokens}, token -> {mask_token('token', emoji_names)})"
    spaced = _apply_spacing_rules(f"array_join({masked}, ' ')")
    # Joined tokens contain only plain spaces, so the regex is needed only for rare double spaces.
    collapsed = (
        f"if(contains(spaced, '  '), {collapse_whitespace('spaced')}, trim(spaced))"
    )
    return let("spaced", spaced, collapsed)


def normalize_tweet(text: str, emoji_names: Mapping[str, str]) -> str:
    """Tokenize and normalize a tweet. Not idempotent: a second pass may change the text again."""
    return normalize_tokens(
        tokenize_tweets(text, (_UNMASKED_WORDS, *TOKEN_PATTERNS)), emoji_names
    )

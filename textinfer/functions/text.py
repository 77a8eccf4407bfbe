"""SQL expression builders for word splitting, term extraction and literal replacement."""

import string
from collections.abc import Iterable

from textinfer.functions.sql import let, literal

# Regex character class body: U+0009-000D, U+001C-001F, U+0085 and Unicode category Z.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Any whitespace run other than a single plain space.
_IRREGULAR_SPACE = rf"(?! [^{WHITE_SPACE}])[{WHITE_SPACE}]+"


def replace_all(
    text: str, rules: Iterable[tuple[str, str]], *, needs: str | None = None
) -> str:
    """Apply literal ``(search, replacement)`` rules in order, replacing all occurrences.

    ``needs`` must be a substring of every ``search``. Text without it skips the rules after one scan.
    """
    if needs is not None:
        replaced = replace_all("subject", rules)
        return let(
            "subject",
            text,
            f"if(contains(subject, {literal(needs)}), {replaced}, subject)",
        )
    for search, replacement in rules:
        text = f"replace({text}, {literal(search)}, {literal(replacement)})"
    return text


def collapse_whitespace(text: str) -> str:
    """Replace each whitespace run with a single space and trim the result."""
    return f"trim(regexp_replace({text}, {literal(_IRREGULAR_SPACE)}, ' '))"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def words(text: str) -> str:
    """Split text on whitespace, dropping empty strings."""
    return f"array_remove(split({text}, {literal(f'[{WHITE_SPACE}]+')}), '')"


def word_count(text: str) -> str:
    """Return the number of words, or null for null text."""
    return f"array_size({words(text)})"


def truncate_input(text: str, max_words: int) -> str:
    """Return the first ``max_words`` words, joined by single spaces."""
    # Allow two extra parts: one for leading whitespace and one for the unsplit remainder.
    parts = f"split({text}, {literal(f'[{WHITE_SPACE}]+')}, {max_words + 2})"
    return f"array_join(slice(array_remove({parts}, ''), 1, {max_words}), ' ')"


def extract_terms(text: str) -> str:
    """Extract runs of Unicode letters and numbers, lowercasing ASCII letters."""
    separator = literal(r"[^\p{L}\p{N}]+")
    return f"array_remove(split({ascii_lower(text)}, {separator}), '')"


def digest(text: str) -> str:
    """Return the SHA-256 hash, so long texts can be compared without shuffling them."""
    return f"unhex(sha2({text}, 256))"


def extract_output(result: str, field: str = "summary_text") -> str:
    """Extract the text from a model's result record; null if the record or the field is null."""
    return f"({result})[{literal(field)}]"

"""Regex character class for matching emoji code points."""

import sys
from functools import cache

import regex


@cache
def emoji_class() -> str:
    """Return a regex character class of non-ASCII code points with the Unicode Emoji property.

    The class uses explicit ranges because Java 17 regexes do not support this property.
    """
    ranges = regex.findall(
        r"\p{Emoji}+", "".join(map(chr, range(0x80, sys.maxunicode + 1)))
    )
    return "[" + "".join(f"{chars[0]}-{chars[-1]}" for chars in ranges) + "]"

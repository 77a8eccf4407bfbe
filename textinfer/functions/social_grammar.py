"""A full-featured tokenizer for social-media text.

The topic model depends on the smaller grammar in ``tweets``. This one is for analysis: it also
matches phone numbers, bare domains, tags, arrows, rare emoticons and emoji sequences as single
tokens, excludes trailing punctuation from URLs and decodes all HTML entities.
"""

import html
from html.entities import html5

from textinfer.functions.sql import let, literal, look_up
from textinfer.functions.text import WHITE_SPACE
from textinfer.functions.tweets import (
    COMPOUND_NUMBER,
    EMAIL,
    LINK_START,
    SIMPLE_WORD,
    SCAN_SENTINEL,
    WORD_CHARACTER,
    fold_punctuation,
    scan_tokens,
)

# Any two or more same-case letters count as a top-level domain. These words count only when a path
# follows, because they are more likely to be a missing space after a period.
COMMON_WORDS = (
    "am and as at be but by do for he if in is it my no of on or so the to we".split()
)

# Caseless scripts are often written without spaces, so their letters count as a word boundary.
_WORD_END = r"(?![\p{Ll}\p{Lu}\p{N}_])"
_WORD_START = rf"(?<!{WORD_CHARACTER})"

# A URL may contain balanced parentheses and non-trailing punctuation.
_LINK_TAIL = rf"""(?:[.,;:!?']*+(?:[^{WHITE_SPACE}()<>"“”.,;:!?']++|\([^{WHITE_SPACE}()]*+\)))++"""
_HOST = rf"(?:[A-Za-z0-9][A-Za-z0-9{SCAN_SENTINEL}-]{{0,63}}+\.{SCAN_SENTINEL}?){{1,8}}"
_COMMON_WORD = rf"(?i:{'|'.join(COMMON_WORDS)})(?![A-Za-z/])"
_BARE_DOMAIN = (
    rf"{_HOST}(?=[A-Za-z]{{2}})(?!{_COMMON_WORD})(?:[a-z]{{2,63}}+|[A-Z]{{2,63}}+|Com|Org|Net)"
    rf"{_WORD_END}(?::[0-9]++)?(?:(?=/){_LINK_TAIL})?"
)
# International with 7 to 15 digits, North American, and national with a leading 0.
_PHONE_FORMATS = (
    r"\+(?=(?:[ ().-]{0,2}[0-9]){7})(?![0-9]{16})[1-9][0-9]{0,2}(?:[ .-]?\([0-9]{1,4}\))?"
    r"(?:[ .-]?[0-9]){4,12}(?<=[0-9]{2})",
    r"(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    r"(?:\(0[0-9]{1,4}\) ?|0[0-9]{1,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}",
    r"0[0-9](?: [0-9]{2}){4}",
)
_PHONE_NUMBER = f"(?:{'|'.join(_PHONE_FORMATS)}){_WORD_END}"
_EMOTICONS = (
    rf"[<>]?[:;=]'?[-o*^]?(?:\)++|\(++|[\]\[}}{{|*/\\]|[DdPpOoSsXx@$]{_WORD_END})",
    rf"{_WORD_START}(?:[8B]-[()DPp]|[()\[\]D]-?'?[:;=]|:3){_WORD_END}(?![()-])",
    r"</?3++(?![0-9])",
    r"\^[_.-]*+\^|-_++-|>[_.]<|;_;|\\o/",
    rf"[oO]\.[oO]{_WORD_END}",
    r"¯\\_\(ツ\)_/¯",
)
_KEYCAP = r"[0-9#*]\x{FE0F}?\x{20E3}"
_WORD_WITH_MARKS = rf"{WORD_CHARACTER}(?:(?!{_KEYCAP})[\p{{L}}\p{{N}}\p{{M}}_])*+"
_LETTERS_WITH_MARKS = r"\p{L}[\p{L}\p{M}]*+"

FULL_TOKEN_PATTERNS = (
    SIMPLE_WORD,
    LINK_START + _LINK_TAIL,
    EMAIL,
    _BARE_DOMAIN,
    _PHONE_NUMBER,
    _KEYCAP,
    f"[@#]{_WORD_WITH_MARKS}",
    r"</?[A-Za-z][A-Za-z0-9]*+/?>",  # markup tag
    r"(?<!-)-++>|<-++>?",  # arrow
    *_EMOTICONS,
    f"{_LETTERS_WITH_MARKS}(?:['-]{SCAN_SENTINEL}?{_LETTERS_WITH_MARKS})++",
    rf"(?:{_WORD_START}[+-])?{COMPOUND_NUMBER}",
    _WORD_WITH_MARKS,
    r"\.++",
    rf"(?![{WHITE_SPACE}\p{{Cf}}])\X",  # any other visible character, or a whole emoji sequence
)

_ENTITY = r"&(#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]{1,31});"
_NAMED_ENTITIES = {
    name[:-1]: text for name, text in html5.items() if name.endswith(";")
}
# HTML interprets numeric references 128 to 159 as Windows-1252 characters.
_CP1252_CHARACTERS = [
    html.unescape(f"&#{code_point};") for code_point in range(128, 160)
]


def _decode_code_point(code_point: str) -> str:
    return let(
        "code",
        code_point,
        f"""CASE WHEN code BETWEEN 128 AND 159 THEN {literal(_CP1252_CHARACTERS)}[code - 128]
                 WHEN code = 0 OR code BETWEEN {0xD800} AND {0xDFFF} OR code > {0x10FFFF}
                 THEN '\N{REPLACEMENT CHARACTER}'
                 ELSE decode(unhex(lpad(hex(code), 8, '0')), 'UTF-32') END""",
    )


def decode_entities(text: str) -> str:
    """Decode all named and numeric HTML entities in one pass, leaving unknown names unchanged."""
    code_point = (
        "int(if(name RLIKE '^#[xX]', conv(substr(name, 3), 16, 10), substr(name, 2)))"
    )
    replacement = f"if(startswith(name, '#'), {_decode_code_point(code_point)}, {look_up('name', _NAMED_ENTITIES)})"
    decoded_part = let(
        "name",
        f"regexp_extract(part, {literal('^' + _ENTITY)}, 1)",
        f"coalesce(concat({replacement}, substr(part, length(name) + 3)), part)",
    )
    decoded = (
        f"array_join(transform(split(encoded, '(?=&)'), part -> {decoded_part}), '')"
    )
    return let("encoded", text, f"if(contains(encoded, '&'), {decoded}, encoded)")


def tokenize_social_text(text: str) -> str:
    """Decode entities, normalize punctuation and tokenize with the full grammar, preserving case."""
    return scan_tokens(fold_punctuation(decode_entities(text)), FULL_TOKEN_PATTERNS)

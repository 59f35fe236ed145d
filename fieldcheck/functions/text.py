"""String expressions with broader Unicode support than Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Iterable

from fieldcheck.functions.quoting import literal, text_array

# Characters with the Unicode White_Space property. Spark's default trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Tokens that represent missing values in exports.
CSV_NULL_TOKENS = ("", "N/A", "NA", "None", "nan")
JSON_NULL_TOKENS = ("", "None", "nan")

_ASCII_WHITE_SPACE = "".join(filter(str.isascii, WHITE_SPACE))
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
# These four digraphs are the only uppercase letters with a distinct title case form.
_TITLE_CASE_WORD = r"(?![ǄǇǊǱ])\p{Lu}\p{Ll}*"
_TITLE_CASE_NAME = rf"\A(?>{_TITLE_CASE_WORD})(?:[ '-]{_TITLE_CASE_WORD})*+\z"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    # btrim scans the trim characters for each end, so use the smaller set for ASCII input.
    is_ascii = f"octet_length({text}) = length({text})"
    return f"btrim({text}, IF({is_ascii}, {literal(_ASCII_WHITE_SPACE)}, {literal(WHITE_SPACE)}))"


def is_not_blank(text: str) -> str:
    """Check whether the text contains a non-whitespace character. Null input yields false."""
    starts_with_visible_ascii = f"{text} >= '!' AND {text} < '~'"
    left_trimmed = f"TRIM(LEADING {literal(WHITE_SPACE)} FROM {text})"
    return f"coalesce({starts_with_visible_ascii} OR {left_trimmed} != '', FALSE)"


def fold(text: str) -> str:
    """Normalize free text for comparison: trim, lowercase and convert blanks to null."""
    return f"nullif(lower({strip(text)}), '')"


def matches(text: str, pattern: str) -> str:
    """Check whether the text contains a match for the Java regex."""
    return f"({text} RLIKE {literal(pattern)})"


def null_if_token(text: str, tokens: Iterable[str]) -> str:
    """Replace the given missing-value tokens with null."""
    return f"IF(array_contains({text_array(tokens)}, {text}), NULL, {text})"


def title_case(text: str) -> str:
    """Capitalize each sequence of cased letters, so ``d'ulm 2ND`` becomes ``D'Ulm 2Nd``.

    ``initcap`` does not treat apostrophes or digits as word boundaries, so a temporary space is
    inserted after each uncased character. It is also slow, so names already in title case skip it.
    """
    spaced = f"regexp_replace({text}, {literal(f'[^{_CASED}]')}, '$0 ')"
    title_cased = (
        f"regexp_replace(initcap({spaced}), {literal(f'([^{_CASED}]) ')}, '$1')"
    )
    return f"IF({matches(text, _TITLE_CASE_NAME)}, {text}, {title_cased})"


def pad_zeros(text: str, length: int) -> str:
    """Left-pad with zeros after any leading sign. Unlike ``lpad``, this never truncates."""
    return f"""CASE
        WHEN length({text}) >= {length:d} THEN {text}
        WHEN left({text}, 1) IN ('+', '-')
            THEN concat(left({text}, 1), lpad(substr({text}, 2), {length - 1:d}, '0'))
        ELSE lpad({text}, {length:d}, '0') END"""

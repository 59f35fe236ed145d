"""Parse a column of RFC 4180 CSV text into records and fields entirely in the JVM.

``from_csv`` parses a single record with a known schema. Exports contain many records and their
headers vary by file, so they are split with possessive regexes, which run in linear time.
"""

from __future__ import annotations

from fieldcheck.functions.quoting import literal
from fieldcheck.functions.text import matches

BYTE_ORDER_MARK = "\ufeff"
_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
_AT_FIELD_START = r"(?<![^,\n])"

# An unclosed quote consumes the rest of the input, so it can only occur in the last logical line.
LINE_PATTERN = rf'(?:[^"\r\n]+|{_AT_FIELD_START}"{_QUOTED_CONTENT}"?|"|\r(?!\n))++'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?>[^,]*)'
CLOSED_LINE_PATTERN = rf"{_FIELD}(?:,{_FIELD})*+"
_QUOTED_PART = rf'\A"({_QUOTED_CONTENT})"'


def strip_byte_order_mark(text: str) -> str:
    """Drop a leading byte order mark."""
    return (
        f"IF(startswith({text}, {literal(BYTE_ORDER_MARK)}), substr({text}, 2), {text})"
    )


def split_blocks(text: str, size: int) -> str:
    """Split text into blocks of ``size`` logical lines. The last block may be shorter."""
    block_pattern = rf"{LINE_PATTERN}(?:(?:\r?\n)++{LINE_PATTERN}){{0,{size - 1:d}}}+"
    return f"regexp_extract_all({text}, {literal(block_pattern)}, 0)"


def split_lines(text: str) -> str:
    """Split text into non-empty logical lines, preserving line breaks inside quoted fields."""
    return f"regexp_extract_all({text}, {literal(LINE_PATTERN)}, 0)"


def has_unclosed_quote(line: str) -> str:
    """Check whether the line contains an unterminated quoted field."""
    return "(NOT " + matches(line, rf"\A{CLOSED_LINE_PATTERN}\z") + ")"


def fields(line: str) -> str:
    """Split a logical line into fields and unquote them."""
    quoted_pattern = literal(_QUOTED_PART)
    unquoted = f"""concat(
        replace(regexp_extract(_field, {quoted_pattern}, 1), '""', '"'),
        regexp_replace(_field, {quoted_pattern}, ''))"""
    raw_fields = (
        f"regexp_extract_all(concat(',', {line}), {literal(f',({_FIELD})')}, 1)"
    )
    return f"""IF(
        contains({line}, '"'),
        transform({raw_fields}, _field -> IF(startswith(_field, '"'), {unquoted}, _field)),
        split({line}, ','))"""

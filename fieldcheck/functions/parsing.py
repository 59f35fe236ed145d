"""Strict parsers for numbers, timestamps and dates. Invalid text yields null, not an error.

Spark's casts are more permissive than data managers expect (``1d``, ``NaN``, a bare year), and a
failed cast throws internally, so every cast here is guarded by a regex.
"""

from __future__ import annotations

import math
import re
from decimal import Decimal

from fieldcheck.functions.quoting import literal, typed
from fieldcheck.functions.text import WHITE_SPACE, matches

INTEGER_RANGES = {
    dtype: range(-(2 ** (bits - 1)), 2 ** (bits - 1))
    for dtype, bits in {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}.items()
}
DEFAULT_DATE_FORMAT = "%Y-%m-%d"

# Bit flags for the types that can be inferred for a string column, narrowest first.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}
INFERRED_TYPES = tuple(_TYPE_BITS)
ANY_TYPE = sum(_TYPE_BITS.values())

_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_PLAIN_NUMBER = r"\A-?\d{1,18}+(?:\.\d*+)?\z"
_PLAIN_INTEGER = r"\A-?\d++(?:\.0*+)?\z"
_ZERO = r"\A[+-]?[0.]+(?:[eE]|\z)"
_DIGITS = r"[+-]?[0-9]+"
_TIME = r"\A(?!0000)\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?Z?\z"

_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Regex for each supported strptime directive.
_DIRECTIVES = {
    "%Y": r"(?!0000)\d\d\d\d",
    "%y": r"\d\d",
    "%m": r"1[0-2]|0?[1-9]",
    "%b": f"(?i:{'|'.join(month[:3] for month in _MONTHS)})",
    "%B": f"(?i:{'|'.join(_MONTHS)})",
    "%d": r"3[01]|[12]\d|0?[1-9]",
    "%H": r"2[0-3]|[01]?\d",
    "%M": r"[0-5]?\d",
    "%S": r"[0-5]?\d",
    "%f": r"\d{1,6}",
    "%%": "%",
}


def is_numeric(dtype: str) -> bool:
    """Return whether a Spark type name is a numeric type."""
    return (
        dtype in INTEGER_RANGES
        or dtype in ("float", "double")
        or dtype.startswith("decimal")
    )


def parse_decimal_setting(text: str) -> Decimal:
    """Parse a config value with the same grammar as ``parse_double``, or raise ``ValueError``."""
    stripped = text.strip(WHITE_SPACE)
    if not re.fullmatch(_NUMBER, stripped) or math.isinf(float(stripped)):
        raise ValueError(f"{text!r} is not a number")
    return Decimal(stripped)


def _trim(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def _matches_trimmed(text: str, pattern: str) -> str:
    return matches(text, rf"(?U)\A\s*{pattern}\s*\z")


def _is_number(text: str) -> str:
    """Check for a finite number: ASCII digits with an optional sign, decimal point and exponent."""
    is_finite = f"abs(try_cast({_trim(text)} AS DOUBLE)) < {literal(math.inf)}"
    return f"({_matches_trimmed(text, _NUMBER)} AND {is_finite})"


def compatible_type_mask(text: str) -> str:
    """Return a bitmask of the types the text can be parsed as. Null is compatible with all types.

    Aggregate a column's masks with bitwise AND and pass the result to ``narrowest_type``.
    """
    bigint, double, boolean = _TYPE_BITS.values()
    fits_64_bits = f"try_cast({_trim(text)} AS BIGINT) IS NOT NULL"
    return f"""CASE
        WHEN {text} IS NULL THEN {ANY_TYPE}
        WHEN {text} >= 'A' AND {text} < '~'
            THEN IF(lower({text}) IN ('true', 'false'), {boolean}, 0)
        WHEN {matches(text, _PLAIN_NUMBER)} THEN {double} + IF(contains({text}, '.'), 0, {bigint})
        WHEN {_matches_trimmed(text, _DIGITS)} AND {fits_64_bits} THEN {double + bigint}
        WHEN {_is_number(text)} THEN {double}
        ELSE 0 END"""


def fits(type_mask: str, dtype: str) -> str:
    """Check whether a ``compatible_type_mask`` includes ``dtype``, one of ``INFERRED_TYPES``."""
    return f"({type_mask} & {_TYPE_BITS[dtype]} > 0)"


def parse_strict(text: str, dtype: str) -> str:
    """Parse text as one of ``INFERRED_TYPES`` using inference rules: ``3.0`` is not a bigint."""
    return f"IF({fits(compatible_type_mask(text), dtype)}, try_cast({_trim(text)} AS {dtype}), NULL)"


def narrowest_type(type_mask: str) -> str:
    """Return the narrowest type name in a column's mask; string if untyped or all null."""
    when_clauses = " ".join(
        f"WHEN {type_mask} & {bit} > 0 THEN '{name}'"
        for name, bit in _TYPE_BITS.items()
    )
    return f"CASE WHEN {type_mask} = {ANY_TYPE} THEN 'string' {when_clauses} ELSE 'string' END"


def parse_double(text: str) -> str:
    """Parse text as a double."""
    return f"""CASE
        WHEN {matches(text, _PLAIN_NUMBER)} THEN try_cast({text} AS DOUBLE)
        WHEN {_is_number(text)} THEN try_cast({_trim(text)} AS DOUBLE) END"""


def parse_integer(text: str, dtype: str, cut: bool = False) -> str:
    """Parse text as an integer. ``3.0`` is valid; ``3.5`` needs ``cut`` to truncate toward zero."""
    # Use a decimal because IDs above 2**53 would lose precision as doubles.
    exact = "try_cast(_text AS DECIMAL(38, 18))"
    is_zero, is_whole = (
        ("TRUE", "TRUE") if cut else (matches("_text", _ZERO), f"{exact} % 1 = 0")
    )
    fallback_expr = f"""CASE
        WHEN abs(double(_text)) < 1 THEN IF({is_zero}, {typed(0, dtype)}, NULL)
        WHEN abs(double(_text)) <= 1e19 THEN IF({is_whole}, try_cast({exact} AS {dtype}), NULL)
        END"""
    # Wrap the rare fallback in a lambda to exclude it from codegen. Otherwise, just a few columns
    # would push the generated code past the JVM's compilation size limit.
    return f"""CASE
        WHEN {matches(text, _PLAIN_INTEGER)}
            THEN try_cast(substring_index({text}, '.', 1) AS {dtype})
        WHEN {_matches_trimmed(text, _NUMBER)}
            THEN transform(array({_trim(text)}), _text -> {fallback_expr})[0] END"""


def parse_timestamp(text: str) -> str:
    """Parse ``yyyy-MM-dd[T ]HH:mm:ss[.ffffff][Z]`` as a timestamp without time zone."""
    # The cast would also ignore the Z, but only after an expensive time zone lookup.
    return f"IF({matches(text, _TIME)}, try_cast(replace({text}, 'Z') AS TIMESTAMP_NTZ), NULL)"


def parse_date(text: str, date_format: str = DEFAULT_DATE_FORMAT) -> str:
    """Parse text as a date using a strptime format. Requires a full match and a valid date.

    Raises ``ValueError`` for a format without a date part or with an unsupported directive.
    """
    pattern, directives = _date_pattern(date_format)

    def extract(directive: str) -> str:
        return f"regexp_extract({text}, {literal(pattern)}, {directives.index(directive) + 1})"

    if date_format == DEFAULT_DATE_FORMAT:
        iso_date = text
    elif {"%Y", "%m", "%d"} <= set(directives):
        replacement = "-".join(
            f"${directives.index(name) + 1}" for name in ("%Y", "%m", "%d")
        )
        iso_date = f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"
    else:
        year, month, day = "'1900'", "'1'", "'1'"
        for directive in directives:
            if directive == "%Y":
                year = extract(directive)
            elif directive == "%y":
                year = f"concat(IF({extract(directive)} < '69', '20', '19'), {extract(directive)})"
            elif directive == "%m":
                month = extract(directive)
            elif directive in ("%b", "%B"):
                month_names = literal(",".join(name[:3] for name in _MONTHS))
                month = f"string(find_in_set(lower(left({extract(directive)}, 3)), {month_names}))"
            elif directive == "%d":
                day = extract(directive)
        iso_date = f"concat_ws('-', {year}, {month}, {day})"
    return f"IF({matches(text, pattern)}, try_cast({iso_date} AS DATE), NULL)"


def _date_pattern(date_format: str) -> tuple[str, list[str]]:
    """Return a regex for the date format and its directives in capture group order."""
    tokens = re.findall(r"%.?|[^%]", date_format, flags=re.DOTALL)
    directives = [token for token in tokens if token.startswith("%")]
    if not set(directives) <= _DIRECTIVES.keys():
        raise ValueError(f"unsupported directive in the date format {date_format!r}")
    if not set(directives) & {"%Y", "%y", "%m", "%b", "%B", "%d"}:
        raise ValueError(f"the format {date_format!r} names no part of a date")
    pattern = "".join(
        f"({_DIRECTIVES[token]})" if token in _DIRECTIVES else re.escape(token)
        for token in tokens
    )
    return rf"\A{pattern}\z", directives


def spelled(text: str, dtype: str) -> str:
    """Parse text as ``dtype``, returning null if it is not a valid value of that type."""
    if dtype == "string":
        return text
    if dtype in INTEGER_RANGES:
        return parse_integer(text, dtype)
    if is_numeric(dtype):
        return f"try_cast({parse_double(text)} AS {dtype})"
    if dtype == "date":
        return parse_date(text)
    if dtype.startswith("timestamp"):
        return f"CAST({parse_timestamp(text)} AS {dtype})"
    if dtype == "boolean":
        return f"CASE lower({text}) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"
    return typed(None, dtype)


def cast_to_string(value: str, dtype: str) -> str:
    """Cast a value to string. Timestamps always get six fractional digits so equal values match."""
    text = f"string({value})"
    if dtype.startswith("timestamp"):
        return f"concat(left({text}, 19), '.', rpad(substr({text}, 21), 6, '0'))"
    return text


def stored_as(text: str, dtype: str) -> str:
    """Coerce text to a column type like ``spelled``, but truncate toward zero for integer types."""
    return (
        parse_integer(text, dtype, cut=True)
        if dtype in INTEGER_RANGES
        else spelled(text, dtype)
    )


def parse_literal(setting: str | None, dtype: str, cut: bool = False) -> str:
    """Parse a config value like ``spelled``, or like ``stored_as`` when ``cut`` is set.

    Numbers are parsed on the driver to keep the query plan small for long rule sheets.
    """
    if setting is None or not is_numeric(dtype):
        return spelled(typed(setting, "string"), dtype)
    try:
        value = parse_decimal_setting(setting)
    except ValueError:
        return typed(None, dtype)
    if dtype not in INTEGER_RANGES:
        return f"try_cast({literal(float(value))} AS {dtype})"
    is_valid = int(value) in INTEGER_RANGES[dtype] and (cut or value == int(value))
    return typed(int(value) if is_valid else None, dtype)

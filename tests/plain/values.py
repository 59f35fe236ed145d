"""Reference implementations of scalar parsing, normalisation and type inference."""

import math
import re
from datetime import date, datetime
from fractions import Fraction

WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
INTEGER_LIMITS = {"int": 2**31, "bigint": 2**63}


def strip(text):
    return None if text is None else text.strip(WHITE_SPACE)


def fold(text):
    return (strip(text) or "").lower() or None


def number(text):
    text = strip(text) or ""
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    return float(text) if math.isfinite(float(text)) else None


def parse_integer(text, dtype, cut=False):
    if number(text) is None:
        return None
    exact = Fraction(strip(text))
    in_range = -INTEGER_LIMITS[dtype] <= int(exact) < INTEGER_LIMITS[dtype]
    return int(exact) if in_range and (cut or exact.denominator == 1) else None


def time(text):
    if re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?Z?", text or "", re.ASCII
    ):
        try:
            return datetime.fromisoformat(text.rstrip("Z"))
        except ValueError:
            return None
    return None


def day(text, date_format="%Y-%m-%d"):
    pattern = re.escape(date_format).replace("%Y", r"(?P<year>\d{4})")
    pattern = pattern.replace("%m", r"(?P<month>\d\d?)").replace(
        "%d", r"(?P<day>\d\d?)"
    )
    match = re.fullmatch(pattern, text or "", re.ASCII)
    try:
        return match and date(
            **{part: int(digits) for part, digits in match.groupdict().items()}
        )
    except ValueError:
        return None


def parse_value(text, dtype, cut=False):
    if dtype in INTEGER_LIMITS:
        return parse_integer(text, dtype, cut)
    parsers = {
        "double": number,
        "date": day,
        "timestamp_ntz": time,
        "string": lambda x: x,
    }
    return parsers[dtype](text)


def matches(cell, text, dtype):
    return cell is not None and cell == parse_value(text, dtype)


def parameters(text):
    pairs = (entry.split("=", 1) for entry in (text or "").split(";") if "=" in entry)
    return {strip(key): strip(value) for key, value in pairs}


def nulls_last_key(*values):
    return [(value is None, value) for value in values]


def inferred_type(texts):
    checks = {
        "bigint": lambda t: re.fullmatch("[+-]?[0-9]+", strip(t))
        and parse_integer(t, "bigint") is not None,
        "double": lambda text: number(text) is not None,
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    return next(
        (dtype for dtype, check in checks.items() if texts and all(map(check, texts))),
        "string",
    )

"""Tests comparing SQL expression builders with Python string handling on synthetic inputs."""

import fnmatch
import random
import re
from datetime import date, datetime

import pytest

from fieldcheck.functions import parsing, text
from fieldcheck.functions.patterns import (
    glob_to_regex,
    to_java_pattern,
    to_java_replacement,
)
from fieldcheck.functions.quoting import identifier, literal
from tests import awkward
from tests.helpers import evaluate_expr
from tests.plain import values

ADVERSARIAL_STRINGS = [
    "",
    "it's",
    "a\\",
    "\\n",
    "${env:HOME}",
    "`",
    "a.b",
    "'); DROP TABLE t; --",
    "/* é🙂\n",
    '"',
]


def random_texts(alphabet, count=3000, longest=8):
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_literal_round_trips_values(spark):
    inputs = [
        *ADVERSARIAL_STRINGS,
        None,
        True,
        -(2**63),
        -0.5,
        1e300,
        float("inf"),
        datetime(2025, 3, 9, 2, 30),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, inputs)).first()) == inputs


def test_identifier_round_trips_column_names(spark):
    df = (
        spark.range(1)
        .selectExpr(*map(str, range(len(ADVERSARIAL_STRINGS))))
        .toDF(*ADVERSARIAL_STRINGS)
    )
    renamed_df = df.selectExpr(
        *(f"{identifier(name)} AS {identifier(name)}" for name in ADVERSARIAL_STRINGS)
    )
    assert renamed_df.columns == ADVERSARIAL_STRINGS
    assert list(renamed_df.first()) == list(range(len(ADVERSARIAL_STRINGS)))


def test_strip_and_is_not_blank_handle_unicode_whitespace(spark):
    texts = random_texts(values.WHITE_SPACE + "a~é🙂\u200b\x00\x1f", longest=4)
    assert evaluate_expr(spark, text.strip("text"), texts) == list(
        map(values.strip, texts)
    )
    not_blank = evaluate_expr(spark, text.is_not_blank("text"), [*texts, None])
    assert not_blank == [bool(values.strip(s)) for s in [*texts, None]]


def test_title_case_matches_str_title(spark):
    texts = [*random_texts("aAbBéÉжЖßǄǆİ '-.2\t井🙂"), "ΟΔΟΣ ΑΣ", "Ab Cd'Ef-Gh"]
    assert evaluate_expr(spark, text.title_case("text"), texts) == [
        s.title() for s in texts
    ]


@pytest.mark.parametrize("length", [1, 6])
def test_pad_zeros_matches_str_zfill(spark, length):
    texts = random_texts("+-1 é🙂")
    assert evaluate_expr(spark, text.pad_zeros("text", length), texts) == [
        s.zfill(length) for s in texts
    ]


NUMBER_TEXTS = [
    *awkward.NUMERIC_STRINGS,
    *random_texts("0019.+-e ", longest=5),
    *(str(2**bits + offset) for bits in (31, 53, 63) for offset in (-1, 0, 1)),
    "-9223372036854775808.0",
    "2147483647.9",
    "1e-400",
    "0e400",
]


def test_parse_double_matches_reference(spark):
    expected = [values.number(s) for s in NUMBER_TEXTS]
    assert evaluate_expr(spark, parsing.parse_double("text"), NUMBER_TEXTS) == expected


@pytest.mark.parametrize("dtype", ["int", "bigint"])
def test_integers_parse_exactly_or_truncate_toward_zero(spark, dtype):
    for parse, truncate in ((parsing.spelled, False), (parsing.stored_as, True)):
        expected = [values.parse_integer(s, dtype, truncate) for s in NUMBER_TEXTS]
        assert evaluate_expr(spark, parse("text", dtype), NUMBER_TEXTS) == expected


def test_infers_narrowest_type_for_single_value(spark):
    texts = [*filter(None, NUMBER_TEXTS), "tRUE", " true", "~"]
    type_expr = parsing.narrowest_type(f"({parsing.compatible_type_mask('text')})")
    assert evaluate_expr(spark, type_expr, texts) == [
        values.inferred_type([s]) for s in texts
    ]


def test_parse_timestamp_requires_exact_format_and_valid_datetime(spark):
    texts = [*awkward.TIMESTAMP_STRINGS, "0000-01-01 00:00:00"]
    assert evaluate_expr(spark, parsing.parse_timestamp("text"), texts) == list(
        map(values.time, texts)
    )


@pytest.mark.parametrize(
    ("date_format", "cases"),
    [
        ("%Y%m%d", {"20250102": date(2025, 1, 2), "20251301": None}),
        (
            "%d.%m.%y",
            {"2.1.68": date(2068, 1, 2), "2.1.69": date(1969, 1, 2), "2x1x69": None},
        ),
        ("%d %b %Y", {"31 DEC 2025": date(2025, 12, 31), "31 Nov 2025": None}),
        ("%B %Y", {"March 2025": date(2025, 3, 1), "Mar 2025": None}),
        (
            "%m/%d/%Y %H:%M",
            {"1/2/2025 23:59": date(2025, 1, 2), "1/2/2025 24:00": None},
        ),
    ],
)
def test_parse_date_respects_format(spark, date_format, cases):
    assert evaluate_expr(spark, parsing.parse_date("text", date_format), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("date_format", ["", "%H", "%Y-%j", "%Y%"])
def test_parse_date_rejects_unsupported_formats(date_format):
    with pytest.raises(ValueError):
        parsing.parse_date("text", date_format)


@pytest.mark.parametrize(
    ("pattern", "template"),
    [
        (r"(?P<first_part>a)(b)?", r"\2\g<first_part>1$"),
        (r"(?P<x>.)(?P=x)", r"\\\n\g<0>"),
        (r"\d+|\s", "#"),
        (r"\w\Z", ""),
        (r"a$", "end"),
        (r".", "-"),
        (r"[]a&[]", "_"),
        (r"[^\]b]{,2}b", "_"),
        (r"{a}(?#note)", "_"),
        (r"(?i)É", "e"),
        (r"b*", "|"),
    ],
)
def test_regex_replacement_matches_re_sub(spark, pattern, template):
    texts = random_texts("aabé1٣ \u00a0\r\n[]&{}", count=500)
    sql_args = f"{literal(to_java_pattern(pattern))}, {literal(to_java_replacement(pattern, template))}"
    replaced = evaluate_expr(spark, f"regexp_replace(text, {sql_args})", texts)
    assert replaced == [re.sub(pattern, template, s) for s in texts]


@pytest.mark.parametrize(
    "glob", ["*", "a?", "*a*b*", "[!a]*", "[]a]*", "a[", "[a-b].", "[^&]*", ""]
)
def test_glob_to_regex_matches_fnmatch(spark, glob):
    names = random_texts("abA.[]^&\n", count=500, longest=3)
    expected = [fnmatch.fnmatchcase(name, glob) for name in names]
    assert (
        evaluate_expr(spark, text.matches("text", glob_to_regex(glob)), names)
        == expected
    )

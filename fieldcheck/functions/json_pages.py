"""Flatten JSON export pages with an unknown schema into a CSV-style header and records.

``from_json`` needs the nesting depth up front and normalizes numbers (``1.50`` becomes ``1.5``),
so this step runs as a Python UDF over Arrow batches, one page at a time.
"""

import json
import re
from collections.abc import Callable
from json.decoder import JSONArray
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_SCHEMA = """problem string, header array<string>, last_keys array<string>,
    records array<array<string>>"""

_STRING_LIST_TYPE = pa.list_(pa.string())
_ARROW_RESULT_TYPE = pa.struct(
    {
        "problem": pa.string(),
        "header": _STRING_LIST_TYPE,
        "last_keys": _STRING_LIST_TYPE,
        "records": pa.list_(_STRING_LIST_TYPE),
    }
)
_JSON_LITERAL_STRINGS = {None: "", True: "true", False: "false"}
_ESCAPED_SURROGATE = re.compile(r"\\u[dD][89a-fA-F]")


def flatten_page(export_kind: Column, body: Column, count_only: bool = False) -> Column:
    """Parse a ``table`` or ``list`` page into a struct matching ``RESULT_SCHEMA``.

    The header lists the ``/``-separated leaf paths in order of appearance. Keys may themselves
    contain slashes, so each leaf's key is also returned in ``last_keys``.

    As in CSV, a null leaf becomes an empty string and a missing leaf becomes null. Numbers and
    arrays keep their source text. A null body returns null. ``count_only`` skips flattening and
    returns an empty header and one empty array per record.
    """

    def flatten_pages(kinds: pa.Array, bodies: pa.Array) -> pa.Array:
        pages = (
            _try_flatten_page(k.as_py(), b.as_py(), count_only)
            for k, b in zip(kinds, bodies)
        )
        return pa.concat_arrays(
            [pa.array([page], _ARROW_RESULT_TYPE) for page in pages]
        )

    return F.arrow_udf(flatten_pages, RESULT_SCHEMA)(export_kind, body)


class _InvalidPageError(Exception):
    """Raised when a page's structure does not match its export kind."""


class _NeedsArrayText(Exception):
    """Raised when a leaf is an array, because the fast decoder discards its source text."""


class _ArrayWithText(list):
    text: str


def _try_flatten_page(kind: str, body: str | None, count_only: bool) -> tuple | None:
    if body is None:
        return None
    try:
        raw_records = _parse_records(kind, body, keep_array_text=False)
        if count_only:
            return None, [], [], [[]] * len(raw_records)
        try:
            leaves, records = _flatten_records(raw_records)
        except _NeedsArrayText:
            leaves, records = _flatten_records(
                _parse_records(kind, body, keep_array_text=True)
            )
    except _InvalidPageError as error:
        return str(error), None, None, None
    except (ValueError, RecursionError):
        return "not valid JSON", None, None, None
    header = [prefix + key for prefix, key in leaves]
    last_keys = [key for _, key in leaves]
    if _ESCAPED_SURROGATE.search(body):
        header, last_keys, *records = map(
            _replace_lone_surrogates, [header, last_keys, *records]
        )
    return None, header, last_keys, records


def _parse_records(kind: str, body: str, keep_array_text: bool) -> list[dict]:
    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_constant
    )
    if keep_array_text:
        decoder.parse_array = _parse_array_with_text
        decoder.scan_once = py_make_scanner(decoder)
    records = decoder.decode(body)
    if kind == "table":
        records = records.get("value") if isinstance(records, dict) else None
    if not isinstance(records, list):
        raise _InvalidPageError("no array of records")
    if not all(isinstance(record, dict) for record in records):
        raise _InvalidPageError("a record is not an object")
    return records


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_array_with_text(
    place: tuple[str, int], scan_once: Callable
) -> tuple[list, int]:
    source, start = place
    values, end = JSONArray(place, scan_once)
    array = _ArrayWithText(values)
    array.text = source[start - 1 : end]
    return array, end


def _flatten_records(
    records: list[dict],
) -> tuple[list[tuple[str, str]], list[list[str | None]]]:
    """Return the distinct leaves as (path prefix, key) pairs and each record's aligned values."""
    flat_records = [_collect_leaves(record, "", {}) for record in records]
    leaves = list(dict.fromkeys(leaf for record in flat_records for leaf in record))
    return leaves, [list(map(record.get, leaves)) for record in flat_records]


def _collect_leaves(
    node: dict, prefix: str, leaves: dict
) -> dict[tuple[str, str], str]:
    for key, value in node.items():
        if isinstance(value, str):
            leaves[prefix, key] = value
        elif isinstance(value, dict):
            _collect_leaves(value, f"{prefix}{key}/", leaves)
        elif isinstance(value, _ArrayWithText):
            leaves[prefix, key] = value.text
        elif isinstance(value, list):
            raise _NeedsArrayText
        else:
            leaves[prefix, key] = _JSON_LITERAL_STRINGS[value]
    return leaves


def _replace_lone_surrogates(texts: list[str | None]) -> list[str | None]:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return [text and re.sub("[\ud800-\udfff]", "\ufffd", text) for text in texts]

"""Training the tagger, and finding and redacting personal data in every text of a table."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions.quoting import working_name
from fieldcheck.llm.batches import flatten_bytes, with_arrow_columns
from fieldcheck.llm.pii import examples, network, patterns, tagging
from fieldcheck.llm.pii.network import Network
from fieldcheck.llm.pii.patterns import PII_KINDS, Span
from fieldcheck.llm.sampling import distinct_sample

# Nothing of any kind is shorter, so shorter runs of tags are noise.
MIN_SPAN_CHARS = 6

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)
_PASSAGES_PER_STEP = 24


def train(
    docs: DataFrame, *, max_texts: int = 2000, steps: int = 500, seed: int = 0
) -> Network:
    """Train the tagger on passages from at most ``max_texts`` distinct rows.

    The labels are the rows' ``spans``, a list of ``kind``, ``start`` and ``end`` as ``find``
    returns it; null means none, and spans of other kinds or outside the text are ignored. A table
    without such a column is labelled by the patterns, here without the Luhn check, which a mistyped
    card fails. Null and empty texts are skipped. With no rows at all, the surrogates alone teach.
    """
    is_labelled = dict(docs.dtypes).get("spans", "").startswith("array<struct<")
    labels = ["spans"] if is_labelled else []
    rows = docs.select("text", *labels, F.lit(0).alias("stratum"))

    def cut(texts: pa.Array, places: pa.Array, given: pa.Array | None = None) -> tuple:
        texts = texts.to_pylist()
        if given is None:
            spans = (patterns.find(text, check_luhn=False) for text in texts)
        else:
            spans = map(_filter_valid_labels, texts, given.to_pylist())
        seeds = (seed + place for place in places.to_pylist())
        return (
            [found.tobytes() for found in map(examples.passages, texts, spans, seeds)],
        )

    sample = distinct_sample(rows, max_texts, seed, usable="text != ''")
    sample = with_arrow_columns(
        sample, cut, "passages binary", "text", "place", *labels
    )
    fetched = sample.select("place", "passages").toArrow().sort_by("place")
    real = flatten_bytes(fetched["passages"].combine_chunks())[0].reshape(
        -1, 2, examples.PASSAGE_CHARS
    )
    with_blank = np.pad(real, ((0, 1), (0, 0), (0, 0)))
    passages = examples.augment_passages(with_blank, steps * _PASSAGES_PER_STEP, seed)
    return network.fit(passages[:, 0], passages[:, 1], steps, seed)


def find(docs: DataFrame, tagger: Network) -> DataFrame:
    """Add the ``spans`` of personal data in each whole ``text``, by start and then kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Those of the
    patterns always stay, may overlap across kinds, and are marked ``by_pattern``. The tagger adds
    what it finds outside them. Null and empty texts have no spans. Every row stays, repeated ones
    too, so an empty table gives an empty one. Other columns pass through; one called ``spans`` is
    replaced.
    """

    def compute(texts: pa.Array) -> tuple:
        spans: list[list] = [[]] * len(texts)
        for row, _, found in _spans(tagger, texts):
            spans[row] = [
                (PII_KINDS[kind], start, end, sure) for start, kind, end, sure in found
            ]
        return (spans,)

    return with_arrow_columns(docs, compute, _SPANS_SCHEMA, "text")


def redact(docs: DataFrame, tagger: Network) -> DataFrame:
    """Replace each span that ``find`` reports by its kind, as in ``[EMAIL]``.

    Spans that overlap are replaced together, under the first one's kind. Texts without a span, null
    ones too, stay as they are, and so do all rows and all other columns.
    """

    def compute(texts: pa.Array) -> tuple:
        is_changed = np.zeros(len(texts), bool)
        changed = []
        for row, text, found in _spans(tagger, texts):
            pieces, done = [], 0
            for start, kind, end, _ in found:
                if start >= done:
                    pieces += text[done:start], f"[{PII_KINDS[kind].upper()}]"
                done = max(done, end)
            is_changed[row] = True
            changed.append("".join(pieces) + text[done:])
        return (pc.replace_with_mask(texts, is_changed, pa.array(changed, texts.type)),)

    redacted = working_name("redacted")
    computed = with_arrow_columns(docs, compute, f"{redacted} string", "text")
    return computed.withColumn("text", F.col(redacted)).drop(redacted)


def _spans(tagger: Network, texts: pa.Array) -> Iterator[tuple[int, str, list[tuple]]]:
    """The rows that have spans, in order, each with its text and its sorted, marked spans."""
    tagged = tagging.tag(tagger, texts)
    may_match = pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist()
    for row in sorted({*tagged, *may_match}):
        text = texts[row].as_py()
        matched = patterns.find(text)
        added = (
            _iter_tagger_only_spans(text, tagged[row], matched) if row in tagged else []
        )
        if found := [(*span, True) for span in matched] + [
            (*span, False) for span in added
        ]:
            yield row, text, sorted(found)


def _iter_tagger_only_spans(
    text: str, tags: np.ndarray, matched: list[Span]
) -> Iterator[Span]:
    for start, _, end in matched:
        tags[start:end] = 0
    kinds = np.append((tags + 1) // 2, np.uint8(0))
    is_edge = np.diff(kinds, prepend=np.uint8(0)) != 0
    is_edge[:-1] |= tags % 2 == 1
    for start, end in pairwise(np.flatnonzero(is_edge).tolist()):
        if kinds[start] and len(value := text[start:end].strip()) >= MIN_SPAN_CHARS:
            first = text.index(value, start)
            yield first, int(kinds[start]) - 1, first + len(value)


def _filter_valid_labels(text: str, labels: list[dict | None] | None) -> list[Span]:
    spans = (
        (label["start"], label["kind"], label["end"]) for label in labels or [] if label
    )
    return [
        (start, PII_KINDS.index(kind), end)
        for start, kind, end in spans
        if kind in PII_KINDS
        and None not in (start, end)
        and 0 <= start < end <= len(text)
    ]

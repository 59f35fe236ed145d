"""Fixed-length labelled training passages, and data augmentation with surrogate values.

Real PII is rare and covers few formats. Training therefore injects random surrogates in many
formats into the passages, along with hard negatives that only resemble PII.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import numpy as np

from fieldcheck.llm.pii.network import classify_chars
from fieldcheck.llm.pii.patterns import PII_KINDS, Span

PASSAGE_CHARS = 72
PASSAGES_PER_TEXT = 4

# Templates per PII kind, with hard negatives under None. "#" is a digit, "N" a number up to 255,
# "W" a word, "T" a short word and "H" a group of hexadecimal digits.
_VALUE_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W##@W.W.T",
        "W_W@W-W.T",
        "W.N@W#.W.T",
        "W+W@W.T.T",
        "W[at]W.T",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "N.N.#.#", "H:H:H:H:H:H:H:H"),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+# ### ### ####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
    None: (
        *(
            "#",
            "N",
            "####",
            "######",
            "########",
            "#.#",
            "N.##",
            "#.N.#",
            "N,###",
            "N,###,###",
        ),
        *(
            "####-##-##",
            "##/##/####",
            "##.##.####",
            "####-####",
            "N-N",
            "##:##",
            "##:##:##",
        ),
        *(
            "$N.##",
            "N%",
            "+N",
            "(####)",
            "[N]",
            "N N",
            "HHHHHHHH",
            '"HHHHHHHHHHHH"',
            "W = N",
        ),
        *(
            "@W",
            "W.T",
            "W.W.T",
            "T://W.T/W",
            "W_W",
            "W-W",
            "(W)",
            "W[T]",
            "W#",
            "W:",
            "W @ N",
        ),
    ),
}
_PREFIXES = ("",) * 8 + ("(", "<", '"', "=")
_SUFFIXES = ("",) * 6 + (".", ".", ",", ",", ")", ">", '"', ";", "!", "?!", "***")
_GAPS = (0, 0, 3, 4, 6, 9, 14)
_PLACEHOLDER = re.compile("[#NWTH]")


def passages(text: str, spans: Iterable[Span], seed: int) -> np.ndarray:
    """Sample passages around spans and at random offsets, with shape (passage, class/tag, time)."""
    rng, spans = random.Random(seed), sorted(spans)
    labelled = np.pad(
        _encode_labelled_text(text, spans), ((0, 0), (PASSAGE_CHARS, PASSAGE_CHARS))
    )
    sampled_spans = rng.sample(spans, min(len(spans), PASSAGES_PER_TEXT // 2))
    centres = [(start + end) // 2 for start, _, end in sampled_spans]
    centres += [
        rng.randint(0, len(text)) for _ in range(PASSAGES_PER_TEXT - len(sampled_spans))
    ]
    starts = (centre + PASSAGE_CHARS // 2 for centre in centres)
    return np.stack(
        [
            _mask_boundary_spans(labelled[:, start : start + PASSAGE_CHARS])
            for start in starts
        ]
    )


def augment_passages(real_passages: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Sample ``count`` passages with replacement and inject surrogates into most untagged ones."""
    rng = random.Random(seed)
    samples = real_passages[rng.choices(range(len(real_passages)), k=count)]
    for passage in samples:
        if passage[1].any() or rng.random() < 0.1:
            continue
        start = rng.choice(_GAPS)
        while True:
            surrogate = generate_surrogate(
                rng.choice([*PII_KINDS, *[None] * len(PII_KINDS)]), rng
            )
            end = start + surrogate.shape[1]
            if end > PASSAGE_CHARS:
                break
            passage[:, start:end] = surrogate
            start = end - 1 + rng.choice(_GAPS)
    return samples


def generate_surrogate(kind: str | None, rng: random.Random) -> np.ndarray:
    """Return the classes and tags of a synthetic value with surrounding punctuation and spaces."""

    def fill_placeholder(placeholder: re.Match) -> str:
        match placeholder[0]:
            case "#":
                return rng.choice(string.digits)
            case "N":
                return str(rng.randrange(256))
            case "H":
                return f"{rng.getrandbits(rng.choice((8, 16, 16))):x}"
            case "T":
                return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 4)))
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 11)))

    value = _PLACEHOLDER.sub(fill_placeholder, rng.choice(_VALUE_TEMPLATES[kind]))
    value = rng.choice([value] * 8 + [value.upper(), value.capitalize()])
    prefix = f" {rng.choice(_PREFIXES)}"
    suffix = f"{rng.choice(_SUFFIXES)} "
    spans = (
        [(len(prefix), PII_KINDS.index(kind), len(prefix) + len(value))] if kind else []
    )
    return _encode_labelled_text(prefix + value + suffix, spans)


def _encode_labelled_text(text: str, spans: list[Span]) -> np.ndarray:
    """Encode a text as character classes and tags. If sorted spans overlap, the first is used."""
    tags, prev_end = np.zeros(len(text), np.uint8), 0
    for start, kind, end in spans:
        if start >= prev_end:
            tags[start:end], tags[start], prev_end = 2 * kind + 2, 2 * kind + 1, end
    return np.stack(
        [classify_chars(np.frombuffer(text.encode("utf-32-le"), "<u4")), tags]
    )


def _mask_boundary_spans(passage: np.ndarray) -> np.ndarray:
    """Mask spans at the passage boundaries, since truncated values are not valid examples."""
    is_tagged = passage[1] > 0
    from_start, from_end = (
        np.logical_and.accumulate(is_tagged[::step]) for step in (1, -1)
    )
    return passage * ~(from_start | from_end[::-1])

"""Word-level tokenization cache, so that a worker encodes each distinct word only once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from xxhash import xxh3_128_digest

from fieldcheck.llm.batches import (
    to_binary_array,
    flatten_bytes,
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from fieldcheck.storage.folder import Folder

# Per-worker cache: a 32 MB hash table plus 24 MB of token ids. It is reset when either is full.
CACHE_SLOTS = 1 << 21
CACHE_IDS = 6 << 20

_MAX_LOAD_FACTOR = 0.75
_NEW_BYTES_PER_CALL = 1 << 16

# Pre-tokenizer pattern that keeps words, single digits and punctuation, and drops whitespace.
_WORDS_ONLY_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

Encoded = tuple[np.ndarray, np.ndarray]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON definition. A bare file name is resolved in ``$TOKENIZER_DIR``."""
    folder, _, name = str(path).rpartition("/")
    return Folder(spark, folder or f"file://{os.environ['TOKENIZER_DIR']}").read_text(
        name
    )


class PieceEncoder:
    """Splits texts at the tokenizer's own boundaries and caches the token ids of each piece.

    ``encode_fn`` handles cache misses: given pieces, it returns their ids and per-piece offsets.
    Pieces are keyed by a 128-bit hash: one half selects the slot, the other is its fingerprint.
    """

    def __init__(self, tokenizer_json: str, encode_fn: Callable[[pa.Array], Encoded]):
        self._is_cut = _build_safe_split_table(json.loads(tokenizer_json))
        self._encode_new = encode_fn
        self._forget()

    def encode(self, texts: pa.Array) -> Encoded:
        """Return a flat array of token ids and each text's offset. Nulls are treated as empty."""
        data, text_offsets = flatten_bytes(texts)
        is_piece_start = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            is_piece_start[1:-1] = self._is_cut[
                np.ndarray(len(data) - 1, "<u2", data, strides=1)
            ]
        is_piece_start[text_offsets] = True
        piece_offsets = np.flatnonzero(is_piece_start)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        starts, lengths = self._locate(pieces.dictionary).take(pieces.indices, axis=0).T
        ids = self._ids.take(concat_ranges(starts, lengths))
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _locate(self, pieces: pa.Array) -> np.ndarray:
        """Encode cache misses, then return the start and length of each distinct piece's ids."""
        if (
            self._entries + len(pieces) > _MAX_LOAD_FACTOR * len(self._checks)
            or self._used > CACHE_IDS
        ):
            self._forget(room=len(pieces))
        hashes = b"".join(map(xxh3_128_digest, pieces.to_numpy(zero_copy_only=False)))
        slot_hashes, fingerprints = np.frombuffer(hashes, np.int64).reshape(-1, 2).T
        slots, is_new = self._claim(slot_hashes % len(self._checks), fingerprints | 1)
        new_pieces = pieces.filter(is_new).cast(pa.large_string())
        new_slots = slots[is_new]
        for batch in iter_batch_slices(get_lengths(new_pieces), _NEW_BYTES_PER_CALL):
            ids, offsets = self._encode_new(new_pieces[batch])
            if self._used + len(ids) > len(self._ids):
                self._ids = np.pad(self._ids, (0, self._used // 2 + len(ids)))
            self._ids[self._used : self._used + len(ids)] = ids
            self._spans[new_slots[batch]] = np.c_[
                self._used + offsets[:-1], np.diff(offsets)
            ]
            self._used += len(ids)
        self._entries += len(new_pieces)
        return self._spans.take(slots, axis=0)

    def _claim(
        self, slots: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find or allocate slots by linear probing. Return the slots and a mask of the new ones."""
        is_new = np.zeros(len(slots), bool)
        pending = np.arange(len(slots))
        while len(pending):
            to_insert = pending[self._checks[slots[pending]] == 0]
            self._checks[slots[to_insert]] = fingerprints[to_insert]
            is_new[to_insert] = True
            pending = pending[self._checks[slots[pending]] != fingerprints[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._checks)
        return slots, is_new

    def _forget(self, room: int = 0) -> None:
        self._checks = np.zeros(max(CACHE_SLOTS, 2 * room), np.int64)
        self._spans = np.empty((len(self._checks), 2), np.int32)
        self._ids = np.empty(CACHE_IDS + CACHE_IDS // 4, np.int32)
        self._entries = self._used = 0


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a lookup table, indexed by little-endian byte pair, of splits that preserve token ids.

    A split is safe before whitespace that follows a visible character, and before punctuation that
    follows a letter, provided that the tokenizer encodes each word independently.
    """
    can_split = np.zeros((256, 256), bool)
    if _respects_word_boundaries(config):
        unicode_space_ends = {
            c.encode()[-1] for c in map(chr, range(0x80, 0x3001)) if c.isspace()
        }
        visible_ends = sorted(set(range(0x21, 0xC0)) - unicode_space_ends)
        letters = [byte for byte in range(0x80) if chr(byte).isalpha()]
        can_split[np.ix_(visible_ends, list(b" \t\n\r"))] = True
        can_split[np.ix_(letters, list(b'!"#$%&()*,-./:;?'))] = True
        for token in config["added_tokens"]:
            token_bytes = list(token["content"].encode())
            can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split.T.ravel()


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether every step before the BPE merges is known to respect word boundaries."""
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    keep_words = {
        "type": "Split",
        "pattern": {"Regex": _WORDS_ONLY_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    normalizers = get_component_steps(config["normalizer"], "normalizers")
    *splits, last = get_component_steps(config["pre_tokenizer"], "pretokenizers") or [
        {}
    ]
    unsafe_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        all(
            step["type"] in ("NFC", "Lowercase") or step == collapse_whitespace
            for step in normalizers
        )
        and last.get("type") == "ByteLevel"
        and not last["add_prefix_space"]
        and (splits == [keep_words] or (not splits and last.get("use_regex", True)))
        and not any(
            token[flag] for token in config["added_tokens"] for flag in unsafe_flags
        )
    )


def get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    """List the steps of a normalizer or pre-tokenizer, which may be None, a step or a sequence."""
    return [] if component is None else component.get(steps_key, [component])

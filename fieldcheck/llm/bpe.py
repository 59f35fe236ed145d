"""Byte-pair encoding and decoding, with forced-boundary splitting.

Two bytes that are not adjacent in any vocabulary token can never be merged, so the text can be split
between them before any merge is applied. The resulting fragments are encoded independently and
their ids concatenated. Fragments are short and repeat often even when words are long or unique, so
they are deduplicated and then merged in a single vectorised batch.

Tokenizer files must use the ``tokenizers`` library format with a byte-level BPE model. The library
handles Unicode normalisation and pre-tokenization; this module implements forced-boundary
splitting, merging and decoding.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fieldcheck.llm.batches import (
    to_binary_array,
    get_lengths,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    cache_per_worker,
    concat_ranges,
    with_arrow_columns,
)
from fieldcheck.llm.pieces import (
    Encoded,
    PieceEncoder,
    read_tokenizer,
    get_component_steps,
)

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NO_MERGE = np.iinfo(np.int32).max


def encode(
    docs_df: DataFrame, tokenizer_file: str, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, and optionally add the ``decoded`` text.

    No special tokens are added, and there is no truncation or padding. Special tokens that appear in
    the text are mapped to their ids. Null and empty texts produce an empty list. All rows are
    preserved, including duplicates, and empty input produces empty output. Other columns pass
    through, unless replaced by an output column of the same name.
    """
    tokenizer_json = _validate_tokenizer(
        read_tokenizer(docs_df.sparkSession, tokenizer_file)
    )
    get_encoder = cache_per_worker(
        docs_df.sparkSession,
        lambda: PieceEncoder(tokenizer_json, Encoder(tokenizer_json)),
    )
    get_decoder = (
        cache_per_worker(docs_df.sparkSession, lambda: Decoder(tokenizer_json))
        if with_decoded
        else None
    )

    def encode_batch(texts: pa.Array) -> tuple:
        ids = to_list_array(*get_encoder().encode(texts))
        return (ids, get_decoder()(ids)) if with_decoded else (ids,)

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return with_arrow_columns(docs_df, encode_batch, schema, "text")


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD. Rows and other columns are handled as in ``encode``.
    """
    tokenizer_json = _validate_tokenizer(
        read_tokenizer(encoded_df.sparkSession, tokenizer_file)
    )
    get_decoder = cache_per_worker(
        encoded_df.sparkSession, lambda: Decoder(tokenizer_json)
    )
    return with_arrow_columns(
        encoded_df, lambda ids: (get_decoder()(ids),), "decoded string", "ids"
    )


class Encoder:
    """Encodes pieces of text as token ids.

    A symbol is a byte value, offset by 256 if it ends a word and the vocabulary uses an end-of-word
    suffix.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        self._byte_of = _build_char_to_byte_table()
        vocabulary = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        empty_model_config = {**config, "model": {**model, "vocab": {}, "merges": []}}
        self._front = Tokenizer.from_str(
            json.dumps({**empty_model_config, "added_tokens": []})
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        stripped_tokens = [
            token.removesuffix(self._word_end) or token for token in vocabulary
        ]
        ends_word = np.array(
            [stripped != token for stripped, token in zip(stripped_tokens, vocabulary)]
        )
        symbols, offsets = self._symbols(stripped_tokens, ends_word)
        in_same_token = np.diff(offsets_to_segment_ids(offsets)) == 0
        self.joinable = np.zeros((512, 512), bool)
        self.joinable[symbols[:-1][in_same_token], symbols[1:][in_same_token]] = True
        is_single_symbol = np.diff(offsets) == 1
        self._symbol_ids = np.full(512, -1)
        self._symbol_ids[symbols[offsets[:-1][is_single_symbol]]] = np.array(
            [*vocabulary.values()]
        )[is_single_symbol]

        merges = [
            [vocabulary[t] for t in (a, b, a + b)] for a, b in _parse_merges(model)
        ]
        left, right, self._merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        pair_keys = left << 32 | right
        self._pairs = np.append(np.sort(pair_keys), np.iinfo(np.int64).max)
        self._ranks = np.append(np.argsort(pair_keys), _NO_MERGE)

    def __call__(self, pieces: pa.Array) -> Encoded:
        """Return the concatenated token ids of all pieces and the offset of each piece."""
        normalizer = self._front.normalizer
        pre_tokenize = self._front.pre_tokenizer.pre_tokenize_str
        words: list[str] = []
        special_ids: list[int] = []
        words_before_special: list[int] = []
        cumulative_counts = [(0, 0)]
        for piece in pieces.to_numpy(zero_copy_only=False):
            for i, part in enumerate(self._specials.split(piece)):
                if i % 2:
                    special_ids.append(self._special_ids[part])
                    words_before_special.append(len(words))
                elif part:
                    normalized = normalizer.normalize_str(part) if normalizer else part
                    words += [word for word, _ in pre_tokenize(normalized)]
            cumulative_counts.append((len(words), len(special_ids)))
        ids, offsets = self._encode_words(words)
        word_counts, special_counts = np.array(cumulative_counts).T
        ids = np.insert(ids, offsets[words_before_special], special_ids)
        return ids, offsets[word_counts] + special_counts

    def forced_cuts(self, symbols: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return fragment offsets, splitting at word starts and within pairs that no token contains."""
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[symbols[:-1], symbols[1:]]
        is_boundary[word_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: list[str]) -> Encoded:
        symbols, word_offsets = self._symbols(
            words, np.full(len(words), bool(self._word_end))
        )
        boundaries = self.forced_cuts(symbols, word_offsets)
        dict_indices = (
            to_binary_array(symbols, boundaries).dictionary_encode().indices.to_numpy()
        )
        unique_indices = np.unique(dict_indices, return_index=True)[1]
        sizes = np.diff(boundaries)[unique_indices]
        unmerged_ids = self._symbol_ids[
            symbols[concat_ranges(boundaries[unique_indices], sizes)]
        ]
        ids, offsets = self._merge(unmerged_ids, lengths_to_offsets(sizes))
        lengths = np.diff(offsets)[dict_indices]
        word_starts = lengths_to_offsets(lengths)[
            np.searchsorted(boundaries, word_offsets)
        ]
        return ids[concat_ranges(offsets[dict_indices], lengths)], word_starts

    def _merge(self, ids: np.ndarray, offsets: np.ndarray) -> Encoded:
        """Apply BPE merges. Each step merges all occurrences of each fragment's lowest-rank pair."""
        fragment_ids = offsets_to_segment_ids(offsets)
        keep_mask = ids >= 0
        active = np.flatnonzero(keep_mask)
        while len(active) > 1:
            active_ids = ids[active]
            active_fragments = fragment_ids[active]
            pair_keys = active_ids[:-1] << 32 | active_ids[1:]
            pair_indices = np.searchsorted(self._pairs, pair_keys)
            can_merge = (self._pairs[pair_indices] == pair_keys) & (
                active_fragments[:-1] == active_fragments[1:]
            )
            ranks = np.append(
                np.where(can_merge, self._ranks[pair_indices], _NO_MERGE), _NO_MERGE
            )
            starts = np.flatnonzero(np.diff(active_fragments, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            to_merge = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & (min_ranks != _NO_MERGE))
            )
            ids[active[to_merge]] = self._merged_ids[ranks[to_merge]]
            keep_mask[active[to_merge + 1]] = False
            active = active[keep_mask[active] & (min_ranks != _NO_MERGE)]
        return ids[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _symbols(
        self, words: list[str], ends_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._byte_of.take(code_points, mode="clip")
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols[offsets[1:][ends_word] - 1] += 256
        return symbols, offsets


class Decoder:
    """Decodes lists of token ids to text. Tokens are space-joined if the tokenizer has no decoder."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        self._is_byte_level = config["decoder"] is not None
        if self._is_byte_level:
            char_to_byte = _build_char_to_byte_table().tolist()
            id_to_bytes = {
                token_id: token.translate(char_to_byte).encode("latin-1", "replace")
                for token_id, token in id_to_token.items()
            }
        else:
            id_to_bytes = {
                token_id: token.encode() for token_id, token in id_to_token.items()
            }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(get_lengths(id_lists))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            to_list_array(tokens, offsets), b"" if self._is_byte_level else b" "
        )
        if not self._is_byte_level:
            return joined.cast(pa.string())
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in "aaaa", by keeping every other position from the left."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) % 2 == 0]


def _build_char_to_byte_table() -> np.ndarray:
    """Build a lookup table from byte-level vocabulary characters to the bytes they represent."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    return np.array([*range(256), *non_printable], np.uint16)


def _parse_merges(model: dict) -> list[list[str]]:
    return [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]


def _validate_tokenizer(tokenizer_json: str) -> str:
    """Return the tokenizer JSON, or raise ``ValueError`` if this module cannot reproduce its output."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizers = get_component_steps(config["pre_tokenizer"], "pretokenizers")
    if model.get("type") != "BPE" or "ByteLevel" not in [
        step["type"] for step in pre_tokenizers
    ]:
        raise ValueError("the tokenizer must be a byte-level BPE")
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if enabled := [option for option in unsupported_options if model.get(option)]:
        raise ValueError(f"unsupported BPE options: {', '.join(enabled)}")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {config['decoder']['type']}")
    merge_inputs: set[str] = set()
    for left, right in _parse_merges(model):
        if left + right in merge_inputs:
            raise ValueError(
                f"{left + right!r} is merged further before the merge that makes it"
            )
        merge_inputs.update((left, right))
    return tokenizer_json

"""Static range asymmetric numeral systems (Duda, 2013), with interleaved coders (Giesen, 2014).

Token ``i`` of a block is assigned to coder ``i % lanes``. The coders have 64-bit states and share
one stream of 32-bit words, so one vector operation advances them all. A checkpoint saves their
states every ``SEGMENT_STEPS`` steps, so each segment of a block can be decoded independently.

Block layout (little-endian)::

    header       magic, tokens (u64), lanes (u32), steps per segment (u32), CRC-32 of the table
    per segment  first word (u64), CRC-32 of its ids as u32, one state (u64) per lane
    words        u32 each
    trailer      CRC-32 of all preceding bytes
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"rANS"
MAX_LANES = 1024
SEGMENT_STEPS = 256

_HEADER_FORMAT = "<4sQIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_TRAILER_BYTES = 4
_WORD_BITS = np.uint64(32)
_MIN_STATE = np.uint64(1 << 31)


class CorruptBlockError(ValueError):
    """A block is damaged, or was written with another frequency table."""


def quantise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale per-id counts to frequencies that sum to a power of two, keeping used ids nonzero."""
    counts = counts if counts.any() else np.ones(1)
    is_used = counts > 0
    total = 1 << max(16, int(is_used.sum()).bit_length() + 5)
    scaled_counts = counts / counts.sum() * (total - is_used.sum())
    frequencies = scaled_counts.astype(np.int64) + is_used
    largest_remainders = np.argsort(
        -np.where(is_used, scaled_counts % 1, -1), kind="stable"
    )
    frequencies[largest_remainders[: total - frequencies.sum()]] += 1
    return frequencies


class Codec:
    """Encodes and decodes independent blocks using a shared frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )
        self._bits = np.uint64(len(self._id_of_slot).bit_length() - 1)
        self._table_crc = zlib.crc32(frequencies.astype("<u4"))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode any number of ids as one block. Every id must have a nonzero frequency."""
        lanes = min(MAX_LANES, len(ids) // SEGMENT_STEPS + 1)
        segment_size = lanes * SEGMENT_STEPS
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(lanes))
        states = np.full(lanes, _MIN_STATE)
        words = [np.zeros(0, "<u4")] * (len(checkpoints) + 1)
        for index in reversed(range(len(checkpoints))):
            segment = ids[index * segment_size : (index + 1) * segment_size]
            words[index + 1] = self._push(states, segment)
            checkpoints[index] = 0, zlib.crc32(segment.astype("<u4")), states
        checkpoints["first_word"] = np.cumsum([len(chunk) for chunk in words[:-1]])
        header = struct.pack(
            _HEADER_FORMAT, MAGIC, len(ids), lanes, SEGMENT_STEPS, self._table_crc
        )
        body = b"".join(
            [header, checkpoints.tobytes(), *(chunk.tobytes() for chunk in words)]
        )
        return body + _crc_trailer(body)

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids at ``[start, stop)``, decoding only the segments that contain them."""
        body = memoryview(block)[:-_TRAILER_BYTES]
        if len(body) < _HEADER_BYTES or block[len(body) :] != _crc_trailer(body):
            raise CorruptBlockError("the block's checksum is wrong")
        magic, count, lanes, steps, table_crc = struct.unpack_from(_HEADER_FORMAT, body)
        if (magic, table_crc) != (MAGIC, self._table_crc):
            raise CorruptBlockError(
                "the block was not written with this frequency table"
            )
        size = lanes * steps
        stop = count if stop is None else min(stop, count)
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(lanes), -(-count // size), _HEADER_BYTES
        )
        words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
        segments = [np.zeros(0, "<u4")]
        for index in range(start // size, -(-stop // size)):
            first_word, crc, states = checkpoints[index]
            ids = self._pop(
                states.copy(), words[first_word:], min(size, count - index * size)
            )
            if zlib.crc32(ids) != crc:
                raise CorruptBlockError(
                    f"the ids of segment {index} do not match their checksum"
                )
            segments.append(ids)
        return np.concatenate(segments)[start % size :][: max(stop - start, 0)]

    def _push(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Encode ids into ``states`` in reverse and return the emitted words in decoding order."""
        frequencies = self._frequency.take(ids)
        first_slots = self._first_slot.take(ids)
        if not frequencies.all():
            raise ValueError("an id has no frequency in the table")
        renorm_thresholds = frequencies << (np.uint64(63) - self._bits)
        complements = (np.uint64(1) << self._bits) - frequencies
        emitted_words = []
        for offset in reversed(range(0, len(ids), len(states))):
            step = slice(offset, offset + len(states))
            state = states[: len(ids) - offset]
            renorm_lanes = (state >= renorm_thresholds[step]).nonzero()[0]
            emitted_words.append(state[renorm_lanes])
            state[renorm_lanes] = emitted_words[-1] >> _WORD_BITS
            state += state // frequencies[step] * complements[step] + first_slots[step]
        return np.concatenate(emitted_words[::-1]).astype("<u4")

    def _pop(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` ids from ``states``, reading from ``words`` to renormalise."""
        ids = np.empty(count, "<u4")
        slot_mask = (np.uint64(1) << self._bits) - np.uint64(1)
        cursor = 0
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slots = state & slot_mask
            decoded = ids[offset : offset + len(states)] = self._id_of_slot.take(
                slots.view(np.int64)
            )
            state >>= self._bits
            state *= self._frequency.take(decoded)
            state += slots - self._first_slot.take(decoded)
            renorm_lanes = (state < _MIN_STATE).nonzero()[0]
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[cursor : cursor + len(renorm_lanes)]
            )
            cursor += len(renorm_lanes)
        return ids


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u8"), ("crc", "<u4"), ("states", "<u8", (lanes,))]
    )


def _crc_trailer(body: bytes | memoryview) -> bytes:
    return zlib.crc32(body).to_bytes(_TRAILER_BYTES, "little")

"""Entropy coding of token ids with a range asymmetric numeral system (rANS).

One frequency table serves every block, so a block can be decoded knowing
nothing but the table. A block deals its tokens out over many lanes, each a
coder of its own, whose words are interleaved in one stream: numpy then
advances all lanes by one token in a few vector operations.

A state is a 64-bit number kept at or above 2^31. Coding a token of frequency f
and cumulative frequency c turns state x into (x / f) * 2^20 + x mod f + c,
after moving 32 bits to the stream if the result would not fit; decoding takes
the same steps back, from the last to the first.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE_BITS = 20
SCALE = 1 << SCALE_BITS
LOWEST_STATE = np.uint64(1 << 31)
#: A state of a token with frequency f must be below f * 2^43 before coding.
_ROOM = np.uint64(63 - SCALE_BITS)
_WORD = np.uint64(32)
_BITS = np.uint64(SCALE_BITS)
_LOW_BITS = np.uint64(SCALE - 1)
MOST_LANES = 4096
#: Tokens that pay for one lane's state of 8 bytes.
TOKENS_PER_LANE = 256
#: Tokens, lanes, words, and the CRC-32 of lane states and words.
_HEADER = struct.Struct("<IIII")


class DamagedBlock(ValueError):
    """A block whose checksum does not match its content."""


class FrequencyTable:
    """Frequencies of all symbols, scaled to a sum of 2^20; present symbols keep at least 1."""

    def __init__(self, symbols: np.ndarray, counts: np.ndarray):
        if len(symbols) > SCALE:
            raise ValueError(f"more than {SCALE} symbols")
        order = np.argsort(symbols)
        symbols, counts = np.asarray(symbols)[order], np.asarray(counts, float)[order]
        share = 1 + np.floor(counts / max(counts.sum(), 1) * (SCALE - len(symbols))).astype(np.int64)
        if len(symbols):
            share[np.argmax(share)] += SCALE - share.sum()
        size = int(symbols[-1]) + 1 if len(symbols) else 0
        self.frequency = np.zeros(size, np.uint64)
        self.frequency[symbols] = share
        self.start = np.cumsum(self.frequency, dtype=np.uint64) - self.frequency
        self.symbol = np.repeat(np.arange(size, dtype="<u4"), self.frequency.astype(np.int64))


def encode(tokens: np.ndarray, table: FrequencyTable) -> bytes:
    """One block that holds ``tokens``."""
    count = len(tokens)
    lanes = max(1, min(MOST_LANES, count // TOKENS_PER_LANE))
    state = np.full(lanes, LOWEST_STATE, np.uint64)
    frequency, start = table.frequency[tokens], table.start[tokens]
    rows = []
    for first in range((count - 1) // lanes * lanes if count else -1, -1, -lanes):
        f, c = frequency[first : first + lanes], start[first : first + lanes]
        x = state[: len(f)]
        full = x >= (f << _ROOM)
        rows.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        times = x // f
        state[: len(f)] = (times << _BITS) + (x - times * f) + c
    words = np.concatenate(rows[::-1]) if rows else np.empty(0, "<u4")
    body = state.astype("<u8").tobytes() + words.tobytes()
    return _HEADER.pack(count, lanes, len(words), zlib.crc32(body)) + body


def decode(block: bytes, table: FrequencyTable) -> np.ndarray:
    """The tokens of a block, as unsigned 32-bit integers."""
    count, lanes, n_words, checksum = _HEADER.unpack_from(block)
    if zlib.crc32(memoryview(block)[_HEADER.size :]) != checksum:
        raise DamagedBlock(f"a block of {count} tokens does not match its checksum")
    state = np.frombuffer(block, "<u8", lanes, _HEADER.size).astype(np.uint64)
    words = np.frombuffer(block, "<u4", n_words, _HEADER.size + 8 * lanes).astype(np.uint64)
    tokens, read = np.empty(count, "<u4"), 0
    for first in range(0, count, lanes):
        x = state[: min(lanes, count - first)]
        slot = x & _LOW_BITS
        found = table.symbol[slot]
        tokens[first : first + lanes] = found
        x = table.frequency[found] * (x >> _BITS) + slot - table.start[found]
        low = np.flatnonzero(x < LOWEST_STATE)
        x[low] = (x[low] << _WORD) | words[read : read + len(low)]
        read += len(low)
        state[: len(x)] = x
    return tokens

"""Hashes of the words of many texts at once, computed on the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time; longer texts are hashed on their own.
SLICE_BYTES = 1 << 17

SPACE, WORD, SYMBOL = 0, 1, 2
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _kinds() -> np.ndarray:
    """Letters, digits and all bytes of non-ASCII characters form words; other visible characters are symbols."""
    kinds = np.full(256, SPACE, np.uint8)
    kinds[0x21:0x7F] = SYMBOL
    for first, last in ("09", "AZ", "az"):
        kinds[ord(first) : ord(last) + 1] = WORD
    kinds[0x80:] = WORD
    return kinds


KINDS = _kinds()
_LOWER = np.array([b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256)], np.uint64)
VALUES = mix(_LOWER + np.uint64(1))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class WordHasher:
    """Splits texts into runs of one kind and hashes each run, A-Z lower-cased."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)

    def hash(self, data: np.ndarray, offsets: np.ndarray, symbols: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order (and of runs of symbols), and where those of each text begin."""
        if not len(data):
            return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
        if len(self.up) < len(data):
            self.up, self.down = _powers(_MULTIPLIER, len(data)), _powers(_INVERSE, len(data))
        kinds = KINDS[data]
        begins = np.empty(len(data), bool)
        np.not_equal(kinds[1:], kinds[:-1], out=begins[1:])
        begins[offsets[offsets < len(data)]] = True
        begins[0] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        wanted = kinds[starts] != SPACE if symbols else kinds[starts] == WORD
        starts, ends = starts[wanted], ends[wanted]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[data] * self.up[: len(data)], dtype=np.uint64)])
        return mix((sums[ends] - sums[starts]) * self.down[starts]), np.searchsorted(starts, offsets)


def text_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A column of texts without NULLs in slices: the first row, the bytes and each text's offset in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last

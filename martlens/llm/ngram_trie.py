"""A compact trie of word pairs with quantised probabilities, kept as flat arrays in one buffer.

The upper level holds the contexts and, for each, a pointer to its successors in the lower
level.  Pointers never fall, so they are Elias-Fano coded: low bits as they are, high bits in
unary.  Successors are stored relative to their context, so 32 bits of a word's hash tell them
apart, and are searched within their context's range alone.  The buffer may as well be a
memory-mapped file: arrays are views of it.
"""

from __future__ import annotations

import numpy as np

# Probabilities are kept as steps of 1/32 of their negative decimal logarithm; 0 means none.
STEPS = 32


def quantised(probability: np.ndarray) -> np.ndarray:
    """Codes from 1 to 255 of probabilities above 0."""
    return np.clip(np.rint(-STEPS * np.log10(probability)) + 1, 1, 255).astype(np.uint8)


def probability(codes: np.ndarray) -> np.ndarray:
    """Probabilities of codes; that of code 0 is 0."""
    table = np.concatenate([[0.0], 10.0 ** (-np.arange(255) / STEPS)])
    return table[codes]


def elias_fano(values: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of low bits, low bits and unary high bits of an ascending sequence."""
    low_bits = max(0, int(np.log2(max(int(values[-1]), 1) / len(values)))) if len(values) else 0
    low = (values[:, None] >> np.arange(low_bits)) & 1
    high = np.zeros(len(values) + int(values[-1] >> low_bits) + 1 if len(values) else 0, dtype=np.uint8)
    high[(values >> low_bits) + np.arange(len(values))] = 1
    return low_bits, np.packbits(low.astype(np.uint8)), np.packbits(high)


def elias_fano_values(count: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The sequence of ``count`` values behind ``elias_fano``."""
    ones = np.flatnonzero(np.unpackbits(high))[:count]
    lows = np.unpackbits(low, count=count * low_bits).reshape(count, low_bits).astype(np.int64)
    return ((ones - np.arange(count)) << low_bits) + lows @ (1 << np.arange(low_bits, dtype=np.int64))


def build_trie(contexts: np.ndarray, backoff: np.ndarray, sizes: np.ndarray, successors: np.ndarray, codes: np.ndarray) -> bytes:
    """A trie's buffer.

    ``contexts`` (ascending 64-bit hashes) have backoff codes and ``sizes`` successors each;
    ``successors`` (32 bits, ascending within a context) have probability codes.
    """
    low_bits, low, high = elias_fano(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
    parts = [contexts.astype("<u8"), successors.astype("<u4"), backoff.astype(np.uint8), codes.astype(np.uint8), low, high]
    header = np.array([low_bits, *map(len, parts)], dtype="<i8")
    return b"".join(part.tobytes() for part in (header, *parts))


class NgramTrie:
    """Reads a trie from a buffer."""

    def __init__(self, buffer):
        low_bits, *lengths = np.frombuffer(buffer, "<i8", 7).tolist()
        arrays, start = [], 56
        for length, kind in zip(lengths, ("<u8", "<u4", "u1", "u1", "u1", "u1")):
            arrays.append(np.frombuffer(buffer, kind, length, start))
            start += arrays[-1].nbytes
        self._contexts, self._successors, self._backoff, self._codes, low, high = arrays
        self._pointers = elias_fano_values(len(self._contexts) + 1, low_bits, low, high)

    def find(self, contexts: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the pairs' probabilities and of their contexts' backoff; 0 for what is not stored."""
        if not len(self._contexts):
            return np.zeros(len(contexts), np.uint8), np.zeros(len(contexts), np.uint8)
        place = np.minimum(np.searchsorted(self._contexts, contexts), len(self._contexts) - 1)
        known = self._contexts[place] == contexts
        first, end = self._pointers[place], self._pointers[place + 1]
        last = end - 1
        # All searches halve their range together, until the longest is done.
        while (open_ := first < last).any():
            middle = (first + last) // 2
            right = open_ & (self._successors[middle] < successors)
            first, last = np.where(right, middle + 1, first), np.where(open_ & ~right, middle, last)
        found = known & (self._successors[first] == successors)
        return np.where(found, self._codes[first], 0), np.where(known, self._backoff[place], 0)

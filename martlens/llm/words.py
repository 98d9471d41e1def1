"""Hashes of the words of many texts at once, computed on Arrow's string buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased.  Its 64-bit hash depends on its bytes
alone, so tasks agree on it without sharing a vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, *range(9, 14)]] = False
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


def string_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, one after the other, and where each text's words begin (and end)."""
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    data, offsets = string_buffer(texts)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    begin, end = int(offsets[0]), int(offsets[-1])
    while begin < end:
        stop = _slice_end(data, begin, end)
        first, found = _slice_words(data[begin:stop], offsets[(offsets > begin) & (offsets < stop)] - begin)
        starts.append(first + begin)
        hashes.append(found)
        begin = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _slice_end(data: np.ndarray, begin: int, end: int) -> int:
    """An end about ``SLICE_BYTES`` further on that cuts no word."""
    stop = begin + SLICE_BYTES
    while stop < end:
        spaces = np.flatnonzero(~_IS_WORD[data[stop : min(stop + 4096, end)]])
        if len(spaces):
            return stop + int(spaces[0])
        stop += 4096
    return end


def _slice_words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words of a slice; a word ends at a cut."""
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = np.where(inside[starts[0] :], _BYTE_VALUE[data[starts[0] :]] * powers[place], np.uint64(0))
    return starts, mix(np.add.reduceat(values, starts - starts[0]))

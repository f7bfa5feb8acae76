"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word class is a set of bytes, so splitting needs no decoding: every byte of
a character outside ASCII is 0x80 or above."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_GRAM = np.uint64(0xD1342543DE82EF95)

# Everything but space, tab, line feed, vertical tab, form feed and return.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# ASCII letters and digits, and all characters outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


@dataclass
class Words:
    """hashes, start and end (byte positions in `data`) of all words; text i
    has the words offsets[i] to offsets[i + 1]."""

    data: bytes
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all k consecutive words, and whether they lie in one text."""
        n = max(len(self.hashes) - k + 1, 0)
        acc = np.zeros(n, np.uint64)
        for j in range(k):
            acc = acc * _GRAM + self.hashes[j:n + j]
        last = np.repeat(self.offsets[1:], self.counts())[:n]
        return mix(acc + np.uint64(k)), np.arange(n) + k <= last


def read_words(texts: list[bytes], word_bytes: np.ndarray, lower: bool) -> Words:
    """Splits texts into maximal runs of word bytes; `lower` hashes A-Z as a-z."""
    data = b" ".join([*texts, b""])
    raw = np.frombuffer(data, np.uint8)
    inside = word_bytes[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[::2], edges[1::2]
    lengths = end - start
    first = np.cumsum(lengths) - lengths
    if len(start):
        powers = np.cumprod(np.full(int(lengths.max()), _ODD))
        codes = (_CODES[LOWER] if lower else _CODES)[raw[inside]]
        codes *= powers[np.arange(len(codes)) - np.repeat(first, lengths)]
        hashes = mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64))
    else:
        hashes = np.zeros(0, np.uint64)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return Words(data, hashes, start, end, np.concatenate([[0], np.searchsorted(start, text_ends)]))


class Lookup:
    """Finds 64-bit keys by hash, several times faster than by bisection."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys if len(keys) else np.zeros(1, np.uint64)
        self.empty = not len(keys)
        bits = max(10, int(len(keys)).bit_length() + 2)
        self.shift = np.uint64(64 - bits)
        slot = (self.keys * _ODD) >> self.shift
        self.slots = np.zeros(1 << bits, np.int32)
        self.slots[slot] = np.arange(len(self.keys))
        # Keys whose slot another one has taken are searched for by bisection.
        lost = np.flatnonzero(self.slots[slot] != np.arange(len(self.keys)))
        self.lost = lost[np.argsort(self.keys[lost])]
        self.lost_keys = self.keys[self.lost]

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of `wanted` among the keys, and whether they are there."""
        at = self.slots[(wanted * _ODD) >> self.shift]
        known = self.keys[at] == wanted
        missed = np.flatnonzero(~known)
        if len(self.lost) and len(missed):
            place = np.minimum(np.searchsorted(self.lost_keys, wanted[missed]), len(self.lost) - 1)
            there = self.lost_keys[place] == wanted[missed]
            at[missed[there]] = self.lost[place[there]]
            known[missed[there]] = True
        return at, known & (not self.empty)

"""Prediction by partial matching over bytes, with frozen statistics.

A byte is predicted from the longest context seen in training.  If it never
followed that context, the model pays for an escape and tries the context without
its first byte, from which the bytes already ruled out are excluded.  Escape method
C counts an escape for every distinct successor, method D takes half of one from the
successor's own count.  Below the empty context all
bytes not yet excluded are equally likely.

A gram is a context and the byte after it, packed into one integer with the
newest byte lowest; shorter contexts are its lower bytes."""

from __future__ import annotations

import numpy as np

from .words import LOWER


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of `wanted` in sorted `keys`, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class _Level:
    """Successor counts of all contexts of one length."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.grams, self.counts = grams, counts
        self.contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
        self.total = np.add.reduceat(counts, first) if len(first) else counts
        self.distinct = np.diff(first, append=len(grams))
        self.first = first


# Per escape method what each successor loses of its count, and what its escapes add.
ESCAPES = {"C": (0, 1), "D": (0.5, 0)}


class Trie:
    """Counts of grams of order + 1 bytes, and of their shorter contexts.

    `pairs` may give the counts of all grams of two bytes; then the other grams
    need not be the whole corpus, but only all that share a context of two
    bytes with those asked for."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int,
                 pairs: tuple[np.ndarray, np.ndarray] | None = None, escapes: str = "C"):
        self.order, self.levels, self.escapes = order, [], ESCAPES[escapes]
        kept = counts > 0
        grams, counts = grams[kept], counts[kept].astype(np.float64)
        for length in range(order, -1, -1):
            if length == 1 and pairs:
                grams, counts = pairs
            grams, at = np.unique(grams & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
            counts = np.bincount(at, counts, minlength=len(grams))
            self.levels.append(_Level(grams, counts))
        # By context: how often its successors follow the next shorter context.
        for i, lower in enumerate(self.levels[1:]):
            upper, length = self.levels[i], order - i
            at, _ = _find(lower.grams, upper.grams & np.uint64((1 << 8 * length) - 1))
            shared = lower.counts[at] if len(at) else np.zeros(0)
            upper.excluded = np.add.reduceat(shared, upper.first) if len(upper.first) else shared

    def log2(self, grams: np.ndarray) -> np.ndarray:
        """log2 of the probability of each gram's last byte after its context."""
        out = np.zeros(len(grams))
        less, more = self.escapes
        left = np.arange(len(grams))
        gone_count, gone_distinct = np.zeros(len(grams)), np.zeros(len(grams))
        for i, level in enumerate(self.levels):
            gram = grams[left] & np.uint64((1 << 8 * (self.order - i + 1)) - 1)
            at, known = _find(level.contexts, gram >> np.uint64(8))
            if not len(level.contexts):
                continue
            distinct = np.where(known, level.distinct[at] - gone_distinct, 0)
            room = np.where(known, level.total[at] - gone_count + more * distinct, 0)
            use = room > 0
            found_at, found = _find(level.grams, gram)
            found &= use
            with np.errstate(divide="ignore", invalid="ignore"):
                step = np.log2(np.where(found, level.counts[found_at] - less, (less + more) * distinct) / room)
            out[left] += np.where(use, step, 0)
            if i + 1 < len(self.levels):
                gone_count = np.where(known, level.excluded[at], 0)[~found]
            gone_distinct = np.where(known, level.distinct[at], 0)[~found]
            left = left[~found]
        out[left] -= np.log2(256 - gone_distinct)
        return out


def read_grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte of every text and of the zero byte that ends it,
    with A-Z as a-z; text i has the grams offsets[i] to offsets[i + 1].  Zero
    bytes stand before the text."""
    pad = bytes(order)
    raw = LOWER[np.frombuffer(pad + b"".join(t + b"\0" + pad for t in texts), np.uint8)].astype(np.uint64)
    n = len(raw) - order
    grams = np.zeros(n, np.uint64)
    for j in range(order + 1):
        grams = (grams << np.uint64(8)) | raw[j:n + j]
    lengths = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(lengths + order) - lengths - order
    kept = np.ones(n, bool)
    for j in range(order):
        at = begins + lengths + j
        kept[at[at < n]] = False
    return grams[kept], np.concatenate([[0], np.cumsum(lengths)])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[offsets])

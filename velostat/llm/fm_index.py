"""A compressed full-text index over whole numbers: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """Bits packed in words of 64, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & mask)


class FMIndex:
    """Finds where runs of up to ``longest`` symbols occur in ``text``, an array of small whole numbers.

    Suffixes are sorted by their first symbols only, as many as a search can use."""

    def __init__(self, text: np.ndarray, longest: int):
        n = len(text)
        rank, width = text.astype(np.int64), 1
        while True:
            ahead = np.zeros(n, np.int64)
            if width < n:
                ahead[: n - width] = rank[width:] + 1
            key = rank * (int(rank.max(initial=0)) + 2) + ahead
            self.suffixes = np.argsort(key, kind="stable")
            ordered = key[self.suffixes]
            rank = np.empty(n, np.int64)
            rank[self.suffixes] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1])[:n])
            width *= 2
            if width >= longest:
                break
        # The symbol before each suffix; a search never reads past the start of the text.
        symbols = text[self.suffixes - 1].astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels: list[BitRanks] = []
        for bit in range(int(text.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append(BitRanks(ones))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        #: Where each symbol starts once all levels have sorted the text.
        self.base = np.zeros(len(self.first), np.int64)
        present, begins = np.unique(symbols, return_index=True)
        self.base[present] = begins

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of each pattern with ``symbol`` put before it."""
        for k, level in enumerate(self.levels):
            one = (symbol >> (len(self.levels) - 1 - k) & 1).astype(bool)
            low, high = (np.where(one, level.zeros + ones, at - ones) for at in (low, high) for ones in (level.ones(at),))
        shift = self.first[symbol] - self.base[symbol]
        return low + shift, high + shift

    def earliest(self, text: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
        """For the run of ``length`` symbols at each place of ``text``, the place where it occurs first.

        A run that occurs once needs no further steps: it is its own first."""
        out = places.copy()
        at = np.arange(len(places))
        last = text[places + length - 1]
        low, high = self.first[last], self.first[last + 1]
        for back in range(length - 2, -2, -1):
            more = high - low > 1
            at, low, high = at[more], low[more], high[more]
            if back >= 0:
                low, high = self.extend(text[places[at] + back], low, high)
        if len(at):
            starts, which = np.unique(low, return_inverse=True)
            ends = np.empty_like(starts)
            ends[which] = high
            # Runs of one length have separate suffix ranges; every second bound closes one.
            bounds = np.stack([starts, ends], axis=1).ravel()
            least = np.minimum.reduceat(np.append(self.suffixes, len(text)), bounds)[::2]
            out[at] = least[which]
        return out

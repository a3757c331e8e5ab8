"""A suffix array for finding all occurrences of many short patterns in a single text."""

from __future__ import annotations

import numpy as np

from tellerhouse.llm.arrays import run_ids_from_lengths, concat_ranges, stable_argsort


class SuffixArray:
    """Suffix array over a sequence of positive integers, sorted by the first ``depth`` symbols.

    The text may contain zeros as separators, which never match a pattern.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self._text = np.concatenate([text, np.zeros(depth, text.dtype)])
        # Prefix doubling. Dense ranks are recomputed only when a rank pair could overflow int64.
        ranks = np.cumsum(np.bincount(text) > 0)[text]
        span = 1
        while span < depth:
            if ranks.max(initial=0) >= 1 << 31:
                ranks = np.unique(ranks, return_inverse=True)[1] + 1
            pair_ranks = ranks * (ranks.max(initial=0) + 1)
            pair_ranks[:-span] += ranks[span:]
            ranks, span = pair_ranks, 2 * span
        self._suffixes = stable_argsort(ranks).astype(np.int32)

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index (ascending) and start position of every match.

        ``patterns`` is a matrix with one zero-padded pattern per row.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self._suffixes))
        for depth, symbols in enumerate(patterns.T):
            active = np.flatnonzero((symbols > 0) & (low < high))
            low[active] = self._bisect(
                low[active], high[active], depth, symbols[active]
            )
            high[active] = self._bisect(
                low[active], high[active], depth, symbols[active] + 1
            )
        return (
            run_ids_from_lengths(high - low),
            self._suffixes[concat_ranges(low, high - low)],
        )

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each range whose symbol at ``depth`` is at least the target."""
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_less = self._text[self._suffixes[mid] + depth] < targets[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
        return low

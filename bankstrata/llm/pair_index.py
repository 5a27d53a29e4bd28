"""Vectorized byte-pair merging over a batch of words, using an index of pair positions."""

from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

# Non-token sentinels: a word boundary, and a tombstone for the right half of a merged pair.
BORDER, MERGED_AWAY = -1, -2


class MergeRules:
    """BPE merge rules as `(left, right, merged)` token ids by rank, with a pair-to-rank lookup."""

    def __init__(self, rules: np.ndarray):
        self.rules = rules
        keys = self._keys(rules[:, 0], rules[:, 1])
        self._ranks = np.argsort(keys, kind="stable")
        self._sorted_keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those rules."""
        keys = self._keys(left, right)
        indices = self._sorted_keys.searchsorted(keys)
        has_rule = self._sorted_keys[indices] == keys
        return has_rule, self._ranks[indices[has_rule]]

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left << 32) | right


class PairIndex:
    """A linked list of the symbols of all words, with an index of mergeable pair positions.

    `symbols` has a `BORDER` before and after each word and is modified in place. Positions
    invalidated by a merge stay in the index and are skipped when their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, rules: MergeRules):
        self._symbols, self._rules = symbols, rules
        self._next = np.arange(1, len(symbols) + 1)
        self._previous = self._next - 2
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._post(np.flatnonzero((symbols[:-1] != BORDER) & (symbols[1:] != BORDER)))

    def merge_all(self) -> None:
        """Apply matching rules, lowest rank first, merging all occurrences of a pair in one step."""
        symbols, next_pos = self._symbols, self._next
        while self._active:
            rank = heappop(self._active)
            left, right, merged = self._rules.rules[rank].tolist()
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._without_overlaps(np.unique(positions))
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = merged, MERGED_AWAY
            next_pos[positions] = successors = next_pos[right_positions]
            self._previous[successors] = positions
            self._post(np.concatenate([self._previous[positions], positions]))

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions` by merge rank."""
        symbols = self._symbols
        has_rule, ranks = self._rules.find(
            symbols[positions], symbols[self._next[positions]]
        )
        if not len(ranks):
            return
        entries = np.sort((ranks << 32) | positions[has_rule])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heappush(self._active, rank)
            self._positions[rank].append(positions[start:stop])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Remove overlaps in runs such as `aaaaa` by keeping every other pair from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

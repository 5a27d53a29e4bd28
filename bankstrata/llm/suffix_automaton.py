"""Suffix automaton construction and greedy longest-match parsing against a reference text."""

import numpy as np

# Pads the last window of a text. It must not occur in a reference and never starts a phrase.
PADDING = 0


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Return the automaton's transitions as `(state, byte, next state)` rows.

    The paths from state 0 spell exactly the substrings of `reference`. Uses the online
    construction of Blumer et al. (1985), which creates at most three edges per input byte.
    """
    edges: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(outgoing)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(edges) - 1

    for byte in reference:
        state, last = last, add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    rows = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each column of `windows`.

    A byte that is absent from the reference counts as its own phrase.
    """
    byte_to_column, table = _build_transition_table(edges)
    entry, phrase_counts = np.zeros((2, windows.shape[1]), np.int32)
    for row in windows:
        entry = table.take((entry >> 1) + byte_to_column.take(row))
        phrase_counts += entry & 1
    return phrase_counts


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column lookup and a flattened transition table with one row per state.

    Each entry is twice the next state's row offset, plus 1 if a new phrase starts. A phrase starts
    in state 0 and on any missing edge, in which case matching restarts from state 0.
    """
    source, byte, target = edges.T
    alphabet = byte[source == 0]
    width = len(alphabet) + 2
    byte_to_column = np.ones(256, np.int32)
    byte_to_column[PADDING], byte_to_column[alphabet] = 0, np.arange(2, width)
    restart_row = np.concatenate([[0, 1], 2 * width * target[source == 0] + 1]).astype(
        np.int32
    )
    table = np.tile(restart_row, (target.max(initial=0) + 1, 1))
    table[source, byte_to_column[byte]] = 2 * width * target + (source == 0)
    return byte_to_column, table.ravel()

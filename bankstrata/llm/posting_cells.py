"""Signature collision counting within one bounded cell of the inverted index.

Candidates are generated by merging only a document's short posting lists (its prefix). Long lists
are checked only for those candidates, as in Li, Lu and Lu, "Efficient Merging and Filtering
Algorithms for Approximate String Searches" (2008). Entries in the same component are skipped.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LINKS_PER_BATCH = 10_000


class CellEntry(NamedTuple):
    """A document that is indexed in a cell (a resident) or probes it from another (a `visitor`)."""

    cell: int
    visitor: bool
    component: int
    prefix: np.ndarray
    signature: np.ndarray
    shingles: np.ndarray


class CellIndex:
    """Inverted index over one cell's entries that also tracks their connected components."""

    def __init__(self, entries: list[CellEntry], matches: int, similarity: Fraction):
        self._matches = matches
        self._similarity = similarity
        self._residents = entries
        self._signatures = np.stack([entry.signature for entry in entries])
        self._sizes = np.array([len(entry.shingles) for entry in entries])
        self._first_groups = np.array([entry.component for entry in entries])
        self._groups = self._first_groups.copy()
        keys = np.concatenate([entry.prefix for entry in entries])
        entry_indices = np.repeat(
            np.arange(len(entries)), [len(entry.prefix) for entry in entries]
        )
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._owners = entry_indices[order]

    def link_residents(self) -> Iterator[tuple[int, int]]:
        """Cluster the indexed entries and link each merged component to its cluster's minimum id."""
        for i, entry in enumerate(self._residents):
            self._join(entry, self._groups[i], i)
        changed = self._groups != self._first_groups
        return zip(self._first_groups[changed].tolist(), self._groups[changed].tolist())

    def link_visitor(self, entry: CellEntry) -> Iterator[tuple[int, int]]:
        """Probe the index with `entry` and return one link per component with a similar member."""
        matched_components = self._join(entry, entry.component, len(self._residents))
        return ((entry.component, component) for component in matched_components)

    def _join(self, entry: CellEntry, component: int, limit: int) -> list[int]:
        """Merge `component` with those of similar entries among the first `limit` in the index."""
        components, matched_components = self._groups, []
        candidates = self._candidates(entry, component, limit)
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if self._similar(entry.shingles, self._residents[candidate].shingles):
                matched_components.append(other := int(components[candidate]))
                merged_mask = (components == component) | (components == other)
                components[merged_mask] = component = min(component, other)
                candidates = candidates[~merged_mask[candidates]]
        return matched_components

    def _candidates(self, entry: CellEntry, component: int, limit: int) -> np.ndarray:
        """Find entries in other components that meet the match threshold, most collisions first."""
        starts = self._keys.searchsorted(entry.prefix, "left").tolist()
        stops = self._keys.searchsorted(entry.prefix, "right").tolist()
        shares_key = np.zeros(len(self._residents), bool)
        shares_key[
            np.concatenate(
                [self._owners[start:stop] for start, stop in zip(starts, stops)]
            )
        ] = True
        candidates = np.flatnonzero((shares_key & (self._groups != component))[:limit])
        sizes = self._sizes[candidates]
        entry_size = len(entry.shingles)
        candidates = candidates[
            self._reaches(np.minimum(sizes, entry_size), np.maximum(sizes, entry_size))
        ]
        collisions = (self._signatures[candidates] == entry.signature).sum(axis=1)
        order = np.argsort(-collisions, kind="stable")
        return candidates[order[: np.count_nonzero(collisions >= self._matches)]]

    def _similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        overlap = np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)
        return self._reaches(overlap, len(a) + len(b) - overlap)

    def _reaches(self, numerator, denominator):
        return (
            numerator * self._similarity.denominator
            >= denominator * self._similarity.numerator
        )


def link_cells(
    batches: Iterator[pa.RecordBatch],
    matches: int,
    similarity: Fraction,
    among_residents: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of verified links `(a, b)` between components.

    Input must be sorted by cell, with indexed entries before probe entries. Only one cell's indexed
    entries are held in memory at a time; probe entries are streamed.
    """

    def iter_links() -> Iterator[tuple[int, int]]:
        for (_, is_probe), entries in groupby(
            _iter_entries(batches), attrgetter("cell", "visitor")
        ):
            if not is_probe:
                cell_index = CellIndex(list(entries), matches, similarity)
                if among_residents:
                    yield from cell_index.link_residents()
            else:
                for entry in entries:
                    yield from cell_index.link_visitor(entry)

    for _, batch_links in groupby(
        enumerate(iter_links()), lambda item: item[0] // LINKS_PER_BATCH
    ):
        a, b = np.array([link for _, link in batch_links], np.int64).T
        yield pa.record_batch({"a": a, "b": b})


def _iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[CellEntry]:
    for batch in batches:
        yield from map(
            CellEntry,
            *(batch[name].to_pylist() for name in ("cell", "visitor", "component")),
            (keys.values.to_numpy() for keys in batch["prefix"]),
            (keys.values.to_numpy() for keys in batch["signature"]),
            (
                shingles.values.to_numpy().view(np.uint64)
                for shingles in batch["shingles"]
            ),
        )

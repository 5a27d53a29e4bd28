"""Word shingles of texts and their MinHash signatures (Broder 1997)."""

from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bankstrata.llm.blocks import hash_strings, lengths_to_offsets, split_words


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Append zeros to each text to pad short texts and stop shingles from spanning two texts.
    pad_positions = np.repeat(words.offsets[1:], width)
    padded = np.insert(hash_strings(words.vocabulary)[words.codes], pad_positions, 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset, multiplier in enumerate(_generate_hash_multipliers(width, seed=1)):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= multiplier
        hashes ^= hashes >> np.uint64(32)
    starts = lengths_to_offsets(word_counts + width).tolist()
    sizes = np.maximum(word_counts - width + 1, word_counts > 0).tolist()
    return [
        _sorted_unique(hashes[start : start + size])
        for start, size in zip(starts, sizes)
    ]


def hash_shingle_sets(shingle_sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit digest of each set; equal sets have equal digests."""
    return pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_perm: int
) -> np.ndarray:
    """Return one signature row per set: its minimum under each of `num_perm` permutations.

    The low bits of each value are replaced by its permutation index, so that one integer encodes
    the (index, value) pair. Rows for empty sets are not meaningful.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    non_empty = np.flatnonzero(sizes)
    min_hashes = np.zeros((len(shingle_sets), num_perm), np.uint64)
    multipliers = _generate_hash_multipliers(num_perm, seed=2)
    # Use batches of about 2**16 shingles so they stay in the CPU cache across all permutations.
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(sizes[non_empty]) >> 16, prepend=-1)
    )
    for start, stop in pairwise([*batch_starts, len(non_empty)]):
        rows = non_empty[start:stop]
        shingles, offsets = (
            np.concatenate([shingle_sets[row] for row in rows]),
            lengths_to_offsets(sizes[rows])[:-1],
        )
        min_hashes[rows] = np.transpose(
            [np.minimum.reduceat(shingles * m, offsets) for m in multipliers]
        )
    index_bits = np.uint64((num_perm - 1).bit_length())
    return (
        min_hashes >> index_bits << index_bits | np.arange(num_perm, dtype=np.uint64)
    ).view(np.int64)


def compute_match_threshold(num_perm: int, similarity: float, miss_rate: float) -> int:
    """Return the highest MinHash match count missed by at most `miss_rate` of pairs at `similarity`."""
    binomial_pmf = (
        comb(num_perm, matches)
        * similarity**matches
        * (1 - similarity) ** (num_perm - matches)
        for matches in range(num_perm)
    )
    return max(1, sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf)))


def _generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate deterministic odd multipliers, each of which permutes the 64-bit integers."""
    multipliers = [xxhash.xxh3_64_intdigest(b"%d" % i, seed) | 1 for i in range(count)]
    return np.array(multipliers, np.uint64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    duplicate_indices = (sorted_values[1:] == sorted_values[:-1]).nonzero()[0]
    return (
        np.delete(sorted_values, duplicate_indices)
        if len(duplicate_indices)
        else sorted_values
    )

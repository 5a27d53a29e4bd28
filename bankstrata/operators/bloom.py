"""A blocked Bloom filter stored as a table, so it can be built, extended and probed in parallel.

Spark's built-in Bloom filter is one array that must fit on one machine. Here a value hashes to one
row of eight 64-bit words and sets one bit in each, so filters merge by aggregation and are probed
by a join. See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.operators.joins import join_lookup
from bankstrata.sources.scratch import materialize

WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))

# Two bytes per value, giving a false positive rate of about 1 in 1,000 at full capacity.
VALUES_PER_BLOCK = 32

# At this capacity the filter has a million rows of nine numbers, still small enough to broadcast.
BROADCAST_CAPACITY = 32_000_000


@dataclass(frozen=True)
class BloomLayout:
    """A filter layout sized to keep its false positive rate up to `capacity` distinct values."""

    capacity: int

    def build(
        self, df: DataFrame, keys: Sequence[str], base: DataFrame | None = None
    ) -> DataFrame:
        """Build a filter from the keys in `df`, merging in `base` (of the same layout) if given."""
        bit_masks = df.selectExpr(
            f"{self._block(keys)} AS block",
            *(
                f"{_bit_mask_sql(keys, index)} AS {word}"
                for index, word in enumerate(WORD_COLUMNS)
            ),
        )
        if base is not None:
            bit_masks = bit_masks.unionByName(base)
        return bit_masks.groupBy("block").agg(
            *(F.bit_or(word).alias(word) for word in WORD_COLUMNS)
        )

    def probe(
        self,
        df: DataFrame,
        keys: Sequence[str],
        bloom_filter: DataFrame,
        output_col: str,
    ) -> DataFrame:
        """Add `output_col`, which is false if the key is definitely not in `bloom_filter`."""
        all_bits_set = " AND ".join(
            f"({word} & {_bit_mask_sql(keys, index)}) != 0"
            for index, word in enumerate(WORD_COLUMNS)
        )
        joined = join_lookup(
            df.withColumn("block", F.expr(self._block(keys))), bloom_filter, ["block"]
        )
        return joined.select(
            *df.columns, F.expr(f"({all_bits_set}) IS TRUE").alias(output_col)
        )

    def _block(self, keys: Sequence[str]) -> str:
        return f"pmod(xxhash64({_hash(keys)}), {self.capacity // VALUES_PER_BLOCK + 1})"


def prefilter_by_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Return the keys in `history` that also occur in `batch`, possibly with false positives.

    Use this before an exact join so that a large history is scanned but not shuffled. The batch
    keys are broadcast as a Bloom filter sized for `batch_size` rows. If the filter is too large to
    broadcast, all keys are returned and filtering is left to the join.
    """
    history = history.select(*keys)
    if batch_size > BROADCAST_CAPACITY:
        return history
    layout = BloomLayout(batch_size)
    bloom_filter = F.broadcast(layout.build(batch, keys))
    return (
        layout.probe(history, keys, bloom_filter, "_maybe")
        .filter("_maybe")
        .drop("_maybe")
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], existing: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into definitely unique rows and duplicate candidates.

    A unique row's key occurs once in `df` and never in `existing`, so only the candidates need
    exact deduplication. Only key hashes are shuffled, and duplicate hashes are broadcast as a Bloom
    filter. If the filter is too large to broadcast, every row is a candidate. Null keys compare
    equal. `df` is read once for each output.
    """
    key_hash = F.expr(_hash(keys))
    all_keys = (
        df if existing is None else df.select(*keys).union(existing.select(*keys))
    )
    hash_counts = all_keys.groupBy(key_hash.alias("_hash")).count()
    duplicate_hashes = materialize(hash_counts.filter("count > 1").select("_hash"))
    layout = BloomLayout(duplicate_hashes.count())
    if layout.capacity == 0:
        return df, df.limit(0)
    if layout.capacity > BROADCAST_CAPACITY:
        return df.limit(0), df
    bloom_filter = F.broadcast(layout.build(duplicate_hashes, ["_hash"]))
    flagged = layout.probe(
        df.withColumn("_hash", key_hash), ["_hash"], bloom_filter, "_maybe"
    )
    return tuple(
        flagged.filter(predicate).select(*df.columns)
        for predicate in ("NOT _maybe", "_maybe")
    )


def _bit_mask_sql(keys: Sequence[str], word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright({_hash(keys)}, {6 * word_index}) & 63))"


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"

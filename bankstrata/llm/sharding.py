"""Size-bounded sharding using extendible hashing (Fagin et al. 1979).

A bucket holds the documents that share a hash prefix. An oversized bucket is split on the next bit
and the others are unchanged, so a growing corpus moves only the documents of shards that overflow.
A bucket's id is its prefix with a leading 1 bit, so its parent's id is `id // 2`.
"""

from collections.abc import Iterator
from math import ceil, log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.text import null_to_empty
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.ranking import number_rows_per_key
from bankstrata.sources.scratch import materialize

MAX_SHARD_BYTES = 16 << 20
HASH_BITS = 62

# Extra hash bits per directory level, beyond what uniformly distributed data would need.
SPARE_BITS = 2


class DirectoryLevel(NamedTuple):
    """One directory level, mapping each `slot` (a `depth`-bit hash prefix) to its `bucket`.

    Unassigned slots are resolved in the next level, so a few deep buckets do not double the
    entire directory.
    """

    depth: int
    slots: DataFrame
    has_overflow: bool


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add or replace the `shard` column, whose value is `s` followed by the row's hash prefix.

    No shard holds more than `max_bytes` of UTF-8 text, except that a larger document gets its own
    shard. The hash covers id and text, so duplicate texts and a dominant source do not cause skew.
    Null text counts as 0 bytes, and null ids are treated like any other id. Duplicate rows share a
    hash: if they exceed the limit they spill to overflow shards `<name>-1`, `<name>-2` and so on.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    doc_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    rows = docs.select(
        F.struct("*").alias("row"),
        doc_hash.bitwiseOR(1 << HASH_BITS).alias("hash"),
        text_bytes().alias("bytes"),
    )
    levels = list(_build_directory_levels(materialize(rows.drop("row")), max_bytes))
    rows = rows.withColumns({"home": F.lit(None).cast("long"), "spills": F.lit(False)})
    for level in levels:
        joined = rows.withColumn("slot", _hash_prefix(level.depth)).join(
            level.slots, "slot", "left"
        )
        rows = joined.withColumns(
            {
                "home": F.coalesce("home", "bucket"),
                "spills": F.expr("spills OR overflows IS TRUE"),
            }
        ).select(rows.columns)

    doc_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "shard"
    ]
    name = F.expr("concat('s', substring(bin(home), 2))")
    if not any(level.has_overflow for level in levels):
        return rows.select(*doc_cols, name.alias("shard"))
    numbered = number_rows_per_key(
        materialize(
            rows.filter("spills").withColumn("copy", F.monotonically_increasing_id())
        ),
        ["home"],
        ["copy"],
        "number",
    )
    overflow_index = F.expr(
        f"nullif((number - 1) div greatest({max_bytes} div bytes, 1), 0)"
    )
    overflow = numbered.select(
        *doc_cols, F.concat_ws("-", name, overflow_index.cast("string"))
    )
    return (
        rows.filter("NOT spills").select(*doc_cols, name.alias("shard")).union(overflow)
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard under `path/shard=<name>`, and return the written rows.

    `path` must not exist yet. Empty input produces no shards.
    """
    assigned = assign_shards(docs, max_bytes)
    # Assign shards to partitions round-robin. Hashing their names would skew the load across tasks.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix, overflow_index = (
        F.regexp_extract("shard", r"s(\d*)-?(\d*)", group) for group in (1, 2)
    )
    shard_index = F.zeroifnull(F.conv(prefix, 2, 10).cast("long")) + F.zeroifnull(
        overflow_index.try_cast("long")
    )
    repartitioned = assigned.repartitionById(
        num_partitions, (shard_index % num_partitions).cast("int")
    )
    sorted_docs = repartitioned.sortWithinPartitions("shard", "doc_id")
    sorted_docs.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def build_shard_manifest(sharded: DataFrame) -> DataFrame:
    """Return the hash prefix length (`depth`), `shard_docs` and `shard_bytes` of each `shard`."""
    depth = F.length(F.substring_index("shard", "-", 1)) - 1
    return sharded.groupBy("shard").agg(
        depth.alias("depth"),
        F.count("*").alias("shard_docs"),
        F.sum(text_bytes()).alias("shard_bytes"),
    )


def text_bytes() -> Column:
    return F.octet_length(null_to_empty("text")).cast("long")


def _build_directory_levels(
    sizes: DataFrame, max_bytes: int
) -> Iterator[DirectoryLevel]:
    """Split buckets until all fit. Each pass over `hash` and `bytes` resolves several hash bits."""
    depth = 0
    largest_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    while True:
        bits_needed = ceil(log2(max(1, largest_bytes / max_bytes))) + SPARE_BITS
        start_depth = depth
        depth = min(HASH_BITS, depth + bits_needed)
        sizes = sizes.withColumn("slot", _hash_prefix(depth))
        slots = materialize(_split_buckets(sizes, start_depth, depth, max_bytes))
        largest_bytes, has_overflow = slots.selectExpr(
            "max(slot_bytes) FILTER (WHERE bucket IS NULL)", "any(overflows) IS TRUE"
        ).first()
        yield DirectoryLevel(depth, slots.drop("slot_bytes"), has_overflow)
        if largest_bytes is None:
            return
        sizes = materialize(
            sizes.join(slots.filter("bucket IS NULL"), "slot", "left_semi")
        )


def _split_buckets(
    sizes: DataFrame, start_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shallowest bucket, from `start_depth` down, that needs no splitting."""
    slots = sizes.groupBy("slot").agg(
        F.sum("bytes").alias("slot_bytes"),
        F.count("*").alias("docs"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    prefixes = F.expr(
        f"transform(sequence(0, {depth - start_depth}), up -> shiftright(slot, up))"
    )
    candidates = slots.withColumn("bucket", F.explode(prefixes))
    buckets = candidates.groupBy("bucket").agg(
        F.expr(f"sum(slot_bytes) <= {max_bytes} OR min(low) = max(high)").alias(
            "final"
        ),
        F.expr(f"sum(slot_bytes) > {max_bytes} AND sum(docs) > 1").alias("overflows"),
    )
    shallowest_bucket = F.min(F.when(F.col("final"), F.struct("bucket", "overflows")))
    return (
        join_lookup(candidates, buckets, ["bucket"])
        .groupBy("slot", "slot_bytes")
        .agg(shallowest_bucket.alias("first"))
        .select("slot", "slot_bytes", "first.*")
    )


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth)

"""Best-fit packing of documents into training sequences, planned from a length histogram.

The planner only needs one count per length, so its runtime and plan size depend on the sequence
capacity rather than the corpus size. Chunks are then joined to their slots by length and rank.
Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.llm.blocks import map_texts
from bankstrata.llm.bpe import INDEX_BYTES, Vocabulary
from bankstrata.sources.literals import create_literal_df
from bankstrata.sources.scratch import materialize

SEQUENCE_CAPACITY = 2048
EOS_TOKEN_ID = 0
TOKEN_ID_BYTES = 4


class SequenceGroup(NamedTuple):
    """`count` consecutive sequences starting at id `first`, each with `free` unused positions."""

    free: int
    first: int
    count: int


class SlotRange(NamedTuple):
    """Slots for chunks of a given `length` with ranks in `[first_rank, end_rank)`.

    The chunks fill consecutive sequences, `per_sequence` in each, contiguously from `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into chunks only if longer than `capacity`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start`, `length` and the chunk's `ids` as
    little-endian unsigned 32-bit integers. A null or empty text yields one chunk containing
    `end_id`. Every input row is chunked independently, even if its id is null or duplicated.
    """
    eos_bytes = end_id.to_bytes(TOKEN_ID_BYTES, "little")
    chunk_bytes = capacity * TOKEN_ID_BYTES

    def chunk_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = vocabulary.encode(texts)
        ids = encoded.values.to_numpy().astype("<u4")
        offsets = encoded.offsets.to_pylist()
        serialized_docs = (
            ids[start:stop].tobytes() + eos_bytes
            for start, stop in zip(offsets, offsets[1:])
        )
        chunks = [
            [doc[i : i + chunk_bytes] for i in range(0, len(doc), chunk_bytes)]
            for doc in serialized_docs
        ]
        return [pa.array(chunks, pa.list_(pa.binary()))]

    return (
        map_texts(docs, chunk_batch, "pieces array<binary>", INDEX_BYTES)
        .select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            (F.octet_length("ids") / TOKEN_ID_BYTES).cast("long").alias("length"),
            "ids",
        )
    )


def pack(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each `(doc_id, piece, length)` row.

    Uses best-fit decreasing bin packing and numbers the sequences consecutively from 0. Other
    columns are preserved, but existing `sequence_id` and `offset` columns are replaced. Duplicate
    rows each get their own slot, and empty input yields empty output. Rows whose length is null or
    outside `[1, capacity]` are returned with a null `sequence_id` and `offset`.
    """
    spark = chunks.sparkSession
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted_chunks = materialize(
        chunks.select(
            F.struct("*").alias("row"),
            F.expr(f"bigint(if(length BETWEEN 1 AND {capacity}, length, 0))").alias(
                "length"
            ),
            F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_salts)).alias("salt"),
        )
    )
    counts = materialize(salted_chunks.groupBy("length", "salt").count())
    histogram = dict(
        counts.filter("length > 0").groupBy("length").sum("count").collect()
    )
    slots = create_literal_df(
        spark,
        (slot_range._asdict() for slot_range in plan_slots(histogram, capacity)),
        ", ".join(f"{name} long" for name in SlotRange._fields),
    ).withColumnRenamed("length", "slot_length")
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    passthrough_cols = [
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return (
        _rank_within_length(salted_chunks, counts)
        .join(F.broadcast(slots), join_condition, "left")
        .select(
            *(F.col("row")[name].alias(name) for name in passthrough_cols),
            F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ordered `ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Run best-fit decreasing on a length histogram, grouping identically filled sequences.

    Each length adds at most two sequence groups, and a group holds fewer than
    `sqrt(2 * capacity)` distinct lengths, so the plan size is bounded regardless of the counts.
    """
    groups_by_free = [SequenceGroup(capacity, 0, sum(histogram.values()))]
    for length, num_chunks in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < num_chunks:
            free, first, count = groups_by_free.pop(
                bisect_left(groups_by_free, (length,))
            )
            per_sequence = min(free // length, num_chunks - rank)
            num_filled = min(count, (num_chunks - rank) // per_sequence)
            yield SlotRange(
                length,
                rank,
                rank + num_filled * per_sequence,
                first,
                per_sequence,
                capacity - free,
            )
            rank += num_filled * per_sequence
            insort(
                groups_by_free,
                SequenceGroup(free - per_sequence * length, first, num_filled),
            )
            if num_filled < count:
                insort(
                    groups_by_free,
                    SequenceGroup(free, first + num_filled, count - num_filled),
                )


def _rank_within_length(salted_chunks: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length, using salts to avoid skew on common lengths."""
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    rank_offsets = counts.select(
        "length", "salt", (running_total - F.col("count")).alias("before")
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    # A sort-merge join shares the shuffle that the ranking window already requires.
    return salted_chunks.join(
        rank_offsets.hint("merge"), ["length", "salt"]
    ).withColumn("rank", F.col("before") + F.row_number().over(salt_window) - 1)

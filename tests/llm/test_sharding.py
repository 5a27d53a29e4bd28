"""Tests for sharding by extendible hashing, against a reference that splits buckets one bit at a time."""

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from bankstrata.llm.queries import document_shards
from bankstrata.llm.sharding import (
    assign_shards,
    build_shard_manifest,
    text_bytes,
    write_shards,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.shuffles import get_physical_plan


def assign_shards_reference(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    """Map each document ID to its shard, given `(doc_id, hash, bytes)` rows."""
    if len(rows) == 1 or sum(size for _, _, size in rows) <= max_bytes:
        return {doc_id: f"s{prefix}" for doc_id, _, _ in rows}
    buckets = (
        [row for row in rows if row[1] >> (63 - len(prefix)) & 1 == bit]
        for bit in (0, 1)
    )
    low, high = (
        assign_shards_reference(bucket, max_bytes, prefix + bit)
        for bucket, bit in zip(buckets, "01")
    )
    return low | high


def test_splits_only_buckets_exceeding_size_limit(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n % 40) for n in range(300))]
    docs_df = documents(spark, enumerate(texts))
    hashed_rows = docs_df.select(
        "doc_id", F.xxhash64("doc_id", "text"), text_bytes()
    ).collect()
    sharded_df = assign_shards(
        with_clashing_columns(docs_df).withColumn("shard", F.lit(0)), 4_000
    )
    assert dict(
        collect_sorted_rows(sharded_df, "doc_id", "shard")
    ) == assign_shards_reference(hashed_rows, 4_000)
    assert sharded_df.columns == [*with_clashing_columns(docs_df).columns, "shard"]
    assert "Python" not in get_physical_plan(sharded_df)


def test_shard_at_exact_size_limit_is_not_split(spark):
    docs_df = documents(spark, [(1, "éé"), (None, "abcd"), (3, None)])
    assert set(collect_sorted_rows(assign_shards(docs_df, 8), "shard")) == {("s",)}


def test_duplicate_rows_exceeding_size_limit_use_overflow_shards(spark):
    docs_df = documents(
        spark, [(1, "x" * 10)] * 25 + [(n, "y" * 10) for n in range(2, 50)]
    )
    assignments = collect_sorted_rows(assign_shards(docs_df, 100), "doc_id", "shard")
    assert (
        len(assignments) == 73
        and max(Counter(shard for _, shard in assignments).values()) == 10
    )
    primary_shard = assignments[0][1]
    rows_per_shard = Counter(shard for doc_id, shard in assignments if doc_id == 1)
    assert rows_per_shard == {
        primary_shard: 10,
        f"{primary_shard}-1": 10,
        f"{primary_shard}-2": 5,
    }


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs_df = documents(spark, [(n, generate_text(n % 3, 20)) for n in range(200)])
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 3_000)
    assert collect_sorted_rows(written_df, "doc_id", "text") == collect_sorted_rows(
        docs_df
    )
    for shard, depth, _, size in collect_sorted_rows(build_shard_manifest(written_df)):
        assert (
            len(list(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))) == 1
        )
        assert size <= 3_000 and depth == len(shard) - 1
    assert write_shards(docs_df.limit(0), str(tmp_path / "none")).collect() == []


def test_assigns_shard_to_every_corpus_document(spark, corpus, corpus_texts):
    sizes = {
        doc_id: len((text or "").encode()) for doc_id, text in corpus_texts.items()
    }
    manifest_row = ("s", 0, len(sizes), sum(sizes.values()))
    expected = [(*row, *manifest_row) for row in sorted(sizes.items())]
    assert collect_sorted_rows(document_shards(spark, corpus)) == expected

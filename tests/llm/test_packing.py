"""Tests for document chunking and sequence packing."""

import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankstrata.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack,
    plan_slots,
)
from bankstrata.llm.queries import packed_pieces
from tests.build import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, with_clashing_columns
from tests.shuffles import measure_max_partition_share


def pack_best_fit_reference(lengths: list[int], capacity: int) -> list[int]:
    token_counts: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (count for count in token_counts if count + length <= capacity),
            default=None,
        )
        if best_fit is None:
            token_counts.append(length)
        else:
            token_counts[token_counts.index(best_fit)] += length
    return sorted(token_counts)


def count_tokens_per_sequence(placements) -> list[int]:
    """Return sorted token counts per sequence from `(sequence_id, offset, length)` rows, asserting no gaps."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return sorted(token_counts.values())


def serialize_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            run.first_sequence + i // run.per_sequence,
            run.first_offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_slots(histogram, 24)
        for i in range(run.end_rank - run.first_rank)
    ]
    assert count_tokens_per_sequence(placements) == pack_best_fit_reference(
        list(Counter(histogram).elements()), 24
    )


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // (length + 300) for length in range(1, 2049)}
    assert len(list(plan_slots(histogram, 2048))) < 20_000


def test_splits_only_texts_exceeding_capacity(spark, vocabulary, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 3),
        (4, "a " * 4),
        (5, "a " * 8),
        (5, ""),
        (None, "a"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    chunks_df = tokenize_and_chunk(docs_df, vocabulary, capacity=4, end_id=9)
    (a_id,) = tokenizer.encode("a").ids
    assert collect_sorted_rows(chunks_df) == [
        (
            doc_id,
            chunk_index,
            4 * chunk_index,
            len(token_ids),
            serialize_token_ids(token_ids),
        )
        for doc_id, chunk_index, token_ids in [
            (1, 0, [9]),
            (2, 0, [9]),
            (3, 0, [a_id, a_id, a_id, 9]),
            (4, 0, [a_id] * 4),
            (4, 1, [9]),
            (5, 0, [9]),
            (5, 0, [a_id] * 4),
            (5, 1, [a_id] * 4),
            (5, 2, [9]),
            (None, 0, [a_id, 9]),
        ]
    ]


def test_duplicate_rows_get_separate_slots_and_invalid_lengths_get_none(spark):
    rows = [(1, 0, 3, "old")] * 3 + [
        (None, 0, 1, "old"),
        (2, 0, None, "old"),
        (3, 0, 8, "old"),
    ]
    schema = "doc_id long, piece int, length int, offset string"
    chunks_df = with_clashing_columns(make_df(spark, schema, rows))
    packed_df = pack(chunks_df, capacity=7)
    assert collect_sorted_rows(packed_df, "sequence_id", "offset", "length") == [
        (0, 0, 3),
        (0, 3, 3),
        (0, 6, 1),
        (1, 0, 3),
        (None, None, 8),
        (None, None, None),
    ]
    assert set(packed_df.columns) == {*chunks_df.columns, "sequence_id"}
    assert pack(chunks_df.limit(0)).collect() == []


def test_assembled_sequences_contain_chunks_in_offset_order(spark):
    rows = [
        (n, 0, len(token_ids), serialize_token_ids(token_ids))
        for n, token_ids in enumerate([[1], [2, 3, 4], [5, 6]])
    ]
    packed_df = pack(
        make_df(spark, "doc_id long, piece int, length long, ids binary", rows), 4
    )
    assert sorted(map(tuple, assemble_sequences(packed_df).collect())) == [
        (0, serialize_token_ids([2, 3, 4, 1]), [1, 0], [0, 3]),
        (1, serialize_token_ids([5, 6]), [2], [0]),
    ]


def test_frequent_chunk_length_does_not_cause_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    length = F.expr("if(doc_id % 3 = 0, 2048, 1 + doc_id % 2047)")
    chunks_df = (
        session.range(60_000)
        .toDF("doc_id")
        .withColumns({"piece": F.lit(0), "length": length})
    )
    assert 0 < measure_max_partition_share(pack(chunks_df)) < 0.1


def test_corpus_packing_preserves_tokens_and_matches_best_fit(
    spark, corpus, corpus_texts, tokenizer
):
    packed_rows = packed_pieces(spark, corpus).collect()
    expected = []
    for doc_id, text in sorted(corpus_texts.items()):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(serialize_token_ids(chunk)),
                )
            )
    assert sorted(row[:5] for row in packed_rows) == expected
    token_counts = count_tokens_per_sequence(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert token_counts == pack_best_fit_reference(
        [row.length for row in packed_rows], 2048
    )

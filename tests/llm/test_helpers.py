"""Tests for block processing, array expressions and document selection by ID."""

from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bankstrata.llm.arrays import running, running_sum, substrings
from bankstrata.llm.blocks import (
    BATCH_BYTES,
    BATCH_SETTING,
    ROW_OVERHEAD_BYTES,
    split_into_blocks,
    map_texts,
    split_words,
)
from bankstrata.llm.selection import select_retained_documents
from tests.build import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, with_clashing_columns


def test_blocks_preserve_rows_and_exceed_limit_by_at_most_one_row():
    sizes = pa.array([0] * 100 + [50_000] + [700] * 100)
    blocks = [block.to_pylist() for block in split_into_blocks(sizes, sizes, 5_000)]
    assert sum(blocks, []) == sizes.to_pylist()
    assert all(
        sum(size + ROW_OVERHEAD_BYTES for size in block[1:]) <= 5_000
        for block in blocks
    )


def test_splits_words_on_ascii_whitespace_only():
    texts = ["skipped", " a\tb\x0b\x0ca \r\n", "", " ", "a\xa0b\x1cc"]
    words = split_words(pa.array(texts)[1:])
    decoded_words = words.concatenate(
        pa.array([[word] for word in words.vocabulary.to_pylist()])
    )
    assert decoded_words.to_pylist() == [["a", "b", "a"], [], [], ["a\xa0b\x1cc"]]


def test_map_texts_replaces_nulls_and_invalid_utf8(spark):
    docs_df = spark.sql(
        "SELECT * FROM VALUES (1, string(X'61FF')), (2, NULL) AS docs(doc_id, text)"
    )
    assert collect_sorted_rows(
        map_texts(docs_df, lambda texts: [texts], "seen string")
    ) == [(1, "a�"), (2, "")]


def test_running_sum_and_max_across_array_lengths(spark):
    arrays = [[(7 * n) % 11 for n in range(length)] for length in range(20)]
    result_df = make_df(spark, "values array<int>", zip(arrays)).select(
        running_sum(F.col("values")), running(F.col("values"), F.greatest)
    )
    expected = [
        (list(accumulate(values)), list(accumulate(values, max))) for values in arrays
    ]
    assert list(map(tuple, result_df.collect())) == expected


def test_substrings_use_code_point_offsets(spark):
    spans = F.expr("array(struct(1 AS start, 3 AS end), struct(4 AS start, 4 AS end))")
    result_df = spark.range(1).select(substrings(F.lit("😀\ufeff😀b"), spans))
    assert result_df.first()[0] == ["\ufeff😀", ""]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_retains_one_row_per_id_and_text_with_or_without_broadcast(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("bankstrata.llm.selection.BROADCAST_IDS", broadcast_ids)
    rows = [(1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d"), (None, "e")]
    decisions_df = make_df(
        spark, "doc_id long, kept boolean", [(n, n != 2) for n, _ in rows]
    )
    docs_df = with_clashing_columns(documents(spark, rows))
    retained_df = select_retained_documents(docs_df, decisions_df)
    assert retained_df.columns == docs_df.columns
    assert collect_sorted_rows(retained_df, "doc_id", "text") == [
        (1, "a"),
        (3, "c"),
        (None, "d"),
        (None, "e"),
    ]


@pytest.mark.parametrize("own_limit", [None, 1 << 20])
def test_map_texts_limits_batch_bytes_without_truncating_texts(spark, own_limit):
    def measure_batch(texts: pa.Array) -> list[pa.Array]:
        lengths = [len(text) for text in texts.to_pylist()]
        return [pa.array(lengths), pa.array([sum(lengths[:-1])] * len(texts))]

    session = spark.newSession()
    oversized_length = BATCH_BYTES + 1
    if own_limit:
        session.conf.set(BATCH_SETTING, own_limit)
    docs_df = session.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", f"repeat('a', if(id = 199, {oversized_length}, 100000)) AS text"
    )
    actual = collect_sorted_rows(
        map_texts(
            docs_df, measure_batch, "size long, before_last long", block_bytes=1 << 30
        )
    )
    assert [size for _, size, _ in actual] == [100_000] * 199 + [oversized_length]
    assert max(bytes_before_last for _, _, bytes_before_last in actual) <= (
        own_limit or BATCH_BYTES
    )

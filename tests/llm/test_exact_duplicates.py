"""Tests for exact deduplication using the digest index."""

from hashlib import sha256

import pytest

from bankstrata.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from bankstrata.llm.queries import exact_copies
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import run_reference_sql, documents, with_clashing_columns
from tests.shuffles import get_physical_plan

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path) -> DigestIndex:
    return DigestIndex(spark, str(tmp_path / "the team's index"), buckets=4)


def test_only_ascii_case_is_ignored_and_null_equals_empty(spark, index):
    long_text = "word " * 50_000
    texts = ["Abc", "aBC", "abc ", "É", "é", None, "", long_text + "a", long_text + "b"]
    decisions_df = index.add(with_clashing_columns(documents(spark, enumerate(texts))))
    actual = collect_sorted_rows(decisions_df, "doc_id", "keep_id", "digest")
    assert [keep_id for _, keep_id, _ in actual] == [1, 1, 2, 3, 4, 6, 6, 7, 8]
    assert actual[0][2] == sha256(b"abc").digest()


def test_index_persists_across_sessions_and_add_is_idempotent(spark, index, tmp_path):
    index.add(documents(spark, [(1, "old")]))
    session = spark.newSession()
    reopened = DigestIndex(session, f"file://{tmp_path}/the team's index", buckets=99)
    for _ in range(2):
        decisions_df = reopened.add(
            documents(session, [(2, "OLD"), (3, "new"), (4, "new")])
        )
        assert collect_sorted_rows(decisions_df, *DECISION_COLUMNS) == [
            (2, 1, 1, False),
            (3, 4, 2, False),
            (4, 4, 2, True),
        ]
    assert reopened.buckets == 4 and collect_sorted_rows(index.read(), "keep_id") == [
        (1,),
        (4,),
    ]


def test_anti_join_does_not_shuffle_bucketed_index(spark, index):
    index.add(documents(spark, [(n, str(n)) for n in range(50)]))
    batch_df = spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    plan = get_physical_plan(index.unseen(batch_df))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and len(index.read().inputFiles()) == 4


def test_deduplicates_rows_and_preserves_null_ids(spark, index):
    rows = [(1, "a"), (1, "a"), (None, "b"), (2, "c"), (3, "C")]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df, index)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a"),
        (3, "C"),
        (None, "b"),
    ]


def test_empty_batch_leaves_index_empty(spark, index):
    assert index.add(documents(spark, [])).collect() == [] and index.read().isEmpty()


def test_corpus_deduplication_matches_reference_sql(spark, corpus):
    assert_same_rows(
        exact_copies(spark, corpus),
        run_reference_sql(corpus, "exact_copies", "documents"),
    )

"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankstrata.llm import near_duplicates
from bankstrata.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from bankstrata.llm.queries import near_copies
from bankstrata.llm.shingles import (
    compute_match_threshold,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    cluster_brute_force,
    generate_text,
    compute_reference_shingles,
    with_clashing_columns,
)
from tests.shuffles import list_scratch_tables


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.text("aAbÉé \n\xa0", max_size=40), st.text("aAbÉé \n\xa0", max_size=40))
def test_shingle_hashing_preserves_set_sizes_and_overlap(text, suffix):
    hashed_a, hashed_b = compute_shingle_sets(pa.array([text, text + suffix]), 5)
    reference_a = compute_reference_shingles(text)
    reference_b = compute_reference_shingles(text + suffix)
    assert (len(hashed_a), len(hashed_b)) == (len(reference_a), len(reference_b))
    assert len(np.intersect1d(hashed_a, hashed_b)) == len(reference_a & reference_b)


def test_minhash_collisions_at_similarity_threshold_are_binomial_and_meet_match_threshold():
    texts = [
        make_numbered_words(f"p{n}w", 0, num_words)
        for n in range(3_000)
        for num_words in (34, 44)
    ]
    signatures = compute_minhash_signatures(
        compute_shingle_sets(pa.array(texts), 5), 64
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(48, abs=0.3)
    assert collisions.var() == pytest.approx(12, rel=0.15)
    assert collisions.min() >= compute_match_threshold(64, 0.75, 1e-5) == 32


def test_grouping_handles_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    long_text = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("One two", "one  TWO\n", "one two three"),
        *(make_numbered_words("at", 0, num_words) for num_words in (304, 404)),
        *(make_numbered_words("below", 0, num_words) for num_words in (303, 404)),
        *(
            make_numbered_words("chain", start, start + 104)
            for start in range(0, 200, 10)
        ),
        *(
            long_text,
            f"{long_text} {generate_text(2, 9_000)}",
            f"{long_text} {generate_text(3, 20_000)}",
        ),
    ]
    texts_by_id = {(7 * i) % 101 - 50: text for i, text in enumerate(texts)}
    docs_df = with_clashing_columns(documents(spark, texts_by_id.items()))
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df)
    ) == cluster_brute_force(texts_by_id)


def test_finds_all_matches_across_small_cells(spark):
    edited_texts = [
        apply_random_edits(generate_text(1, 150), seed, 1 + seed % 6)
        for seed in range(120)
    ]
    template = generate_text(2, 60)
    paired_texts = [
        f"{template} {generate_text(seed // 2 + 10, 16)} end{seed}"
        for seed in range(120)
    ]
    texts_by_id = dict(enumerate(edited_texts + paired_texts))
    groups_df = find_near_duplicate_groups(
        documents(spark, texts_by_id.items()), cell_shingles=2_000
    )
    expected = cluster_brute_force(texts_by_id)
    assert (
        collect_sorted_rows(groups_df) == expected
        and 60 < sum(kept for *_, kept in expected) < 120
    )


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record the number of cross-cell comparisons planned at each step."""
    counts, original_fn = [], near_duplicates._visits

    def spy(*args):
        comparisons_df = original_fn(*args)
        counts.append(comparisons_df.count())
        return comparisons_df

    monkeypatch.setattr(near_duplicates, "_visits", spy)
    return counts


def test_templated_pages_below_threshold_skip_cross_cell_comparisons(spark, visits):
    template = generate_text(1, 200)
    pages = [
        (n, f"{template} {make_numbered_words(f'page{n}w', 0, 40)}")
        for n in range(1_000)
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, pages), cell_shingles=20_000
    )
    assert groups_df.filter("kept").count() == 1_000 and sum(visits) == 0


def test_large_group_needs_few_cross_cell_comparisons(spark, visits):
    original_text = generate_text(1, 200)
    docs_df = documents(
        spark, [(n, apply_random_edits(original_text, n, 2)) for n in range(3_000)]
    )
    groups_df = find_near_duplicate_groups(docs_df, cell_shingles=50_000)
    assert collect_sorted_rows(groups_df.groupBy("component_id").count()) == [
        (0, 3_000)
    ]
    assert len(visits) == 1 and visits[0] < 3_000


def test_skips_shingle_counting_for_groups_that_fit_in_one_cell(spark, monkeypatch):
    counts = []
    original_fn = near_duplicates._within_reach

    def spy(unresolved_df, cross_cell_df, threshold):
        counts.append(cross_cell_df.count())
        return original_fn(unresolved_df, cross_cell_df, threshold)

    monkeypatch.setattr(near_duplicates, "_within_reach", spy)
    texts_by_id = {
        n: apply_random_edits(generate_text(n // 2, 200), n, 1) for n in range(40)
    }
    groups_df = find_near_duplicate_groups(documents(spark, texts_by_id.items()))
    assert collect_sorted_rows(groups_df) == cluster_brute_force(
        texts_by_id
    ) and counts == [0]


def test_deduplicates_rows_and_preserves_null_ids(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (4, text_a),
        (4, text_a),
        (9, apply_random_edits(text_a, 1, 1)),
        (None, text_b),
        (7, None),
        (8, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(4,), (7,), (8,), (None,)]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_corpus_groups_match_brute_force(spark, corpus, corpus_texts):
    assert collect_sorted_rows(near_copies(spark, corpus)) == cluster_brute_force(
        corpus_texts
    )


def test_deletes_posting_and_shingle_scratch_tables_after_grouping(spark):
    texts = [make_numbered_words("w", 0, 60), make_numbered_words("w", 0, 61)]
    existing_tables = list_scratch_tables(spark)
    groups_df = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    remaining_columns = [
        spark.read.parquet(str(table)).columns
        for table in list_scratch_tables(spark) - existing_tables
    ]
    assert remaining_columns and not any(
        {"key", "shingles"} & set(columns) for columns in remaining_columns
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [(0, 0), (1, 0)]

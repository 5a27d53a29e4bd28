"""Tests for KD-trees and sharded vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from bankstrata.llm.kd_tree import KdTree, KDTreeSearcher
from bankstrata.llm.queries import nearest_embeddings
from bankstrata.llm.search import build_index, quantize, search_top_inner_products
from tests.build import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import run_reference_sql, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def search_brute_force(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        scores = {
            n: sum(x * y for x, y in zip(v, vectors[query_id]))
            for n, v in vectors.items()
        }
        top_k_ids = sorted(
            (n for n in scores if n != query_id), key=lambda n: (-scores[n], n)
        )[:k]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k_ids, start=1)
        ]
    return results


def build_searcher(ids: np.ndarray, points: np.ndarray) -> KDTreeSearcher:
    return KDTreeSearcher(
        KdTree.from_bytes(KdTree.build(ids, points, leaf_rows=16).to_bytes()), 10
    )


def test_bounding_boxes_prune_most_leaves_and_external_bound_prunes_more():
    points = np.random.default_rng(1).integers(-1000, 1000, (8192, 3))
    searcher = build_searcher(np.arange(8192), points)
    query = np.array([3, -2, 1])
    top_k = searcher.improve([], query, 10, None)
    baseline_leaf_scans = searcher.leaves_scanned
    assert top_k == sorted(zip(-points @ query, range(8192)))[:10]
    assert searcher.improve([], query, 10, None, bar=top_k[1]) == top_k[:2]
    assert searcher.leaves_scanned - baseline_leaf_scans < baseline_leaf_scans < 20


def test_duplicate_vectors_are_pruned_by_id():
    searcher = build_searcher(np.arange(4096)[::-1], np.full((4096, 4), 128))
    assert searcher.improve([], np.ones(4, int), 3, skip_id=1) == [
        (-512, 0),
        (-512, 2),
        (-512, 3),
    ]
    assert searcher.leaves_scanned == 1


@pytest.mark.parametrize("shard_rows", [4, 60, 1_000])
def test_sharding_and_block_processing_do_not_change_results(spark, shard_rows):
    tied_vectors = np.random.default_rng(2).integers(-2, 3, (300, 4)).tolist()
    vectors = dict(zip(range(-100, 200), tied_vectors))
    vectors_df = with_clashing_columns(make_df(spark, VECTORS_SCHEMA, vectors.items()))
    index_df = build_index(vectors_df, shard_rows, leaf_rows=4).repartition(3)
    result_df = search_top_inner_products(
        index_df, vectors_df.filter("vec_id % 7 = 0"), k=6, block_rows=16
    )
    assert collect_sorted_rows(result_df) == search_brute_force(
        vectors, [n for n in vectors if n % 7 == 0], 6
    )


def test_search_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [2**30 + 1, 1],
        2: [2**30 + 1, 2],
        3: [2**30 + 1, 3],
        4: [-1],
        5: [],
        6: [0, 1, 1],
    }
    excluded_rows = [(None, [9, 9]), (7, None), (8, [1, None]), (4, [5]), (4, [-1])]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [*valid_vectors.items(), *excluded_rows]
    )
    result_df = search_top_inner_products(build_index(vectors_df), vectors_df)
    assert collect_sorted_rows(result_df) == search_brute_force(
        valid_vectors, valid_vectors, 10
    )
    assert (
        search_top_inner_products(
            build_index(vectors_df.limit(0)), vectors_df
        ).collect()
        == []
    )
    assert (
        search_top_inner_products(
            build_index(vectors_df), vectors_df.limit(0)
        ).collect()
        == []
    )


def test_self_matches_can_be_included_and_scores_saturate(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [2**62]), (2, [-(2**62)])])
    result_df = search_top_inner_products(
        build_index(vectors_df), vectors_df.filter("vec_id = 1"), skip_own=False
    )
    assert collect_sorted_rows(result_df) == [(1, 1, 1, 2**63 - 1), (1, 2, 2, -(2**63))]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = make_df(
        spark, "v array<float>", [([0.5, -0.0001, None, math.nan, -math.inf],)]
    )
    assert vectors_df.select(quantize("v", 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
    ]


def test_corpus_search_matches_reference_sql(spark, corpus):
    expected = run_reference_sql(corpus, "nearest_embeddings", "embeddings")
    assert_same_rows(nearest_embeddings(spark, corpus), expected)

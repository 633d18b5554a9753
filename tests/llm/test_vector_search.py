"""Tests that compare KD-tree search with brute-force search."""

from __future__ import annotations

import math
from itertools import zip_longest

import numpy as np
import pytest

from martflow.llm import kdtree
from martflow.llm.vector_search import top_k
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_same_rows, create_dataframe


def brute_force_top_k(
    vectors, queries, k, metric="inner_product", skip_own_id=False
) -> list[tuple]:
    def score(left, right):
        pairs = zip_longest(left, right, fillvalue=0)
        return sum(
            x * y if metric == "inner_product" else -((x - y) ** 2) for x, y in pairs
        )

    results = []
    for query_id, query in queries:
        candidates = (row for row in vectors if not skip_own_id or row[0] != query_id)
        top_matches = sorted(
            (-score(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(top_matches, start=1)
        ]
    return results


def search(spark, vectors, queries, element_type, *args, **kwargs):
    return top_k(
        with_colliding_columns(
            create_dataframe(
                spark, vectors, f"vec_id bigint, embedding array<{element_type}>"
            )
        ),
        create_dataframe(
            spark, queries, f"query_id bigint, embedding array<{element_type}>"
        ),
        *args,
        **kwargs,
    )


@pytest.mark.parametrize("metric", kdtree.METRICS)
def test_sharded_search_matches_brute_force_with_ties_and_skew(spark, metric):
    points = np.random.default_rng(1).integers(-4, 5, (900, 4)).tolist()
    vectors = [
        (n - 300, [3, 3, -3, 3] if n % 3 == 0 else point)
        for n, point in enumerate(points)
    ]
    queries = vectors[::2]
    result = search(
        spark, vectors, queries, "int", 5, metric, skip_own_id=True, tile_values=800
    )
    assert_same_rows(
        result, brute_force_top_k(vectors, queries, 5, metric, skip_own_id=True)
    )


@pytest.mark.parametrize("name", kdtree.METRICS)
def test_bounding_boxes_and_score_thresholds_prune_most_comparisons(name):
    rng = np.random.default_rng(2)
    comparison_counts = []
    points = rng.normal(size=(20_000, 3))
    queries = rng.normal(size=(500, 3))
    metric = kdtree.METRICS[name]

    def count_and_score(query_batch, leaf):
        comparison_counts[-1] += len(query_batch) * len(leaf)
        return metric.scores(query_batch, leaf)

    tree = kdtree.KDTree(
        np.arange(len(points)), points, metric._replace(scores=count_and_score), 32
    )
    all_scores = metric.scores(queries, points)
    expected_ids = np.sort(np.argpartition(-all_scores, 3)[:, :3])
    kth_scores = np.take_along_axis(all_scores, expected_ids, axis=1).min(axis=1)
    for thresholds in (np.full(len(queries), -np.inf), kth_scores - 1e-9):
        comparison_counts.append(0)
        assert (np.sort(tree.search(queries, 3, thresholds)[1]) == expected_ids).all()
    assert comparison_counts[1] < comparison_counts[0] < 0.2 * all_scores.size


def test_handles_edge_case_rows(spark):
    valid = [
        (1, [1.5, -2.0]),
        (1, [1.5, -2.0]),
        (2, []),
        (3, [1.0]),
        (4, [0.5, 0.25, 8.0]),
    ]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    rows = valid + invalid
    assert_same_rows(
        search(spark, rows, rows, "float", 9), brute_force_top_k(valid, valid[1:], 9)
    )
    assert search(spark, invalid, valid, "float", 3).collect() == []


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    vectors = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**62, 0])]
    query = (0, [2**30 + 1, 1])
    expected = [
        (*row[:3], min(row[3], 2**63 - 1))
        for row in brute_force_top_k(vectors, [query], 3)
    ]
    assert_same_rows(search(spark, vectors, [query], "bigint", 3), expected)

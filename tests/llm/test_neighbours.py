from math import inf, nan

import numpy as np
import pytest

from airtally.llm import neighbours, queries
from airtally.llm.dimension_scan import DimensionScan
from airtally.llm.neighbours import VectorIndex
from tests.builders import collect_sorted_rows
from tests.llm.corpora import read_rows, with_conflicting_columns


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def check_against_brute_force(
    result, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Assert that scores are exact and sorted, then return recall@k. IDs are row indices."""
    scores = vectors @ vectors.T
    rows = collect_sorted_rows(result)
    hits = 0
    np.fill_diagonal(scores, -inf)
    for query_id in query_ids:
        query_rows = [row for row in rows if row[0] == query_id]
        ids = [row[2] for row in query_rows]
        actual_scores = [row[3] for row in query_rows]
        assert [row[1] for row in query_rows] == list(range(1, k + 1))
        assert actual_scores == pytest.approx(scores[query_id, ids], rel=1e-12)
        assert actual_scores == sorted(actual_scores, reverse=True)
        hits += len(set(ids) & set(np.argsort(-scores[query_id])[:k]))
    assert len(rows) == k * len(query_ids)
    return hits / len(rows)


def test_dimension_scan_false_negative_rate_is_bounded():
    rng = np.random.default_rng(0)
    scan = DimensionScan.draw(100, 16, 0.01, rng)
    query_vectors, candidates = np.split(
        rng.standard_normal((2100, 100)) * np.arange(100), [100]
    )
    scores = query_vectors @ candidates.T
    thresholds = np.sort(scores)[:, -20]
    pairs = scan.survivors(
        query_vectors,
        thresholds,
        scan.column_blocks(candidates),
        (candidates**2).sum(axis=1),
    )
    assert (scores[pairs] >= thresholds[pairs.query] - 1e-2).all()
    assert 0.95 * 2000 < len(pairs.query) < 2000
    assert scan.critical_shares[0] == pytest.approx(0.297, abs=0.01)


def test_search_probes_few_lists_for_clustered_vectors_with_varying_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 40)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((30, 40))[rng.integers(0, 30, 3000)]
    vectors = (vectors + 0.3 * rng.standard_normal((3000, 40))) * rng.uniform(
        1, 2, (3000, 1)
    )
    embeddings = make_embeddings(spark, list(enumerate(vectors.tolist())))
    result = VectorIndex.build(embeddings, sample_rows=1000).search(
        embeddings.where("vec_id < 300"), 10
    )
    assert check_against_brute_force(result, vectors, range(300), 10) >= 0.9
    assert result.first().probed_share < 0.3


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (3, [2.0, 0.0]),
        (4, [-1.0, 1.0]),
        (5, None),
    ]
    rows += [
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [nan]),
        (10, [-inf]),
        (None, [9.0]),
    ]
    embeddings = make_embeddings(spark, rows)
    index = VectorIndex.build(embeddings)
    result = index.search(embeddings.where("vec_id != 3 AND vec_id != 4"), 20)
    assert [row[:4] for row in collect_sorted_rows(result)] == [
        *((1, 1, 2, 2.0), (1, 2, 2, 2.0), (1, 3, 3, 2.0), (1, 4, 4, -1.0)),
        *((2, 1, 3, 4.0), (2, 2, 1, 2.0), (2, 3, 4, -2.0)),
    ]
    assert index.search(embeddings.limit(0), 3).isEmpty()
    assert VectorIndex.build(embeddings.limit(0)).search(embeddings, 3).isEmpty()


def test_duplicate_vectors_break_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 40)
    embeddings = make_embeddings(
        spark, [(n, [0.1 * d for d in range(40)]) for n in range(300)]
    )
    result = VectorIndex.build(embeddings).search(
        embeddings.where("vec_id IN (1, 200)"), 3
    )
    assert [row[2] for row in collect_sorted_rows(result)] == [0, 2, 3, 0, 1, 2]


def test_returns_k_neighbours_when_cluster_is_smaller_than_k(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack([-np.eye(8)[[0, 0]], np.repeat(np.eye(8)[1:4], 300, axis=0)])
    vectors *= rng.integers(1, 3, (len(vectors), 1))
    embeddings = make_embeddings(spark, list(enumerate(vectors.tolist())))
    result = VectorIndex.build(embeddings).search(embeddings, 5, exact_queries=100)
    assert result.first().probed_share == 0.25 and result.count() == 5 * len(vectors)


def test_nearest_neighbours_query_meets_recall_target(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    result = queries.nearest_neighbours(spark, sample_dir)
    assert (
        check_against_brute_force(result, vectors, range(0, len(rows), 20), 20) >= 0.9
    )

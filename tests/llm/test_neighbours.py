"""Tests comparing the nearest-neighbour index with brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from gradeflow.llm import top_products
from gradeflow.llm.centroids import CentroidGraph, lift_queries, lift_vectors
from gradeflow.llm.neighbours import build_index, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def create_embeddings_df(spark, matrix: np.ndarray):
    return spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA).cache()


def brute_force(matrix: np.ndarray, query_id: int, k: int) -> list[tuple]:
    scores = (matrix.astype(float) * matrix[query_id]).cumsum(axis=1)[:, -1]
    top_ids = [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(top_ids, start=1)
    ]


def generate_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(30, 16))[
        rng.integers(0, 30, n_rows)
    ] + 0.6 * rng.normal(size=(n_rows, 16))
    return (directions * rng.uniform(0.5, 2, (n_rows, 1))).astype(np.float32)


def test_recall_on_vectors_with_varying_norms(spark):
    matrix = generate_clustered_vectors(4000)
    vectors = create_embeddings_df(spark, matrix)
    results = nearest_neighbours(
        vectors, vectors.filter("vec_id % 4 = 0"), 10
    ).collect()
    exact = {
        (query_id, *hit[2:])
        for query_id in range(0, 4000, 4)
        for hit in brute_force(matrix, query_id, 10)
    }
    assert (
        len(results)
        == len({(row.query_id, row.vec_id) for row in results})
        == len(exact)
    )
    assert sum(
        (row.query_id, row.vec_id, row.score) in exact for row in results
    ) >= 0.92 * len(exact)


def test_unclustered_vectors_need_fewer_dot_products_than_brute_force(spark):
    matrix = np.random.default_rng(1).normal(size=(4000, 64)).astype(np.float32)
    vectors = create_embeddings_df(spark, matrix)
    index = build_index(vectors)
    pruning = index.calibrate(vectors.filter("vec_id % 20 = 0"), 20, 0.96)
    held_out_ids = range(1, 4000, 20)
    results = index.search(
        vectors.filter("vec_id % 20 = 1"), 20, pruning.ratio
    ).collect()
    exact = {
        (query_id, hit[2])
        for query_id in held_out_ids
        for hit in brute_force(matrix, query_id, 20)
    }
    assert sum((row.query_id, row.vec_id) in exact for row in results) >= 0.9 * len(
        exact
    )
    probed = (
        index.graph.probe(point, pruning.ratio, index.home_sizes, 21)
        for point in lift_queries(matrix[held_out_ids])
    )
    scan_fraction = sum(index.sizes[list_ids].sum() for list_ids in probed) / (
        len(held_out_ids) * len(matrix)
    )
    assert (
        scan_fraction == pytest.approx(pruning.work, abs=0.05) and scan_fraction < 0.9
    )


def test_tiled_search_is_exact_with_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr(top_products, "MERGE_FAN_IN", 4)
    matrix = generate_clustered_vectors(300)
    matrix[::3] = 3 * matrix[0]
    vectors = create_embeddings_df(spark, matrix)
    index = build_index(vectors)
    assert index.home_sizes.sum() == 300 < index.sizes.sum()
    results = index.search(
        vectors.filter("vec_id % 10 = 0"), 5, math.inf, part_size=16, max_queries=12
    )
    assert sorted(results.collect()) == [
        row
        for query_id in range(0, 300, 10)
        for row in brute_force(matrix, query_id, 5)
    ]


def test_pruned_search_is_independent_of_shard_and_block_sizes(spark):
    matrix = generate_clustered_vectors(600)
    vectors = create_embeddings_df(spark, matrix)
    index = build_index(vectors)
    queries = vectors.filter("vec_id % 10 = 0")
    baseline = sorted(index.search(queries, 20, 1.0).collect())
    assert baseline != [
        row
        for query_id in range(0, 600, 10)
        for row in brute_force(matrix, query_id, 20)
    ]
    assert len(baseline) == 60 * 20
    assert (
        sorted(index.search(queries, 20, 1.0, part_size=150, max_queries=7).collect())
        == baseline
    )


def test_top_hits_only_include_vectors_sharing_an_inverted_list_with_query(monkeypatch):
    monkeypatch.setattr(top_products, "_QUERIES_AT_ONCE", 5)
    monkeypatch.setattr(top_products, "_VECTORS_AT_ONCE", 17)
    rng = np.random.default_rng(0)
    # Small integers produce many duplicate vectors and tied scores.
    matrix = rng.integers(-1, 2, (400, 3)).astype(np.float32)
    list_ids = [
        rng.choice(8, rng.integers(1, 4), replace=False).tolist() for _ in matrix
    ]
    block = pa.table(
        {"vec_id": range(400), "embedding": matrix.tolist(), "lists": list_ids}
    )
    results = top_products.find_top_hits(
        block[:40], block.take(rng.permutation(400)), 6, 0
    )
    for query_id, hits in enumerate(results["hits"].to_pylist()):
        ranked = [
            row[2]
            for row in brute_force(matrix, query_id, 400)
            if set(list_ids[row[2]]) & set(list_ids[query_id])
        ]
        assert [hit["vec_id"] for hit in hits] == ranked[:6]


def test_inverted_lists_are_balanced_and_probe_finds_lists_within_distance_ratio():
    matrix = generate_clustered_vectors(6000).astype(float)
    points = lift_vectors(matrix, np.linalg.norm(matrix, axis=1).max())
    graph = CentroidGraph.fit(points, 120)
    sizes = np.bincount(graph.assign(points, 1, 1.0)[0], minlength=120)
    assert sizes.max() < 3 * sizes.mean()
    n_matches = 0
    for point in lift_queries(matrix[:100]):
        distances = np.linalg.norm(graph.centroids - point, axis=1)
        n_matches += set(graph.probe(point, 1.1, sizes, 0)) == set(
            np.flatnonzero(distances <= 1.1 * distances.min())
        )
    assert n_matches >= 95


def test_search_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = spark.createDataFrame(
        rows + list(enumerate(invalid, start=10)), SCHEMA
    ).selectExpr("*", "7 AS lists")
    results = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id > 9"), 20
    )
    assert sorted(map(tuple, results.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 0), (1, 1), (2, 0)])
def test_returns_empty_result_without_queries_or_neighbours(
    spark, n_vectors, n_queries
):
    vectors = create_embeddings_df(spark, generate_clustered_vectors(n_vectors))
    results = nearest_neighbours(vectors, vectors.limit(n_queries), 3)
    assert results.isEmpty()
    assert (
        results.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )

"""Tests comparing collision-counting LSH nearest-neighbour search with exhaustive search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm.collision_index import CollisionIndex, LshConfig
from meterflow.llm.neighbours import find_nearest_neighbours
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.llm.brute_force import nearest
from tests.llm.samples import get_physical_plan, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def make_vectors(kind: str, count: int = 3000) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((count, 64))
    return {
        "sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "tiny clusters": 1e-6 * (noise[rng.integers(0, 30, count)] + 0.2 * noise),
        "huge plane": 1e9 * noise[:, :2],
        "wide": noise[:, :12] @ rng.standard_normal((12, 300)),
    }[kind]


@pytest.mark.parametrize("kind", ["sphere", "tiny clusters", "huge plane", "wide"])
def test_index_has_high_recall_and_verifies_few_candidates(kind):
    vectors = make_vectors(kind)
    ids = np.arange(len(vectors))
    index = CollisionIndex(ids, vectors, LshConfig())
    results = index.search(ids[:40], vectors[:40], 10)
    hits = [
        neighbour_id in result_ids
        for query_id, (result_ids, _) in enumerate(results)
        for _, _, neighbour_id, _ in nearest(ids, vectors, query_id)
    ]
    assert np.mean(hits) >= 0.95
    assert index.verified < 0.25 * 40 * len(vectors)


def test_search_covers_all_shards_and_query_blocks(spark):
    vectors = make_vectors("sphere", 1500).astype(np.float32)
    ids = np.arange(len(vectors))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": list(vectors)})
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), shard_rows=400, block_rows=8
    )
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)

    scores = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in to_sorted_rows(result_df)
    }
    expected = [
        row for query_id in ids[::50] for row in nearest(ids, vectors, query_id)
    ]
    hits = [
        math.isclose(scores.get((q, neighbour_id), -1), d, rel_tol=1e-12)
        for q, _, neighbour_id, d in expected
    ]
    assert len(scores) == len(expected) and np.mean(hits) >= 0.95


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = spark.createDataFrame(
        [(n, [0.1, 0.7, float(n >= 300)]) for n in range(400)], SCHEMA
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), count=3, shard_rows=100
    )
    assert_rows_equal(result_df, [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)])


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (2, [1.0, 2.0]),
        (2, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "shard", "rank", "score"
    )
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id >= 10 OR vec_id IS NULL")
    assert_rows_equal(
        find_nearest_neighbours(vectors_df, queries_df),
        [(0, 1, 2, 2.0), (0, 2, 1, 5.0)],
    )
    assert find_nearest_neighbours(vectors_df.limit(0), queries_df).count() == 0
    assert find_nearest_neighbours(vectors_df, queries_df.limit(0)).count() == 0

"""Tests for nearest-neighbour search over learned partitions against brute-force search."""

import math

import numpy as np
import pytest

from airlattice.llm.neighbours import PartitionIndex
from airlattice.llm.router import balanced_parts
from tests.comparing import assert_rows, to_tuples
from tests.llm.corpora import with_conflicting_columns
from tests.samples import make_frame


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_frame(spark, "vec_id long, embedding array<float>", rows)
    )


def exact_neighbours(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        candidate_ids = vectors.keys() - {query_id}
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in candidate_ids
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbours += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return neighbours


def recall(retrieved: list[tuple], exact: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in retrieved} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


def test_partitions_are_balanced_and_cut_few_edges_despite_noisy_vectors():
    rng = np.random.default_rng(0)
    edges = np.array(
        [
            (node, 4 * other + node % 4)
            for node in range(400)
            for other in rng.integers(100, size=8)
        ]
    )
    partition_ids = balanced_parts(
        np.eye(4)[np.arange(400) % 4] + rng.normal(0, 0.5, (400, 4)), edges, 4
    )
    assert (
        90 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 110
    )
    assert (partition_ids[edges[:, 0]] == partition_ids[edges[:, 1]]).mean() > 0.9


def test_search_meets_target_recall_with_few_probes_and_is_exact_with_all(spark):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(12, 16))[np.arange(600) % 12] + rng.normal(
        0, 0.3, (600, 16)
    )
    clustered *= rng.uniform(0.8, 1.2, (600, 1))
    clustered[::3] = clustered[0]
    vectors = dict(enumerate(clustered.astype(np.float32).tolist()))
    df = embeddings(spark, vectors.items())
    index = PartitionIndex.build(df, 12, sample_size=300, block=64)
    queries = df.where("vec_id % 5 = 0")
    exact = exact_neighbours(vectors, range(0, 600, 5), 10)
    assert index.sizes.sum() == 600

    curve = index.recall_curve(queries, 10)
    assert (
        curve[3]
        == pytest.approx(recall(to_tuples(index.search(queries, 10, probes=3)), exact))
        and curve[3] >= 0.9
    )
    assert_rows(index.search(queries, 10, probes=12), exact)


def test_search_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid = {i: [i % 5 - 2.0, i % 7 + 1.0] for i in range(70)} | {
        70: [3.0],
        71: [1.0] * 3,
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    df = embeddings(
        spark,
        [
            *valid.items(),
            *enumerate(invalid, 80),
            (None, [9.0, 9.0]),
            (70, [3.0]),
            (70, [2.0]),
        ],
    )
    result = PartitionIndex.build(df).search(df.where("vec_id >= 69"), 100, probes=1)
    assert_rows(result, exact_neighbours(valid, [69, 70, 71], 100))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_neighbours(spark, rows):
    vectors = embeddings(spark, rows)
    index = PartitionIndex.build(vectors)
    assert not to_tuples(index.search(vectors, 5, index.probes_for_recall(vectors, 5)))

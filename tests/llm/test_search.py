import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import make_vectors_df, with_conflicting_columns
from tests.support import assert_rows
from tierwise.llm.neighbours import PrefixForest, nearest_neighbours
from tierwise.llm.top_k import exact_top_k, quantise_vectors

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def brute_force_top_k(matrix: np.ndarray, query_ids, k: int) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1).tolist()
        ranked_ids = sorted(
            (n for n in range(len(matrix)) if n != query_id), key=lambda n: -scores[n]
        )
        matches += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(ranked_ids[:k], 1)
        ]
    return matches


@pytest.mark.parametrize("scale", [2, 2**20])
def test_top_k_is_exact_across_tiles_with_ties_and_sparse_rows(spark, scale):
    rng = np.random.default_rng(18)
    matrix = rng.normal(size=(300, 12)) * (rng.random((300, 12)) < 0.3)
    matrix[200:] = matrix[0]
    vectors = quantise_vectors(
        with_conflicting_columns(make_vectors_df(spark, enumerate(matrix))), scale
    )
    matches = exact_top_k(
        vectors, vectors.filter("vec_id % 2 = 0"), 5, shard_rows=70, block_rows=80
    )
    assert_rows(
        matches,
        brute_force_top_k(np.floor(matrix * scale).astype(int), range(0, 300, 2), 5),
    )


def test_top_k_handles_edge_case_vectors(spark):
    vectors = quantise_vectors(
        make_vectors_df(
            spark,
            [
                (0, [1.0, -0.1]),
                (1, [0.0, 0.0]),
                (2, [0.0, 3.0]),
                (3, []),
                *INVALID_VECTORS,
            ],
        ),
        1,
    )
    assert_rows(
        exact_top_k(vectors, vectors.filter("vec_id % 90 = 0"), 5),
        [(0, 1, 1, 0), (0, 2, 3, 0), (0, 3, 2, -3)],
    )
    duplicated = vectors.union(vectors)
    assert_rows(
        exact_top_k(duplicated, duplicated.filter("vec_id = 0"), 3),
        [(0, 1, 1, 0), (0, 2, 1, 0), (0, 3, 3, 0)],
    )


def test_top_k_raises_on_integer_overflow(spark):
    vectors = quantise_vectors(make_vectors_df(spark, [(0, [4e9]), (1, [4e9])]), 1)
    with pytest.raises(PythonException, match="OverflowError"):
        exact_top_k(vectors, vectors, 1).collect()


def test_neighbours_meet_recall_target_with_varying_vector_norms(spark):
    rng = np.random.default_rng(19)
    matrix = rng.normal(size=(6000, 24)) * rng.lognormal(0, 0.3, size=(6000, 1))
    vectors = with_conflicting_columns(make_vectors_df(spark, enumerate(matrix)))
    matches = nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), 10, shard_rows=2500, block_rows=40
    ).collect()
    true_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(matrix, range(0, 6000, 100), 10)
    }
    assert (
        len(matches) == 600
        and sum((row.query_id, row.vec_id) in true_pairs for row in matches) >= 540
    )
    assert all(
        row.score == pytest.approx(matrix[row.query_id] @ matrix[row.vec_id], rel=1e-12)
        for row in matches
    )


def test_prefix_forest_search_stops_early_within_a_cluster():
    rng = np.random.default_rng(20)
    matrix = rng.normal(size=(100, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.3, size=(5000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = PrefixForest(matrix, trees=32, seed=0)
    candidates, _ = forest.candidates(
        matrix[0], forest.hash_strings(matrix[:1])[0], np.arange(5000) == 0, 10, 0.9
    )
    assert 10 <= len(candidates) and candidates.max() < 50


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = make_vectors_df(
        spark,
        enumerate(np.random.default_rng(21).normal(size=(1, 37)).repeat(500, axis=0)),
    )
    matches = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1"), 3, shard_rows=99
    )
    assert_rows(matches.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_neighbour_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-1.0]),
        (1, [-1.0]),
        (2, [0.5, 1.0, 7.0]),
    ]
    vectors = make_vectors_df(
        spark, [*valid_rows, (3, [0.0, 0.0]), (4, []), *INVALID_VECTORS]
    )
    matches = nearest_neighbours(vectors, vectors.filter("vec_id % 3 = 0"), 20)
    assert_rows(matches, [(0, 1, 2, 2.5), (0, 2, 1, -1.0), (0, 3, 1, -1.0)])


def test_empty_corpus_or_queries(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    for corpus, queries in ((non_empty_df, empty_df), (empty_df, non_empty_df)):
        assert nearest_neighbours(corpus, queries, 3).count() == 0
        assert (
            exact_top_k(
                quantise_vectors(corpus, 1), quantise_vectors(queries, 1), 3
            ).count()
            == 0
        )

"""Approximate maximum inner product search using an LSH forest (Bawa et al. 2005).

Each tree hashes a vector to one bit per random hyperplane and stores the hashes in a sorted array,
so every prefix maps to a contiguous range. A query starts at its longest matching prefix. The prefix
is then shortened one bit at a time across all trees, and new candidates are scored exactly. The search
stops once any row that beats the current k-th score would have been found with the target probability
(Aumüller et al. 2019). The recall guarantee therefore holds on any data, and easy queries stop early.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

from tierwise.llm.tasks import concat_ranges
from tierwise.llm.tiles import top_k_indices, is_finite, search_in_tiles

_HASH_BITS = 32
_CANDIDATE_GROWTH_FACTOR = 3


def nearest_neighbours(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    recall: float = 0.9,
    trees: int = 96,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return up to ``k`` neighbours per query, excluding self-matches, as (query_id, rank, vec_id, score).

    Both inputs have the columns (vec_id, embedding). Every corpus row is indexed in its shard's forest,
    and each true neighbour is found with a probability of at least ``recall``. Scores are exact
    inner products in double precision, and ties go to the smaller ``vec_id``.

    Rows with a null id are ignored, as are vectors that are null, zero or contain a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate corpus rows can be returned more than once;
    queries with the same id share one result list.
    """
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite("embedding")
        & exists("embedding", lambda x: x != 0)
    )
    corpus_df, queries_df = (
        df.filter(is_valid).select(col("vec_id").cast("long"), "embedding")
        for df in (corpus_df, queries_df)
    )
    search_fn = partial(_search_tile, k, recall, trees, seed)
    return search_in_tiles(
        corpus_df, queries_df.distinct(), search_fn, "double", k, shard_rows, block_rows
    )


class PrefixForest:
    """LSH forest index. Hashes are prefixed with their tree index, so all trees share one sorted array."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self._vectors = vectors
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], _HASH_BITS), np.float32
        )
        norms = np.linalg.norm(vectors, axis=1)
        self._norm_range = norms.min(), norms.max()
        hashes = self.hash_strings(vectors).T
        order = np.argsort(hashes, axis=1)
        self._strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.ravel()

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return a matrix of hashes with one row per vector and one column per tree."""
        directions = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        bits = [
            np.packbits(directions @ planes > 0, axis=1).view(">u4")
            for planes in self._planes
        ]
        return np.hstack(bits).astype(np.int64) | np.arange(len(bits)) << _HASH_BITS

    def candidates(
        self,
        query: np.ndarray,
        query_hashes: np.ndarray,
        is_excluded: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the non-excluded rows visited in the query's top-``k`` search."""
        dropped_bits = np.arange(_HASH_BITS + 1)
        prefixes = query_hashes[:, None] >> dropped_bits
        starts = np.searchsorted(self._strings, prefixes << dropped_bits).T
        ends = np.searchsorted(self._strings, (prefixes + 1) << dropped_bits).T
        leaf_counts = (ends - starts).sum(axis=1).tolist()
        first_level = np.flatnonzero(leaf_counts)[0]

        is_visited = is_excluded.copy()
        scores = np.empty(len(is_excluded))
        top_scores = np.empty(0)
        start = end = starts[first_level]
        scored_leaves, last_level = 0, _HASH_BITS
        for level in range(first_level, _HASH_BITS + 1):
            # Levels that add few leaves are batched with a later level for scoring.
            if (
                level == last_level
                or leaf_counts[level] >= _CANDIDATE_GROWTH_FACTOR * scored_leaves
            ):
                new_leaves = concat_ranges(
                    np.append(starts[level], end),
                    np.append(start - starts[level], ends[level] - end),
                )
                start = starts[level]
                end = ends[level]
                scored_leaves = leaf_counts[level]
                was_visited = is_visited.copy()
                is_visited[self._rows[new_leaves]] = True
                new_rows = np.flatnonzero(is_visited & ~was_visited)
                # Unlike matmul, einsum rounds every row the same way, so identical vectors get identical scores.
                scores[new_rows] = np.einsum(
                    "rd,d->r", self._vectors.take(new_rows, axis=0), query
                )
                top_scores = np.sort(np.append(top_scores, scores[new_rows]))[-k:]
                if len(top_scores) == k:
                    last_level = _HASH_BITS - self._sufficient_prefix(
                        query, top_scores[0], recall
                    )
            if level >= last_level:
                break
        candidate_rows = np.flatnonzero(is_visited & ~is_excluded)
        return candidate_rows, scores[candidate_rows]

    def _sufficient_prefix(self, query: np.ndarray, score: float, recall: float) -> int:
        """Return the longest prefix length that finds a row scoring at least ``score`` with probability ``recall``."""
        norm_product = math.sqrt(query @ query) * self._norm_range[int(score > 0)]
        if not 0 < norm_product < math.inf:
            return 0
        bit_collision_prob = (
            1 - math.acos(max(-1.0, min(1.0, score / norm_product))) / math.pi
        )
        return np.count_nonzero(
            (1 - bit_collision_prob ** np.arange(1, _HASH_BITS + 1))
            ** len(self._planes)
            < 1 - recall
        )


def _search_tile(
    k: int, recall: float, trees: int, seed: int, shard: pa.Table, block: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dim = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py()
        for table in (shard, block)
    )
    ids = shard["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(shard, dim)
    queries = _to_embedding_matrix(block, dim)
    forest = PrefixForest(vectors, trees, seed)
    for query_id, query, query_hashes in zip(
        block["vec_id"].to_numpy(), queries, forest.hash_strings(queries)
    ):
        candidate_rows, scores = forest.candidates(
            query, query_hashes, ids == query_id, k, recall
        )
        top_indices = top_k_indices(scores, k)
        yield ids[candidate_rows[top_indices]], scores[top_indices]


def _to_embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    embeddings = table["embedding"].combine_chunks()
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < pc.list_value_length(embeddings).to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix

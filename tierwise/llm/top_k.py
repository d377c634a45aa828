"""Exact maximum inner product search over sparse integer vectors, using term-at-a-time scoring.

Each corpus shard gets an inverted index with one posting list per term. For every term in a query
batch, the postings are multiplied by the query weights and scatter-added into a dense score array.
No postings are pruned and integer sums are exact, so the result matches a brute-force search.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    floor,
    transform,
    when,
)

from tierwise.llm.tasks import equal_value_slices
from tierwise.llm.tiles import top_k_indices, is_finite, search_in_tiles

_QUERY_BATCH_SIZE = 64

Postings = dict[int, tuple[np.ndarray, np.ndarray]]


def quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantise (vec_id, embedding) to (vec_id, terms, weights): indices and values of non-zero ``floor(scale * x)``.

    Vectors that are null or have a null or non-finite component are dropped.
    """
    levels = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    quantised_df = vectors.filter(is_finite("embedding")).select(
        "vec_id", levels.alias("levels")
    )
    terms = array_compact(
        transform("levels", lambda level, position: when(level != 0, position))
    )
    return quantised_df.select(
        "vec_id", terms.alias("terms"), array_remove("levels", 0).alias("weights")
    )


def exact_top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return up to ``k`` top matches per query, excluding self-matches, as (query_id, rank, vec_id, score).

    Both inputs have the columns (vec_id, terms, weights), with unique terms per row. Ties are broken by
    lowest ``vec_id``, and pairs with no common term score 0. Rows with a null in these columns are dropped.
    Duplicate corpus rows can match more than once; queries with the same id share one ranking. Weights
    large enough to overflow a 64-bit score raise ``OverflowError`` instead of producing a wrong result.
    """
    corpus, queries = (
        df.select(
            col("vec_id").cast("long"), "terms", col("weights").cast("array<long>")
        ).dropna()
        for df in (corpus, queries)
    )
    return search_in_tiles(
        corpus,
        queries.distinct(),
        partial(_search_tile, k),
        "long",
        k,
        shard_rows,
        block_rows,
    )


def _search_tile(
    k: int, shard: pa.Table, block: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids = shard["vec_id"].to_numpy()
    postings = _build_inverted_index(shard)
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        queries = block.slice(start, _QUERY_BATCH_SIZE)
        score_matrix = _accumulate_scores(
            postings, len(shard), _build_inverted_index(queries), len(queries)
        )
        for query_id, scores in zip(queries["vec_id"].to_numpy(), score_matrix.T):
            candidates = np.flatnonzero(ids != query_id)
            top_indices = candidates[top_k_indices(scores[candidates], k)]
            yield ids[top_indices], scores[top_indices].astype(np.int64)


def _build_inverted_index(vectors: pa.Table) -> Postings:
    """Map each term to the indices of the rows that contain it and the corresponding weights."""
    term_lists = vectors["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    order = np.argsort(terms, kind="stable")
    terms, row_indices = (
        terms[order],
        pc.list_parent_indices(term_lists).to_numpy()[order],
    )
    weights = vectors["weights"].combine_chunks().flatten().to_numpy()[order]
    return {
        terms[run.start]: (row_indices[run], weights[run])
        for run in equal_value_slices(terms)
    }


def _accumulate_scores(
    postings: Postings, num_rows: int, query_postings: Postings, num_queries: int
) -> np.ndarray:
    matched_postings = [
        (postings[term], query_postings[term])
        for term in query_postings
        if term in postings
    ]
    score_bound = sum(
        _max_abs_weight(weights) * _max_abs_weight(query_weights)
        for (_, weights), (_, query_weights) in matched_postings
    )
    if score_bound >= 2**63:
        raise OverflowError(
            "The weights are so large that a score might not fit 64 bits; use a smaller scale."
        )
    scores = np.zeros(
        (num_rows, num_queries), np.int32 if score_bound < 2**31 else np.int64
    )
    for (row_indices, weights), (query_indices, query_weights) in matched_postings:
        dense_query_weights = np.zeros(num_queries, scores.dtype)
        dense_query_weights[query_indices] = query_weights
        scores[row_indices] += np.outer(
            weights.astype(scores.dtype), dense_query_weights
        )
    return scores


def _max_abs_weight(weights: np.ndarray) -> int:
    return max(int(weights.max()), -int(weights.min()))

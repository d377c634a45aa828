"""Search a corpus of vectors for a set of queries, one tile of bounded size per call.

The corpus is dealt into shards and the queries into blocks, both by a hash of the id, so that copies
of one vector are spread like any other rows. Each shard answers each block with its own best
matches, and those are merged per query.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tierwise.llm.tasks import ship_library

# Takes a shard and a block, and gives for each query of the block the ids and scores of its best matches.
TileSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def is_finite(vector: str) -> Column:
    """True if there is a vector and each of its components is a finite number; NaN sorts above infinity."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < math.inf), lit(False)
    )


def search_in_tiles(
    corpus: DataFrame,
    queries: DataFrame,
    search: TileSearch,
    score_type: str,
    k: int,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Each query's ``k`` highest scores as (query_id, rank, vec_id, score). Both sides have a ``vec_id``."""
    ship_library(corpus.sparkSession)
    shards = max(1, math.ceil(corpus.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / block_rows))

    def dealt(
        rows: DataFrame, own: str, own_count: int, other: str, other_count: int
    ) -> DataFrame:
        rows = rows.withColumn(
            own, pmod(xxhash64("vec_id"), lit(own_count)).cast("int")
        )
        return rows.withColumn(other, explode(sequence(lit(0), lit(other_count - 1))))

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table({})
        ids, scores = zip(*search(shard.sort_by("vec_id"), block))
        query_ids = np.repeat(block["vec_id"].to_numpy(), [len(found) for found in ids])
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    corpus_tiles = dealt(corpus, "shard", shards, "block", blocks).groupBy(
        "shard", "block"
    )
    query_tiles = dealt(queries, "block", blocks, "shard", shards).groupBy(
        "shard", "block"
    )
    schema = f"query_id long, vec_id long, score {score_type}"
    found = corpus_tiles.cogroup(query_tiles).applyInArrow(search_tile, schema)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """The positions of the ``k`` highest scores, by partition instead of a sort. Earlier positions win ties."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])

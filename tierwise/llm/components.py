"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Each step is a per-node minimum and a join, so Spark handles high-degree nodes with partial aggregation
before the shuffle and skew splitting in the join. The number of steps is logarithmic in the graph size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tierwise.llm.frames import skew_safe_join
from tierwise.session import cut_lineage


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given (node, other) edges, map each non-root node to its ``root``, the smallest node in its component."""
    edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = cut_lineage(edges.distinct())
    while not _is_star_forest(edges):
        edges = cut_lineage(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("other").alias("smallest"))
        .withColumnRenamed("node", "other")
    )
    joined = skew_safe_join(edges, min_neighbours, "other", "left")
    return joined.selectExpr("node", "coalesce(smallest, other) AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_safe_join(
        edges, edges.groupBy("node").agg(F.min("other").alias("smallest")), "node"
    )
    return joined.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, has_smaller)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_smaller) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )

"""Small source tables for test runs, sampled from the real sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tierwise.operators.statistics import in_key_sample
from tierwise.plans.refresh import load_sources
from tierwise.storage.namespace import Namespace


def load_mock_sources(
    namespace: Namespace, orders_df: DataFrame, changes_df: DataFrame, share: float
) -> DataFrame:
    """Load the namespace's source tables with all rows for a deterministically sampled ``share`` of customers.

    Sampling by customer instead of by row keeps histories complete and preserves referential integrity.
    Returns one row per customer with their row counts and a ``sampled`` flag.
    """
    is_sampled = in_key_sample("customer_id", share)
    load_sources(namespace, orders_df.filter(is_sampled), changes_df.filter(is_sampled))

    order_keys_df = orders_df.select("customer_id", lit(True).alias("is_order"))
    all_keys_df = order_keys_df.unionByName(
        changes_df.select("customer_id", lit(False).alias("is_order"))
    )
    return (
        all_keys_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            is_sampled.alias("sampled"),
            count_if("is_order").alias("order_rows"),
            count_if(~col("is_order")).alias("change_rows"),
        )
    )

"""DataFrame transformations that define the retail tables.

orders_source -> orders_raw -> orders_clean ---------+
                                                     +-> orders_curated
customers_cdf ~> (stream) ---> customers_history ----+
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tierwise.functions.counts import pair_count
from tierwise.functions.money import from_cents, line_total, to_cents
from tierwise.operators.changes import END, START, ChangeFeed, get_open_versions
from tierwise.operators.rules import Policy, Rule, filter_by_policy, filter_valid_rows
from tierwise.operators.temporal import join_as_of

ORDERS_SOURCE = "orders_source"
CUSTOMERS_CDF = "customers_cdf"
ORDERS_RAW = "orders_raw"
ORDERS_CLEAN = "orders_clean"
CUSTOMERS_HISTORY = "customers_history"
ORDERS_CURATED = "orders_curated"

SOURCE_TABLES = (ORDERS_SOURCE, CUSTOMERS_CDF)
BUILT_TABLES = (ORDERS_RAW, ORDERS_CLEAN, CUSTOMERS_HISTORY, ORDERS_CURATED)

TABLE_COLUMNS = {
    ORDERS_CLEAN: "order_id bigint, customer_id string, quantity int, unit_price double, line_total double",
    CUSTOMERS_HISTORY: f"customer_id string, tier string, city string, {START} bigint, {END} bigint",
    ORDERS_CURATED: "tier string, order_count bigint, revenue double",
}

# Declared columns and data quality rules for orders_clean.
CLEAN_COLUMNS = ("order_id", "customer_id", "quantity", "unit_price", "line_total")
ORDER_RULES = (
    Rule("has_order_id", "order_id IS NOT NULL", Policy.DROP),
    Rule("has_customer_id", "customer_id IS NOT NULL", Policy.DROP),
    Rule("positive_quantity", "quantity > 0", Policy.FAIL),
)
DROP_RULES = filter_by_policy(ORDER_RULES, Policy.DROP)

# Customer changes are ordered by sequence number; shop account changes are ordered by timestamp.
CUSTOMER_FEED = ChangeFeed(
    keys=("customer_id",),
    sequence="sequence_num",
    delete_when="operation = 'DELETE'",
    leave_out=("operation", "sequence_num"),
)
ACCOUNT_FEED = ChangeFeed(
    keys=("shop", "customer_id"),
    sequence="changed_at",
    delete_when="operation = 'DELETE'",
    leave_out=("event_id", "operation", "changed_at", "arrived_at"),
    tie_break=("event_id",),
)
# Upsert by order_id: a resent or corrected order replaces the rows that arrived before it.
ORDER_FEED = ChangeFeed(
    keys=("order_id",),
    sequence="arrived_at",
    leave_out=("ordered_at", "arrived_at"),
    tie_break=("event_id",),
)


def priced_orders(orders: DataFrame) -> DataFrame:
    """Cast ``quantity`` and ``unit_price``, and add ``line_total``. No rows are dropped."""
    quantity = col("quantity").cast("int")
    unit_price = col("unit_price").cast("double")
    return orders.withColumns(
        {
            "quantity": quantity,
            "unit_price": unit_price,
            "line_total": line_total(quantity, unit_price),
        }
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Return priced orders that pass the DROP rules. The FAIL rule is enforced during a pipeline update."""
    return filter_valid_rows(priced_orders(orders), DROP_RULES)


def with_order_measures(clean: DataFrame) -> DataFrame:
    """Add the per-order ``order_count`` and ``cents`` measures that ``order_aggregates`` sums."""
    return clean.withColumns(
        {"order_count": lit(1).cast("bigint"), "cents": to_cents("line_total")}
    )


def aggregate_by_customer(clean: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``order_count``, ``cents`` and any ``extra_aggs`` per customer.

    Pre-aggregating means a later join shuffles one row per customer, however many orders they have.
    """
    return clean.groupBy("customer_id").agg(
        count("order_id").alias("order_count"),
        F.sum(to_cents("line_total")).alias("cents"),
        *extra_aggs,
    )


def order_aggregates() -> tuple[Column, Column]:
    """Return the ``order_count`` and ``revenue`` aggregates. Revenue is null if all line totals are null."""
    return F.sum("order_count").alias("order_count"), from_cents(F.sum("cents")).alias(
        "revenue"
    )


def aggregate_revenue_by_tier(
    customer_totals: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum ``aggregate_by_customer`` output by the tier in ``customers``. Unmatched buyers get a null tier."""
    tiers = customers.select("customer_id", "tier")
    return (
        customer_totals.join(tiers, "customer_id", "left")
        .groupBy("tier")
        .agg(*order_aggregates())
    )


def revenue_by_current_tier(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Build the gold table, counting each clean order once under its customer's current tier."""
    return aggregate_revenue_by_tier(
        aggregate_by_customer(clean), get_open_versions(history)
    )


def aggregate_revenue_with_fanout(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Build a deliberately *incorrect* gold table that counts each order once per customer version.

    Simulates a join without the open-version filter, to measure the fan-out and verify that the checks
    detect it. Row counts are multiplied as decimals, so the joined rows are never materialized.
    """
    version_counts = history.groupBy("customer_id", "tier").agg(
        count("*").alias("versions")
    )
    buyers = aggregate_by_customer(clean).join(version_counts, "customer_id", "left")
    fanout_count, fanout_revenue = fanout_aggregates()
    return buyers.groupBy("tier").agg(
        fanout_count.alias("order_count"), fanout_revenue.alias("revenue")
    )


def fanout_aggregates() -> tuple[Column, Column]:
    """Like ``order_aggregates``, but weight each buyer by their number of ``versions``, with a minimum of one."""
    fanout_factor = greatest("versions", lit(1))
    return F.sum(pair_count("order_count", fanout_factor)), from_cents(
        F.sum(col("cents") * fanout_factor)
    )


def with_version_at_order_time(
    orders: DataFrame, account_history: DataFrame
) -> DataFrame:
    """Add ``tier_at_order``, ``city_at_order`` and ``version_start`` using an as-of join on ``ordered_at``."""
    joined = join_as_of(
        orders, account_history, ACCOUNT_FEED.keys, "ordered_at", "event_id"
    )
    renames = {"tier": "tier_at_order", "city": "city_at_order", START: "version_start"}
    return joined.drop(END).withColumnsRenamed(renames)

"""Order and revenue reports by customer attributes, and revenue attribution audits.

``clean_orders`` holds cleaned orders, and ``customers`` holds one current row per active customer.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from tierwise import retail
from tierwise.functions.counts import pair_count
from tierwise.functions.money import from_cents
from tierwise.operators.changes import (
    DELETED,
    START,
    deduplicate_steps,
    get_open_versions,
)
from tierwise.operators.lookup import lookup
from tierwise.operators.ordered import with_global_row_number

# 2**14 HLL registers give a standard error of 0.8%; quantiles have a relative rank error of at most 1/2,500.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2_500
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_BRIDGE_ENTRIES = """stack(5,
    'opening',    tier_before,  1, NOT is_new,
    'moved_out',  tier_before, -1, has_moved,
    'moved_in',   tier_after,   1, has_moved,
    'new_orders', tier_after,   1, is_new,
    'closing',    tier_after,   1, true
) AS (component, tier, sign, applies)"""


def sort_by_tier(curated: DataFrame) -> DataFrame:
    """Sort the gold table by tier, nulls first, and add each row's ``sort_position``."""
    numbered = with_global_row_number(curated, ["tier"], "sort_position")
    return numbered.withColumn(
        "sort_position", col("sort_position").cast("int")
    ).orderBy("tier")


def with_current_state(clean_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich each order with its customer's tier and city. ``matched`` is false if the customer is not found."""
    attributes = customers.select(
        "customer_id", "tier", "city", lit(True).alias("matched")
    )
    return lookup(clean_orders, attributes, ["customer_id"]).select(
        *clean_orders.columns, "tier", "city", isnotnull("matched").alias("matched")
    )


def aggregate_tier_city_revenue(
    clean_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Roll up totals by tier and city. ``grain`` distinguishes subtotal rows from null grouping keys."""
    grain = (
        when(grouping("tier") == 1, "total")
        .when(grouping("city") == 1, "tier")
        .otherwise("city")
    )
    buyers = retail.aggregate_by_customer(clean_orders).join(
        customers, "customer_id", "left"
    )
    rolled_up = buyers.rollup("tier", "city").agg(
        grain.alias("grain"), *retail.order_aggregates()
    )
    return rolled_up.select("grain", "tier", "city", "order_count", "revenue")


def summarize_customers(clean_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one summary row per customer who is active, has orders, or both."""
    buyers = retail.aggregate_by_customer(
        clean_orders, count_if(isnull("unit_price")).alias("unpriced_orders")
    )
    return buyers.join(
        customers.withColumn("is_live", lit(True)), "customer_id", "full"
    ).select(
        "customer_id",
        isnotnull("is_live").alias("is_live"),
        "tier",
        "city",
        zeroifnull("order_count").alias("order_count"),
        zeroifnull("unpriced_orders").alias("unpriced_orders"),
        _revenue(),
    )


def find_untiered_buyers(
    clean_orders: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Return the buyers in the gold table's null tier, with the ``reason`` each has no tier."""
    reason = (
        when(isnull(DELETED), "unknown")
        .when(col(DELETED), "deleted")
        .otherwise("no_tier")
    )
    buyers = retail.aggregate_by_customer(clean_orders).join(
        latest_changes, "customer_id", "left"
    )
    untiered = buyers.filter(f"tier IS NULL OR {DELETED}")
    return untiered.select(
        "customer_id", reason.alias("reason"), "order_count", _revenue()
    )


def get_top_buyers_per_tier(
    clean_orders: DataFrame, customers: DataFrame, top_n: int
) -> DataFrame:
    """Return each tier's ``top_n`` buyers by revenue. Spark applies the limit per task before the shuffle."""
    buyers = (
        retail.aggregate_by_customer(clean_orders)
        .filter("cents IS NOT NULL")
        .join(customers, "customer_id", "left")
    )
    rank = row_number().over(
        Window.partitionBy("tier").orderBy(desc("revenue"), "customer_id")
    )
    ranked = buyers.select("tier", "customer_id", "order_count", _revenue()).withColumn(
        "revenue_rank", rank
    )
    return ranked.filter(col("revenue_rank") <= top_n).select(
        "tier", "revenue_rank", "customer_id", "order_count", "revenue"
    )


def compute_tier_restatement(
    clean_orders: DataFrame, account_history: DataFrame
) -> DataFrame:
    """Aggregate orders and revenue by tier at order time and current tier."""
    keys = list(retail.ACCOUNT_FEED.keys)
    orders = retail.with_version_at_order_time(
        retail.with_order_measures(clean_orders), account_history.drop("city")
    )
    per_account = orders.groupBy(*keys, "tier_at_order").agg(
        F.sum("order_count").alias("order_count"), F.sum("cents").alias("cents")
    )
    current = get_open_versions(account_history).select(
        *keys, col("tier").alias("current_tier")
    )
    return (
        per_account.join(current, keys, "left")
        .groupBy("tier_at_order", "current_tier")
        .agg(*retail.order_aggregates())
    )


def get_version_count_and_current_tier(events: DataFrame) -> DataFrame:
    """Return each customer's number of ``versions`` and current ``tier`` in one pass over the change feed."""
    changes = deduplicate_steps(events.drop("city"), retail.CUSTOMER_FEED)
    return changes.groupBy("customer_id").agg(
        count_if(~col(DELETED)).alias("versions"),
        expr(f"max_by(if({DELETED}, NULL, tier), {START}) AS tier"),
    )


def audit_attribution(
    source_orders: DataFrame,
    customer_totals: DataFrame,
    version_counts: DataFrame,
    curated: DataFrame,
) -> DataFrame:
    """Return one row reconciling orders and revenue across the source, customer totals and gold table.

    Compares the attribution in ``curated`` with the result of joining to all of a customer's ``versions``.
    """
    fanout_count, fanout_revenue = retail.fanout_aggregates()
    stage_metrics = [
        source_orders.agg(count("*").alias("source_orders")),
        curated.agg(F.sum("order_count").alias("attributed_current")),
        customer_totals.join(version_counts, "customer_id", "left").agg(
            F.sum("order_count").alias("clean_orders"),
            fanout_count.alias("pairs"),
            from_cents(F.sum("cents")).alias("clean_revenue"),
            fanout_revenue.alias("all_versions_revenue"),
        ),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_metrics
    )
    metrics = unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
    return metrics.fillna(0, ["clean_orders", "attributed_current", "pairs"]).select(
        "source_orders",
        expr("source_orders - clean_orders AS dropped_orders"),
        "clean_orders",
        "attributed_current",
        col("pairs").alias("attributed_all_versions"),
        "clean_revenue",
        "all_versions_revenue",
        expr("pairs > clean_orders AS has_fanout"),
    )


def get_top_fanout_customers(
    clean_orders: DataFrame, version_counts: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` customers by duplicate order rows produced when joining to all their ``versions``."""
    multi_version = version_counts.filter("versions > 1").select(
        "customer_id", "versions"
    )
    buyers = retail.aggregate_by_customer(clean_orders).join(
        multi_version, "customer_id"
    )
    sort_keys = [desc("excess"), "customer_id"]
    top = (
        buyers.withColumn("excess", pair_count("order_count", col("versions") - 1))
        .orderBy(sort_keys)
        .limit(top_n)
    )
    return top.select(
        "customer_id",
        row_number().over(Window.orderBy(*sort_keys)).alias("fanout_rank"),
        "order_count",
        "versions",
        col("excess").alias("excess_rows"),
    )


def build_revenue_bridge(
    old_orders: DataFrame,
    new_orders: DataFrame,
    customers_before: DataFrame,
    customers_after: DataFrame,
) -> DataFrame:
    """Break down a delivery's effect on the gold table, with one row per tier and ``component`` that has orders.

    'closing' is the sum of 'opening', 'moved_out' (negative), 'moved_in' and 'new_orders'. The moved
    components are existing orders reattributed because their customer changed tier.
    """
    old_totals = retail.aggregate_by_customer(old_orders)
    new_totals = retail.aggregate_by_customer(new_orders)
    buyers = old_totals.withColumn("is_new", lit(False)).unionByName(
        new_totals.withColumn("is_new", lit(True))
    )
    transitions = (
        buyers.join(
            customers_before.selectExpr("customer_id", "tier AS tier_before"),
            "customer_id",
            "left",
        )
        .join(
            customers_after.selectExpr("customer_id", "tier AS tier_after"),
            "customer_id",
            "left",
        )
        .groupBy("is_new", "tier_before", "tier_after")
        .agg(F.sum("order_count").alias("order_count"), F.sum("cents").alias("cents"))
        .withColumn("has_moved", expr("NOT is_new AND NOT tier_before <=> tier_after"))
    )
    entries = transitions.selectExpr("order_count", "cents", _BRIDGE_ENTRIES).filter(
        "applies"
    )
    signed_entries = entries.withColumns(
        {name: col(name) * col("sign") for name in ("order_count", "cents")}
    )
    return signed_entries.groupBy("tier", "component").agg(*retail.order_aggregates())


def estimate_distinct_counts_by_tier(
    clean_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each tier's exact order count and approximate distinct counts of ``buyers`` and ``order_ids``."""

    def approx_distinct(column: str) -> Column:
        # Hash first, because the HLL sketch ignores empty strings.
        return hll_sketch_estimate(
            hll_sketch_agg(xxhash64(column), _DISTINCT_SKETCH_BITS)
        )

    return (
        _with_tier(clean_orders.select("customer_id", "order_id"), customers)
        .groupBy("tier")
        .agg(
            count("*").alias("order_count"),
            approx_distinct("customer_id").alias("buyers"),
            approx_distinct("order_id").alias("order_ids"),
        )
    )


def estimate_line_total_quantiles(
    clean_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the count and approximate p50, p90 and p99 of non-null line totals per tier."""
    totals = _with_tier(
        clean_orders.select("customer_id", "line_total").filter(
            "line_total IS NOT NULL"
        ),
        customers,
    )
    quantiles = percentile_approx(
        "line_total", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return totals.groupBy("tier").agg(
        count("*").alias("total_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def _with_tier(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return lookup(orders, customers.select("customer_id", "tier"), ["customer_id"])


def _revenue() -> Column:
    return from_cents(col("cents")).alias("revenue")

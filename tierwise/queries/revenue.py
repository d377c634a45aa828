"""Attribute orders to customer tiers, and audit that attribution."""

from pyspark.sql import DataFrame, SparkSession

from tierwise import retail
from tierwise.functions.counts import as_bigint
from tierwise.operators import changes
from tierwise.queries import sql_parts as sql
from tierwise.queries.inputs import (
    materialize_account_history,
    load_clean_orders,
    load_current_customers,
    load_current_tiers,
    read,
)
from tierwise.reports import revenue as reports
from tierwise.reports.feed import reconcile_event_counts
from tierwise.session import cut_lineage, run_concurrently

TOP_BUYERS = 10
TOP_FANOUTS = 100


def orders_with_current_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per clean order, enriched with the customer's current tier and city."""
    return reports.with_current_state(
        load_clean_orders(spark, data_dir), load_current_customers(spark, data_dir)
    )


ORDERS_WITH_CURRENT_TIER_SQL = f"""
    SELECT order_id, customer_id, quantity, unit_price, line_total, tier, city, __START_AT IS NOT NULL AS matched
    FROM {sql.attributed_orders()}"""


def tier_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order count and revenue by current tier and city, with tier subtotals and a grand total."""
    return reports.aggregate_tier_city_revenue(
        load_clean_orders(spark, data_dir), load_current_customers(spark, data_dir)
    )


TIER_CITY_REVENUE_SQL = f"""
    WITH orders AS {sql.attributed_orders()}
    SELECT 'city' AS grain, tier, city, {sql.TOTALS} FROM orders GROUP BY tier, city
    UNION ALL SELECT 'tier', tier, NULL, {sql.TOTALS} FROM orders GROUP BY tier
    UNION ALL SELECT 'total', NULL, NULL, {sql.TOTALS} FROM orders HAVING count(*) > 0"""


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current state and order totals per customer, including active customers with no orders."""
    return reports.summarize_customers(
        load_clean_orders(spark, data_dir), load_current_customers(spark, data_dir)
    )


CUSTOMER_ORDER_TOTALS_SQL = f"""
    SELECT customer_id, __START_AT IS NOT NULL AS is_live, tier, city, count(order_id) AS order_count,
           count(order_id) - count(unit_price) AS unpriced_orders, {sql.REVENUE} AS revenue
    FROM {sql.clean()} FULL JOIN {sql.current()} USING (customer_id) GROUP BY ALL"""


def untiered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the buyers in the gold table's null tier with the reason: unknown, deleted or no tier."""
    latest_changes = changes.get_latest_steps(
        read(spark, data_dir, "customers_cdf").drop("city"), retail.CUSTOMER_FEED
    )
    return reports.find_untiered_buyers(
        load_clean_orders(spark, data_dir), latest_changes
    )


UNTIERED_CUSTOMERS_SQL = f"""
    SELECT customer_id,
           CASE WHEN __START_AT IS NOT NULL THEN 'no_tier'
                WHEN customer_id IN (SELECT customer_id FROM customers_cdf) THEN 'deleted'
                ELSE 'unknown' END AS reason,
           {sql.TOTALS}
    FROM {sql.attributed_orders()} WHERE tier IS NULL GROUP BY customer_id, __START_AT"""


def top_customers_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by revenue in each current tier."""
    return reports.get_top_buyers_per_tier(
        load_clean_orders(spark, data_dir),
        load_current_tiers(spark, data_dir),
        TOP_BUYERS,
    )


TOP_CUSTOMERS_PER_TIER_SQL = f"""
    SELECT tier,
           CAST(row_number() OVER (PARTITION BY tier ORDER BY revenue DESC, customer_id) AS INT) AS revenue_rank,
           customer_id, order_count, revenue
    FROM (SELECT tier, customer_id, {sql.TOTALS} FROM {sql.attributed_orders()} GROUP BY ALL)
    WHERE revenue IS NOT NULL QUALIFY revenue_rank <= {TOP_BUYERS}"""


def attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders and revenue from source to gold, and size the double counting of a careless join."""
    customer_totals, customers = run_concurrently(
        spark,
        lambda: cut_lineage(
            retail.aggregate_by_customer(load_clean_orders(spark, data_dir))
        ),
        lambda: cut_lineage(
            reports.get_version_count_and_current_tier(
                read(spark, data_dir, "customers_cdf")
            )
        ),
    )
    source_df = read(spark, data_dir, "orders_source")
    curated_df = retail.aggregate_revenue_by_tier(customer_totals, customers)
    audit_df = reports.audit_attribution(
        source_df, customer_totals, customers, curated_df
    )
    return audit_df.withColumn(
        "attributed_all_versions", as_bigint("attributed_all_versions")
    )


ATTRIBUTION_AUDIT_SQL = f"""
    WITH clean AS {sql.clean()},
    every_version AS (SELECT line_total FROM clean LEFT JOIN {sql.history()} USING (customer_id))
    SELECT *, attributed_all_versions > clean_orders AS has_fanout FROM (
        SELECT count(*) AS source_orders,
               count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL) AS dropped_orders,
               (SELECT count(*) FROM clean) AS clean_orders,
               (SELECT count(*) FROM {sql.attributed_orders()}) AS attributed_current,
               (SELECT count(*) FROM every_version) AS attributed_all_versions,
               (SELECT {sql.REVENUE} FROM clean) AS clean_revenue,
               (SELECT {sql.REVENUE} FROM every_version) AS all_versions_revenue
        FROM orders_source)"""


def fanout_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers whose many versions would cause the most double counting."""
    version_counts = reconcile_event_counts(read(spark, data_dir, "customers_cdf"))
    top_customers = reports.get_top_fanout_customers(
        load_clean_orders(spark, data_dir), version_counts, TOP_FANOUTS
    )
    return top_customers.withColumn("excess_rows", as_bigint("excess_rows"))


FANOUT_TOP_CUSTOMERS_SQL = f"""
    SELECT customer_id,
           CAST(row_number() OVER (ORDER BY order_count * (versions - 1) DESC, customer_id) AS INT) AS fanout_rank,
           order_count, versions, order_count * (versions - 1) AS excess_rows
    FROM (SELECT customer_id, count(*) AS order_count FROM {sql.clean()} GROUP BY ALL)
    JOIN (SELECT customer_id, count(*) AS versions FROM {sql.history()} GROUP BY ALL) USING (customer_id)
    WHERE versions > 1 QUALIFY fanout_rank <= {TOP_FANOUTS}"""


def tier_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each tier's totals after the next deliveries into new and reattributed orders."""
    return reports.build_revenue_bridge(
        old_orders=load_clean_orders(spark, data_dir),
        new_orders=load_clean_orders(spark, data_dir, "orders_source_next"),
        customers_before=load_current_tiers(spark, data_dir),
        customers_after=load_current_tiers(spark, data_dir, "customers_cdf_next"),
    )


TIER_REVENUE_BRIDGE_SQL = f"""
    WITH moved AS (
        SELECT line_total, old.tier AS tier_before, new.tier AS tier_after
        FROM {sql.attributed_orders()} old LEFT JOIN {sql.current(sql.ALL_CHANGES)} new USING (customer_id)
        WHERE old.tier IS DISTINCT FROM new.tier)
    SELECT tier, 'opening' AS component, order_count, revenue FROM {sql.curated_orders()}
    UNION ALL SELECT tier_before, 'moved_out', -count(*), -{sql.REVENUE} FROM moved GROUP BY 1
    UNION ALL SELECT tier_after, 'moved_in', {sql.TOTALS} FROM moved GROUP BY 1
    UNION ALL SELECT tier, 'new_orders', order_count, revenue FROM {sql.curated_orders("orders_source_next", sql.ALL_CHANGES)}
    UNION ALL SELECT tier, 'closing', order_count, revenue FROM {sql.curated_orders(sql.ALL_ORDERS, sql.ALL_CHANGES)}"""


def orders_with_tier_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shop order to the account version valid at order time (point-in-time join)."""
    orders = load_clean_orders(spark, data_dir, "order_events")
    return retail.with_version_at_order_time(
        orders, materialize_account_history(spark, data_dir)
    ).select(
        "event_id",
        "order_id",
        "line_total",
        "tier_at_order",
        "city_at_order",
        "version_start",
    )


ORDERS_WITH_TIER_AT_ORDER_TIME_SQL = f"""
    SELECT event_id, order_id, line_total, tier_at_order, city_at_order, version_start
    FROM {sql.ORDERS_AT_ORDER_TIME}"""


def tier_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue that moves between tiers when attributed by current tier instead of tier at order time."""
    history = materialize_account_history(spark, data_dir, without=["city"])
    return reports.compute_tier_restatement(
        load_clean_orders(spark, data_dir, "order_events"), history
    )


TIER_RESTATEMENT_SQL = f"""
    SELECT tier_at_order, current_tier, {sql.TOTALS}
    FROM {sql.ORDERS_AT_ORDER_TIME}
    LEFT JOIN (SELECT shop, customer_id, tier AS current_tier FROM {sql.DEDUPLICATED_ACCOUNT_EVENTS}
               WHERE next_at IS NULL AND operation <> 'DELETE') USING (shop, customer_id)
    GROUP BY ALL"""


def tier_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of buyers and order IDs per tier."""
    return reports.estimate_distinct_counts_by_tier(
        load_clean_orders(spark, data_dir), load_current_tiers(spark, data_dir)
    )


def line_total_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of ``line_total`` per current tier."""
    return reports.estimate_line_total_quantiles(
        load_clean_orders(spark, data_dir), load_current_tiers(spark, data_dir)
    )

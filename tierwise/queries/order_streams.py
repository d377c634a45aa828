"""Incrementally maintain order tables and aggregates from order streams."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_diff

from tierwise import retail
from tierwise.operators.changes import END, build_scd2_history
from tierwise.queries import sql_parts as sql
from tierwise.queries.inputs import arrive, read, stream_in_batches
from tierwise.retail import ACCOUNT_FEED, ORDER_FEED, ORDER_RULES, ORDERS_CLEAN
from tierwise.session import run_concurrently
from tierwise.storage.incremental import AppendTable
from tierwise.storage.namespace import ScratchNamespace
from tierwise.streaming.changes import CurrentTable
from tierwise.streaming.ingest import stream_with_quarantine
from tierwise.streaming.totals import (
    DailyTierRevenue,
    LiveTierRevenue,
    RestatedTierRevenue,
    RuleMetrics,
)


def orders_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean three deliveries in two runs, appending each valid row exactly once and quarantining the rest."""
    namespace = ScratchNamespace(spark, "orders")
    clean_table = AppendTable(namespace, ORDERS_CLEAN)
    quarantine_table = AppendTable(namespace, "orders_quarantine")
    for deliveries in (["orders_source"], ["orders_source_next", "orders_source_bad"]):
        orders = retail.priced_orders(
            arrive(namespace, "inbox", read(spark, data_dir, *deliveries))
        )
        stream_with_quarantine(clean_table, quarantine_table, orders, ORDER_RULES)
    return clean_table.read()


ORDERS_CLEAN_STREAM_SQL = f"""
    SELECT * FROM {sql.clean(f"({sql.ALL_ORDERS} UNION ALL FROM orders_source_bad)")} WHERE quantity > 0"""


def orders_latest_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resent and corrected orders into a table with the latest row of each order."""
    orders = CurrentTable(
        ScratchNamespace(spark, "orders"), "orders_latest", ORDER_FEED
    )
    orders.follow(
        retail.clean_orders(
            stream_in_batches(orders.namespace, data_dir, "order_events")
        )
    )
    return orders.read().select(
        "order_id",
        "event_id",
        "shop",
        "customer_id",
        "quantity",
        "unit_price",
        "line_total",
    )


ORDERS_LATEST_UPSERT_STREAM_SQL = f"""
    SELECT order_id, event_id, shop, customer_id, quantity, unit_price, line_total FROM {sql.clean("order_events")}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, event_id DESC) = 1"""


def rule_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily violation counts per rule from the order stream, to identify days with poor data quality."""
    metrics = RuleMetrics(ScratchNamespace(spark, "metrics"), "rule_metrics")
    metrics.follow(
        stream_in_batches(metrics.namespace, data_dir, "order_events"), ORDER_RULES
    )
    return metrics.read()


RULE_METRICS_STREAM_SQL = " UNION ALL ".join(
    f"""SELECT CAST(arrived_at AS DATE) AS arrival_day, '{name}' AS rule_name, count(*) AS checked_rows,
               count(*) FILTER (WHERE {violation_sql}) AS violations, violations / checked_rows AS violation_rate
        FROM order_events GROUP BY arrival_day"""
    for name, _, violation_sql in sql.ORDER_RULES
)


def tier_revenue_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order count and revenue per tier from the order and customer change streams."""
    totals = LiveTierRevenue(ScratchNamespace(spark, "live"), "tier_revenue")
    orders = arrive(totals.namespace, "orders", read(spark, data_dir, "orders_source"))
    changes = arrive(
        totals.namespace, "changes", read(spark, data_dir, "customers_cdf")
    )
    totals.follow(orders, changes)
    totals.follow(
        arrive(totals.namespace, "orders", read(spark, data_dir, "orders_source_next")),
        changes,
    )
    totals.follow(
        orders,
        arrive(
            totals.namespace, "changes", read(spark, data_dir, "customers_cdf_next")
        ),
    )
    return totals.read().select("tier", "order_count", "revenue")


TIER_REVENUE_LIVE_STREAM_SQL = (
    f"SELECT * FROM {sql.curated_orders(sql.ALL_ORDERS, sql.ALL_CHANGES)}"
)


def daily_tier_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue by tier at order time, updating past days when late orders arrive."""
    totals = DailyTierRevenue(ScratchNamespace(spark, "daily"), "daily_tier_revenue")
    orders = stream_in_batches(totals.namespace, data_dir, "order_events")
    account_history = build_scd2_history(
        read(spark, data_dir, "customer_events").drop("city"), ACCOUNT_FEED
    )
    totals.namespace.replace(
        "account_history", account_history.sortWithinPartitions(END)
    )
    totals.follow(orders, totals.namespace.read("account_history"))
    return totals.read().drop("cents")


DAILY_TIER_REVENUE_STREAM_SQL = f"""
    SELECT CAST(ordered_at AS DATE) AS order_day, tier_at_order, {sql.TOTALS}
    FROM {sql.ORDERS_AT_ORDER_TIME} GROUP BY ALL"""


def daily_tier_revenue_restated_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue by tier from order and account streams, restating past days on late account changes."""
    totals = RestatedTierRevenue(
        ScratchNamespace(spark, "restated"), "daily_tier_revenue"
    )
    tables = {
        name: read(spark, data_dir, name)
        for name in ("order_events", "customer_events")
    }
    for arrival_filter in _build_arrival_range_filters(*tables.values()):
        append_tasks = [
            partial(arrive, totals.namespace, name, df.filter(arrival_filter))
            for name, df in tables.items()
        ]
        totals.follow(*run_concurrently(spark, *append_tasks))
    return totals.read().select("order_day", "tier_at_order", "order_count", "revenue")


DAILY_TIER_REVENUE_RESTATED_STREAM_SQL = DAILY_TIER_REVENUE_STREAM_SQL


def _build_arrival_range_filters(orders: DataFrame, changes: DataFrame) -> list[Column]:
    """Return filters that split rows into batches by arrival time, as simple ranges to allow predicate pushdown."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    arrived_at = col("arrived_at")
    epoch_seconds = timestamp_diff("SECOND", epoch, arrived_at).alias("second")
    quantiles = (
        orders.select(epoch_seconds)
        .union(changes.select(epoch_seconds))
        .approxQuantile("second", [1 / 3, 2 / 3], 0.01)
    )
    if not quantiles:
        return [lit(True)]
    lower_cutoff, upper_cutoff = (
        epoch + expr(f"INTERVAL '{int(quantile) + 1}' SECOND") for quantile in quantiles
    )
    return [
        arrived_at.isNull() | (arrived_at < lower_cutoff),
        (arrived_at >= lower_cutoff) & (arrived_at < upper_cutoff),
        arrived_at >= upper_cutoff,
    ]

"""Validate order deliveries against data quality rules and profile them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierwise.operators import rules
from tierwise.operators.rules import Policy, Rule
from tierwise.operators.statistics import profile_columns, estimate_heavy_hitters
from tierwise.plans.landing import write_with_quarantine
from tierwise.plans.update import write_checked
from tierwise.queries import sql_parts as sql
from tierwise.queries.inputs import read
from tierwise.queries.results import union_with_labels, published
from tierwise.reports import deliveries
from tierwise.retail import DROP_RULES, ORDER_RULES, ORDERS_CLEAN, priced_orders
from tierwise.storage.namespace import ScratchNamespace, column_ddl

# Given the sketch's error bound, this threshold reports every id in over 0.5% of rows and none in under 0.4%.
HOT_SHARE = 0.0045


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each standard rule in the bad delivery, without enforcing the rules."""
    return rules.build_rule_report(
        read(spark, data_dir, "orders_source_bad"), ORDER_RULES
    ).drop("null_results")


RULE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name, '{policy}' AS policy, count(*) AS checked_rows,
               count(*) FILTER (WHERE {violation_sql}) AS violations, policy = 'fail' AND violations > 0 AS stops_update
        FROM orders_source_bad""" for name, policy, violation_sql in sql.ORDER_RULES
)


def rule_warn_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bad delivery with all rules set to warn, keeping every row and listing its violated rules."""
    namespace = ScratchNamespace(spark, "warnings")
    warn_rules = rules.with_policy(ORDER_RULES, Policy.WARN)
    orders = rules.with_violated_rules(
        priced_orders(read(spark, data_dir, "orders_source_bad")), warn_rules
    )
    write_checked(namespace, ORDERS_CLEAN, orders, warn_rules).raise_on_failure()
    return namespace.read(ORDERS_CLEAN)


_NAME_IF_VIOLATED = [
    f"CASE WHEN {violation_sql} THEN '{name}' END"
    for name, _, violation_sql in sql.ORDER_RULES
]

RULE_WARN_KEEP_SQL = f"""
    SELECT *, concat_ws(',', {", ".join(_NAME_IF_VIOLATED)}) AS violated_rules
    FROM {sql.priced("orders_source_bad")}"""


def rule_drop_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orders that violate a drop rule, with the reason, so that none is dropped silently."""
    namespace = ScratchNamespace(spark, "quarantine")
    orders = priced_orders(read(spark, data_dir, "orders_source"))
    write_with_quarantine(
        namespace, ORDERS_CLEAN, "orders_quarantine", orders, DROP_RULES
    ).raise_on_failure()
    return namespace.read("orders_quarantine")


RULE_DROP_QUARANTINE_SQL = f"""
    SELECT *, concat_ws(',', {", ".join(_NAME_IF_VIOLATED[:2])}) AS violated_rules
    FROM {sql.priced()} WHERE order_id IS NULL OR customer_id IS NULL"""


def rule_first_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sample row from the bad delivery per violated rule, for use in error messages."""
    return rules.get_first_violations(
        read(spark, data_dir, "orders_source_bad"), ORDER_RULES
    )


RULE_FIRST_VIOLATION_SQL = " UNION ALL ".join(
    f"(SELECT '{name}' AS rule_name, * FROM orders_source_bad WHERE {violation_sql} ORDER BY ALL NULLS LAST LIMIT 1)"
    for name, _, violation_sql in sql.ORDER_RULES
)


def rule_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and revenue for each combination of rule results in the bad delivery."""
    checks = [*ORDER_RULES, Rule("has_price", "unit_price IS NOT NULL")]
    return deliveries.summarize_rule_combinations(
        priced_orders(read(spark, data_dir, "orders_source_bad")), checks
    )


RULE_COMBINATIONS_SQL = f"""
    SELECT order_id IS NOT NULL AS has_order_id, customer_id IS NOT NULL AS has_customer_id,
           NOT {sql.BAD_QUANTITY} AS positive_quantity, unit_price IS NOT NULL AS has_price,
           count(*) AS row_count, count(*) - count(line_total) AS null_totals, {sql.REVENUE} AS revenue
    FROM {sql.priced("orders_source_bad")} GROUP BY ALL"""


def rule_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules in the configuration table against the bad delivery and the change feed."""
    rules_by_dataset = rules.load_rules(read(spark, data_dir, "quality_rules"))
    datasets = {
        "orders": priced_orders(read(spark, data_dir, "orders_source_bad")),
        "changes": read(spark, data_dir, "customers_cdf"),
    }
    reports = {
        name: rules.build_rule_report(df, rules_by_dataset.get(name, ()))
        for name, df in datasets.items()
    }
    return union_with_labels("applies_to", reports).select(
        "rule_name",
        "applies_to",
        col("policy").alias("on_violation"),
        "checked_rows",
        "violations",
        "null_results",
        "stops_update",
    )


def rule_table_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders with a per-row warning count, enforcing the configured warn, drop and fail rules."""
    configured_rules = rules.load_rules(read(spark, data_dir, "quality_rules")).get(
        "orders", ()
    )
    warning_count = rules.violation_count(
        rules.filter_by_policy(configured_rules, Policy.WARN)
    )
    orders = priced_orders(read(spark, data_dir, "orders_source")).withColumn(
        "warnings", warning_count
    )
    namespace = ScratchNamespace(spark, "configured")
    status = write_checked(namespace, ORDERS_CLEAN, orders, configured_rules)
    return published(namespace, status, ORDERS_CLEAN, column_ddl(orders))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and skew of each column, to compare two deliveries."""
    tables = ("orders_source", "orders_source_next")
    return union_with_labels(
        "table_name",
        {name: profile_columns(read(spark, data_dir, name)) for name in tables},
    )


SOURCE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column}))
                   AS top_count
        FROM {table}"""
    for table in ("orders_source", "orders_source_next")
    for column in ("order_id", "customer_id", "quantity", "unit_price")
)


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order ids. No rule removes them, so the gold table double-counts them."""
    first_delivery = read(spark, data_dir, "orders_source")
    next_delivery = read(spark, data_dir, "orders_source_next")
    return deliveries.find_duplicate_order_ids(first_delivery, next_delivery)


REPEATED_ORDER_IDS_SQL = """
    SELECT order_id, count(*) AS row_count, count(DISTINCT (customer_id, quantity, unit_price)) AS variants,
           count(DISTINCT customer_id) AS customers, count(DISTINCT delivery) = 2 AS in_both_deliveries
    FROM (SELECT *, 1 AS delivery FROM orders_source UNION ALL SELECT *, 2 FROM orders_source_next)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""


def price_bounds_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders in the next delivery priced outside the 1st to 99th percentile of historical prices."""
    past_orders = read(spark, data_dir, "orders_source")
    new_orders = read(spark, data_dir, "orders_source_next")
    return deliveries.find_price_outliers(past_orders, new_orders)


PRICE_BOUNDS_FROM_HISTORY_SQL = """
    WITH ranked AS (
        SELECT unit_price, row_number() OVER (ORDER BY unit_price) AS place, count(*) OVER () AS n
        FROM orders_source WHERE unit_price IS NOT NULL)
    SELECT * FROM (
        SELECT *, (SELECT unit_price FROM ranked WHERE place = (n + 99) // 100) AS lower_bound,
               (SELECT unit_price FROM ranked WHERE place = (99 * n + 99) // 100) AS upper_bound
        FROM orders_source_next)
    WHERE unit_price < lower_bound OR unit_price > upper_bound"""


def hot_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy-hitter customer ids in the orders and change feed, such as house accounts and flapping records."""
    tables = ("orders_source", "customers_cdf")
    heavy_hitters = {
        name: estimate_heavy_hitters(
            read(spark, data_dir, name), "customer_id", HOT_SHARE
        )
        for name in tables
    }
    return union_with_labels("table_name", heavy_hitters)

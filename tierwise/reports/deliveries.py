"""Data quality reports to run on an order delivery before refreshing the tables."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit

from tierwise.functions.money import from_cents, to_cents
from tierwise.operators.lookup import find_duplicate_key_rows
from tierwise.operators.rules import Policy, Rule, filter_valid_rows
from tierwise.operators.statistics import compute_exact_quantiles
from tierwise.retail import DROP_RULES


def find_duplicate_order_ids(
    earlier_orders: DataFrame, later_orders: DataFrame
) -> DataFrame:
    """Find duplicate order IDs among the clean orders of two deliveries and summarize how their rows differ."""
    all_orders = earlier_orders.withColumn("is_later", lit(False)).unionByName(
        later_orders.withColumn("is_later", lit(True))
    )
    duplicates = find_duplicate_key_rows(
        filter_valid_rows(all_orders, DROP_RULES), ["order_id"]
    )
    variants = duplicates.groupBy(
        "order_id", "customer_id", "quantity", "unit_price"
    ).agg(count("*").alias("copies"), count_if("is_later").alias("later_copies"))
    row_count = F.sum("copies")
    later_row_count = F.sum("later_copies")
    return variants.groupBy("order_id").agg(
        row_count.alias("row_count"),
        count("*").alias("variants"),
        count_distinct("customer_id").alias("customers"),
        ((later_row_count > 0) & (later_row_count < row_count)).alias(
            "in_both_deliveries"
        ),
    )


def summarize_rule_combinations(
    priced_orders: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return row count, null line total count and revenue for each observed combination of rule results."""
    return priced_orders.groupBy([rule.holds.alias(rule.name) for rule in rules]).agg(
        count("*").alias("row_count"),
        count_if(isnull("line_total")).alias("null_totals"),
        from_cents(F.sum(to_cents("line_total"))).alias("revenue"),
    )


def find_price_outliers(
    historical_orders: DataFrame,
    new_orders: DataFrame,
    tail_fraction: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Return new orders priced outside the historical ``tail_fraction`` to ``1 - tail_fraction`` quantile range."""
    lower, upper = compute_exact_quantiles(
        historical_orders, "unit_price", [tail_fraction, 1 - tail_fraction]
    ) or (None, None)
    predicate = (
        "true"
        if lower is None
        else f"unit_price IS NULL OR unit_price BETWEEN {lower} AND {upper}"
    )
    rule = Rule("plausible_price", predicate, Policy.WARN)
    price_type = historical_orders.schema["unit_price"].dataType
    bounds = {
        "lower_bound": lit(lower).cast(price_type),
        "upper_bound": lit(upper).cast(price_type),
    }
    return new_orders.filter(~rule.holds).withColumns(bounds)

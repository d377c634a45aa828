"""Shared subqueries for the ``*_SQL`` statements, written for readability rather than performance."""

ALL_ORDERS = "(SELECT * FROM orders_source UNION ALL SELECT * FROM orders_source_next)"
WITH_BAD_ORDERS = (
    "(SELECT * FROM orders_source UNION ALL SELECT * FROM orders_source_bad)"
)
ALL_CHANGES = "(SELECT * FROM customers_cdf UNION ALL SELECT * FROM customers_cdf_next)"

BAD_QUANTITY = "(quantity IS NULL OR quantity <= 0)"
REVENUE = "CAST(sum(CAST(line_total AS DECIMAL(30, 2))) AS DOUBLE)"
TOTALS = f"count(*) AS order_count, {REVENUE} AS revenue"

# (name, policy, violation predicate) for each standard order rule.
ORDER_RULES = (
    ("has_order_id", "drop", "order_id IS NULL"),
    ("has_customer_id", "drop", "customer_id IS NULL"),
    ("positive_quantity", "fail", BAD_QUANTITY),
)

TIE_BREAK_ORDER = "operation IS NOT DISTINCT FROM 'DELETE' DESC, tier DESC NULLS LAST, city DESC NULLS LAST"


def priced(orders: str = "orders_source") -> str:
    return f"""(
        SELECT * REPLACE (CAST(unit_price AS DOUBLE) AS unit_price),
               CASE WHEN quantity > 0 THEN quantity * CAST(unit_price AS DOUBLE) END AS line_total
        FROM {orders})"""


def clean(orders: str = "orders_source") -> str:
    return f"(SELECT * FROM {priced(orders)} WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)"


def passes_fail_rule(orders: str = "orders_source") -> str:
    return f"NOT EXISTS (SELECT 1 FROM {orders} WHERE {BAD_QUANTITY})"


def steps(changes: str = "customers_cdf") -> str:
    """Return SQL that deduplicates events by customer and sequence number and adds the next sequence number."""
    return f"""(
        SELECT *, lead(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS next_num
        FROM (SELECT * FROM {changes}
              QUALIFY row_number() OVER (PARTITION BY customer_id, sequence_num ORDER BY {TIE_BREAK_ORDER}) = 1))"""


def history(changes: str = "customers_cdf") -> str:
    return f"""(
        SELECT customer_id, tier, city, sequence_num AS __START_AT, next_num AS __END_AT
        FROM {steps(changes)} WHERE operation IS DISTINCT FROM 'DELETE')"""


def current(changes: str = "customers_cdf") -> str:
    return f"(SELECT * FROM {history(changes)} WHERE __END_AT IS NULL)"


def attributed_orders(
    orders: str = "orders_source", changes: str = "customers_cdf"
) -> str:
    """Return SQL that left-joins each clean order to its customer's current record."""
    return f"(SELECT * FROM {clean(orders)} LEFT JOIN {current(changes)} USING (customer_id))"


def curated_orders(
    orders: str = "orders_source", changes: str = "customers_cdf"
) -> str:
    return f"(SELECT tier, {TOTALS} FROM {attributed_orders(orders, changes)} GROUP BY tier)"


def curated_after_refresh(
    orders: str = "orders_source", changes: str = "customers_cdf"
) -> str:
    """Return SQL for the gold table after an initial refresh; it is empty if the fail rule is violated."""
    return f"(SELECT * FROM {curated_orders(orders, changes)} WHERE {passes_fail_rule(orders)})"


DEDUPLICATED_ACCOUNT_EVENTS = """(
    SELECT *, lead(changed_at) OVER (PARTITION BY shop, customer_id ORDER BY changed_at) AS next_at
    FROM (SELECT * FROM customer_events
          QUALIFY row_number() OVER (PARTITION BY shop, customer_id, changed_at ORDER BY event_id DESC) = 1))"""

ORDERS_AT_ORDER_TIME = f"""(
    SELECT o.*, v.tier AS tier_at_order, v.city AS city_at_order, v.changed_at AS version_start
    FROM {clean("order_events")} o
    LEFT JOIN (SELECT * FROM {DEDUPLICATED_ACCOUNT_EVENTS} WHERE operation <> 'DELETE') v
      ON o.shop = v.shop AND o.customer_id = v.customer_id
     AND o.ordered_at >= v.changed_at AND o.ordered_at < coalesce(v.next_at, TIMESTAMP 'infinity'))"""

VERSION_TRANSITIONS = f"""(
    SELECT a.customer_id, a.tier AS from_tier, b.tier AS to_tier, a.city IS DISTINCT FROM b.city AS moved_city
    FROM {history()} a JOIN {history()} b ON a.customer_id = b.customer_id AND a.__END_AT = b.__START_AT)"""

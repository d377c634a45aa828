"""Sample source data small enough to verify by hand, and the expected gold table."""

from tests.support import make_changes_df, make_orders_df
from tierwise.plans.refresh import load_sources

# Synthetic customers: one with a late-arriving event, one with only null prices, one deleted and one unknown.
ORDERS = [
    (1, "ann", 3, "2.50"),
    (2, "ann", 1, "0.10"),
    (2, "ann", 1, "0.10"),
    (3, "bob", 4, None),
    (4, "cat", 2, "20.00"),
    (5, "dan", 1, "-1.00"),
    (None, "ann", 1, "9.00"),
    (6, None, 1, "9.00"),
]
CHANGES = [
    ("ann", "Basic", "Ash", "INSERT", 1),
    ("ann", "Top", "Cedar", "UPDATE", 8),
    ("ann", "Basic", "Birch", "UPDATE", 5),
    ("bob", "Plus", "Ash", "INSERT", 1),
    ("cat", "Plus", "Ash", "INSERT", 1),
    ("cat", None, None, "DELETE", 2),
]
EXPECTED_GOLD = [("Top", 3, 7.7), ("Plus", 1, None), (None, 2, 39.0)]


def load_sample_data(namespace):
    load_sources(
        namespace,
        make_orders_df(namespace.spark, ORDERS),
        make_changes_df(namespace.spark, CHANGES),
    )
    return namespace

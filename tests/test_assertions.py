"""Test that the table checks and the history audit each detect the kind of corruption they target."""

import time

import pytest

from tests.small_shop import load_sample_data
from tests.support import assert_rows
from tierwise.plans.refresh import Sources, load_sources, refresh
from tierwise.reports.history import audit_intervals
from tierwise.retail import CUSTOMERS_HISTORY, ORDERS_CLEAN, ORDERS_CURATED
from tierwise.sources.tables import create_local_dataframe
from tierwise.storage.namespace import ScratchNamespace

# Each case pairs the SQL that corrupts each table with the expected violation count per check.
CORRUPTION_CASES = {
    "none": ({}, {}),
    "lost copy": (
        {ORDERS_CLEAN: "SELECT DISTINCT * FROM {t}"},
        {"keeps_valid_rows": 1},
    ),
    "order without ids": (
        {ORDERS_CLEAN: "SELECT * FROM {t} UNION ALL SELECT NULL, NULL, 1, 1, 1"},
        {
            "drops_missing_order_id": 1,
            "drops_missing_customer_id": 1,
            "keeps_valid_rows": 1,
        },
    ),
    "orders doubled in clean and gold alike": (
        {
            ORDERS_CLEAN: "SELECT * FROM {t} UNION ALL SELECT * FROM {t}",
            ORDERS_CURATED: "FROM {t} |> SET order_count = 2 * order_count, revenue = 2 * revenue",
        },
        {"keeps_valid_rows": 6, "current_tier": 6},
    ),
    "price as total": (
        {ORDERS_CLEAN: "FROM {t} |> SET line_total = unit_price"},
        {"line_total": 2},
    ),
    "zero for null": (
        {ORDERS_CLEAN: "FROM {t} |> SET line_total = coalesce(line_total, 0)"},
        {"null_price": 1},
    ),
    "extra column": (
        {ORDERS_CLEAN: "SELECT *, 1 AS flag FROM {t}"},
        {"output_columns": 1},
    ),
    "lost column": (
        {ORDERS_CLEAN: "FROM {t} |> DROP line_total"},
        {"output_columns": 1, "line_total": None, "null_price": None},
    ),
    "late version open": (
        {
            CUSTOMERS_HISTORY: "FROM {t} |> SET __END_AT = if(__START_AT = 5, NULL, __END_AT)"
        },
        {"current_is_latest": 1},
    ),
    "closed versions lost": (
        {CUSTOMERS_HISTORY: "FROM {t} |> WHERE __END_AT IS NULL"},
        {"full_history": 2},
    ),
    "wrong current tier": (
        {CUSTOMERS_HISTORY: "FROM {t} |> SET tier = replace(tier, 'Top', 'Basic')"},
        {"current_is_latest": 1, "full_history": 1},
    ),
    "wrong current city": (
        {CUSTOMERS_HISTORY: "FROM {t} |> SET city = nullif(city, 'Cedar')"},
        {"current_is_latest": 1, "full_history": 1},
    ),
    "wrong past city": (
        {CUSTOMERS_HISTORY: "FROM {t} |> SET city = nullif(city, 'Birch')"},
        {"full_history": 1},
    ),
    "unreadable history": (
        {CUSTOMERS_HISTORY: "FROM {t} |> SET city = string(raise_error(city))"},
        {"current_is_latest": None, "full_history": None},
    ),
    "old tier": (
        {ORDERS_CURATED: "FROM {t} |> SET tier = replace(tier, 'Top', 'Basic')"},
        {"current_tier": 3},
    ),
    "double counting": (
        {ORDERS_CURATED: "SELECT * FROM {t} UNION ALL SELECT 'Basic', 6, 15.4"},
        {"current_tier": 6},
    ),
    "no revenue": (
        {ORDERS_CURATED: "FROM {t} |> SET revenue = 0"},
        {"current_tier": 6},
    ),
    "a cent off": (
        {ORDERS_CURATED: "FROM {t} |> SET revenue = if(tier = 'Top', 7.71, revenue)"},
        {"current_tier": 3},
    ),
}


@pytest.fixture(scope="module")
def sound(spark):
    with ScratchNamespace(spark, "sound") as namespace:
        refresh(load_sample_data(namespace)).raise_on_failure()
        yield namespace


def test_audit_counts_gaps_overlaps_and_duplicate_current_rows(spark, any_size):
    intervals_by_customer = {
        "sound": [(1, 2), (2, None)],
        "returned": [(1, 2), (4, 5)],
        "overlapping": [(1, 5), (3, None)],
        "twice open": [(1, None), (2, None)],
        "long": [(start, start + 1) for start in range(60)],
    }
    rows = [
        (customer, *interval)
        for customer, intervals in intervals_by_customer.items()
        for interval in intervals
    ]
    history_df = create_local_dataframe(
        spark, rows, "customer_id string, __START_AT bigint, __END_AT bigint"
    )
    assert_rows(audit_intervals(history_df), [(5, 68, 4, 64, 1, 2, 1)])

"""Tests for reports, using synthetic events and hand-computed expected rows."""

from datetime import date, datetime

from tests.support import assert_rows, make_changes_df, make_orders_df
from tierwise import retail
from tierwise.operators.changes import build_scd2_history
from tierwise.reports.feed import (
    find_deleted_customers,
    summarize_late_changes,
    find_operation_anomalies,
    find_sequence_gaps,
)
from tierwise.reports.history import (
    count_daily_accounts_by_tier,
    merge_tier_intervals,
    count_tier_transitions,
)
from tierwise.reports.revenue import build_revenue_bridge
from tierwise.sources import schemas
from tierwise.sources.tables import create_local_dataframe

# Ann changes city and tier, then is deleted and reinserted. Bob has no insert, has a null tier and is deleted twice.
EVENTS = [
    ("ann", "Basic", "Ash", "INSERT", 1),
    ("ann", "Basic", "Birch", "UPDATE", 2),
    ("ann", "Top", "Birch", "INSERT", 6),
    ("ann", None, None, "DELETE", 7),
    ("ann", "Top", "Birch", "INSERT", 9),
    ("bob", None, "Ash", "UPDATE", 3),
    ("bob", None, "Ash", "UPDATE", 3),
    ("bob", None, None, "UPDATE", 4),
    ("bob", None, None, "DELETE", 5),
    ("bob", None, None, "DELETE", 6),
]


def make_account_events_df(spark, *events):
    """Build events with increasing IDs from (customer, tier, operation, change day, arrival day) tuples."""
    rows = [
        (
            event_id,
            "web",
            customer,
            tier,
            None,
            operation,
            datetime(2025, 1, change_day),
            datetime(2025, 1, arrival_day),
        )
        for event_id, (customer, tier, operation, change_day, arrival_day) in enumerate(
            events
        )
    ]
    return create_local_dataframe(spark, rows, schemas.CUSTOMER_EVENTS)


def test_finds_sequence_gaps_and_counts_late_arrivals(spark):
    late_events = [
        (customer, None, None, "UPDATE", n)
        for customer in ("ann", "eve")
        for n in (3, 3, 5, 6, 12)
    ]
    gaps_df = find_sequence_gaps(
        make_changes_df(spark, EVENTS), make_changes_df(spark, late_events)
    )
    assert_rows(gaps_df, [("ann", 3, 5, 2), ("ann", 8, 8, 0), ("bob", 1, 2, 0)])


def test_tier_intervals_merge_across_city_changes_but_not_deletes(spark):
    intervals_df = merge_tier_intervals(
        build_scd2_history(make_changes_df(spark, EVENTS), retail.CUSTOMER_FEED)
    )
    ann_intervals = [
        ("ann", "Basic", 1, 6, 2),
        ("ann", "Top", 6, 7, 1),
        ("ann", "Top", 9, None, 1),
    ]
    assert_rows(intervals_df, [*ann_intervals, ("bob", None, 3, 5, 2)])


def test_tier_transitions_do_not_span_deletes(spark):
    transitions_df = count_tier_transitions(
        build_scd2_history(make_changes_df(spark, EVENTS), retail.CUSTOMER_FEED)
    )
    assert_rows(
        transitions_df,
        [("Basic", "Basic", 1, 1, 1), ("Basic", "Top", 1, 1, 0), (None, None, 1, 1, 1)],
    )


def test_finds_operations_inconsistent_with_customer_state(spark):
    expected = [
        ("ann", 6, "insert_while_live", 2),
        ("bob", 3, "update_while_absent", None),
        ("bob", 6, "delete_while_absent", 5),
    ]
    assert_rows(find_operation_anomalies(make_changes_df(spark, EVENTS)), expected)


def test_deleted_customers_include_last_known_state(spark):
    assert_rows(
        find_deleted_customers(make_changes_df(spark, EVENTS[:4])),
        [("ann", 7, "Top", "Birch", 6)],
    )


def test_change_is_out_of_order_only_if_newer_change_arrived_first(spark):
    events_df = make_account_events_df(
        spark,
        ("ann", None, "UPDATE", 3, 4),
        ("ann", None, "UPDATE", 2, 4),
        ("ann", None, "UPDATE", 1, 5),
        ("ann", None, "UPDATE", 3, 5),
        ("bob", None, "UPDATE", 2, 5),
    )
    expected = [
        ("web", date(2025, 1, 4), 2, 0, 2 * 86_400.0),
        ("web", date(2025, 1, 5), 3, 1, 4 * 86_400.0),
    ]
    assert_rows(summarize_late_changes(events_df), expected)


def test_daily_account_counts_forward_fill_state_to_each_change_date(spark):
    events_df = make_account_events_df(
        spark,
        ("ann", "Basic", "INSERT", 1, 9),
        ("bob", "Top", "INSERT", 3, 3),
        ("bob", "Basic", "INSERT", 3, 3),
        ("ann", None, "UPDATE", 7, 7),
        ("bob", None, "DELETE", 8, 8),
    )
    expected = [
        (1, "Basic", 1),
        (3, "Basic", 2),
        (7, "Basic", 1),
        (7, None, 1),
        (8, None, 1),
    ]
    assert_rows(
        count_daily_accounts_by_tier(events_df),
        [(date(2025, 1, day), *rest) for day, *rest in expected],
    )


def test_revenue_bridge_reconciles_opening_and_closing_totals(spark):
    old_orders_df = retail.clean_orders(
        make_orders_df(spark, [(1, "ann", 2, "5.00"), (2, "bob", 1, "1.00")])
    )
    new_orders_df = retail.clean_orders(make_orders_df(spark, [(3, "ann", 1, "0.50")]))
    tiers_before_df, tiers_after_df = (
        create_local_dataframe(
            spark, [("ann", tier), ("bob", "Basic")], "customer_id string, tier string"
        )
        for tier in ("Basic", "Top")
    )
    expected_basic = [
        ("Basic", "opening", 2, 11.0),
        ("Basic", "moved_out", -1, -10.0),
        ("Basic", "closing", 1, 1.0),
    ]
    expected_top = [
        ("Top", "moved_in", 1, 10.0),
        ("Top", "new_orders", 1, 0.5),
        ("Top", "closing", 2, 10.5),
    ]
    assert_rows(
        build_revenue_bridge(
            old_orders_df, new_orders_df, tiers_before_df, tiers_after_df
        ),
        expected_basic + expected_top,
    )

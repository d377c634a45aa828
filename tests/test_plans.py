"""Query plan properties that small results cannot reveal but that determine whether a job scales."""

import re
from itertools import pairwise

import pytest

from tests.support import assert_rows, make_changes_df, get_query_plan
from tierwise import retail
from tierwise.operators.lookup import lookup
from tierwise.plans.refresh import refresh
from tierwise.queries import inputs, quality, revenue
from tierwise.reports.revenue import audit_attribution
from tierwise.storage import incremental
from tierwise.streaming.changes import HistoryTable


@pytest.fixture
def data_dir(data_root, configure) -> str:
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")
    return str(data_root / "sf0.001")


def get_scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_gold_table_aggregates_before_join_and_prunes_columns(namespace, data_dir):
    refresh(namespace, inputs.get_retail_sources(data_dir)).raise_on_failure()
    clean_df = namespace.read(retail.ORDERS_CLEAN)
    history_df = namespace.read(retail.CUSTOMERS_HISTORY)
    plan = get_query_plan(retail.revenue_by_current_tier(clean_df, history_df))
    assert get_scanned_columns(plan) == [
        ["order_id", "customer_id", "line_total"],
        ["customer_id", "tier", "__DELETED", "__END_AT"],
    ]
    assert re.search(r"PushedFilters: \[.*IsNull\(__END_AT\)", plan)
    assert re.search(
        r"Exchange hashpartitioning\(customer_id.*\n.*HashAggregate.*partial_count",
        plan,
    )
    assert plan.count("Exchange") == 3


def test_drop_rules_are_pushed_down_to_scan(spark, data_dir):
    plan = get_query_plan(inputs.load_clean_orders(spark, data_dir))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)]" in plan


def test_rule_report_uses_single_scan_of_rule_columns(spark, data_dir):
    assert get_scanned_columns(
        get_query_plan(quality.rule_report(spark, data_dir))
    ) == [["order_id", "customer_id", "quantity"]]


def test_current_customers_use_partial_aggregation_and_single_shuffle(spark, data_dir):
    plan = get_query_plan(inputs.load_current_customers(spark, data_dir))
    assert (plan.count("Exchange"), "partial_max" in plan, "Window" in plan) == (
        1,
        True,
        False,
    )


def test_top_customers_apply_window_group_limit_before_shuffle(spark, data_dir):
    plan = get_query_plan(revenue.top_customers_per_tier(spark, data_dir))
    assert re.search(
        r"Exchange hashpartitioning\(tier.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.fixture
def revised_history(spark, namespace, as_if_huge, data_dir) -> HistoryTable:
    history = HistoryTable(namespace, "history", retail.CUSTOMER_FEED)
    for batch_id, sequence_nums in enumerate([(10, 20, 30), (15, 40)]):
        events = [
            (key, "Top", "Ash", "UPDATE", sequence_num)
            for key in "abc"
            for sequence_num in sequence_nums
        ]
        history.merge(make_changes_df(spark, events), batch_id)
    return history


def test_reading_revised_table_requires_no_shuffle(revised_history):
    plan = get_query_plan(revised_history.read())
    assert "LeftAnti" in plan and "Exchange" not in plan


def test_merge_reads_closed_versions_only_for_late_events(
    spark, revised_history, monkeypatch
):
    filters = []

    def lookup_spy(revisions, *args):
        filters.extend(
            re.findall(r"PushedFilters: \[(.*?)\]", get_query_plan(revisions))
        )
        return lookup(revisions, *args)

    monkeypatch.setattr(incremental, "lookup", lookup_spy)
    revised_history.merge(
        make_changes_df(spark, [("b", "Top", "Ash", "UPDATE", 50)]), 2
    )
    assert ["IsNull(__END_AT)" in pushed for pushed in filters] == [True]
    revised_history.merge(
        make_changes_df(spark, [("b", "Top", "Ash", "UPDATE", 17)]), 3
    )
    assert ["IsNull(__END_AT)" in pushed for pushed in filters] == [True, True, False]
    assert all("LessThanOrEqual(customer_id,b)" in pushed for pushed in filters)
    versions_df = (
        revised_history.read()
        .filter("customer_id = 'b'")
        .select("__START_AT", "__END_AT")
    )
    assert_rows(versions_df, pairwise([10, 15, 17, 20, 30, 40, 50, None]))


def test_materialized_history_supports_column_pruning_and_filter_pushdown(
    spark, data_dir
):
    plan = get_query_plan(
        inputs.materialize_account_history(spark, data_dir)
        .filter("shop = 'web'")
        .select("tier")
    )
    assert (
        get_scanned_columns(plan) == [["shop", "tier"]] and "EqualTo(shop,web)" in plan
    )

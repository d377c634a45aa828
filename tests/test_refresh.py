"""End-to-end tests for the retail refresh, using sources small enough to verify by hand."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tests.small_shop import CHANGES, EXPECTED_GOLD, ORDERS, load_sample_data
from tests.support import assert_rows, make_changes_df, make_orders_df
from tierwise import retail
from tierwise.errors import UpdateError
from tierwise.operators.changes import END, START
from tierwise.operators.rules import Policy, Rule
from tierwise.plans import relocation
from tierwise.plans.drills import (
    CanaryOutcome,
    PartialDeliveryNamespace,
    refresh_with_canary,
)
from tierwise.plans.mocks import load_mock_sources
from tierwise.plans.refresh import (
    CHANGES_SET_ASIDE,
    ORDERS_SET_ASIDE,
    Definitions,
    Sources,
    deliver,
    load_sources,
    refresh,
    quarantine_failing_events,
    quarantine_failing_orders,
)
from tierwise.plans.relocation import copy_tables
from tierwise.retail import (
    CUSTOMERS_CDF,
    CUSTOMERS_HISTORY,
    ORDERS_CLEAN,
    ORDERS_CURATED,
    ORDERS_RAW,
    ORDERS_SOURCE,
)
from tierwise.session import get_shared_folder
from tierwise.sources import schemas
from tierwise.sources.tables import DeliverySource, ParquetSource
from tierwise.storage.files import HadoopFileSystem
from tierwise.storage.namespace import Namespace, ScratchNamespace


@pytest.fixture(scope="module")
def built(spark):
    """Yield a refreshed namespace shared by read-only tests."""
    with ScratchNamespace(spark, "built") as namespace:
        refresh(load_sample_data(namespace)).raise_on_failure()
        yield namespace


@pytest.fixture
def shop(namespace):
    """Return a refreshed namespace isolated to a single test."""
    refresh(load_sample_data(namespace)).raise_on_failure()
    return namespace


def test_raw_orders_match_source(built):
    assert built.read(ORDERS_RAW).schema == schemas.ORDERS
    assert_rows(built.read(ORDERS_RAW), make_orders_df(built.spark, ORDERS))


def test_clean_orders_require_both_ids_and_keep_duplicates(built):
    assert_rows(built.read(ORDERS_CLEAN).select("order_id"), zip([1, 2, 2, 3, 4, 5]))


def test_line_total_is_quantity_times_price(built):
    assert built.read(ORDERS_CLEAN).filter("order_id = 1").first().line_total == 7.5


def test_line_total_is_null_when_price_is_null(built):
    assert built.read(ORDERS_CLEAN).filter("order_id = 3").first().line_total is None


def test_tables_match_declared_schemas(built):
    types = ("bigint", "string", "int", "double", "double")
    assert built.read(ORDERS_CLEAN).dtypes == list(zip(retail.CLEAN_COLUMNS, types))
    assert built.read(CUSTOMERS_HISTORY).columns == [
        "customer_id",
        "tier",
        "city",
        START,
        END,
    ]
    assert built.read(ORDERS_CURATED).dtypes == [
        ("tier", "string"),
        ("order_count", "bigint"),
        ("revenue", "double"),
    ]


def test_history_keeps_all_versions_and_highest_sequence_is_current(built):
    versions_df = (
        built.read(CUSTOMERS_HISTORY)
        .filter("customer_id = 'ann'")
        .select("city", START, END)
    )
    assert_rows(versions_df, [("Ash", 1, 5), ("Birch", 5, 8), ("Cedar", 8, None)])


def test_each_order_counts_once_under_current_tier(spark, built):
    assert_rows(spark.sql(f"SELECT * FROM {built.name}.orders_curated"), EXPECTED_GOLD)


def test_joining_all_versions_overcounts_orders(built):
    fanout_df = retail.aggregate_revenue_with_fanout(
        built.read(ORDERS_CLEAN), built.read(CUSTOMERS_HISTORY)
    )
    assert_rows(
        fanout_df,
        [("Basic", 6, 15.4), ("Top", 3, 7.7), ("Plus", 2, 40.0), (None, 1, -1.0)],
    )


def test_tier_change_reattributes_existing_orders(spark, shop):
    tier_change_df = make_changes_df(spark, [("ann", "Plus", "Ash", "UPDATE", 9)])
    deliver(shop, make_orders_df(spark, [(7, "bob", 1, "1.00")]), tier_change_df)
    status = refresh(
        shop, definitions=Definitions(change_rules=(Rule("seen", "false"),))
    )
    assert status.violations["seen"] == 1
    assert_rows(shop.read(ORDERS_CURATED), [("Plus", 5, 8.7), (None, 2, 39.0)])


def test_delivery_from_another_session_is_visible(spark, shop):
    other_session = spark.newSession()
    deliver(
        Namespace(other_session, shop.name, get_shared_folder(spark)),
        make_orders_df(other_session, [(7, "dan", 1, "1.00")]),
    )
    assert refresh(shop, tables={ORDERS_RAW}).is_success
    assert shop.read(ORDERS_RAW).count() == len(ORDERS) + 1


def test_refresh_without_new_events_does_not_republish_history(shop):
    assert refresh(shop).published == (ORDERS_CLEAN, ORDERS_CURATED, ORDERS_RAW)
    assert_rows(shop.read(ORDERS_CURATED), EXPECTED_GOLD)


def test_invalid_quantities_fail_update_until_quarantined(spark, shop):
    deliver(
        shop,
        make_orders_df(
            spark,
            [(7, "dan", 1, "1.00"), (8, "ann", None, None), (None, None, 0, "2.00")],
        ),
    )
    status = refresh(shop)
    assert (status.failed_rules, status.violations["positive_quantity"]) == (
        ["positive_quantity"],
        2,
    )
    assert shop.read(ORDERS_CLEAN).count() == 6
    assert_rows(shop.read(ORDERS_CURATED), EXPECTED_GOLD)

    quarantine_failing_orders(shop)
    assert refresh(shop).is_success
    assert_rows(shop.read(ORDERS_CURATED), [*EXPECTED_GOLD[:2], (None, 3, 40.0)])
    expected_quarantined = [
        (8, "ann", None, None, "positive_quantity"),
        (None, None, 0, Decimal("2.00"), "positive_quantity"),
    ]
    assert_rows(shop.read(ORDERS_SET_ASIDE), expected_quarantined)


def test_gold_table_failure_prevents_publishing_clean_orders(spark, shop):
    deliver(shop, make_orders_df(spark, [(7, "dan", 1, "1.00")]))
    failing_definitions = Definitions(
        curate=lambda clean_df, history_df: clean_df.selectExpr(
            "1 / (quantity - 1) AS ratio"
        )
    )
    assert (
        refresh(shop, definitions=failing_definitions).error_class == "DIVIDE_BY_ZERO"
    )
    assert shop.read(ORDERS_CLEAN).count() == 6


def test_selective_refresh_reads_unselected_tables_from_storage(spark, shop):
    delete_df = make_changes_df(spark, [("bob", None, None, "DELETE", 2)])
    deliver(shop, make_orders_df(spark, [(7, "ann", 1, "1.00")]), delete_df)
    status = refresh(shop, tables={shop.qualified(CUSTOMERS_HISTORY), ORDERS_CURATED})
    assert status.published == (CUSTOMERS_HISTORY, ORDERS_CURATED)
    assert_rows(shop.read(ORDERS_CURATED), [("Top", 3, 7.7), (None, 3, 39.0)])


@pytest.mark.parametrize(
    "tables, error_class",
    [
        ({ORDERS_CLEAN}, "UPSTREAM_TABLE_MISSING"),
        ({ORDERS_RAW, ORDERS_CLEAN, ORDERS_CURATED}, "UPSTREAM_TABLE_MISSING"),
        ({ORDERS_RAW, "orders_tidy"}, "UNKNOWN_TABLE"),
        ({ORDERS_RAW}, "TABLE_OR_VIEW_NOT_FOUND"),
    ],
)
def test_invalid_table_selection_returns_failed_status(namespace, tables, error_class):
    status = refresh(namespace, tables=tables)
    assert (status.is_success, status.error_class, status.published) == (
        False,
        error_class,
        (),
    )
    assert status.error_message


def test_source_missing_declared_column_is_rejected(spark, namespace, tmp_path):
    path = str(tmp_path / "orders")
    make_orders_df(spark, ORDERS).withColumnRenamed(
        "unit_price", "price"
    ).write.parquet(path)
    sources = replace(
        Sources.in_namespace(namespace), orders=ParquetSource(path, schemas.ORDERS)
    )
    assert (
        refresh(namespace, sources, {ORDERS_RAW}).error_class == "SOURCE_COLUMN_MISSING"
    )


def test_sources_can_be_seeded_with_sql(spark, namespace):
    seeds = {
        ORDERS_SOURCE: "(1, 'ann', 2, 1.25) AS t(order_id, customer_id, quantity, unit_price)",
        CUSTOMERS_CDF: "('ann', 'Top', 'Ash', 'INSERT', 1) AS t(customer_id, tier, city, operation, sequence_num)",
    }
    for table, values in seeds.items():
        spark.sql(
            f"CREATE TABLE {namespace.qualified(table)} USING parquet AS SELECT * FROM VALUES {values}"
        )
    refresh(namespace).raise_on_failure()
    assert_rows(namespace.read(ORDERS_CURATED), [("Top", 1, 2.5)])


def test_invalid_event_fails_every_update_until_rule_drops_it(spark, shop):
    events = [("ann", "Typo", "Ash", "UPDATE", 9), ("dan", "Top", None, "INSERT", 1)]
    deliver(shop, changes=make_changes_df(spark, events))
    rule = Rule("known_tier", "tier <> 'Typo'", Policy.FAIL)
    for _ in range(2):
        assert refresh(
            shop, definitions=Definitions(change_rules=(rule,))
        ).failed_rules == ["known_tier"]
    assert shop.read(CUSTOMERS_HISTORY).count() == 5

    assert refresh(
        shop, definitions=Definitions(change_rules=(replace(rule, policy=Policy.DROP),))
    ).is_success
    assert_rows(
        shop.read(ORDERS_CURATED), [("Top", 4, 6.7), ("Plus", 1, None), (None, 1, 40.0)]
    )


@pytest.mark.parametrize(
    "policy",
    [Policy.WARN, Policy.FAIL],
    ids=["after a success", "after a failed first portion"],
)
def test_reloading_sources_resets_change_feed(spark, namespace, policy):
    refresh(
        load_sample_data(namespace),
        definitions=Definitions(change_rules=(Rule("never", "false", policy),)),
    )
    load_sources(
        namespace,
        make_orders_df(spark, []),
        make_changes_df(spark, [("eve", "Top", "Ash", "INSERT", 1)]),
    )
    assert refresh(namespace).is_success
    assert_rows(namespace.read(CUSTOMERS_HISTORY), [("eve", "Top", "Ash", 1, None)])


def test_full_refresh_applies_changed_definition_to_old_events(shop):
    without_city = Definitions(
        feed=replace(
            retail.CUSTOMER_FEED, leave_out=("city", "operation", "sequence_num")
        )
    )
    assert refresh(shop, definitions=without_city, full=True).is_success
    assert_rows(
        shop.read(CUSTOMERS_HISTORY).filter("customer_id = 'cat'"),
        [("cat", "Plus", 1, 2)],
    )
    assert_rows(shop.read(ORDERS_CURATED), EXPECTED_GOLD)


def count_consumed_events(status) -> int:
    return sum(
        result.checked_rows
        for result in status.rule_results
        if result.rule_name == "event_has_place"
    )


def test_failed_full_refresh_preserves_history_and_checkpoint(spark, shop):
    original_rows = shop.read(CUSTOMERS_HISTORY).collect()
    deliver(shop, changes=make_changes_df(spark, [("dan", "Typo", None, "INSERT", 1)]))
    sources = Sources.in_namespace(shop)
    batched_sources = replace(
        sources, changes=replace(sources.changes, files_per_portion=3)
    )
    strict_definitions = Definitions(
        change_rules=(Rule("known_tier", "tier IS DISTINCT FROM 'Typo'", Policy.FAIL),)
    )
    status = refresh(
        shop, batched_sources, {CUSTOMERS_HISTORY}, strict_definitions, full=True
    )
    assert (status.failed_rules, status.published) == (["known_tier"], ())
    assert_rows(shop.read(CUSTOMERS_HISTORY), original_rows)
    assert count_consumed_events(refresh(shop, tables={CUSTOMERS_HISTORY})) == 1

    assert (
        count_consumed_events(
            refresh(shop, batched_sources, {CUSTOMERS_HISTORY}, full=True)
        )
        == len(CHANGES) + 1
    )
    deliver(shop, changes=make_changes_df(spark, [("dan", None, None, "DELETE", 2)]))
    assert not refresh(
        shop, batched_sources, {CUSTOMERS_HISTORY}, strict_definitions, full=True
    ).is_success
    assert count_consumed_events(refresh(shop, tables={CUSTOMERS_HISTORY})) == 1
    assert_rows(
        shop.read(CUSTOMERS_HISTORY), [*original_rows, ("dan", "Typo", None, 1, 2)]
    )


def test_refresh_returns_status_when_log_is_unwritable(namespace):
    namespace.files.create_text(
        f"{namespace.folder}/updates", "a file where the folder of the log belongs"
    )
    succeeded = refresh(load_sample_data(namespace), tables={ORDERS_RAW})
    failed = refresh(namespace, tables={"orders_tidy"})
    assert (succeeded.is_success, succeeded.is_logged, succeeded.published) == (
        True,
        False,
        (ORDERS_RAW,),
    )
    assert (failed.error_class, failed.is_logged) == ("UNKNOWN_TABLE", False)


def count_source_rows(namespace) -> list[int]:
    return [namespace.read(table).count() for table in retail.SOURCE_TABLES]


def test_delivery_retry_is_idempotent(spark):
    source_dfs = make_orders_df(spark, ORDERS), make_changes_df(spark, CHANGES)
    with load_sample_data(PartialDeliveryNamespace(spark)) as shop:
        shop.is_armed = True
        assert (
            deliver(shop, *source_dfs, "monday").error_class,
            count_source_rows(shop),
        ) == ("PlannedCrash", [8, 6])
        assert (
            deliver(shop, *source_dfs, "monday").is_success,
            count_source_rows(shop),
        ) == (True, [16, 12])
        assert ["/_added-" in folder for folder in shop.unused_folders()] == [True]
        reopened = Namespace(spark, shop.name, get_shared_folder(spark))
        assert (
            deliver(reopened, *source_dfs, "monday").published,
            count_source_rows(shop),
        ) == ((), [16, 12])
        assert (
            deliver(reopened, *source_dfs, "tuesday").is_success,
            count_source_rows(shop),
        ) == (True, [24, 18])


def test_next_update_completes_partially_published_delivery(
    spark, namespace, monkeypatch
):
    source_dfs = (make_orders_df(spark, ORDERS), make_changes_df(spark, CHANGES))
    original_rename = HadoopFileSystem.rename

    def fail_on_cdf_rename(fs, path, new_path):
        if f"/{CUSTOMERS_CDF}/" in path:
            raise OSError("The store is away.")
        original_rename(fs, path, new_path)

    load_sample_data(namespace)
    with monkeypatch.context() as patch:
        patch.setattr(HadoopFileSystem, "rename", fail_on_cdf_rename)
        assert not deliver(namespace, *source_dfs, "monday").is_success
    assert refresh(namespace, tables={ORDERS_RAW}).is_success and count_source_rows(
        namespace
    ) == [16, 12]
    assert deliver(namespace, *source_dfs, "monday").is_success and count_source_rows(
        namespace
    ) == [16, 12]


def test_refresh_skips_quarantined_events_but_fails_on_new_violations(spark, namespace):
    delivery_source = DeliverySource(
        load_sample_data(namespace), CUSTOMERS_CDF, schemas.CUSTOMER_CHANGES
    )
    sources = replace(Sources.in_namespace(namespace), changes=delivery_source)
    valid_event = ("dan", "Top", None, "INSERT", 1)
    null_key_event = (None, "Top", None, "INSERT", 1)
    deliver(
        namespace,
        changes=make_changes_df(spark, [valid_event, null_key_event, null_key_event]),
    )
    assert refresh(namespace, sources, {CUSTOMERS_HISTORY}).failed_rules == [
        "event_has_place"
    ]
    assert namespace.read(CUSTOMERS_HISTORY).count() == 5

    quarantine_failing_events(namespace)
    assert_rows(namespace.read(CHANGES_SET_ASIDE), [null_key_event, null_key_event])
    assert count_consumed_events(refresh(namespace, sources, {CUSTOMERS_HISTORY})) == 1
    deliver(
        namespace,
        changes=make_changes_df(spark, [("eve", "Top", None, "INSERT", None)]),
    )
    assert not refresh(namespace, sources, {CUSTOMERS_HISTORY}).is_success
    assert namespace.read(CUSTOMERS_HISTORY).count() == 6


def test_copied_namespace_resumes_with_new_events_only(spark, shop, monkeypatch):
    delete_events, late_events = (
        [("bob", None, None, operation, sequence_num)]
        for operation, sequence_num in (("DELETE", 5), ("UPDATE", 3))
    )
    deliver(shop, changes=make_changes_df(spark, delete_events), delivery_id="monday")
    with ScratchNamespace(spark) as target:
        copy_tables(shop, target)
        deliver(
            target, changes=make_changes_df(spark, delete_events), delivery_id="monday"
        )
        deliver(
            target, changes=make_changes_df(spark, late_events), delivery_id="tuesday"
        )
        assert count_consumed_events(refresh(target)) == 1
        assert_rows(target.read(ORDERS_CURATED), [("Top", 3, 7.7), (None, 3, 39.0)])
        with pytest.raises(UpdateError, match="already has tables"):
            copy_tables(shop, target)
    monkeypatch.setattr(relocation, "count_differences", lambda original, copy: 1)
    with ScratchNamespace(spark) as corrupted_target, pytest.raises(
        UpdateError, match="Not equal"
    ):
        copy_tables(shop, corrupted_target)


def test_canary_reports_actual_outcome_on_mismatch(spark, namespace):
    source_dfs = (make_orders_df(spark, ORDERS), make_changes_df(spark, CHANGES))
    outcome = CanaryOutcome("Top", 3, 3, 7.7)
    report = refresh_with_canary(
        namespace, *source_dfs, "ann", expected=replace(outcome, revenue=7.71)
    )
    assert (report.found, report.passed) == (outcome, False)


def test_mock_sources_contain_all_rows_for_sampled_customers_only(spark, namespace):
    orders = [(i, f"k{i % 30}", 1, None) for i in range(90)] + [(90, None, 1, None)]
    events = [(f"k{i % 40}", "Top", "Ash", "UPDATE", i) for i in range(80)]
    customers_df = load_mock_sources(
        namespace,
        make_orders_df(spark, orders),
        make_changes_df(spark, events),
        share=0.3,
    )
    sampled_ids = {row.customer_id for row in customers_df.filter("sampled").collect()}
    assert 0 < len(sampled_ids) < 40
    assert_rows(
        namespace.read(ORDERS_SOURCE),
        [order for order in orders if order[1] in sampled_ids],
    )
    assert_rows(
        namespace.read(CUSTOMERS_CDF),
        [event for event in events if event[0] in sampled_ids],
    )

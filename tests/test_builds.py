"""Test that refreshes sharing a build cache compute each table once per input and never leave it stale."""

from dataclasses import replace

import pytest

from tests.small_shop import EXPECTED_GOLD, load_sample_data
from tests.support import assert_rows, make_changes_df, make_orders_df, work_done
from tierwise.plans.builds import Builds
from tierwise.plans.drills import PartialDeliveryNamespace
from tierwise.plans.refresh import DEFAULT_DEFINITIONS, deliver, load_sources, refresh
from tierwise.retail import (
    BUILT_TABLES,
    CUSTOMERS_HISTORY,
    ORDERS_CLEAN,
    ORDERS_CURATED,
    ORDERS_RAW,
    ORDERS_SOURCE,
)


@pytest.fixture
def builds():
    return Builds()


def test_refresh_after_failed_delivery_reads_no_rows_and_reports_same_counts(
    spark, builds
):
    delivery = make_orders_df(
        spark, [(7, "ann", 1, "1.00"), (None, None, 1, None)] * 2
    ), make_changes_df(spark, [])
    with PartialDeliveryNamespace(spark) as namespace:
        first_status = refresh(load_sample_data(namespace), builds=builds)
        namespace.is_armed = True
        assert not deliver(namespace, *delivery).is_success
        with work_done(spark) as metrics:
            second_status = refresh(namespace, builds=builds)
        assert (
            second_status.is_success,
            second_status.published,
            metrics["rows_read"],
        ) == (True, (), 0)
        assert [*second_status.rule_results] == [
            result
            for result in first_status.rule_results
            if result.table == ORDERS_CLEAN
        ]
        assert_rows(namespace.read(ORDERS_CURATED), EXPECTED_GOLD)

        deliver(namespace, *delivery).raise_on_failure()
        assert refresh(namespace, builds=builds).violations["has_customer_id"] == 3
        assert_rows(
            namespace.read(ORDERS_CURATED), [("Top", 5, 9.7), *EXPECTED_GOLD[1:]]
        )


def test_each_change_type_rebuilds_only_affected_tables(spark, namespace, builds):
    def refresh_and_get_published(**options) -> set[str]:
        status = refresh(namespace, builds=builds, **options)
        status.raise_on_failure()
        return set(status.published)

    load_sources(namespace, make_orders_df(spark, []), make_changes_df(spark, []))
    assert [refresh_and_get_published(), refresh_and_get_published()] == [
        set(BUILT_TABLES),
        set(),
    ]

    spark.sql(
        f"INSERT INTO {namespace.qualified(ORDERS_SOURCE)} VALUES (1, 'ann', 2, 1.50)"
    )
    assert refresh_and_get_published() == {ORDERS_RAW, ORDERS_CLEAN, ORDERS_CURATED}
    deliver(
        namespace, changes=make_changes_df(spark, [("ann", "Top", None, "INSERT", 1)])
    )
    assert refresh_and_get_published() == {CUSTOMERS_HISTORY, ORDERS_CURATED}
    namespace.replace(ORDERS_CLEAN, namespace.read(ORDERS_CLEAN).limit(0))
    assert refresh_and_get_published() == {ORDERS_CLEAN, ORDERS_CURATED}
    assert_rows(namespace.read(ORDERS_CURATED), [("Top", 1, 3.0)])

    without_rules = replace(DEFAULT_DEFINITIONS, order_rules=())
    assert refresh_and_get_published(definitions=without_rules) == {
        ORDERS_RAW,
        ORDERS_CLEAN,
        ORDERS_CURATED,
    }
    assert refresh_and_get_published(definitions=without_rules, full=True) == set(
        BUILT_TABLES
    )


def test_table_from_aborted_refresh_is_not_marked_as_built(spark, namespace, builds):
    deliver(
        load_sample_data(namespace),
        changes=make_changes_df(spark, [(None, "Top", "Ash", "INSERT", 1)]),
    )
    assert refresh(namespace, builds=builds).failed_rules == ["event_has_place"]
    assert refresh(
        namespace, tables={ORDERS_RAW, ORDERS_CLEAN}, builds=builds
    ).published == (ORDERS_CLEAN,)

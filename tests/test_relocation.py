"""Check that table copies are verified without rereading the source and that any mismatch aborts the migration."""

import pytest

from tests.small_shop import CHANGES, ORDERS, load_sample_data
from tests.support import assert_rows, make_changes_df, make_orders_df, work_done
from tierwise.errors import UpdateError
from tierwise.plans.refresh import load_sources
from tierwise.plans.relocation import copy_tables
from tierwise.retail import ORDERS_SOURCE
from tierwise.storage.namespace import ScratchNamespace

# Simulated corruption, applied to the orders as they are written to the target.
CORRUPTION_CASES = {
    "repeat lost": lambda df: df.distinct(),
    "null filled": lambda df: df.fillna("", "customer_id"),
    "all lost": lambda df: df.limit(0),
}


@pytest.fixture
def target(spark):
    with ScratchNamespace(spark, "target") as scratch:
        yield scratch


def test_source_and_target_are_each_read_once(spark, namespace, target):
    orders = [*ORDERS, (None, None, None, None)] * 100
    load_sources(
        namespace, make_orders_df(spark, orders), make_changes_df(spark, CHANGES)
    )
    with work_done(spark) as metrics:
        copy_tables(namespace, target)
    assert metrics["rows_read"] // len(orders) == 2
    assert_rows(target.read(ORDERS_SOURCE), make_orders_df(spark, orders))


def test_empty_tables_are_copied(spark, namespace, target):
    load_sources(namespace, make_orders_df(spark, []), make_changes_df(spark, []))
    copy_tables(namespace, target)
    assert (
        target.tables() == namespace.tables() and target.read(ORDERS_SOURCE).isEmpty()
    )


@pytest.mark.parametrize("damage", CORRUPTION_CASES.values(), ids=CORRUPTION_CASES)
def test_corrupted_copy_is_rejected(namespace, target, monkeypatch, damage):
    original_replace = target.replace

    def replace_with_corruption(table, df):
        original_replace(table, damage(df) if table == ORDERS_SOURCE else df)

    monkeypatch.setattr(target, "replace", replace_with_corruption)
    with pytest.raises(UpdateError, match=f"Not equal .*: {ORDERS_SOURCE}"):
        copy_tables(load_sample_data(namespace), target)


def test_append_to_source_after_copy_aborts_migration(
    spark, namespace, target, monkeypatch
):
    original_replace = target.replace

    def replace_then_append_to_source(table, df):
        original_replace(table, df)
        if table == ORDERS_SOURCE:
            namespace.append(table, make_orders_df(spark, ORDERS[:1]))

    monkeypatch.setattr(target, "replace", replace_then_append_to_source)
    with pytest.raises(UpdateError, match=f"Not equal .*: {ORDERS_SOURCE}"):
        copy_tables(load_sample_data(namespace), target)

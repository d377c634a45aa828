"""Test delivery idempotency: a delivery ID counts as loaded while its data remains in the source tables."""

from tests.small_shop import ORDERS, load_sample_data
from tests.support import make_orders_df
from tierwise.plans.refresh import deliver, quarantine_failing_orders
from tierwise.retail import ORDERS_SOURCE
from tierwise.storage.deliveries import copy_delivery_ids
from tierwise.storage.namespace import ScratchNamespace


def deliver_and_count_new_orders(namespace, delivery_id: str) -> int:
    """Deliver one order and return the number of source rows added since the initial load."""
    deliver(
        namespace, make_orders_df(namespace.spark, ORDERS[:1]), delivery_id=delivery_id
    ).raise_on_failure()
    return namespace.read(ORDERS_SOURCE).count() - len(ORDERS)


def test_delivery_is_reloaded_exactly_once_after_sources_are_replaced(namespace):
    for _ in range(2):
        load_sample_data(namespace)
        assert [
            deliver_and_count_new_orders(namespace, "monday") for _ in range(2)
        ] == [1, 1]


def test_quarantine_preserves_delivery_ids(namespace):
    deliver_and_count_new_orders(load_sample_data(namespace), "monday")
    quarantine_failing_orders(namespace)
    assert deliver_and_count_new_orders(namespace, "monday") == 1


def test_copies_only_active_delivery_ids(spark, namespace):
    deliver_and_count_new_orders(load_sample_data(namespace), "replaced")
    deliver_and_count_new_orders(load_sample_data(namespace), "kept")
    with ScratchNamespace(spark, "heir") as target:
        target.replace(ORDERS_SOURCE, namespace.read(ORDERS_SOURCE))
        copy_delivery_ids(target, namespace)
        assert [
            deliver_and_count_new_orders(target, delivery_id)
            for delivery_id in ("kept", "replaced")
        ] == [1, 2]

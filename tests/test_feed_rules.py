"""Test that change feed rule violations are counted exactly, with no extra scan on a large initial load."""

from random import Random

import pytest

from tests.support import (
    assert_rows,
    brute_force_history,
    make_changes_df,
    make_orders_df,
    random_events,
    work_done,
)
from tierwise.operators.rules import Policy, Rule
from tierwise.operators.sizing import SMALL_INPUT_BYTES
from tierwise.plans.refresh import Definitions, load_sources, refresh
from tierwise.retail import CUSTOMERS_HISTORY

EVENTS = random_events(Random(3), 200)


def load_change_feed(namespace, events):
    load_sources(
        namespace,
        make_orders_df(namespace.spark, []),
        make_changes_df(namespace.spark, events),
    )
    return namespace


def refresh_history(namespace, *rules: Rule):
    return refresh(
        namespace,
        tables={CUSTOMERS_HISTORY},
        definitions=Definitions(change_rules=rules),
    )


def test_large_initial_load_scans_feed_once_to_validate_and_sample_and_once_to_write(
    spark, namespace, configure
):
    configure(SMALL_INPUT_BYTES.name, "0")
    load_change_feed(namespace, EVENTS)
    with work_done(spark) as metrics:
        refresh_history(namespace).raise_on_failure()
    assert metrics["rows_read"] == 2 * len(EVENTS)


def test_counts_are_exact_with_nulls_duplicates_and_hot_key(namespace, any_size):
    status = refresh_history(
        load_change_feed(namespace, EVENTS * 2),
        Rule("has_tier", "tier != ''", Policy.DROP),
    )
    valid_events = [event for event in EVENTS if event[1]]
    assert status.violations == {
        "has_tier": 2 * (len(EVENTS) - len(valid_events)),
        "event_has_place": 0,
    }
    assert {result.checked_rows for result in status.rule_results} == {2 * len(EVENTS)}
    assert_rows(namespace.read(CUSTOMERS_HISTORY), brute_force_history(valid_events))


def test_null_key_or_sequence_fails_load_with_rule_violation(namespace, any_size):
    invalid_events = [
        (None, "Top", "Ash", "INSERT", 1),
        ("hot", "Top", "Ash", "UPDATE", None),
    ] * 50
    status = refresh_history(load_change_feed(namespace, EVENTS + invalid_events))
    assert (status.error_class, status.violations) == (
        "RULE_VIOLATED",
        {"event_has_place": 100},
    )
    assert not namespace.exists(CUSTOMERS_HISTORY)


@pytest.mark.parametrize("events", [[], EVENTS], ids=["empty", "all dropped"])
def test_counts_violations_when_no_events_are_retained(namespace, any_size, events):
    status = refresh_history(
        load_change_feed(namespace, events), Rule("never", "false", Policy.DROP)
    )
    assert status.is_success and status.violations["never"] == len(events)
    assert namespace.read(CUSTOMERS_HISTORY).isEmpty()

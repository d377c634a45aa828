"""Tests for data quality rules and the updates that enforce them."""

import pytest
from pyspark import TaskContext

from tests.support import assert_rows
from tierwise.errors import UpdateError
from tierwise.operators import rules
from tierwise.operators.rules import Policy, Rule
from tierwise.plans.landing import write_with_quarantine
from tierwise.plans.update import update_log, write_checked
from tierwise.sources import schemas
from tierwise.sources.tables import create_local_dataframe

NAME_NOT_NULL_RULE = Rule("named", "name IS NOT NULL", Policy.DROP)
POSITIVE_AMOUNT_RULE = Rule("positive", "amount > 0", Policy.FAIL)
MAX_AMOUNT_RULE = Rule("modest", "amount < 100", Policy.WARN)

GOOD = ("a", 1)
LARGE = ("b", 500)
NAMELESS = (None, 2)
UNKNOWN_AMOUNT = ("c", None)
NAMELESS_ZERO = (None, 0)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "name string, amount int")


def test_warn_policy_keeps_row_and_drop_policy_removes_it(namespace, frame):
    status = write_checked(
        namespace,
        "items",
        frame(GOOD, LARGE, NAMELESS),
        [NAME_NOT_NULL_RULE, POSITIVE_AMOUNT_RULE, MAX_AMOUNT_RULE],
    )
    assert (status.is_success, status.published) == (True, ("items",))
    assert status.violations == {"named": 1, "positive": 0, "modest": 1}
    assert_rows(namespace.read("items"), [GOOD, LARGE])


@pytest.mark.parametrize(
    "offender", [UNKNOWN_AMOUNT, NAMELESS_ZERO], ids=["null result", "also dropped"]
)
def test_fail_policy_violation_preserves_existing_table(namespace, frame, offender):
    namespace.replace("items", frame(GOOD))
    status = write_checked(
        namespace,
        "items",
        frame(LARGE, offender),
        [NAME_NOT_NULL_RULE, POSITIVE_AMOUNT_RULE],
    )
    assert (status.error_class, status.failed_rules, status.published) == (
        "RULE_VIOLATED",
        ["positive"],
        (),
    )
    assert_rows(namespace.read("items"), [GOOD])
    status.raise_unless_stopped_by_rule()
    with pytest.raises(UpdateError, match="positive by 1 rows"):
        status.raise_on_failure()


def test_all_rules_are_evaluated_even_if_one_drops_every_row(namespace, frame):
    status = write_checked(
        namespace,
        "items",
        frame(GOOD, UNKNOWN_AMOUNT),
        [Rule("never", "1 = 0", "drop"), POSITIVE_AMOUNT_RULE],
    )
    assert (status.violations, status.failed_rules) == (
        {"never": 2, "positive": 1},
        ["positive"],
    )


def test_invalid_predicate_returns_failed_status_without_raising(namespace, frame):
    status = write_checked(
        namespace, "items", frame(GOOD), [Rule("typo", "amuont > 0")]
    )
    assert status.error_class.startswith("UNRESOLVED_COLUMN")
    assert not namespace.exists("items")
    with pytest.raises(UpdateError, match="amuont"):
        status.raise_unless_stopped_by_rule()


def test_retried_tasks_write_and_count_each_row_once(spark, namespace):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task is lost after its rows went out.")

    df = spark.range(0, 100, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    status = write_checked(
        namespace, "items", df, [Rule("large", "id >= 10", Policy.DROP)]
    )
    assert [
        (result.checked_rows, result.violations) for result in status.rule_results
    ] == [(100, 10)]
    assert_rows(namespace.read("items"), zip(range(10, 100)))


def test_every_update_is_logged(namespace, frame):
    assert update_log(namespace).count() == 0
    succeeded, failed = (
        write_checked(namespace, "items", frame(row), [POSITIVE_AMOUNT_RULE])
        for row in (GOOD, UNKNOWN_AMOUNT)
    )
    assert_rows(
        update_log(namespace).selectExpr(
            "update_id", "is_success", "error_class", "inline(rule_results)"
        ),
        [
            (succeeded.update_id, True, None, "items", "positive", "fail", 1, 0),
            (
                failed.update_id,
                False,
                "RULE_VIOLATED",
                "items",
                "positive",
                "fail",
                1,
                1,
            ),
        ],
    )


def test_quarantine_write_is_lossless_and_idempotent(namespace, frame):
    for _ in range(2):
        status = write_with_quarantine(
            namespace,
            "kept",
            "aside",
            frame(GOOD, GOOD, NAMELESS_ZERO),
            [NAME_NOT_NULL_RULE, POSITIVE_AMOUNT_RULE],
        )
    assert status.violations == {"named": 1, "positive": 1}
    assert_rows(namespace.read("kept"), [GOOD, GOOD])
    assert_rows(namespace.read("aside"), [(*NAMELESS_ZERO, "named,positive")])


def test_report_distinguishes_null_from_false_results(frame):
    report_df = rules.build_rule_report(
        frame(GOOD, UNKNOWN_AMOUNT, NAMELESS_ZERO),
        [NAME_NOT_NULL_RULE, POSITIVE_AMOUNT_RULE],
    )
    assert_rows(
        report_df,
        [("named", "drop", 3, 1, 0, False), ("positive", "fail", 3, 2, 1, True)],
    )


def test_first_violation_sorts_nulls_last(frame):
    violations_df = rules.get_first_violations(
        frame(GOOD, NAMELESS, UNKNOWN_AMOUNT, NAMELESS_ZERO),
        [NAME_NOT_NULL_RULE, POSITIVE_AMOUNT_RULE],
    )
    assert_rows(
        violations_df, [("named", *NAMELESS_ZERO), ("positive", *UNKNOWN_AMOUNT)]
    )


def test_unknown_policy_is_rejected():
    with pytest.raises(ValueError):
        Rule("named", "name IS NOT NULL", "ignore")


def test_oversized_rule_table_is_rejected_not_truncated(spark, monkeypatch):
    monkeypatch.setattr(rules, "MAX_CONFIGURED_RULES", 2)
    rules_df = create_local_dataframe(
        spark,
        [(name, "orders", "true", "warn") for name in "abc"],
        schemas.QUALITY_RULES,
    )
    with pytest.raises(ValueError, match="more than 2 rules"):
        rules.load_rules(rules_df)

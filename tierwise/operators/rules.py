"""Named data quality rules and violation reports.

A row violates a rule when the predicate is false *or null*. Every rule is evaluated on every row, so a
row dropped by one rule can still fail the update through another.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from functools import reduce
from operator import and_
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

Result = TypeVar("Result")

# All rules compile into a single query, so a larger rule table is rejected as a misconfiguration.
MAX_CONFIGURED_RULES = 10_000

_REPORT_ROWS = (
    "array<struct<rule_name string, policy string, checked_rows bigint, "
    "violations bigint, null_results bigint>>"
)


class Policy(StrEnum):
    """How to handle a violation: only count it, drop the row, or fail the update."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A data quality rule. ``predicate`` is the SQL condition that a valid row satisfies."""

    name: str
    predicate: str
    policy: Policy = Policy.WARN

    def __post_init__(self):
        object.__setattr__(self, "policy", Policy(self.policy))

    @property
    def holds(self) -> Column:
        """Whether a row satisfies the predicate, treating null as false."""
        return expr(self.predicate).eqNullSafe(True)


@dataclass(frozen=True)
class RuleResult:
    """The result of checking one rule against the incoming rows for ``table``."""

    table: str
    rule_name: str
    policy: Policy
    checked_rows: int
    violations: int

    @property
    def stops_update(self) -> bool:
        return self.policy is Policy.FAIL and self.violations > 0


class ViolationCounter:
    """Counts rule violations in the incoming rows for ``table``."""

    def __init__(self, table: str, rules: Sequence[Rule]):
        self._table = table
        self._rules = rules
        violations = [
            count_if(~rule.holds).alias(f"rule_{index}")
            for index, rule in enumerate(rules)
        ]
        self._counters = [F.count("*").alias("checked_rows"), *violations]

    def count(self, rows: DataFrame) -> list[RuleResult]:
        """Count violations in a separate scan of the columns that the rules reference."""
        return self._results(rows.agg(*self._counters).first().asDict())

    def count_during(
        self,
        rows: DataFrame,
        action: Callable[[DataFrame], Result],
        has_read: Callable[[Result], bool] = lambda result: True,
    ) -> tuple[Result, list[RuleResult]]:
        """Count violations as observed metrics while ``action`` reads the rows once, avoiding an extra scan.

        If the action may skip reading the rows, ``has_read`` must detect that from its result.
        """
        observation = Observation()
        result = action(rows.observe(observation, *self._counters))
        if not has_read(result):
            return result, self.count(rows)
        try:
            return result, self._results(observation.get)
        except (KeyError, Py4JJavaError):
            # Spark collects no metrics if it can determine without a scan that the action keeps no rows.
            return result, self.count(rows)

    def _results(self, counts: Mapping[str, int]) -> list[RuleResult]:
        return [
            RuleResult(
                self._table,
                rule.name,
                rule.policy,
                counts["checked_rows"],
                counts[f"rule_{index}"],
            )
            for index, rule in enumerate(self._rules)
        ]


def filter_by_policy(rules: Iterable[Rule], *policies: Policy) -> tuple[Rule, ...]:
    """Return the rules that have one of the given policies."""
    return tuple(rule for rule in rules if rule.policy in policies)


def with_policy(rules: Iterable[Rule], policy: Policy) -> tuple[Rule, ...]:
    """Return copies of the rules with their policy set to ``policy``."""
    return tuple(replace(rule, policy=policy) for rule in rules)


def load_rules(rule_table: DataFrame) -> dict[str, tuple[Rule, ...]]:
    """Load rules from a configuration table, grouped by the dataset they apply to."""
    entries = rule_table.orderBy("rule_name").limit(MAX_CONFIGURED_RULES + 1).collect()
    if len(entries) > MAX_CONFIGURED_RULES:
        raise ValueError(
            f"The rule table holds more than {MAX_CONFIGURED_RULES} rules."
        )
    rules = defaultdict(list)
    for entry in entries:
        rules[entry.applies_to].append(
            Rule(entry.rule_name, entry.predicate_sql, entry.on_violation)
        )
    return {dataset: tuple(dataset_rules) for dataset, dataset_rules in rules.items()}


def all_rules_pass(rules: Iterable[Rule]) -> Column:
    """Return whether a row passes every rule; never null."""
    return reduce(and_, [rule.holds for rule in rules], lit(True))


def filter_valid_rows(rows: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return the rows that pass every rule. Uses the raw predicates to allow predicate pushdown."""
    return rows.filter(
        reduce(and_, [expr(rule.predicate) for rule in rules], lit(True))
    )


def filter_invalid_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` rejects, with their ``violated_rules``."""
    return with_violated_rules(rows.filter(~all_rules_pass(rules)), rules)


def with_violated_rules(rows: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add ``violated_rules``: the comma-separated names of the rules a row violates."""
    return rows.withColumn(
        "violated_rules", concat_ws(",", *_violated_rule_names(rules))
    )


def violation_count(rules: Iterable[Rule]) -> Column:
    """Return the number of rules a row violates."""
    return sum(((~rule.holds).cast("int") for rule in rules), lit(0))


def build_rule_report(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one summary row per rule from a single scan of the referenced columns. Policies are not enforced."""
    entries = [
        struct(
            lit(rule.name),
            lit(rule.policy.value),
            F.count("*"),
            count_if(~rule.holds),
            count_if(expr(rule.predicate).isNull()),
        )
        for rule in rules
    ]
    stops_update = (col("policy") == Policy.FAIL.value) & (col("violations") > 0)
    totals = rows.agg(array(entries).cast(_REPORT_ROWS).alias("entries"))
    return totals.select(inline("entries")).withColumn("stops_update", stops_update)


def count_violations_by(
    rows: DataFrame, rules: Sequence[Rule], *group_columns: str
) -> DataFrame:
    """Count ``checked_rows`` and ``violations`` per group and ``rule_name``."""
    entries = [
        struct(
            lit(rule.name).alias("rule_name"),
            F.count("*").alias("checked_rows"),
            count_if(~rule.holds).alias("violations"),
        )
        for rule in rules
    ]
    return (
        rows.groupBy(*group_columns)
        .agg(array(entries).alias("entries"))
        .select(*group_columns, inline("entries"))
    )


def get_first_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the first violating row for each violated rule, ordering by all columns with nulls last."""
    violations = rows.withColumn(
        "rule_name", explode(array(_violated_rule_names(rules)))
    )
    sort_keys = [
        sort_key for name in rows.columns for sort_key in (isnull(name), col(name))
    ]
    first_row = F.min(struct(*sort_keys)).alias("lowest")
    examples = (
        violations.filter("rule_name IS NOT NULL").groupBy("rule_name").agg(first_row)
    )
    return examples.select("rule_name", "lowest.*").select("rule_name", *rows.columns)


def _violated_rule_names(rules: Iterable[Rule]) -> list[Column]:
    return [when(~rule.holds, rule.name) for rule in rules]

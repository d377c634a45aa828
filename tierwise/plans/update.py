"""Write-audit-publish updates that enforce data quality rules and return a status."""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tierwise.errors import UpdateError
from tierwise.operators.rules import (
    Policy,
    Rule,
    ViolationCounter,
    RuleResult,
    filter_by_policy,
    filter_valid_rows,
    filter_invalid_rows,
)
from tierwise.sources.tables import create_local_dataframe
from tierwise.storage.deliveries import recover_last_delivery, load_delivery_once
from tierwise.storage.namespace import TableCommit, Namespace
from tierwise.streaming.changes import ChangeFeedTable
from tierwise.streaming.runner import run_stream

_log = logging.getLogger(__name__)

RULE_VIOLATED = "RULE_VIOLATED"

_LOG_SCHEMA = """
    update_id string, finished_at timestamp, is_success boolean, published array<string>,
    error_class string, error_message string,
    rule_results array<struct<table string, rule_name string, policy string, checked_rows bigint, violations bigint>>"""


@dataclass(frozen=True)
class UpdateStatus:
    """Outcome of an update. The error fields are set if and only if it failed.

    ``rule_results`` has one entry per rule for overwritten tables, and one per rule and micro-batch for streams.
    ``is_logged`` is false if the update log could not be written; this does not affect the outcome.
    """

    update_id: str
    published: tuple[str, ...]
    rule_results: tuple[RuleResult, ...]
    error_class: str | None = None
    error_message: str | None = None
    is_logged: bool = True

    @property
    def is_success(self) -> bool:
        return self.error_class is None

    @property
    def violations(self) -> dict[str, int]:
        """Violation counts by rule name."""
        totals: Counter[str] = Counter()
        for result in self.rule_results:
            totals[result.rule_name] += result.violations
        return dict(totals)

    @property
    def failed_rules(self) -> list[str]:
        return [result.rule_name for result in self.rule_results if result.stops_update]

    def raise_on_failure(self) -> None:
        if not self.is_success:
            raise UpdateError(self.error_class, self.error_message)

    def raise_unless_stopped_by_rule(self) -> None:
        """Raise on any failure except a fail rule violation, which indicates bad data rather than a job error."""
        if self.error_class != RULE_VIOLATED:
            self.raise_on_failure()

    def as_dict(self) -> dict:
        return {"is_success": self.is_success, **asdict(self)}


class Update:
    """An in-progress update that tracks its staged tables, published tables and rule results."""

    def __init__(self, namespace: Namespace):
        self.namespace = namespace
        self._id = uuid.uuid4().hex
        self._staged: dict[str, TableCommit] = {}
        self._published: set[str] = set()
        self._rule_results: list[RuleResult] = []

    def read(self, table: str) -> DataFrame:
        """Read the version of a table staged by this update, falling back to the published version."""
        commit = self._staged.get(table)
        return (
            self.namespace.read_staged(commit) if commit else self.namespace.read(table)
        )

    def stage(
        self,
        table: str,
        rows: DataFrame,
        rules: Sequence[Rule] = (),
        columns: Sequence[str] = ("*",),
    ) -> None:
        """Stage the ``columns`` of the rows that pass the drop rules; raise if a fail rule is violated."""

        def stage_valid_rows(df: DataFrame) -> TableCommit:
            return self.namespace.stage(
                table,
                filter_valid_rows(df, filter_by_policy(rules, Policy.DROP)).select(
                    *columns
                ),
            )

        commit, results = (
            ViolationCounter(table, rules).count_during(rows, stage_valid_rows)
            if rules
            else (stage_valid_rows(rows), [])
        )
        self._judge(results)
        self._staged[table] = commit

    def is_staged(self, table: str) -> bool:
        return table in self._staged

    def carry_over(self, results: Sequence[RuleResult]) -> None:
        """Record the cached rule results from the last build of an up-to-date table."""
        self._judge(results)

    def screen(
        self,
        table: str,
        rows: DataFrame,
        rules: Sequence[Rule],
        quarantine_table: str,
        columns: Sequence[str],
    ) -> None:
        """Publish rows that violate a rule of ``table`` to ``quarantine_table``; raise if a fail rule is violated."""

        def stage_invalid_rows(df: DataFrame) -> None:
            self.stage(
                quarantine_table, filter_invalid_rows(df, rules), columns=columns
            )

        _, results = ViolationCounter(table, rules).count_during(
            rows, stage_invalid_rows
        )
        self.publish(quarantine_table)
        self._judge(results)

    def follow(
        self,
        table: ChangeFeedTable,
        stream_df: DataFrame,
        rules: Sequence[Rule] = (),
        extract_events: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
        from_start: bool = False,
    ) -> None:
        """Merge and publish each new micro-batch of a stream, or rebuild the table if ``from_start`` is set.

        A micro-batch that violates a fail rule is not merged and is retried by the next update. A
        rebuild is published only once it is complete.
        """

        def apply_drop_rules(events_df: DataFrame) -> DataFrame:
            return filter_valid_rows(events_df, filter_by_policy(rules, Policy.DROP))

        def merge_batch(
            target: ChangeFeedTable, batch_df: DataFrame, batch_id: int
        ) -> None:
            events_df = extract_events(batch_df)
            key_order = None
            if rules:
                key_order, results = ViolationCounter(table.name, rules).count_during(
                    events_df,
                    lambda df: target.sampled_order(apply_drop_rules(df)),
                    has_read=lambda result: result is not None,
                )
                self._judge(results)
            target.merge(apply_drop_rules(events_df), batch_id, key_order)
            if target is table:
                self._published.add(table.name)

        with table.catching_up(from_start) as target:
            run_stream(target, stream_df, partial(merge_batch, target))
        if target is not table:
            self._published.add(table.name)

    def append_once(self, delivery_id: str, tables: Mapping[str, DataFrame]) -> None:
        """Atomically append rows to the given tables, unless this delivery has already been loaded."""
        if load_delivery_once(self.namespace, delivery_id, tables):
            self._published.update(tables)

    def publish(self, *tables: str) -> None:
        """Make the given staged tables visible to readers. Defaults to all staged tables."""
        for table in tables or list(self._staged):
            self.namespace.publish(self._staged.pop(table))
            self._published.add(table)

    def status(self, error: Exception | None = None) -> UpdateStatus:
        error_fields = (
            (_get_error_class(error), str(error) or repr(error)) if error else ()
        )
        return UpdateStatus(
            self._id,
            tuple(sorted(self._published)),
            tuple(self._rule_results),
            *error_fields,
        )

    def _judge(self, results: Sequence[RuleResult]) -> None:
        self._rule_results.extend(results)
        if failures := [result for result in results if result.stops_update]:
            summary = ", ".join(
                f"{result.rule_name} by {result.violations} rows" for result in failures
            )
            raise UpdateError(
                RULE_VIOLATED,
                f"{failures[0].table} is not updated. Violated: {summary}.",
            )


def run_update(
    namespace: Namespace, update_fn: Callable[[Update], None]
) -> UpdateStatus:
    """Run ``update_fn``, publish staged tables on success, and log the outcome. Failures are returned, not raised."""
    update = Update(namespace)
    try:
        recover_last_delivery(namespace)
        update_fn(update)
        update.publish()
        status = update.status()
        _log.info(
            "Update of %s published %s. Violations: %s",
            namespace.name,
            status.published,
            status.violations,
        )
    except Exception as error:
        status = update.status(error)
        is_unexpected = not isinstance(error, UpdateError)
        _log.warning(
            "Update of %s failed: %s",
            namespace.name,
            status.error_message,
            exc_info=is_unexpected,
        )
    try:
        _write_update_log(namespace, status)
    except Exception as error:
        _log.warning(
            "The outcome of the update of %s cannot be logged: %s",
            namespace.name,
            error,
        )
        status = replace(status, is_logged=False)
    return status


def write_checked(
    namespace: Namespace, table: str, rows: DataFrame, rules: Sequence[Rule]
) -> UpdateStatus:
    """Overwrite one table while enforcing ``rules``, leaving it unchanged if a fail rule is violated."""
    return run_update(namespace, lambda update: update.stage(table, rows, rules))


def update_log(namespace: Namespace) -> DataFrame:
    """Return one row per update of the namespace, with its outcome and per-rule counts."""
    log_dir = _get_log_folder(namespace)
    if not namespace.files.exists(log_dir):
        return create_local_dataframe(namespace.spark, [], _LOG_SCHEMA)
    return namespace.spark.read.schema(_LOG_SCHEMA).json(log_dir)


def _get_error_class(error: Exception) -> str:
    if isinstance(error, UpdateError):
        return error.error_class
    return (
        error.getCondition() if isinstance(error, PySparkException) else None
    ) or type(error).__name__


def _get_log_folder(namespace: Namespace) -> str:
    return f"{namespace.folder}/updates"


def _write_update_log(namespace: Namespace, status: UpdateStatus) -> None:
    now = datetime.now(UTC)
    path = f"{_get_log_folder(namespace)}/{now:%Y%m%dT%H%M%S}-{status.update_id}.json"
    namespace.files.create_text(
        path, json.dumps({"finished_at": now.isoformat(), **status.as_dict()})
    )

"""Build cache that lets repeated refreshes within a job skip tables whose inputs are unchanged."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierwise.operators.rules import Rule, RuleResult
from tierwise.plans.update import Update
from tierwise.storage.namespace import compute_file_fingerprint


class _BuildRecord(NamedTuple):
    """Cache entry holding a table's definition and input fingerprint, output fingerprint, and rule results."""

    origin: tuple[object, str]
    written: str
    rule_results: Sequence[RuleResult]


class Builds:
    """In-memory build cache shared by the refreshes of one job. A new job starts with an empty cache.

    Only suitable for definitions and rules that depend solely on their input rows, not on the current time, for example.
    """

    def __init__(self):
        self._last: dict[str, _BuildRecord] = {}

    def stage(
        self,
        update: Update,
        definition: object,
        table: str,
        rows: DataFrame,
        rules: Sequence[Rule] = (),
        columns: Sequence[str] = ("*",),
    ) -> None:
        """Call ``Update.stage`` unless the published table was built from the same ``definition`` and input files."""
        cache_key = (definition, compute_file_fingerprint(rows))
        cached = self._last.get(table)
        if (
            cached
            and cached.origin == cache_key
            and cached.written == _get_published_fingerprint(update, table)
        ):
            update.carry_over(cached.rule_results)
            return
        update.stage(table, rows, rules, columns)
        results = [
            result for result in update.status().rule_results if result.table == table
        ]
        self._last[table] = _BuildRecord(
            cache_key, compute_file_fingerprint(update.read(table)), results
        )


def _get_published_fingerprint(update: Update, table: str) -> str | None:
    return (
        compute_file_fingerprint(update.read(table))
        if update.namespace.exists(table)
        else None
    )

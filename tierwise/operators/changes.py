"""Build current rows or a version history from a CDC feed of inserts, updates and deletes.

This module uses three representations:

* *steps*: events projected to the stored columns, plus ``__START_AT`` and the ``__DELETED`` flag;
* a *timeline*: steps deduplicated by key and sequence value, each with ``__END_AT``;
* a *history* (slowly changing dimension, type 2): the timeline without its deletes.

A stored timeline keeps deletes as tombstones, because a late event must end at them and must not undo them.
Results depend only on the set of events, not on arrival order, duplicates or batching.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, struct, when, xxhash64

from tierwise.operators.ordered import KeyOrder

START = "__START_AT"
END = "__END_AT"
DELETED = "__DELETED"

_IS_STORED = "__IS_STORED"
_STORED_END = "__STORED_END"


@dataclass(frozen=True)
class ChangeFeed:
    """Configuration for a CDC feed. Each event must hold a full row image with sortable columns.

    Attributes:
        keys: The columns that identify an entity.
        sequence: The column, of any sortable type, that orders one entity's events.
        delete_when: A SQL condition that marks deletes.
        leave_out: Control columns to exclude from the output.
        tie_break: Columns whose greatest value wins among events with the same key and sequence.
            Remaining ties go to deletes, then to the greatest values, column by column with nulls lowest.
    """

    keys: tuple[str, ...]
    sequence: str
    delete_when: str = "false"
    leave_out: tuple[str, ...] = ()
    tie_break: tuple[str, ...] = ()

    def __post_init__(self):
        if not self.keys or isinstance(self.keys, str):
            raise ValueError(
                "A change feed needs a sequence of one or more key columns."
            )
        if set(self.keys) & set(self.leave_out):
            raise ValueError("Key columns cannot be left out.")

    @property
    def is_delete(self) -> Column:
        return expr(self.delete_when).eqNullSafe(True)

    @property
    def has_place(self) -> str:
        """The SQL condition that an event's key and sequence columns are all non-null."""
        return " AND ".join(
            f"`{name}` IS NOT NULL" for name in (*self.keys, self.sequence)
        )

    @property
    def hidden(self) -> list[str]:
        """Internal columns kept on steps only to resolve conflicts with later events."""
        return [
            DELETED,
            *[column for column in self.tie_break if column in self.leave_out],
        ]

    def steps(self, events: DataFrame) -> DataFrame:
        """Convert each event to a step. A null key or sequence value fails the job."""
        retained_columns = [
            name
            for name in events.columns
            if name not in self.leave_out or name in self.tie_break
        ]
        null_error = raise_error(
            f"A change event lacks one of: {', '.join([*self.keys, self.sequence])}."
        )
        start = when(expr(self.has_place), col(self.sequence)).otherwise(null_error)
        return events.select(
            *retained_columns, start.alias(START), self.is_delete.alias(DELETED)
        )

    def rank(self, steps: DataFrame) -> list[str]:
        """Return the columns that order a key's steps. Among conflicting steps, the last takes precedence."""
        leading_columns = [START, *self.tie_break, DELETED]
        return [
            *leading_columns,
            *[
                name
                for name in steps.columns
                if name not in (*self.keys, *leading_columns, END)
            ],
        ]


def get_latest_steps(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest step per key, including deletes. Partial aggregation before the shuffle avoids skew."""
    steps = feed.steps(events)
    return _top_ranked_per_group(steps, feed.keys, feed.rank(steps))


def deduplicate_steps(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the highest-ranked step for each key and sequence value."""
    steps = feed.steps(events)
    return _top_ranked_per_group(steps, [*feed.keys, START], feed.rank(steps))


def get_current_rows(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the open versions, omitting ``__END_AT``, without building the full history."""
    return drop_deletes(get_latest_steps(events, feed), feed)


def sampled_order(events: DataFrame, feed: ChangeFeed) -> KeyOrder | None:
    """Sample the events in one pass to plan how ``build_timeline`` slices hot keys.

    Returns None if the input is too small to need it. Null keys or sequence values do not fail this pass.
    """
    positions = events.select(*feed.keys, col(feed.sequence).alias(START))
    order = KeyOrder.measure(
        positions, feed.keys, [START], ties=feed.rank(feed.steps(events))[1:]
    )
    return None if order.hot.sample is None else order


def build_timeline(
    events: DataFrame, feed: ChangeFeed, order: KeyOrder | None = None
) -> DataFrame:
    """Return deduplicated steps, each ending where the next step of its key starts.

    Passing the result of ``sampled_order`` saves a scan.
    """
    steps = feed.steps(events)
    return _deduplicate_and_close_steps(steps, feed, feed.rank(steps), order)


def build_scd2_history(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return one row per version, valid from ``__START_AT`` until ``__END_AT`` (null for open versions)."""
    return drop_deletes(build_timeline(events, feed), feed)


def drop_deletes(steps: DataFrame, feed: ChangeFeed) -> DataFrame:
    return steps.filter(f"NOT {DELETED}").drop(*feed.hidden)


def get_open_versions(versions: DataFrame) -> DataFrame:
    """Return the current rows of a history, at most one per key."""
    return versions.filter(f"{END} IS NULL")


def get_revised_steps(
    stored: DataFrame, events: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return only the timeline rows that new events insert or update.

    ``stored`` only needs the rows that the events can affect (see ``temporal.get_affected_versions``).
    """
    steps = feed.steps(events)
    existing = stored.withColumnRenamed(END, _STORED_END).withColumn(
        _IS_STORED, lit(True)
    )
    combined = steps.withColumn(_IS_STORED, lit(False)).unionByName(
        existing, allowMissingColumns=True
    )
    # A stored step outranks an identical incoming one, so replaying an event is idempotent.
    timeline = _deduplicate_and_close_steps(
        combined, feed, [*feed.rank(steps), _IS_STORED]
    )
    return timeline.filter(f"NOT ({_IS_STORED} AND {END} <=> {_STORED_END})").drop(
        _IS_STORED, _STORED_END
    )


def build_merge_actions(
    stored: DataFrame, revised: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Derive a ``merge_action`` (insert, update or delete) for each version affected by the ``revised`` steps.

    Rows carry the new values, all null for a delete, and the version's previous end as ``old_end_at``.
    """
    merge_keys = [*feed.keys, START]
    value_columns = [
        name for name in revised.columns if name not in (*merge_keys, *feed.hidden)
    ]
    existing = drop_deletes(stored, feed).select(
        *merge_keys, col(END).alias("old_end_at"), lit(True).alias(_IS_STORED)
    )
    was_version = col(_IS_STORED).isNotNull()
    is_version = ~col(DELETED)
    action = when(~was_version, "insert").when(is_version, "update").otherwise("delete")
    return (
        revised.join(existing, merge_keys, "left")
        .filter(was_version | is_version)
        .select(
            *merge_keys,
            action.alias("merge_action"),
            *[when(is_version, col(name)).alias(name) for name in value_columns],
            "old_end_at",
        )
    )


def get_superseding_steps(
    stored: DataFrame, events: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return the latest step of each key in ``events`` if it outranks all ``stored`` steps of that key."""
    latest = get_latest_steps(events, feed)
    rank_columns = feed.rank(latest)
    key_conditions = [
        col(f"stored.`{key}`") == col(f"latest.`{key}`") for key in feed.keys
    ]
    stored_rank, latest_rank = (
        struct([f"{side}.`{name}`" for name in rank_columns])
        for side in ("stored", "latest")
    )
    return latest.alias("latest").join(
        stored.alias("stored"),
        [*key_conditions, stored_rank >= latest_rank],
        "left_anti",
    )


def _top_ranked_per_group(
    steps: DataFrame, group_columns: Sequence[str], rank_columns: Sequence[str]
) -> DataFrame:
    """Return the highest step by ``rank_columns`` in each group, preserving all columns."""
    struct_columns = [
        name
        for name in dict.fromkeys([*rank_columns, *steps.columns])
        if name not in group_columns
    ]
    # This is a sort-based aggregate; a leading hash avoids comparing keys with a common prefix.
    top_ranked = steps.groupBy(xxhash64(*group_columns), *group_columns).agg(
        F.max(struct(*struct_columns)).alias("winner")
    )
    return top_ranked.select(*group_columns, "winner.*").select(steps.columns)


def _deduplicate_and_close_steps(
    steps: DataFrame,
    feed: ChangeFeed,
    rank_columns: Sequence[str],
    order: KeyOrder | None = None,
) -> DataFrame:
    """Deduplicate and set ``__END_AT`` in one sort, dropping any step whose successor has the same start."""
    order = order or KeyOrder.measure(steps, feed.keys, [START], ties=rank_columns[1:])
    if order.has_heap:
        steps = _top_ranked_per_group(steps, [*feed.keys, START], rank_columns)
    return order.with_next(steps, END).filter(f"NOT ({END} <=> {START})")

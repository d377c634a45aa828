"""Tables maintained from a CDC feed: full history (SCD Type 2) or current rows only (SCD Type 1)."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.operators import changes
from tierwise.operators.changes import DELETED, END, START, ChangeFeed
from tierwise.operators.ordered import KeyOrder
from tierwise.operators.sizing import is_small
from tierwise.session import cut_lineage
from tierwise.storage.incremental import MergeTable
from tierwise.storage.namespace import COMMIT_COLUMN, Namespace
from tierwise.streaming.runner import PRE_STREAM_BATCH_ID, run_stream

_EARLIEST = "__EARLIEST"


class ChangeFeedTable(MergeTable, ABC):
    """A table of record versions (steps) from a change feed. Deletes are stored as hidden tombstones."""

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        feed: ChangeFeed,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        super().__init__(namespace, name, keys, f"NOT {DELETED}", feed.hidden, order)
        self.feed = feed

    def follow(self, events_df: DataFrame) -> list[int]:
        """Merge new events from a stream, resuming from the last checkpoint."""
        with self.catching_up() as table:
            return run_stream(table, events_df, table.merge)

    def sampled_order(self, events_df: DataFrame) -> KeyOrder | None:
        """Precompute the initial sampling pass for merging these events, or return None if the merge has none."""
        return None

    @abstractmethod
    def merge(
        self, events_df: DataFrame, portion: int, order: KeyOrder | None = None
    ) -> None:
        """Merge a batch of events unless it is already committed. ``order`` is an optional ``sampled_order`` result."""

    def adopt(self, versions_df: DataFrame, events_df: DataFrame) -> None:
        """Bootstrap the table from ``versions_df``, which must reflect all events so far.

        Those events are checkpointed as consumed without being read.
        """
        self.overwrite(versions_df, PRE_STREAM_BATCH_ID)
        run_stream(
            self, events_df, lambda _, portion: self.add(versions_df.limit(0), portion)
        )


class HistoryTable(ChangeFeedTable):
    """An SCD Type 2 table holding every version of each key, with ``__START_AT`` and ``__END_AT``.

    A micro-batch sorts only the stored versions its events can affect, and writes only changed rows.
    Open versions sort first in every file, so in-order events skip the closed ones. There is no
    watermark: late events are always applied at the correct point in the history.
    """

    def __init__(self, namespace: Namespace, name: str, feed: ChangeFeed):
        super().__init__(
            namespace, name, feed, [*feed.keys, START], order=[END, *feed.keys]
        )

    def sampled_order(self, events_df: DataFrame) -> KeyOrder | None:
        # Later batches are sampled together with the stored versions they affect.
        return (
            changes.sampled_order(events_df, self.feed)
            if self.last_portion is None
            else None
        )

    def merge(
        self, events_df: DataFrame, portion: int, order: KeyOrder | None = None
    ) -> None:
        if self.last_portion is None:
            upserts_df = changes.build_timeline(events_df, self.feed, order)
        else:
            upserts_df = changes.get_revised_steps(
                self._reached_by(events_df), events_df, self.feed
            )
        self.add(upserts_df, portion)

    def merge_with_actions(self, events_df: DataFrame, portion: int) -> DataFrame:
        """Merge events into the existing table and return the resulting inserts, updates and deletes."""
        affected_df = self._reached_by(events_df)
        upserts_df = cut_lineage(
            changes.get_revised_steps(affected_df, events_df, self.feed)
        )
        self.add(upserts_df, portion)
        return changes.build_merge_actions(affected_df, upserts_df, self.feed)

    def backfill(self, events_df: DataFrame) -> None:
        """Rebuild the table from the complete change log, for an initial load or a repair.

        The stream keeps its checkpoint; any events it redelivers have no effect.
        """
        last_batch_id = self.last_portion
        self.overwrite(
            changes.build_timeline(events_df, self.feed),
            PRE_STREAM_BATCH_ID if last_batch_id is None else last_batch_id,
        )

    def _reached_by(self, events_df: DataFrame) -> DataFrame:
        """Return the stored versions of each incoming key that are open or end after that key's earliest event."""
        keys = self.feed.keys
        ends_after_earliest = f"{END} > {_EARLIEST}"
        earliest_df = events_df.groupBy(*keys).agg(
            F.min(self.feed.sequence).alias(_EARLIEST)
        )
        if is_small(self.revisions()):
            return (
                self.rows_for(earliest_df, keys)
                .filter(f"{END} IS NULL OR {ends_after_earliest}")
                .drop(_EARLIEST)
            )

        # Closing a version always writes a later open one, so the most recently written open version is current.
        affected_df = cut_lineage(
            self._newest(
                self.revisions_for(earliest_df, keys, among=f"{END} IS NULL"), keys
            )
        )
        late_keys_df = affected_df.filter(f"{_EARLIEST} < {START}").select(
            *keys, _EARLIEST
        )
        if not late_keys_df.isEmpty():
            # A delta row may end earlier than the row it supersedes, so delta rows cannot be pruned by end time.
            predicate = f"{ends_after_earliest} OR {COMMIT_COLUMN} > {self.namespace.editions(self.name)[0].number}"
            closed_df = self.rows_for(
                late_keys_df, keys, among=f"{END} IS NOT NULL", where=predicate
            ).filter(ends_after_earliest)
            affected_df = affected_df.unionByName(cut_lineage(closed_df))
        return affected_df.drop(_EARLIEST)


class CurrentTable(ChangeFeedTable):
    """An SCD Type 1 table with one row per active key and the event's sequence value as ``__START_AT``.

    Deleted keys keep a hidden tombstone so that late events cannot reinsert them.
    """

    def __init__(self, namespace: Namespace, name: str, feed: ChangeFeed):
        super().__init__(namespace, name, feed, feed.keys)

    def merge(
        self, events_df: DataFrame, portion: int, order: KeyOrder | None = None
    ) -> None:
        if self.last_portion is None:
            upserts_df = changes.get_latest_steps(events_df, self.feed)
        else:
            existing_df = self.revisions_for(
                events_df.select(*self.feed.keys).distinct(), self.feed.keys
            )
            upserts_df = changes.get_superseding_steps(
                existing_df, events_df, self.feed
            )
        self.add(upserts_df, portion)

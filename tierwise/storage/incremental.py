"""Streaming tables that are updated incrementally: each micro-batch writes only the rows it changes.

Every commit records its micro-batch ID (``portion``), which makes writes idempotent. A batch that
Spark replays is either skipped because it is already committed, or rewritten from the same
committed state as before.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number

from tierwise.errors import UpdateError
from tierwise.operators.lookup import lookup, filter_by_key_range
from tierwise.session import get_shuffle_partitions
from tierwise.storage.namespace import COMMIT_COLUMN, TableCommit, Namespace, column_ddl

# Deltas slow down reads, but compaction rewrites the table. Compact only once they reach both a minimum size
# and a quarter of the base, or are too numerous. Tiny deltas count too, as each must be listed and opened.
MIN_FOLD_BYTES = 128 * 2**20
MIN_PART_BYTES = 8 * 2**20
MAX_UNFOLDED_PORTIONS = 256

STAND_IN_SUFFIX = "__rebuild"

_AGE = "__AGE"


class StreamTable:
    """A table that tracks its committed micro-batches and its stream's checkpoint location."""

    def __init__(self, namespace: Namespace, name: str):
        self.namespace = namespace
        self.name = name

    def read(self) -> DataFrame:
        return self.namespace.read(self.name)

    @property
    def last_portion(self) -> int | None:
        """The ID of the last committed batch, or None if the stream starts from scratch."""
        latest_commit = self._continued_edition()
        return latest_commit.portion if latest_commit else None

    def holds(self, portion: int) -> bool:
        last_batch_id = self.last_portion
        return last_batch_id is not None and portion <= last_batch_id

    @property
    def progress_folder(self) -> str:
        """The stream's checkpoint location."""
        return f"{self.namespace.folder}/{self._progress()}"

    def start_over(self) -> None:
        """Reset the stream so that its next run does a full refresh. The table stays readable until then."""
        self.namespace.files.create_folder(
            f"{self.namespace.folder}/{self._own_progress(self._generation() + 1)}"
        )

    def overwrite(self, rows: DataFrame, portion: int) -> None:
        """Overwrite the table with ``rows``, which reflect the stream up to batch ID ``portion``."""
        self._publish(self._stage(rows), portion)

    def _stage(
        self, rows: DataFrame, previous_commit: TableCommit | None = None
    ) -> TableCommit:
        return self.namespace.stage(self.name, rows)

    def _publish(
        self, commit: TableCommit, portion: int, progress: str | None = None
    ) -> None:
        view = self._view(commit)
        generation = self._generation()
        progress = progress or self._progress()
        self.namespace.publish(
            replace(
                commit,
                view=view,
                portion=portion,
                generation=generation,
                progress=progress,
            )
        )

    def _view(self, commit: TableCommit) -> str | None:
        return None

    def _continued_edition(self) -> TableCommit | None:
        commits = self.namespace.editions(self.name)
        return (
            commits[-1]
            if commits and commits[-1].generation == self._generation()
            else None
        )

    def _generation(self) -> int:
        commits = self.namespace.editions(self.name)
        generation = (commits[-1].generation or 0) if commits else 0
        while self.namespace.files.exists(
            f"{self.namespace.folder}/{self._own_progress(generation + 1)}"
        ):
            generation += 1
        return generation

    def _progress(self) -> str:
        latest_commit = self._continued_edition()
        return (
            latest_commit.progress
            if latest_commit and latest_commit.progress
            else self._own_progress(self._generation())
        )

    def _own_progress(self, generation: int) -> str:
        return f"progress/{self.name}/{generation}"


class AggregateTable(StreamTable, ABC):
    """A small table of running totals that each micro-batch overwrites."""

    @abstractmethod
    def add_up(self, increments_df: DataFrame) -> DataFrame:
        """Aggregate increments into table rows. The result must be re-aggregatable with further increments."""

    def add(self, increments_df: DataFrame, portion: int) -> None:
        """Add a batch to the totals, unless that batch is already committed."""
        if self.holds(portion):
            return
        if self.last_portion is not None:
            increments_df = increments_df.unionByName(
                self.read().select(increments_df.columns)
            )
        self.overwrite(self.add_up(increments_df), portion)


class AppendTable(StreamTable):
    """A table that appends each micro-batch exactly once, as a new partition."""

    def add(self, rows: DataFrame, portion: int) -> None:
        """Append the rows of a batch, unless that batch is already committed."""
        last_batch_id = self.last_portion
        if last_batch_id is None:
            self.overwrite(rows, portion)
        elif portion > last_batch_id:
            latest_commit = self.namespace.editions(self.name)[-1]
            if latest_commit.columns != column_ddl(rows):
                raise UpdateError(
                    "LAYOUT_CHANGED",
                    f"{self.name} has other columns; its stream must start over.",
                )
            self._publish(
                replace(self._stage(rows, latest_commit), base=latest_commit.base),
                portion,
            )

    def _view(self, commit: TableCommit) -> str:
        return (
            f"SELECT * EXCEPT ({COMMIT_COLUMN}) FROM {self._parts(commit.base, commit)}"
        )

    def _parts(self, first: int, last: TableCommit) -> str:
        return f"(SELECT * FROM {self.namespace.parts_table(last)} WHERE {COMMIT_COLUMN} BETWEEN {first} AND {last.number})"


class MergeTable(AppendTable):
    """A merge-on-read table, unique on ``keys``, to which each micro-batch writes only changed rows.

    The first partition is the base and later ones are deltas, whose rows supersede earlier rows with
    the same key. All partitions are bucketed identically by key, so readers deduplicate without a
    shuffle. Files are sorted by ``order`` (default: the keys) for data skipping on Parquet statistics.

    Readers see the rows that satisfy ``visible``, without the ``hidden_columns``, so tombstones can
    be stored without being exposed. Keys are never null.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        keys: Sequence[str],
        visible: str = "true",
        hidden_columns: Sequence[str] = (),
        order: Sequence[str] = (),
    ):
        super().__init__(namespace, name)
        self._keys = list(keys)
        self._visible = visible
        self._hidden = list(hidden_columns)
        self._order = list(order or keys)

    def add(self, rows: DataFrame, portion: int) -> None:
        """Upsert ``rows``, which must contain at most one row per key."""
        super().add(rows, portion)
        if self._is_due_for_fold():
            self.fold()

    def revisions(self) -> DataFrame:
        """Return all stored rows with their ``__EDITION``, including superseded and hidden rows."""
        latest_commit = self.namespace.editions(self.name)[-1]
        return self.namespace.spark.sql(self._parts(latest_commit.base, latest_commit))

    def in_force(self) -> DataFrame:
        """Return the latest row for each key, including hidden rows."""
        return self.namespace.spark.sql(
            f"FROM {self._in_force(self.namespace.editions(self.name)[-1])}"
        ).drop(COMMIT_COLUMN)

    def revisions_for(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        among: Column | str = "true",
        where: str = "true",
    ) -> DataFrame:
        """Inner join the stored revisions to ``lookup_df``, which is unique on ``keys``. Unmatched revisions are not shuffled.

        ``among`` filters the scan, and ``where`` is an additional join condition.
        """
        return lookup(
            filter_by_key_range(self.revisions().filter(among), lookup_df, keys),
            lookup_df,
            keys,
            "inner",
            where,
        )

    def rows_for(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        among: Column | str = "true",
        where: str = "true",
    ) -> DataFrame:
        """Return the latest row for each table key from ``revisions_for``.

        If the predicates match a row, they must also match any row that supersedes it.
        """
        return self._newest(
            self.revisions_for(lookup_df, keys, among, where), self._keys
        )

    def fold(self) -> None:
        """Compact the table into a single base without superseded rows, with one bucket per current shuffle partition."""
        if (last_batch_id := self.last_portion) is not None:
            self.overwrite(self.in_force(), last_batch_id)

    @contextmanager
    def catching_up(self, from_start: bool = False) -> Iterator[Self]:
        """Yield the target table for a run of the stream.

        A full refresh writes to a staging table. Its rows and checkpoint replace this table's only
        after the run succeeds; until then, or if it fails, both are left unchanged.
        """
        if not self.namespace.editions(self.name):
            if from_start:
                self.start_over()
        elif from_start or self.last_portion is None:
            staging_table = copy(self)
            staging_table.name = self.name + STAND_IN_SUFFIX
            staging_table.start_over()
            yield staging_table
            rebuilt_df = staging_table.in_force()
            last_batch_id = staging_table.last_portion
            self._publish(
                self._stage(rebuilt_df), last_batch_id, staging_table._progress()
            )
            staging_table.overwrite(rebuilt_df.limit(0), last_batch_id)
            return
        yield self

    def _stage(
        self, rows: DataFrame, previous_commit: TableCommit | None = None
    ) -> TableCommit:
        num_buckets = (
            previous_commit.buckets
            if previous_commit
            else get_shuffle_partitions(self.namespace.spark)
        )
        return self.namespace.stage(
            self.name, rows, num_buckets, self._keys, self._order
        )

    def _newest(self, revisions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate on ``keys``, keeping the latest revision. Assumes at most one row per key in each commit."""
        if len(self.namespace.editions(self.name)) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(*keys).orderBy(desc(COMMIT_COLUMN))
            )
            revisions_df = revisions_df.withColumn(_AGE, recency_rank).filter(
                f"{_AGE} = 1"
            )
        return revisions_df.drop(_AGE, COMMIT_COLUMN)

    def _is_due_for_fold(self) -> bool:
        base, *deltas = self.namespace.editions(self.name)
        delta_bytes = sum(max(delta.size, MIN_PART_BYTES) for delta in deltas)
        return (
            delta_bytes >= max(MIN_FOLD_BYTES, base.size / 4)
            or len(deltas) >= MAX_UNFOLDED_PORTIONS
        )

    def _in_force(self, commit: TableCommit) -> str:
        stored_sql = f"{self._parts(commit.base, commit)} stored"
        if commit.number == commit.base:
            return stored_sql
        join_condition = " AND ".join(
            f"stored.`{key}` = newer.`{key}`" for key in self._keys
        )
        deltas_sql = self._parts(commit.base + 1, commit)
        return f"{stored_sql} LEFT ANTI JOIN {deltas_sql} newer ON {join_condition} AND stored.{COMMIT_COLUMN} < newer.{COMMIT_COLUMN}"

    def _view(self, commit: TableCommit) -> str:
        excluded_columns = ", ".join(
            f"`{column}`" for column in [*self._hidden, COMMIT_COLUMN]
        )
        return f"SELECT * EXCEPT ({excluded_columns}) FROM {self._in_force(commit)} WHERE {self._visible}"

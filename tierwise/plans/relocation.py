"""Migrate the retail tables to another namespace without rebuilding them."""

from functools import partial

from tierwise.errors import UpdateError
from tierwise.operators.compare import checksum_during, count_differences
from tierwise.plans.refresh import DEFAULT_DEFINITIONS, Definitions, Sources, refresh
from tierwise.retail import CUSTOMERS_HISTORY
from tierwise.session import run_concurrently
from tierwise.storage.deliveries import copy_delivery_ids
from tierwise.storage.incremental import STAND_IN_SUFFIX
from tierwise.storage.namespace import Namespace, compute_file_fingerprint
from tierwise.streaming.changes import HistoryTable


def copy_tables(
    source: Namespace, target: Namespace, definitions: Definitions = DEFAULT_DEFINITIONS
) -> None:
    """Copy all tables and delivery IDs to an empty namespace, and raise if any copy differs from its source.

    The history table first catches up with its feed, so the next refresh of ``target`` consumes only later
    deliveries and ``source`` can be dropped. The update log is not copied.
    """
    if target.tables():
        raise UpdateError("NAMESPACE_IN_USE", f"{target.name} already has tables.")
    batch_tables = [
        table
        for table in source.tables()
        if table.removesuffix(STAND_IN_SUFFIX) != CUSTOMERS_HISTORY
    ]
    if streaming_tables := [
        table
        for table in batch_tables
        if any(commit.portion is not None for commit in source.editions(table))
    ]:
        raise UpdateError(
            "FOREIGN_TABLE",
            f"Other streams keep {', '.join(streaming_tables)}; their progress cannot move.",
        )
    refresh(
        source, tables={CUSTOMERS_HISTORY}, definitions=definitions
    ).raise_on_failure()

    def copy_table(table: str) -> tuple:
        source_df = source.read(table)
        return compute_file_fingerprint(source_df), checksum_during(
            source_df, partial(target.replace, table)
        )

    # Key by file fingerprint, not name, so a source table modified since the copy misses the lookup and is reread.
    checksums = dict(
        run_concurrently(
            target.spark, *(partial(copy_table, table) for table in batch_tables)
        )
    )
    copy_delivery_ids(target, source)
    steps_df = HistoryTable(source, CUSTOMERS_HISTORY, definitions.feed).in_force()
    stream_df = Sources.in_namespace(target).change_view(target.spark)
    HistoryTable(target, CUSTOMERS_HISTORY, definitions.feed).adopt(steps_df, stream_df)

    def has_mismatch(table: str) -> bool:
        source_df = source.read(table)
        target_df = target.read(table)
        expected = checksums.get(compute_file_fingerprint(source_df), source_df)
        return (
            source_df.dtypes != target_df.dtypes
            or count_differences(expected, target_df) > 0
        )

    tables = [*batch_tables, CUSTOMERS_HISTORY]
    mismatch_flags = run_concurrently(
        target.spark, *(partial(has_mismatch, table) for table in tables)
    )
    if mismatched_tables := [
        table for table, is_mismatched in zip(tables, mismatch_flags) if is_mismatched
    ]:
        raise UpdateError(
            "COPY_DIFFERS",
            f"Not equal in {source.name} and {target.name}: {', '.join(mismatched_tables)}.",
        )

"""Ingestion streams that split raw input into valid and quarantined records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, expr, isnotnull, row_number, when

from tierwise.operators.lookup import lookup
from tierwise.operators.rules import (
    Policy,
    Rule,
    all_rules_pass,
    filter_by_policy,
    filter_valid_rows,
    filter_invalid_rows,
)
from tierwise.session import cut_lineage
from tierwise.sources.change_messages import parse_messages
from tierwise.sources.order_files import parse_lines, stream_lines, with_file_name
from tierwise.sources.schemas import CUSTOMER_CHANGES, ORDER_FILE_FIELDS
from tierwise.storage.incremental import AppendTable, MergeTable
from tierwise.storage.namespace import Namespace
from tierwise.streaming.changes import HistoryTable
from tierwise.streaming.runner import run_stream


def stream_with_quarantine(
    table: AppendTable,
    quarantine: AppendTable,
    stream_df: DataFrame,
    rules: Sequence[Rule],
) -> list[int]:
    """Append each row exactly once: to ``quarantine`` if it violates a drop or fail rule, otherwise to ``table``."""
    enforced_rules = filter_by_policy(rules, Policy.DROP, Policy.FAIL)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.add(filter_invalid_rows(batch_df, enforced_rules), batch_id)
        table.add(filter_valid_rows(batch_df, enforced_rules), batch_id)

    return run_stream(table, stream_df, write_batch, companions=[quarantine])


def stream_change_messages(
    history: HistoryTable, quarantine: AppendTable, messages_df: DataFrame
) -> list[int]:
    """Merge valid JSON messages into ``history``, and append invalid ones to ``quarantine`` with a reason."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_messages(batch_df)
        # Materialize without the valid rows' raw payloads: parsing is expensive and the merge rereads its input.
        parsed_df = cut_lineage(
            parsed_df.withColumn("payload", when(isnotnull("reason"), col("payload")))
        )
        quarantine.add(
            parsed_df.filter("reason IS NOT NULL").select(
                *messages_df.columns, "reason"
            ),
            batch_id,
        )
        history.merge(
            parsed_df.filter("reason IS NULL").select(CUSTOMER_CHANGES.names), batch_id
        )

    return run_stream(history, messages_df, write_batch, companions=[quarantine])


class LoadManifest(MergeTable):
    """A table with one row per file name, recording the loaded delivery or, if there is none, the last rejected one."""

    def __init__(self, namespace: Namespace, name: str):
        super().__init__(namespace, name, ["file_name"])


def stream_order_files(
    table: AppendTable, manifest: LoadManifest, folder: str, rules: Sequence[Rule]
) -> list[int]:
    """Atomically load each file that arrives in ``folder`` and record it in ``manifest``.

    A file is rejected if any well-formed line violates a fail rule; a corrected copy can be
    redelivered in another subdirectory. For accepted files, well-formed lines that pass the drop rules
    are appended to ``table``. Each file name is loaded only once, even if duplicated within a batch.
    """
    is_loadable = col("is_well_formed") & all_rules_pass(
        filter_by_policy(rules, Policy.DROP)
    )
    is_failing = col("is_well_formed") & ~all_rules_pass(
        filter_by_policy(rules, Policy.FAIL)
    )
    delivery_rank = row_number().over(
        Window.partitionBy("file_name").orderBy(desc("accepted"), "origin")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = with_file_name(
            cut_lineage(
                _build_manifest_entries(parse_lines(batch_df), is_loadable, is_failing)
            ),
            folder,
        )
        entries_df = (
            entries_df.withColumn("choice", delivery_rank)
            .filter("choice = 1")
            .drop("choice")
        )
        if manifest.last_portion is not None:
            entries_df = entries_df.join(
                manifest.read().filter("accepted"), "file_name", "left_anti"
            )
        entries_df = cut_lineage(entries_df)

        accepted_df = lookup(
            batch_df,
            entries_df.filter("accepted").select("origin", "file_name"),
            ["origin"],
            "inner",
        )
        table.add(
            parse_lines(accepted_df)
            .filter(is_loadable)
            .select("file_name", *ORDER_FILE_FIELDS.names),
            batch_id,
        )
        manifest.add(
            entries_df.selectExpr("file_name", "* EXCEPT (file_name, origin)"), batch_id
        )

    return run_stream(
        manifest,
        stream_lines(table.namespace.spark, folder),
        write_batch,
        companions=[table],
    )


def _build_manifest_entries(
    parsed_df: DataFrame, is_loadable: Column, is_failing: Column
) -> DataFrame:
    is_accepted = count_if(is_failing) == 0
    return parsed_df.groupBy("origin").agg(
        count_if("is_data").alias("data_lines"),
        count_if(expr("is_data AND NOT is_well_formed")).alias("malformed_lines"),
        count_if(is_failing).alias("failing_lines"),
        is_accepted.alias("accepted"),
        when(is_accepted, count_if(is_loadable)).otherwise(0).alias("loaded_rows"),
    )

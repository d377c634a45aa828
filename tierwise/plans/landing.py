"""Lossless batch ingestion of raw input: invalid records are quarantined or fail the load."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tierwise.operators.rules import Policy, Rule, filter_invalid_rows, with_policy
from tierwise.plans.update import Update, UpdateStatus, run_update
from tierwise.retail import CUSTOMERS_CDF, CUSTOMERS_HISTORY, ORDERS_RAW
from tierwise.session import run_concurrently
from tierwise.sources import order_files
from tierwise.sources.change_messages import REJECTION_REASONS, parse_messages
from tierwise.sources.schemas import CUSTOMER_CHANGES, ORDER_FILE_FIELDS
from tierwise.storage.incremental import StreamTable
from tierwise.storage.namespace import Namespace

MALFORMED_LINES = "malformed_order_lines"
UNUSABLE_MESSAGES = "unusable_messages"

_MESSAGE_RULES = tuple(
    Rule(reason, f"reason IS DISTINCT FROM '{reason}'", Policy.FAIL)
    for reason in REJECTION_REASONS
)


def ingest_order_files(namespace: Namespace, input_dir: str) -> UpdateStatus:
    """Overwrite ``orders_raw`` with the well-formed lines in ``input_dir`` and quarantine the malformed ones."""

    def stage_tables(update: Update) -> None:
        lines_df = order_files.parse_lines(
            order_files.read_lines(namespace.spark, input_dir)
        )
        malformed_df = lines_df.filter("is_data AND NOT is_well_formed").select(
            "file_name", "line_text"
        )
        orders_df = lines_df.filter("is_well_formed").select(
            "file_name", *ORDER_FILE_FIELDS.names
        )
        writes = partial(update.stage, MALFORMED_LINES, malformed_df), partial(
            update.stage, ORDERS_RAW, orders_df
        )
        run_concurrently(namespace.spark, *writes)

    return run_update(namespace, stage_tables)


def ingest_change_messages(
    namespace: Namespace, messages_df: DataFrame
) -> UpdateStatus:
    """Overwrite the change feed with the parsed JSON messages, but only if all are valid.

    Invalid messages go to ``unusable_messages``, which is published either way, and the status counts
    them by reason. Overwriting the feed causes the next refresh to rebuild the history table.
    """

    def stage_tables(update: Update) -> None:
        parsed_df = parse_messages(messages_df)
        update.screen(
            CUSTOMERS_CDF,
            parsed_df,
            _MESSAGE_RULES,
            UNUSABLE_MESSAGES,
            [*messages_df.columns, "reason"],
        )
        update.stage(CUSTOMERS_CDF, parsed_df.select(CUSTOMER_CHANGES.names))
        StreamTable(namespace, CUSTOMERS_HISTORY).start_over()

    return run_update(namespace, stage_tables)


def write_with_quarantine(
    namespace: Namespace,
    table: str,
    quarantine_table: str,
    df: DataFrame,
    rules: Sequence[Rule],
) -> UpdateStatus:
    """Overwrite ``table`` with the rows that pass all ``rules``, and ``quarantine_table`` with the rest."""

    def stage_tables(update: Update) -> None:
        stage_valid = partial(update.stage, table, df, with_policy(rules, Policy.DROP))
        run_concurrently(
            namespace.spark,
            stage_valid,
            partial(update.stage, quarantine_table, filter_invalid_rows(df, rules)),
        )

    return run_update(namespace, stage_tables)

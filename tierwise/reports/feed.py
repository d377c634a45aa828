"""Health checks for a customer change feed: sequence gaps, conflicts, invalid operations and late events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, struct, when

from tierwise.operators.changes import DELETED, START, deduplicate_steps
from tierwise.operators.lookup import lookup, find_duplicate_key_rows
from tierwise.operators.ordered import KeyOrder
from tierwise.retail import ACCOUNT_FEED, CUSTOMER_FEED

_STEP = ("customer_id", "sequence_num")
_UPDATE, _INSERT, _DELETE = range(3)


def find_sequence_gaps(events: DataFrame, later_events: DataFrame) -> DataFrame:
    """Find gaps below each customer's highest sequence number and count the numbers ``later_events`` fill in.

    Each sequence number is tagged with the closest preceding one in ``events``. Each gap then forms a group,
    which avoids exploding it into individual numbers or range-joining it to the later events.
    """
    known_sequences = events.selectExpr(*_STEP, "false AS is_later")
    later_sequences = later_events.selectExpr(*_STEP, "true AS is_later")
    all_sequences = known_sequences.unionByName(later_sequences).filter(
        "sequence_num >= 1"
    )
    known_sequence_num = expr("if(is_later, NULL, sequence_num)")
    with_last_known = _with_preceding_max(
        all_sequences, "last_known", known_sequence_num, tie="is_later"
    ).fillna(0, "last_known")
    in_or_after_gap = with_last_known.filter(
        "sequence_num - last_known > if(is_later, 0, 1)"
    )
    gaps = in_or_after_gap.groupBy(
        "customer_id", expr("last_known + 1 AS missing_from")
    ).agg(
        (F.min(known_sequence_num) - 1).alias("missing_to"),
        expr("count(DISTINCT if(is_later, sequence_num, NULL)) AS arrived_later"),
    )
    return gaps.filter("missing_to IS NOT NULL")


def find_sequence_conflicts(events: DataFrame) -> DataFrame:
    """Return each customer and sequence number with conflicting events, along with the event that takes precedence."""
    variants = (
        find_duplicate_key_rows(events, _STEP)
        .groupBy(*_STEP, "tier", "city", "operation")
        .count()
    )
    winning_event = F.max(
        struct(CUSTOMER_FEED.is_delete.alias("is_delete"), "tier", "city")
    )
    sequence_stats = variants.groupBy(*_STEP).agg(
        F.sum("count").alias("event_rows"),
        count("*").alias("variants"),
        winning_event.alias("winner"),
    )
    return sequence_stats.filter("variants > 1").select(
        *_STEP, "event_rows", "variants", "winner.*"
    )


def find_operation_anomalies(events: DataFrame) -> DataFrame:
    """Find deduplicated events that insert an active customer, or update or delete one that does not exist."""
    operation_code = (
        when(CUSTOMER_FEED.is_delete, _DELETE)
        .when(col("operation") == "INSERT", _INSERT)
        .otherwise(_UPDATE)
    )
    # Sort ties by descending precedence so the first event for each sequence number is the one to keep.
    ranked_events = events.select(
        *_STEP, operation_code.alias("kind"), (-operation_code).alias("weakness")
    )
    with_previous = _with_preceding_max(
        ranked_events, "previous", struct("sequence_num", "kind"), tie="weakness"
    )
    deduplicated_events = with_previous.filter(
        "NOT previous.sequence_num <=> sequence_num"
    )

    is_active = (col("previous.kind") != _DELETE).eqNullSafe(True)
    anomaly = (
        when(is_active & (col("kind") == _INSERT), "insert_while_live")
        .when(~is_active & (col("kind") == _UPDATE), "update_while_absent")
        .when(~is_active & (col("kind") == _DELETE), "delete_while_absent")
    )
    previous_sequence = col("previous.sequence_num").alias("previous_sequence")
    return deduplicated_events.select(
        *_STEP, anomaly.alias("anomaly"), previous_sequence
    ).filter("anomaly IS NOT NULL")


def summarize_late_changes(account_events: DataFrame) -> DataFrame:
    """Return the event count, out-of-order count and maximum delay per shop and arrival date."""
    # Sort events with the same arrival time by event time so they are not out of order relative to each other.
    key_order = KeyOrder.measure(
        account_events, ACCOUNT_FEED.keys, ["arrived_at", "changed_at", "event_id"]
    )
    arrivals = key_order.with_max_before(
        account_events, "newest_known", col("changed_at")
    )
    max_delay = (
        F.max(col("arrived_at") - col("changed_at"))
        .cast("decimal(24,6)")
        .cast("double")
    )
    return arrivals.groupBy(
        "shop", col("arrived_at").cast("date").alias("arrival_day")
    ).agg(
        count("*").alias("event_count"),
        count_if(col("newest_known") > col("changed_at")).alias("out_of_order"),
        max_delay.alias("max_delay_seconds"),
    )


def reconcile_event_counts(events: DataFrame) -> DataFrame:
    """Break down each customer's event count into versions, deletes, and discarded duplicates or conflicts."""
    sequence_stats = events.groupBy(*_STEP).agg(
        count("*").alias("rows"), F.max(CUSTOMER_FEED.is_delete).alias(DELETED)
    )
    return sequence_stats.groupBy("customer_id").agg(
        F.sum("rows").alias("event_rows"),
        count_if(~col(DELETED)).alias("versions"),
        count_if(DELETED).alias("deletes"),
        (F.sum("rows") - count("*")).alias("discarded"),
        (~max_by(DELETED, "sequence_num")).alias("is_live"),
    )


def find_deleted_customers(events: DataFrame) -> DataFrame:
    """Return customers whose latest event is a delete, with their last version if they had one."""
    last_delete_sequence = F.max(when(CUSTOMER_FEED.is_delete, col("sequence_num")))
    delete_flags = events.groupBy("customer_id").agg(
        (last_delete_sequence == F.max("sequence_num")).alias("is_deleted")
    )
    # Tie-breaking requires a sort, so filter to the few deleted customers first.
    deleted_customer_events = lookup(
        events,
        delete_flags.filter("is_deleted").select("customer_id"),
        ["customer_id"],
        "left_semi",
    )
    deduplicated_events = deduplicate_steps(deleted_customer_events, CUSTOMER_FEED)
    version = when(~col(DELETED), struct(START, "tier", "city"))
    customers = deduplicated_events.groupBy("customer_id").agg(
        F.max(START).alias("deleted_at"), F.max(version).alias("last")
    )
    return customers.selectExpr(
        "customer_id",
        "deleted_at",
        "last.tier AS last_tier",
        "last.city AS last_city",
        f"last.{START} AS last_start",
    )


def _with_preceding_max(
    events: DataFrame, output_col: str, value: Column, tie: str
) -> DataFrame:
    """Add the maximum ``value`` over each customer's preceding events. Exact duplicates may be dropped."""
    key_order = KeyOrder.measure(
        events, CUSTOMER_FEED.keys, [CUSTOMER_FEED.sequence], ties=[tie]
    )
    return key_order.with_max_before(
        events.distinct() if key_order.has_heap else events, output_col, value
    )

"""Data quality audits and tier-over-time reports for SCD Type 2 history."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tierwise.operators.changes import (
    END,
    START,
    get_current_rows,
    get_latest_steps,
    drop_deletes,
)
from tierwise.operators.ordered import KeyOrder
from tierwise.retail import ACCOUNT_FEED
from tierwise.session import cut_lineage


def audit_intervals(history: DataFrame) -> DataFrame:
    """Return one row of audit counts. A valid history has no overlaps and at most one open version per customer."""
    intervals = history.select("customer_id", START, END)
    key_order = KeyOrder.measure(intervals, ["customer_id"], [START, END])
    lagged = key_order.with_previous(intervals, "previous", struct(END))
    previous_end = col(f"previous.{END}")
    has_overlap = isnotnull("previous") & (
        previous_end.isNull() | (col(START) < previous_end)
    )
    counts = {
        "versions": F.count("*"),
        "open_versions": count_if(isnull(END)),
        "closed_versions": F.count(END),
        "gaps": count_if(col(START) > previous_end),
        "overlapping_versions": count_if(has_overlap),
    }
    per_customer = lagged.groupBy("customer_id").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return per_customer.agg(
        F.count("*").alias("customers"),
        *[zeroifnull(F.sum(name)).alias(name) for name in counts],
        count_if(col("open_versions") > 1).alias("multi_current_customers"),
    )


def flag_stale_tiers(history: DataFrame) -> DataFrame:
    """Summarize each historical tier. ``is_stale`` flags tiers with no current customers, which gold must exclude."""
    per_customer = history.groupBy("tier", "customer_id").agg(
        F.count("*").alias("versions"), F.max(isnull(END)).alias("holds_now")
    )
    per_tier = per_customer.groupBy("tier").agg(
        F.sum("versions").alias("versions"),
        F.count("*").alias("customers_ever"),
        count_if("holds_now").alias("customers_now"),
    )
    return per_tier.withColumn(
        "is_stale", expr("customers_now = 0 AND tier IS NOT NULL")
    )


def join_consecutive_versions(history: DataFrame, *columns: str) -> DataFrame:
    """Join each version to the one that starts when it ends. The join key is unique, so there is no skew."""
    from_df = history.selectExpr(
        "customer_id",
        f"{END} AS moved_at",
        *[f"{name} AS from_{name}" for name in columns],
    )
    to_df = history.selectExpr(
        "customer_id",
        f"{START} AS moved_at",
        *[f"{name} AS to_{name}" for name in columns],
    )
    return from_df.join(to_df, ["customer_id", "moved_at"])


def count_tier_transitions(history: DataFrame) -> DataFrame:
    """Count transitions, distinct customers and transitions with a city change for each pair of tiers."""
    per_customer = (
        join_consecutive_versions(history, "tier", "city")
        .groupBy("from_tier", "to_tier", "customer_id")
        .agg(
            F.count("*").alias("transitions"),
            expr("count_if(NOT from_city <=> to_city) AS city_moves"),
        )
    )
    return per_customer.groupBy("from_tier", "to_tier").agg(
        F.sum("transitions").alias("transitions"),
        F.count("*").alias("customers"),
        F.sum("city_moves").alias("city_moves"),
    )


def merge_tier_intervals(history: DataFrame) -> DataFrame:
    """Merge a customer's contiguous versions with the same tier into one interval (gaps and islands)."""
    versions = history.select("customer_id", "tier", START, END)
    key_order = KeyOrder.measure(versions, ["customer_id"], [START])
    lagged = key_order.with_previous(versions, "previous", struct("tier", END))
    is_continuation = expr(f"previous.{END} <=> {START} AND previous.tier <=> tier")
    flagged = lagged.withColumn(
        "opens_spell_at", when(~is_continuation, col(START))
    ).drop("previous")
    if key_order.cuts:
        # A window split into ranges reads its input twice, so checkpoint to avoid recomputing the first window.
        flagged = cut_lineage(flagged)
    with_last_start = key_order.with_max_before(
        flagged, "last_opened_at", col("opens_spell_at")
    )
    interval_start = coalesce("opens_spell_at", "last_opened_at").alias("spell_start")
    intervals = with_last_start.groupBy("customer_id", "tier", interval_start).agg(
        max_by(END, START).alias(END), F.count("*").alias("versions")
    )
    return intervals.withColumnRenamed("spell_start", START)


def get_accounts_as_of(account_events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the accounts active at ``as_of``. ``arrived_late`` flags versions that arrived after that time."""
    cutoff = lit(as_of.isoformat()).cast("timestamp_ntz")
    feed = replace(ACCOUNT_FEED, leave_out=("event_id", "operation", "changed_at"))
    accounts = get_current_rows(
        account_events.filter(col("changed_at") <= cutoff), feed
    )
    return accounts.select(
        *feed.keys,
        "tier",
        "city",
        col(START).alias("valid_from"),
        (col("arrived_at") > cutoff).alias("arrived_late"),
    )


def count_daily_accounts_by_tier(account_events: DataFrame) -> DataFrame:
    """Count active accounts per tier at the end of each day that has a change event.

    To avoid exploding accounts by day, each state contributes +1 to its tier on its start day and -1
    on its end day, and a running sum gives the count. Each window partition and the list of days hold
    at most one entry per day, so their size is bounded by the date range rather than the data volume.
    """
    dated_events = account_events.drop("city").withColumn(
        "day", col("changed_at").cast("date")
    )
    feed = replace(ACCOUNT_FEED, keys=(*ACCOUNT_FEED.keys, "day"))
    next_day = lead("day").over(Window.partitionBy(*ACCOUNT_FEED.keys).orderBy("day"))
    states = drop_deletes(
        get_latest_steps(dated_events, feed).withColumn("until", next_day), feed
    )

    deltas = states.selectExpr(
        "tier", "stack(2, day, 1, until, -1) AS (day, change)"
    ).filter("day IS NOT NULL")
    window = Window.partitionBy("tier").orderBy("day")
    running_counts = (
        deltas.groupBy("tier", "day")
        .agg(F.sum("change").alias("change"))
        .select(
            "tier",
            "day",
            F.sum("change").over(window).alias("accounts"),
            lead("day").over(window).alias("until"),
        )
    )
    nonzero = running_counts.filter("accounts > 0").withColumn(
        "days", dated_events.agg(collect_set("day")).scalar()
    )
    snapshot_days = expr(
        "filter(days, other -> other >= day AND (until IS NULL OR other < until))"
    )
    return nonzero.select(
        explode(snapshot_days).alias("snapshot_day"), "tier", "accounts"
    )

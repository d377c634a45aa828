"""Build the SCD Type 2 customer history and current-state tables, in batch and streaming, and report on them."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import changes
from tierwise.operators.changes import START
from tierwise.plans.drills import simulate_history_crash
from tierwise.plans.refresh import (
    Definitions,
    deliver,
    refresh,
    quarantine_failing_events,
)
from tierwise.queries import inputs
from tierwise.queries import sql_parts as sql
from tierwise.queries.inputs import (
    arrive,
    create_batched_source,
    read,
    get_retail_sources,
    stream_in_batches,
)
from tierwise.queries.results import union_with_labels, published, read_table_or_empty
from tierwise.reports import history as reports
from tierwise.retail import (
    ACCOUNT_FEED,
    CUSTOMER_FEED,
    CUSTOMERS_CDF,
    CUSTOMERS_HISTORY,
)
from tierwise.sources.schemas import CUSTOMER_CHANGES
from tierwise.sources.tables import DeliverySource
from tierwise.storage.namespace import ScratchNamespace
from tierwise.streaming.changes import CurrentTable, HistoryTable

PAST_INSTANT = datetime(2025, 4, 1)

_DELIVERIES = ("customers_cdf", "customers_cdf_next")


def customers_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the SCD2 customer history table in micro-batches."""
    history = _create_history_table(spark)
    history.follow(
        stream_in_batches(history.namespace, data_dir, "customers_cdf", portions=3)
    )
    return history.read()


CUSTOMERS_HISTORY_STREAM_SQL = f"SELECT * FROM {sql.history()}"


def customers_history_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the history incrementally in a second run with new, late, duplicate and conflicting events."""
    namespace = ScratchNamespace(spark, "history")
    for delivery in _DELIVERIES:
        deliver(namespace, changes=read(spark, data_dir, delivery)).raise_on_failure()
        refresh(namespace, tables={CUSTOMERS_HISTORY}).raise_on_failure()
    return namespace.read(CUSTOMERS_HISTORY)


CUSTOMERS_HISTORY_RERUN_SQL = f"SELECT * FROM {sql.history(sql.ALL_CHANGES)}"


def customers_history_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after recovery from a crash in the second micro-batch, with no lost or duplicate rows."""
    events = stream_in_batches(
        ScratchNamespace(spark, "inbox"), data_dir, "customers_cdf", portions=3
    )
    return simulate_history_crash(events, CUSTOMER_FEED).read()


CUSTOMERS_HISTORY_RESTART_SQL = CUSTOMERS_HISTORY_STREAM_SQL


def customers_history_under_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events that pass the configured rules into the history; return no rows if a rule aborts the run."""
    namespace = ScratchNamespace(spark, "history")
    definitions = Definitions.with_configured_rules(
        read(spark, data_dir, "quality_rules")
    )
    status = refresh(
        namespace, get_retail_sources(data_dir), {CUSTOMERS_HISTORY}, definitions
    )
    return published(namespace, status, CUSTOMERS_HISTORY)


def change_feed_stop_and_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after a bad delivery aborts the run mid-feed, and after its failing events are quarantined."""
    namespace = ScratchNamespace(spark, "repair")
    for delivery in ("customers_cdf", "customers_cdf_bad", "customers_cdf_next"):
        deliver(
            namespace, changes=read(spark, data_dir, delivery), delivery_id=delivery
        ).raise_on_failure()
    sources = replace(
        get_retail_sources(data_dir),
        changes=DeliverySource(namespace, CUSTOMERS_CDF, CUSTOMER_CHANGES),
    )
    definitions = Definitions.with_configured_rules(
        read(spark, data_dir, "quality_rules")
    )

    def refresh_and_read_history() -> DataFrame:
        refresh(
            namespace, sources, {CUSTOMERS_HISTORY}, definitions
        ).raise_unless_stopped_by_rule()
        return read_table_or_empty(namespace, CUSTOMERS_HISTORY)

    history_after_abort = refresh_and_read_history()
    quarantine_failing_events(namespace, definitions).raise_on_failure()
    return union_with_labels(
        "run_no", {1: history_after_abort, 2: refresh_and_read_history()}
    )


def history_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after a bad feed aborts a full refresh (leaving it unchanged), and after a successful one."""
    namespace = ScratchNamespace(spark, "rebuild")
    sources = get_retail_sources(data_dir)
    refresh(namespace, sources, {CUSTOMERS_HISTORY}).raise_on_failure()

    def rebuild_and_read_history(*input_names: str) -> DataFrame:
        rebuild_sources = replace(
            sources, changes=create_batched_source(namespace, data_dir, input_names)
        )
        refresh(
            namespace, rebuild_sources, {CUSTOMERS_HISTORY}, full=True
        ).raise_unless_stopped_by_rule()
        return namespace.read(CUSTOMERS_HISTORY)

    history_after_abort = rebuild_and_read_history(
        "customers_cdf_next", "customers_cdf_bad"
    )
    return union_with_labels(
        "run_no",
        {2: history_after_abort, 3: rebuild_and_read_history("customers_cdf_next")},
    )


HISTORY_FULL_REFRESH_SQL = f"""
    WITH replaced AS (FROM customers_cdf_next UNION ALL FROM customers_cdf_bad),
    unplaced AS (FROM replaced WHERE customer_id IS NULL OR sequence_num IS NULL),
    applied AS (
        FROM customers_cdf WHERE EXISTS (FROM unplaced) UNION ALL FROM replaced WHERE NOT EXISTS (FROM unplaced))
    SELECT 2 AS run_no, * FROM {sql.history("applied")}
    UNION ALL SELECT 3, * FROM {sql.history("customers_cdf_next")}"""


def customers_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history table from the complete change log in one batch."""
    history = _create_history_table(spark)
    history.backfill(read(spark, data_dir, *_DELIVERIES))
    return history.read()


CUSTOMERS_HISTORY_BACKFILL_SQL = CUSTOMERS_HISTORY_RERUN_SQL


def history_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next delivery into the history table and return the inserted, updated and deleted rows."""
    history = _create_history_table(spark)
    history.merge(read(spark, data_dir, "customers_cdf"), portion=0)
    return history.merge_with_actions(
        read(spark, data_dir, "customers_cdf_next"), portion=1
    )


HISTORY_MERGE_CHANGES_SQL = f"""
    SELECT customer_id, __START_AT,
           CASE WHEN old.__START_AT IS NULL THEN 'insert' WHEN new.__START_AT IS NULL THEN 'delete'
                ELSE 'update' END AS merge_action,
           new.tier, new.city, new.__END_AT, old.__END_AT AS old_end_at
    FROM {sql.history()} old FULL JOIN {sql.history(sql.ALL_CHANGES)} new USING (customer_id, __START_AT)
    WHERE (old.__START_AT, old.tier, old.city, old.__END_AT)
          IS DISTINCT FROM (new.__START_AT, new.tier, new.city, new.__END_AT)"""


def account_history_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream shop account events into a history table with a composite key, sequenced by event time."""
    history = HistoryTable(
        ScratchNamespace(spark, "accounts"), "account_history", ACCOUNT_FEED
    )
    history.follow(stream_in_batches(history.namespace, data_dir, "customer_events"))
    return history.read()


ACCOUNT_HISTORY_BY_TIME_SQL = f"""
    SELECT shop, customer_id, tier, city, changed_at AS __START_AT, next_at AS __END_AT
    FROM {sql.DEDUPLICATED_ACCOUNT_EVENTS} WHERE operation <> 'DELETE'"""


def customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each active customer, by sequence number rather than arrival order."""
    return inputs.load_current_customers(spark, data_dir).withColumnRenamed(
        START, "sequence_num"
    )


CUSTOMERS_CURRENT_SQL = (
    f"SELECT customer_id, tier, city, __START_AT AS sequence_num FROM {sql.current()}"
)


def customers_current_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per active customer over two runs, using upserts and deletes that late events cannot revert."""
    customers = CurrentTable(
        ScratchNamespace(spark, "customers"), "customers_current", CUSTOMER_FEED
    )
    for delivery in _DELIVERIES:
        customers.follow(
            arrive(customers.namespace, "inbox", read(spark, data_dir, delivery))
        )
    return customers.read().withColumnRenamed(START, "sequence_num")


CUSTOMERS_CURRENT_UPSERT_STREAM_SQL = f"""
    SELECT customer_id, tier, city, __START_AT AS sequence_num FROM {sql.current(sql.ALL_CHANGES)}"""


def accounts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the active shop accounts as of ``PAST_INSTANT``."""
    return reports.get_accounts_as_of(
        read(spark, data_dir, "customer_events"), PAST_INSTANT
    )


ACCOUNTS_AS_OF_SQL = f"""
    SELECT shop, customer_id, tier, city, changed_at AS valid_from, arrived_at > '{PAST_INSTANT}' AS arrived_late
    FROM {sql.DEDUPLICATED_ACCOUNT_EVENTS}
    WHERE operation <> 'DELETE' AND changed_at <= '{PAST_INSTANT}'
      AND (next_at IS NULL OR next_at > '{PAST_INSTANT}')"""


def history_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from both deliveries and count its versions, gaps and overlaps."""
    return reports.audit_intervals(customers_history_backfill(spark, data_dir))


HISTORY_INTERVAL_AUDIT_SQL = f"""
    WITH versions AS (
        SELECT *, lag(__END_AT) OVER (PARTITION BY customer_id ORDER BY __START_AT) AS previous_end,
               count(*) FILTER (WHERE __END_AT IS NULL) OVER (PARTITION BY customer_id) AS open_of_customer
        FROM {sql.history(sql.ALL_CHANGES)})
    SELECT count(DISTINCT customer_id) AS customers, count(*) AS versions,
           count(*) - count(__END_AT) AS open_versions, count(__END_AT) AS closed_versions,
           count(*) FILTER (WHERE __START_AT > previous_end) AS gaps,
           count(*) FILTER (WHERE __START_AT < previous_end) AS overlapping_versions,
           count(DISTINCT customer_id) FILTER (WHERE open_of_customer > 1) AS multi_current_customers
    FROM versions"""


def stale_tier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tier in the history, flagging those with no current customers."""
    return reports.flag_stale_tiers(
        changes.build_scd2_history(
            read(spark, data_dir, "customers_cdf").drop("city"), CUSTOMER_FEED
        )
    )


STALE_TIER_CHECK_SQL = f"""
    SELECT tier, count(*) AS versions, count(DISTINCT customer_id) AS customers_ever,
           count(*) FILTER (WHERE __END_AT IS NULL) AS customers_now,
           customers_now = 0 AND tier IS NOT NULL AS is_stale
    FROM {sql.history()} GROUP BY tier"""


def tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a tier-only history, merging contiguous versions with the same tier into one interval."""
    return reports.merge_tier_intervals(
        inputs.materialize_customer_history(spark, data_dir, without=["city"])
    )


TIER_SPELLS_SQL = f"""
    WITH marked AS (
        SELECT *, (lag(__END_AT) OVER earlier, lag(tier) OVER earlier) IS DISTINCT FROM (__START_AT, tier) AS opens
        FROM {sql.history()} WINDOW earlier AS (PARTITION BY customer_id ORDER BY __START_AT)),
    numbered AS (
        SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY customer_id ORDER BY __START_AT) AS spell
        FROM marked)
    SELECT customer_id, tier, min(__START_AT) AS __START_AT,
           CASE WHEN count(__END_AT) = count(*) THEN max(__END_AT) END AS __END_AT, count(*) AS versions
    FROM numbered GROUP BY customer_id, tier, spell"""


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tier transitions between consecutive customer versions."""
    return reports.count_tier_transitions(
        inputs.materialize_customer_history(spark, data_dir)
    )


TIER_TRANSITIONS_SQL = f"""
    SELECT from_tier, to_tier, count(*) AS transitions, count(DISTINCT customer_id) AS customers,
           count(*) FILTER (WHERE moved_city) AS city_moves
    FROM {sql.VERSION_TRANSITIONS} GROUP BY from_tier, to_tier"""


def tier_population_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active shop accounts per tier at the end of each day."""
    return reports.count_daily_accounts_by_tier(
        read(spark, data_dir, "customer_events")
    )


TIER_POPULATION_DAILY_SQL = f"""
    SELECT snapshot_day, tier, count(*) AS accounts
    FROM (SELECT DISTINCT CAST(changed_at AS DATE) AS snapshot_day FROM customer_events)
    JOIN {sql.DEDUPLICATED_ACCOUNT_EVENTS}
      ON CAST(changed_at AS DATE) <= snapshot_day AND snapshot_day < coalesce(CAST(next_at AS DATE), 'infinity')
    WHERE operation <> 'DELETE' GROUP BY snapshot_day, tier"""


def _create_history_table(spark: SparkSession) -> HistoryTable:
    return HistoryTable(
        ScratchNamespace(spark, "history"), CUSTOMERS_HISTORY, CUSTOMER_FEED
    )

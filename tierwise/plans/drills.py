"""Canary checks and mid-update fault injection on full-size data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierwise import retail
from tierwise.operators.changes import ChangeFeed, get_open_versions
from tierwise.plans.refresh import load_sources, refresh
from tierwise.plans.update import UpdateStatus
from tierwise.storage.namespace import TableCommit, Namespace, ScratchNamespace
from tierwise.streaming.changes import HistoryTable


@dataclass(frozen=True)
class CanaryOutcome:
    """Pipeline output for a canary: a synthetic customer with a unique tier, injected into the sources."""

    tier: str | None
    clean_orders: int
    order_count: int | None
    revenue: float | None


@dataclass(frozen=True)
class CanaryReport:
    status: UpdateStatus
    expected: CanaryOutcome
    found: CanaryOutcome | None

    @property
    def passed(self) -> bool:
        return self.found == self.expected


def refresh_with_canary(
    namespace: Namespace,
    orders_df: DataFrame,
    changes_df: DataFrame,
    customer_id: str,
    expected: CanaryOutcome,
) -> CanaryReport:
    """Load sources containing canary rows, refresh all tables, and report the expected and actual canary output."""
    load_sources(namespace, orders_df, changes_df)
    status = refresh(namespace)
    if not status.is_success:
        return CanaryReport(status, expected, None)

    is_canary = col("customer_id") == customer_id
    current_version = (
        get_open_versions(namespace.read(retail.CUSTOMERS_HISTORY))
        .filter(is_canary)
        .first()
    )
    curated_row = (
        namespace.read(retail.ORDERS_CURATED)
        .filter(col("tier") == expected.tier)
        .first()
    )
    actual = CanaryOutcome(
        tier=current_version.tier if current_version else None,
        clean_orders=namespace.read(retail.ORDERS_CLEAN).filter(is_canary).count(),
        order_count=curated_row.order_count if curated_row else None,
        revenue=curated_row.revenue if curated_row else None,
    )
    return CanaryReport(status, expected, actual)


class PlannedCrash(RuntimeError):
    """Failure injected by a recovery drill."""


class CrashingNamespace(ScratchNamespace):
    """Namespace that fails once, after micro-batch ``portion`` of ``table`` is staged but before it is published."""

    def __init__(self, spark: SparkSession, table: str, portion: int):
        super().__init__(spark, "drill")
        self._crash_point = (table, portion)
        self.has_crashed = False

    def publish(self, commit: TableCommit) -> None:
        if not self.has_crashed and (commit.table, commit.portion) == self._crash_point:
            self.has_crashed = True
            raise PlannedCrash(
                f"Planned crash in portion {commit.portion} of {commit.table}."
            )
        super().publish(commit)


def simulate_history_crash(
    events_df: DataFrame, feed: ChangeFeed, crash_batch_id: int = 1
) -> HistoryTable:
    """Stream events into an isolated history table, inject a crash during a micro-batch, and restart the stream."""
    namespace = CrashingNamespace(
        events_df.sparkSession, retail.CUSTOMERS_HISTORY, crash_batch_id
    )
    history = HistoryTable(namespace, retail.CUSTOMERS_HISTORY, feed)
    try:
        history.follow(events_df)
    except PlannedCrash:
        history.follow(events_df)
    return history


class PartialDeliveryNamespace(ScratchNamespace):
    """Namespace that, if ``is_armed``, fails the next delivery between writing its orders and its changes."""

    is_armed = False

    def stage_addition(self, table: str, df: DataFrame) -> TableCommit:
        if self.is_armed and table == retail.CUSTOMERS_CDF:
            self.is_armed = False
            raise PlannedCrash(f"Planned crash before {table} is written.")
        return super().stage_addition(table, df)

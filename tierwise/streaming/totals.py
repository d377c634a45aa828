"""Persisted aggregates maintained incrementally from streams, without reprocessing earlier input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tierwise import retail
from tierwise.operators.changes import DELETED, END, START
from tierwise.operators.rules import Rule, count_violations_by
from tierwise.operators.sizing import materialise_if_large
from tierwise.operators.temporal import join_as_of, get_affected_versions
from tierwise.session import cut_lineage, run_concurrently
from tierwise.storage.incremental import MergeTable, AggregateTable
from tierwise.storage.namespace import COMMIT_COLUMN, Namespace, ScratchNamespace
from tierwise.streaming.changes import HistoryTable
from tierwise.streaming.runner import run_stream

# Additive order measures, which can later be retracted from an aggregate.
_ORDER_MEASURES = ("order_count", "totalled_orders", "cents")
# Small enough to broadcast regardless of how many accounts have orders in a batch.
_ACCOUNT_BUCKETS = 2**18


class RuleMetrics(AggregateTable):
    """Checked row count, violation count and violation rate per rule and ``arrived_at`` date."""

    def follow(self, stream_df: DataFrame, rules: Sequence[Rule]) -> list[int]:
        """Update the metrics from new stream rows. Violations are only recorded, regardless of rule policy."""
        dated_df = stream_df.withColumn("arrival_day", col("arrived_at").cast("date"))

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.add(count_violations_by(batch_df, rules, "arrival_day"), batch_id)

        return run_stream(self, dated_df, write_batch)

    def add_up(self, deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("arrival_day", "rule_name").agg(
            *_sum_columns("checked_rows", "violations"),
            expr("sum(violations) / sum(checked_rows) AS violation_rate"),
        )


class DailyTierRevenue(AggregateTable):
    """Order count and revenue by order date and tier at order time; late-arriving orders update past dates."""

    def follow(self, orders: DataFrame, account_history: DataFrame) -> list[int]:
        """Aggregate new orders. Each is attributed to a tier once, using the history available at processing time."""
        join_keys = retail.ACCOUNT_FEED.keys
        tier_history = account_history.drop("city")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            versions = materialise_if_large(
                get_affected_versions(tier_history, batch_df, join_keys, "ordered_at")
            )
            attributed_orders = retail.with_version_at_order_time(batch_df, versions)
            order_day = col("ordered_at").cast("date").alias("order_day")
            self.add(
                attributed_orders.select(
                    order_day, "tier_at_order", "order_count", "cents"
                ),
                batch_id,
            )

        order_measures = retail.with_order_measures(retail.clean_orders(orders))
        return run_stream(
            self,
            order_measures.select(
                *join_keys, "event_id", "ordered_at", "order_count", "cents"
            ),
            write_batch,
        )

    def add_up(self, deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("order_day", "tier_at_order").agg(
            *retail.order_aggregates(), *_sum_columns("cents")
        )


class RestatedTierRevenue(AggregateTable):
    """Order count and revenue by order date and tier at order time, from order and account change streams.

    State tables store the account history and the processed orders with their attributed tier. Each
    batch attributes its new orders, re-evaluates stored orders its changes could affect, and reassigns
    those whose tier changed. A late change, delete or tie-break winner therefore restates past dates.
    """

    _ACCOUNT = retail.ACCOUNT_FEED.keys

    def __init__(self, namespace: Namespace, name: str):
        super().__init__(namespace, name)
        self.accounts = HistoryTable(namespace, f"{name}_accounts", retail.ACCOUNT_FEED)
        merge_keys = [*self._ACCOUNT, "ordered_at", "portion"]
        self._counted = MergeTable(
            namespace, f"{name}_orders", merge_keys, order=["ordered_at"]
        )

    def follow(self, orders: DataFrame, events: DataFrame) -> list[int]:
        """Process new rows from both streams. They run in a single query, so they share one checkpoint."""
        order_lines = _with_additive_measures(orders).select(
            struct(*self._ACCOUNT, "ordered_at", *_ORDER_MEASURES).alias("line")
        )
        combined_stream = order_lines.unionByName(
            events.select(struct("*").alias("event")), allowMissingColumns=True
        )
        return run_stream(
            self._counted,
            combined_stream,
            self._write,
            companions=[self.accounts, self],
        )

    def add_up(self, deltas: DataFrame) -> DataFrame:
        return _aggregate_deltas(deltas, "order_day", "tier_at_order")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchNamespace(self.namespace.spark, "portion") as scratch:
            self._count(
                scratch.keep(self._new_and_moved_orders(batch_df, batch_id, scratch)),
                batch_id,
            )

    def _new_and_moved_orders(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchNamespace
    ) -> DataFrame:
        """Merge the batch's account changes and return its new orders plus stored orders whose tier changed."""
        order_lines, events = (
            batch_df.filter(isnotnull(struct_col)).select(f"{struct_col}.*")
            for struct_col in ("line", "event")
        )
        # Each scan of the batch reads all columns of both streams, and the events are scanned repeatedly.
        events = materialise_if_large(events, scratch.keep)
        _, orders = run_concurrently(
            scratch.spark,
            lambda: self.accounts.merge(events, batch_id),
            lambda: materialise_if_large(
                self._orders_to_attribute(order_lines, events, batch_id), scratch.keep
            ),
        )
        versions = materialise_if_large(self._steps_reaching(orders), scratch.keep)
        attributed_orders = join_as_of(
            orders, versions, self._ACCOUNT, "ordered_at", "portion"
        ).drop(START, END, COMMIT_COLUMN)
        return attributed_orders.filter(
            f"portion = {batch_id} OR NOT tier <=> old_tier"
        )

    def _steps_reaching(self, orders: DataFrame) -> DataFrame:
        """Return a superset of the stored revisions that determine the orders' tiers; deletes have a null tier.

        No join is needed to exclude superseded revisions: ``join_as_of`` breaks ties on start time by
        taking the greatest row, which is the current revision because the commit column comes first.
        """
        tier_expr = f"if({DELETED}, NULL, tier) AS tier"
        revisions = self.accounts.revisions().selectExpr(
            *self._ACCOUNT, COMMIT_COLUMN, START, END, tier_expr
        )
        bucket = pmod(xxhash64(*self._ACCOUNT), lit(_ACCOUNT_BUCKETS))
        revisions, orders = (
            df.withColumn("bucket", bucket) for df in (revisions, orders)
        )
        return get_affected_versions(revisions, orders, ["bucket"], "ordered_at").drop(
            "bucket"
        )

    def _count(self, changed_orders: DataFrame, batch_id: int) -> None:
        order_day_expr = "date(ordered_at) AS order_day"
        retractions = changed_orders.filter(f"portion != {batch_id}").selectExpr(
            order_day_expr, "old_tier AS tier_at_order", *_signed_measure_exprs(-1)
        )
        # Write the orders last: if the job fails between the writes, the replay needs their previous tiers.
        self.add(
            changed_orders.selectExpr(
                order_day_expr, "tier AS tier_at_order", *_signed_measure_exprs(1)
            ).unionByName(retractions),
            batch_id,
        )
        # Orders with a null account or timestamp always have a null tier, so they need not be stored.
        self._counted.add(
            changed_orders.drop("old_tier").dropna(
                subset=[*self._ACCOUNT, "ordered_at"]
            ),
            batch_id,
        )

    def _orders_to_attribute(
        self, order_lines: DataFrame, events: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return new orders summed by account and timestamp, plus stored orders at or after a change to their account."""
        new_orders = order_lines.groupBy(*self._ACCOUNT, "ordered_at").agg(
            *_sum_columns(*_ORDER_MEASURES)
        )
        new_orders = new_orders.selectExpr(
            "*", f"{batch_id}L AS portion", "string(NULL) AS old_tier"
        )
        if self._counted.last_portion is None:
            return new_orders
        earliest_changes = events.groupBy(*self._ACCOUNT).agg(
            F.min("changed_at").alias("earliest")
        )
        is_recent = col("ordered_at") >= events.agg(F.min("changed_at")).scalar()
        affected_orders = self._counted.rows_for(
            earliest_changes, self._ACCOUNT, is_recent, where="ordered_at >= earliest"
        )
        return new_orders.unionByName(
            affected_orders.drop("earliest").withColumnRenamed("tier", "old_tier")
        )


class LiveTierRevenue(AggregateTable):
    """Order count and revenue by current tier, maintained from order and customer change streams.

    A state table stores each customer's latest change and order totals. Each batch retracts the affected
    customers' previous totals from their old tiers and adds the updated totals to their new tiers, so
    historical orders are reassigned on a tier change without being reprocessed.
    """

    _STEP = (START, DELETED, "tier")

    def __init__(self, namespace: Namespace, name: str):
        super().__init__(namespace, name)
        self._customers = MergeTable(namespace, f"{name}_customers", ["customer_id"])

    def follow(self, orders: DataFrame, events: DataFrame) -> list[int]:
        """Process new rows from both streams. They run in a single query, so they share one checkpoint."""
        order_lines = _with_additive_measures(orders).select(
            "customer_id", *_ORDER_MEASURES
        )
        customer_changes = retail.CUSTOMER_FEED.steps(events).select(
            "customer_id", *self._STEP
        )
        combined_stream = order_lines.unionByName(
            customer_changes, allowMissingColumns=True
        )
        return run_stream(
            self._customers, combined_stream, self._write, companions=[self]
        )

    def add_up(self, deltas: DataFrame) -> DataFrame:
        return _aggregate_deltas(deltas, "tier")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_customers = cut_lineage(self._before_and_after(batch_df))
        # Write the totals first: if the job fails between the writes, the replay needs the previous customer state.
        self.add(
            self._shares(affected_customers, "before", -1).unionByName(
                self._shares(affected_customers, "after", 1)
            ),
            batch_id,
        )
        self._customers.add(
            affected_customers.select("customer_id", "after.*"), batch_id
        )

    def _before_and_after(self, batch_df: DataFrame) -> DataFrame:
        """Return the before and after state of each customer in ``batch_df``; ``before`` is null for new customers."""
        # Selecting the latest change requires a sort, so hash-aggregate each customer's orders first.
        state_df = batch_df.groupBy("customer_id", *self._STEP).agg(
            *_sum_columns(*_ORDER_MEASURES)
        )
        change_struct = struct(*self._STEP).alias("step")
        state_df = state_df.select(
            "customer_id",
            change_struct,
            *_ORDER_MEASURES,
            lit(False).alias("is_stored"),
        )
        if self._customers.last_portion is not None:
            stored_df = self._customers.rows_for(
                batch_df.select("customer_id").distinct(), ["customer_id"]
            )
            state_df = state_df.unionByName(
                stored_df.withColumn("is_stored", lit(True))
            )
        before = first(
            when(col("is_stored"), struct("step", *_ORDER_MEASURES)), ignorenulls=True
        )
        after = struct(F.max("step").alias("step"), *_sum_columns(*_ORDER_MEASURES))
        return state_df.groupBy("customer_id").agg(
            before.alias("before"), after.alias("after")
        )

    def _shares(
        self, affected_customers: DataFrame, state_col: str, sign: int
    ) -> DataFrame:
        return affected_customers.select(f"{state_col}.*").selectExpr(
            f"if(step.{DELETED}, NULL, step.tier) AS tier", *_signed_measure_exprs(sign)
        )


def _with_additive_measures(orders: DataFrame) -> DataFrame:
    order_measures = retail.with_order_measures(retail.clean_orders(orders))
    return order_measures.withColumn("totalled_orders", isnotnull("cents").cast("long"))


def _signed_measure_exprs(sign: int) -> list[str]:
    return [f"{name} * {sign} AS {name}" for name in _ORDER_MEASURES]


def _aggregate_deltas(deltas: DataFrame, *group_cols: str) -> DataFrame:
    totals = deltas.groupBy(*group_cols).agg(
        *retail.order_aggregates(), *_sum_columns("totalled_orders", "cents")
    )
    # Once all priced orders are retracted from a group, its cents sum to 0 but its revenue is unknown (null).
    return totals.filter("order_count > 0").withColumn(
        "revenue", expr("if(totalled_orders > 0, revenue, NULL)")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]

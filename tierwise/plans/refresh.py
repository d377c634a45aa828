"""Pipeline entry point: run one triggered update of all or selected retail tables."""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tierwise import retail
from tierwise.errors import UpdateError
from tierwise.operators.changes import ChangeFeed
from tierwise.operators.rules import (
    Policy,
    Rule,
    all_rules_pass,
    load_rules,
    filter_by_policy,
    filter_invalid_rows,
    with_policy,
)
from tierwise.plans.builds import Builds
from tierwise.plans.update import Update, UpdateStatus, run_update
from tierwise.retail import (
    CUSTOMERS_CDF,
    CUSTOMERS_HISTORY,
    ORDERS_CLEAN,
    ORDERS_CURATED,
    ORDERS_RAW,
    ORDERS_SOURCE,
)
from tierwise.session import run_concurrently
from tierwise.sources import schemas
from tierwise.sources.tables import (
    Source,
    TableSource,
    conform_to_schema,
    require_columns,
)
from tierwise.storage.deliveries import recover_last_delivery, reset_delivery_ids
from tierwise.storage.incremental import StreamTable
from tierwise.storage.namespace import Namespace
from tierwise.streaming.changes import HistoryTable

ORDERS_SET_ASIDE = "orders_set_aside"
CHANGES_SET_ASIDE = "changes_set_aside"

_UPSTREAM_TABLES = {
    ORDERS_CLEAN: (ORDERS_RAW,),
    ORDERS_CURATED: (ORDERS_CLEAN, CUSTOMERS_HISTORY),
}


@dataclass(frozen=True)
class Sources:
    """Inputs to a refresh: a batch source of orders and a streaming source of customer changes."""

    orders: Source
    changes: Source

    @classmethod
    def in_namespace(cls, namespace: Namespace) -> "Sources":
        """Return the source tables populated by ``load_sources``."""
        return cls(
            TableSource(namespace.qualified(ORDERS_SOURCE), schemas.ORDERS),
            TableSource(namespace.qualified(CUSTOMERS_CDF), schemas.CUSTOMER_CHANGES),
        )

    def read_orders(self, spark: SparkSession) -> DataFrame:
        """Read the orders with the source's current schema, including added columns and widened types."""
        return self.orders.checked(spark)

    def change_view(self, spark: SparkSession) -> DataFrame:
        """Return the change feed's streaming view. It is part of the history query, never registered or stored."""
        self.changes.checked(spark)
        return self.changes.stream(spark)


@dataclass(frozen=True)
class Definitions:
    """Configurable transformations and quality rules for the retail tables.

    Attributes:
        price: Transforms raw orders into the rows validated by ``order_rules``.
        order_rules: Quality rules for ``orders_clean``.
        prepare_events: Transforms a change feed micro-batch into the events validated by ``change_rules``.
        change_rules: Quality rules applied to events before they are merged into ``customers_history``.
        feed: Specifies how those events are interpreted.
        curate: Builds ``orders_curated`` from the clean orders and the history table.
    """

    price: Callable[[DataFrame], DataFrame] = retail.priced_orders
    order_rules: tuple[Rule, ...] = retail.ORDER_RULES
    prepare_events: Callable[[DataFrame], DataFrame] = lambda events_df: events_df
    change_rules: tuple[Rule, ...] = ()
    feed: ChangeFeed = retail.CUSTOMER_FEED
    curate: Callable[[DataFrame, DataFrame], DataFrame] = retail.revenue_by_current_tier

    @classmethod
    def with_configured_rules(cls, rules_df: DataFrame) -> "Definitions":
        """Return the default definitions with rules loaded from a configuration table."""
        rules = load_rules(rules_df)
        return cls(
            order_rules=rules.get("orders", ()), change_rules=rules.get("changes", ())
        )

    @property
    def event_rules(self) -> tuple[Rule, ...]:
        """The change rules, plus the mandatory rule that every event has a key and a sequence value."""
        return *self.change_rules, Rule(
            "event_has_place", self.feed.has_place, Policy.FAIL
        )


DEFAULT_DEFINITIONS = Definitions()
DEFINITIONS_WITHOUT_FAIL_RULE = Definitions(order_rules=retail.DROP_RULES)


def load_sources(namespace: Namespace, orders: DataFrame, changes: DataFrame) -> None:
    """Create or replace both source tables of a namespace. Orders keep all their columns and types.

    The history table cannot resume from a replaced feed, so the next refresh rebuilds it. Earlier
    deliveries are discarded with the replaced tables, and their IDs can be loaded again.
    """
    recover_last_delivery(namespace)
    writes = [
        partial(namespace.stage, table, df)
        for table, df in _build_source_tables(orders, changes).items()
    ]
    staged_commits = run_concurrently(namespace.spark, *writes)
    StreamTable(namespace, CUSTOMERS_HISTORY).start_over()
    for commit in staged_commits:
        namespace.publish(commit)
    reset_delivery_ids(namespace)


def deliver(
    namespace: Namespace,
    orders: DataFrame | None = None,
    changes: DataFrame | None = None,
    delivery_id: str | None = None,
) -> UpdateStatus:
    """Atomically append a delivery to the source tables, and return a status instead of raising.

    Passing a ``delivery_id`` makes retries idempotent: an already loaded ID succeeds and publishes nothing.
    If the orders add columns or widen types, the order source's schema evolves to match.
    """
    delivery_id = uuid.uuid4().hex if delivery_id is None else delivery_id
    return run_update(
        namespace,
        lambda update: update.append_once(
            delivery_id, _build_source_tables(orders, changes)
        ),
    )


def refresh(
    namespace: Namespace,
    sources: Sources | None = None,
    tables: Collection[str] = retail.BUILT_TABLES,
    definitions: Definitions = DEFAULT_DEFINITIONS,
    full: bool = False,
    builds: Builds | None = None,
) -> UpdateStatus:
    """Refresh the selected ``tables`` in dependency order, and return a status instead of raising.

    Table names may be qualified or unqualified. Unselected tables are read as stored and never built.
    The history table is updated incrementally. A ``full`` refresh rebuilds it in a shadow table and keeps
    the original on failure. The other tables are overwritten. ``orders_clean`` and ``orders_curated`` are
    published only after all writes finish, so an earlier failure leaves both unchanged.
    ``sources`` defaults to the namespace's own source tables.

    With the default sources, refreshes that share a ``builds`` cache skip rebuilding and republishing a table
    whose definition, input files and output files are unchanged. A ``full`` refresh bypasses the cache.
    """
    use_cache = builds is not None and sources is None and not full
    spark, sources = namespace.spark, sources or Sources.in_namespace(namespace)
    selected_tables = {
        table.lower().removeprefix(f"{namespace.name}.") for table in tables
    }

    def stage_table(update: Update, table: str, df: DataFrame, **stage_options) -> None:
        upstream_tables = _UPSTREAM_TABLES.get(table, [ORDERS_SOURCE])
        # Only files written by the namespace itself are guaranteed to be immutable.
        if use_cache and all(
            update.is_staged(name) or namespace.editions(name)
            for name in upstream_tables
        ):
            builds.stage(update, definitions, table, df, **stage_options)
        else:
            update.stage(table, df, **stage_options)

    def refresh_orders(update: Update) -> None:
        if ORDERS_RAW in selected_tables:
            stage_table(update, ORDERS_RAW, sources.read_orders(spark))
        if update.is_staged(ORDERS_RAW):
            # Publish immediately so that rows that fail the update can be inspected.
            update.publish(ORDERS_RAW)
        if ORDERS_CLEAN in selected_tables:
            priced_df = definitions.price(update.read(ORDERS_RAW))
            stage_table(
                update,
                ORDERS_CLEAN,
                priced_df,
                rules=definitions.order_rules,
                columns=retail.CLEAN_COLUMNS,
            )

    def extract_events(batch_df: DataFrame) -> DataFrame:
        events_df = exclude_quarantined_events(
            namespace, sources.changes.rows_of(batch_df), definitions
        )
        return definitions.prepare_events(events_df)

    def refresh_history(update: Update) -> None:
        if CUSTOMERS_HISTORY in selected_tables:
            history = HistoryTable(namespace, CUSTOMERS_HISTORY, definitions.feed)
            update.follow(
                history,
                sources.change_view(spark),
                definitions.event_rules,
                extract_events,
                from_start=full,
            )

    def refresh_tables(update: Update) -> None:
        _validate_selection(namespace, selected_tables)
        run_concurrently(
            spark, partial(refresh_orders, update), partial(refresh_history, update)
        )
        if ORDERS_CURATED in selected_tables:
            stage_table(
                update,
                ORDERS_CURATED,
                definitions.curate(
                    update.read(ORDERS_CLEAN), update.read(CUSTOMERS_HISTORY)
                ),
            )

    return run_update(namespace, refresh_tables)


def quarantine_failing_orders(
    namespace: Namespace, definitions: Definitions = DEFAULT_DEFINITIONS
) -> None:
    """Move source rows that violate a fail rule to ``orders_set_aside`` so that a refresh can succeed.

    The rows are quarantined before the source is overwritten, so an interrupted repair may leave
    duplicates in the quarantine table but never loses data.
    """
    recover_last_delivery(namespace)
    fail_rules = filter_by_policy(definitions.order_rules, Policy.FAIL)
    source_df = namespace.read(ORDERS_SOURCE)
    # Rules are evaluated on the priced row, but the original source row is what gets written.
    priced_df = definitions.price(
        source_df.withColumn("source_row", struct(*source_df.columns))
    )
    source_commit = namespace.stage(
        ORDERS_SOURCE,
        priced_df.filter(all_rules_pass(fail_rules)).select("source_row.*"),
    )
    namespace.append(
        ORDERS_SET_ASIDE,
        filter_invalid_rows(priced_df, fail_rules).select(
            "source_row.*", "violated_rules"
        ),
    )
    namespace.publish(source_commit)


def quarantine_failing_events(
    namespace: Namespace, definitions: Definitions = DEFAULT_DEFINITIONS
) -> UpdateStatus:
    """Copy change events that violate a fail rule to ``changes_set_aside``, unmodified and including duplicates.

    The feed is not modified, so the stream's checkpoint stays valid. The stream skips quarantined events
    but still stops on any other failing event. The status counts quarantined events under each rule they violate.
    """

    def stage_quarantine(update: Update) -> None:
        failing_df = update.read(CUSTOMERS_CDF).filter(
            _violates_event_fail_rule(definitions)
        )
        update.stage(
            CHANGES_SET_ASIDE,
            failing_df,
            with_policy(definitions.event_rules, Policy.WARN),
        )

    return run_update(namespace, stage_quarantine)


def exclude_quarantined_events(
    namespace: Namespace, events_df: DataFrame, definitions: Definitions
) -> DataFrame:
    """Filter out quarantined events. Only the few events that violate a fail rule go through the anti join."""
    if not namespace.editions(CHANGES_SET_ASIDE):
        return events_df
    quarantined_df = (
        namespace.read(CHANGES_SET_ASIDE)
        .select(struct(*events_df.columns).alias("listed"))
        .distinct()
    )
    failing_df = events_df.filter(_violates_event_fail_rule(definitions))
    unquarantined_df = failing_df.join(
        quarantined_df, struct(*events_df.columns) == col("listed"), "left_anti"
    )
    return events_df.filter(~_violates_event_fail_rule(definitions)).unionByName(
        unquarantined_df
    )


def _violates_event_fail_rule(definitions: Definitions) -> Column:
    return ~all_rules_pass(filter_by_policy(definitions.event_rules, Policy.FAIL))


def _build_source_tables(
    orders: DataFrame | None, changes: DataFrame | None
) -> dict[str, DataFrame]:
    tables = {}
    if orders is not None:
        tables[ORDERS_SOURCE] = require_columns(orders, schemas.ORDERS)
    if changes is not None:
        tables[CUSTOMERS_CDF] = conform_to_schema(
            require_columns(changes, schemas.CUSTOMER_CHANGES), schemas.CUSTOMER_CHANGES
        )
    return tables


def _validate_selection(namespace: Namespace, selected_tables: set[str]) -> None:
    if unknown := sorted(selected_tables - set(retail.BUILT_TABLES)):
        raise UpdateError(
            "UNKNOWN_TABLE", f"Not a table that can be refreshed: {', '.join(unknown)}."
        )
    required_tables = {
        upstream
        for table in selected_tables
        for upstream in _UPSTREAM_TABLES.get(table, ())
    }
    if missing := sorted(
        table
        for table in required_tables - selected_tables
        if not namespace.exists(table)
    ):
        raise UpdateError(
            "UPSTREAM_TABLE_MISSING",
            f"Neither listed nor stored: {', '.join(missing)}.",
        )

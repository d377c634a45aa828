"""Set up, refresh, test, repair and tear down the retail tables."""

import uuid
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, lit, zeroifnull

from tierwise import retail
from tierwise.functions.counts import as_bigint
from tierwise.functions.money import from_cents, to_cents
from tierwise.operators.statistics import count_total_and_distinct_rows
from tierwise.plans import faults
from tierwise.plans.assertions import check_tables, check_values
from tierwise.plans.builds import Builds
from tierwise.plans.drills import PlannedCrash, PartialDeliveryNamespace
from tierwise.plans.mocks import load_mock_sources
from tierwise.plans.refresh import (
    DEFINITIONS_WITHOUT_FAIL_RULE,
    deliver,
    load_sources,
    refresh,
    quarantine_failing_orders,
)
from tierwise.plans.relocation import copy_tables
from tierwise.plans.update import update_log
from tierwise.queries import sql_parts as sql
from tierwise.queries.inputs import read, get_retail_sources, source
from tierwise.queries.results import (
    read_gold_table,
    union_with_labels,
    published,
    read_table_or_empty,
)
from tierwise.reports.revenue import sort_by_tier
from tierwise.retail import CUSTOMERS_HISTORY, ORDERS_CLEAN, ORDERS_CURATED, ORDERS_RAW
from tierwise.session import (
    cut_lineage,
    releasing_shuffles,
    get_shared_folder,
    run_concurrently,
)
from tierwise.sources.tables import create_local_dataframe
from tierwise.storage.namespace import Namespace, ScratchNamespace, drop_namespace

MOCK_SHARE = 1 / 20

_ORDER_DELIVERIES = ("orders_source", "orders_source_bad", "orders_source_next")
_DOUBLE_COUNTING = faults.every_version_matched(DEFINITIONS_WITHOUT_FAIL_RULE)


def retail_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four tables in one triggered update, and return orders and revenue per current tier."""
    namespace = ScratchNamespace(spark, "retail")
    return read_gold_table(namespace, refresh(namespace, get_retail_sources(data_dir)))


RETAIL_REFRESH_SQL = f"SELECT * FROM {sql.curated_after_refresh()}"


def source_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the source tables twice over, and describe what is stored: nothing may be doubled."""
    namespace = ScratchNamespace(spark, "setup")
    _set_up_sources(namespace, data_dir)
    _set_up_sources(namespace, data_dir)

    def describe(table: str) -> DataFrame:
        rows = namespace.read(table)
        names = lit(table).alias("table_name"), lit(",".join(rows.columns)).alias(
            "column_names"
        )
        return count_total_and_distinct_rows(rows).select(
            *names, "row_count", "distinct_rows"
        )

    return reduce(DataFrame.unionByName, map(describe, retail.SOURCE_TABLES))


SOURCE_SETUP_SQL = """
    SELECT 'orders_source' AS table_name, 'order_id,customer_id,quantity,unit_price' AS column_names,
           count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_source)) AS distinct_rows
    FROM orders_source
    UNION ALL
    SELECT 'customers_cdf', 'customer_id,tier,city,operation,sequence_num',
           count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM customers_cdf))
    FROM customers_cdf"""


def orders_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order source unchanged, and return the stored table."""
    namespace = ScratchNamespace(spark, "landing")
    refresh(namespace, get_retail_sources(data_dir), {ORDERS_RAW}).raise_on_failure()
    return namespace.read(ORDERS_RAW)


ORDERS_RAW_LANDING_SQL = "SELECT * FROM orders_source"


def orders_clean_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the chain from source to clean orders under the rules, and return the stored clean table."""
    namespace = ScratchNamespace(spark, "cleaning")
    status = refresh(
        namespace, get_retail_sources(data_dir), {ORDERS_RAW, ORDERS_CLEAN}
    )
    return published(namespace, status, ORDERS_CLEAN)


ORDERS_CLEAN_REFRESH_SQL = f"SELECT * FROM {sql.clean()} WHERE {sql.passes_fail_rule()}"


def orders_curated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table from the stored clean orders and history, and read it back sorted by tier."""
    return sort_by_tier(_build_without_fail_rule(spark, data_dir).read(ORDERS_CURATED))


ORDERS_CURATED_REFRESH_SQL = f"""
    SELECT *, CAST(row_number() OVER (ORDER BY tier NULLS FIRST) AS INT) AS sort_position FROM {sql.curated_orders()}"""


def retail_refresh_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table before and after the next deliveries; old orders follow their customers' new tiers."""
    namespace = _set_up_sources(ScratchNamespace(spark, "rerun"), data_dir)
    first = read_gold_table(namespace, refresh(namespace))
    _load_next_delivery(namespace, data_dir)
    return union_with_labels(
        "run_no", {1: first, 2: read_gold_table(namespace, refresh(namespace))}
    )


RETAIL_REFRESH_RERUN_SQL = f"""
    SELECT 1 AS run_no, * FROM {sql.curated_after_refresh()}
    UNION ALL SELECT 2, * FROM {sql.curated_after_refresh(sql.ALL_ORDERS, sql.ALL_CHANGES)}"""


def refresh_stop_on_bad_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status and the stored totals after a good refresh, and after one that a bad delivery stops."""
    namespace = _set_up_sources(ScratchNamespace(spark, "stop"), data_dir)

    def run(run_no: int) -> tuple:
        status = refresh(namespace)
        return (
            run_no,
            status.is_success,
            status.violations.get("positive_quantity"),
            ",".join(status.failed_rules) or None,
            status.error_class,
            status.error_message,
            read_table_or_empty(namespace, ORDERS_CLEAN).count(),
            read_table_or_empty(namespace, ORDERS_CURATED)
            .agg(F.sum("order_count"))
            .first()[0]
            or 0,
        )

    first = run(1)
    deliver(
        namespace, orders=read(spark, data_dir, "orders_source_bad")
    ).raise_on_failure()
    return create_local_dataframe(
        spark,
        [first, run(2)],
        "run_no int, is_success boolean, violations bigint, failed_rule string, error_class string, "
        "error_message string, clean_rows bigint, curated_orders bigint",
    )


def refresh_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from a stopped update by setting the offending orders aside, and return the gold table."""
    namespace = ScratchNamespace(spark, "repair")
    orders = read(spark, data_dir, "orders_source", "orders_source_bad")
    load_sources(namespace, orders, read(spark, data_dir, "customers_cdf"))
    status = refresh(namespace)
    if status.failed_rules:
        quarantine_failing_orders(namespace)
        status = refresh(namespace)
    return read_gold_table(namespace, status)


REFRESH_AFTER_REPAIR_SQL = "SELECT * FROM " + sql.curated_orders(
    f"(FROM {sql.WITH_BAD_ORDERS} WHERE quantity > 0)"
)


def refresh_selected_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """After new deliveries refresh only history and gold: new tiers count, new orders do not yet."""
    namespace = _set_up_sources(ScratchNamespace(spark, "selection"), data_dir)
    full = refresh(namespace)
    _load_next_delivery(namespace, data_dir)
    selective = refresh(namespace, tables={CUSTOMERS_HISTORY, ORDERS_CURATED})
    return read_gold_table(namespace, selective if full.is_success else full)


REFRESH_SELECTED_TABLES_SQL = (
    f"SELECT * FROM {sql.curated_after_refresh(changes=sql.ALL_CHANGES)}"
)


def refresh_chain_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status of four selections, each in a fresh namespace; two lack their upstream tables."""
    selections = {
        "clean_chain": [ORDERS_RAW, ORDERS_CLEAN],
        "change_chain": [CUSTOMERS_HISTORY],
        "clean_alone": [ORDERS_CLEAN],
        "curated_alone": [ORDERS_CURATED],
    }

    def run(selection: str, tables: list[str]) -> tuple:
        with ScratchNamespace(spark, selection) as namespace:
            _link_sources(namespace, data_dir)
            status = refresh(namespace, tables=tables)
            row_count = (
                namespace.read(tables[-1]).count() if status.is_success else None
            )
        return (
            selection,
            status.is_success,
            row_count,
            status.error_class,
            status.error_message,
        )

    outcomes = run_concurrently(
        spark, *[partial(run, *selection) for selection in selections.items()]
    )
    columns = "selection string, is_success boolean, row_count bigint, error_class string, error_message string"
    return create_local_dataframe(spark, outcomes, columns)


def refresh_substituted_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table of production, and of the same definitions run in isolation on other sources."""
    production = ScratchNamespace(spark, "production")
    status = refresh(production, get_retail_sources(data_dir))
    with ScratchNamespace(spark, "isolated") as isolated:
        _load_next_delivery(isolated, data_dir)
        trial = cut_lineage(read_gold_table(isolated, refresh(isolated)))
    return union_with_labels(
        "run_name",
        {"production": read_gold_table(production, status), "isolated": trial},
    )


REFRESH_SUBSTITUTED_SOURCES_SQL = f"""
    SELECT 'production' AS run_name, * FROM {sql.curated_after_refresh()}
    UNION ALL SELECT 'isolated', * FROM {sql.curated_after_refresh("orders_source_next", "customers_cdf_next")}"""


def curated_fanout_fix_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table under a definition that matches every customer version, and after its correction."""
    namespace = ScratchNamespace(spark, "fanout")
    sources = get_retail_sources(data_dir)
    wrong = read_gold_table(
        namespace, refresh(namespace, sources, definitions=_DOUBLE_COUNTING)
    )
    right = read_gold_table(namespace, refresh(namespace, sources, {ORDERS_CURATED}))
    return union_with_labels(
        "run_no",
        {1: wrong.withColumn("order_count", as_bigint("order_count")), 2: right},
    )


CURATED_FANOUT_FIX_RERUN_SQL = f"""
    SELECT 1 AS run_no, tier, {sql.TOTALS}
    FROM {sql.clean()} LEFT JOIN {sql.history()} USING (customer_id) GROUP BY tier
    UNION ALL SELECT 2, * FROM {sql.curated_orders()}"""


def table_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four tables, and run the nine table checks over all of their rows."""
    return check_tables(
        _build_without_fail_rule(spark, data_dir), get_retail_sources(data_dir)
    )


TABLE_ASSERTIONS_SQL = f"""
    WITH clean AS {sql.clean()}
    SELECT *, CAST(0 AS BIGINT) AS violations, true AS passed FROM (
        SELECT 'keeps_valid_rows' AS check_name, count(*) AS checked FROM clean
        UNION ALL SELECT 'drops_missing_order_id', count(*) FROM orders_source WHERE order_id IS NULL
        UNION ALL SELECT 'drops_missing_customer_id', count(*) FROM orders_source WHERE customer_id IS NULL
        UNION ALL SELECT 'line_total', count(line_total) FROM clean
        UNION ALL SELECT 'null_price', count(*) FROM clean WHERE unit_price IS NULL
        UNION ALL SELECT 'output_columns', 5
        UNION ALL SELECT 'current_is_latest', count(DISTINCT customer_id) FROM customers_cdf
        UNION ALL SELECT 'full_history', count(DISTINCT customer_id) FROM customers_cdf
        UNION ALL SELECT 'current_tier', count(*) FROM clean)"""


def table_assertions_catch_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine checks after a refresh that succeeds with a double-counting gold table, and after its fix."""
    namespace = ScratchNamespace(spark, "fanout")
    sources = get_retail_sources(data_dir)
    refresh(namespace, sources, definitions=_DOUBLE_COUNTING).raise_on_failure()
    before = check_tables(namespace, sources)
    refresh(namespace, sources, {ORDERS_CURATED}).raise_on_failure()
    return union_with_labels("run_no", {1: before, 2: check_tables(namespace, sources)})


TABLE_ASSERTIONS_CATCH_FANOUT_SQL = f"""
    WITH checks AS ({TABLE_ASSERTIONS_SQL}),
    tiers AS (
        SELECT sum(if(run_no = 1, order_count, -order_count)) AS surplus
        FROM ({CURATED_FANOUT_FIX_RERUN_SQL}) GROUP BY tier),
    misplaced AS (SELECT greatest(sum(greatest(surplus, 0)), sum(greatest(-surplus, 0)), 0) FROM tiers)
    SELECT *, violations = 0 AS passed FROM (
        SELECT 1 AS run_no, check_name, checked,
               CAST(if(check_name = 'current_tier', (FROM misplaced), 0) AS BIGINT) AS violations
        FROM checks)
    UNION ALL SELECT 2, * FROM checks"""


def table_value_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the value checks find wrong under the sound definitions, and under each of four faulty ones."""
    sources = get_retail_sources(data_dir)
    sound = DEFINITIONS_WITHOUT_FAIL_RULE
    trials = {
        "none": sound,
        "doubled": faults.doubled_orders(sound),
        "zeroed": faults.zeroed_totals(sound),
        "stale": faults.stale_customers(sound, sources.changes.read(spark)),
        "fanout": faults.every_version_matched(sound),
    }

    def findings(fault: str) -> DataFrame:
        with ScratchNamespace(spark, fault) as namespace:
            refresh(namespace, sources, definitions=trials[fault]).raise_on_failure()
            return check_values(namespace, sources).select("check_name", "violations")

    # Each trial stores all the tables, so its space is given back before the next one begins.
    with releasing_shuffles(spark):
        return union_with_labels("fault", {fault: findings(fault) for fault in trials})


TABLE_VALUE_ASSERTIONS_SQL = f"""
    WITH clean AS {sql.clean()}, versions AS {sql.history()}, latest AS (FROM versions WHERE __END_AT IS NULL),
    stale AS (
        FROM versions SEMI JOIN latest USING (customer_id)
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY __START_AT) = 1),
    attributed AS (SELECT tier, line_total FROM clean LEFT JOIN latest USING (customer_id)),
    faults AS (SELECT unnest(['none', 'doubled', 'zeroed', 'stale', 'fanout']) AS fault),
    gold AS (
        SELECT fault, tier, {sql.TOTALS} FROM (
            SELECT unnest(['none', 'doubled', 'doubled']) AS fault, * FROM attributed
            UNION ALL SELECT 'zeroed', tier, 0 FROM attributed
            UNION ALL SELECT 'stale', tier, line_total FROM clean LEFT JOIN stale USING (customer_id)
            UNION ALL SELECT 'fanout', tier, line_total FROM clean LEFT JOIN versions USING (customer_id))
        GROUP BY fault, tier),
    sound AS (SELECT faults.fault, gold.* EXCLUDE (fault) FROM faults, gold WHERE gold.fault = 'none'),
    tiers AS (
        SELECT coalesce(gold.fault, sound.fault) AS fault,
               abs(coalesce(gold.order_count, 0) - coalesce(sound.order_count, 0)) AS orders,
               gold.fault IS NULL OR sound.fault IS NULL OR gold.revenue IS DISTINCT FROM sound.revenue AS differs
        FROM gold FULL JOIN sound ON gold.fault = sound.fault AND gold.tier IS NOT DISTINCT FROM sound.tier)
    SELECT fault, check_name, CAST(sum(violations) AS BIGINT) AS violations FROM (
        SELECT fault, unnest(['clean_rows', 'current_row', 'current_tier', 'revenue']) AS check_name, 0 AS violations
        FROM faults
        UNION ALL SELECT 'doubled', 'clean_rows', 1 FROM clean
        UNION ALL SELECT 'zeroed', 'clean_rows', 2 FROM clean WHERE line_total IS DISTINCT FROM 0
        UNION ALL SELECT 'stale', 'current_row', 1 FROM stale JOIN latest USING (customer_id)
                  WHERE (stale.tier, stale.city) IS DISTINCT FROM (latest.tier, latest.city)
        UNION ALL SELECT fault, 'current_tier', orders FROM tiers
        UNION ALL SELECT fault, 'revenue', 1 FROM tiers WHERE differs)
    GROUP BY fault, check_name"""


def delivery_load_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored totals after a first delivery, and after a second one fails half way, is retried and is resent."""
    namespace = PartialDeliveryNamespace(spark, "deliveries")
    builds = Builds()

    def attempt(attempt_no: int, suffix: str) -> tuple:
        namespace.is_armed = attempt_no == 2
        tables = [
            read(spark, data_dir, table + suffix) for table in retail.SOURCE_TABLES
        ]
        status = deliver(namespace, *tables, delivery_id=f"delivery{suffix}")
        if status.error_class != PlannedCrash.__name__:
            status.raise_on_failure()
        outcome = (
            "failed"
            if not status.is_success
            else "loaded" if status.published else "skipped"
        )
        refresh(
            namespace, definitions=DEFINITIONS_WITHOUT_FAIL_RULE, builds=builds
        ).raise_on_failure()
        sizes = [
            namespace.read(table).count()
            for table in (*retail.SOURCE_TABLES, CUSTOMERS_HISTORY)
        ]
        totals = zeroifnull(F.sum("order_count")), from_cents(
            F.sum(to_cents("revenue"))
        )
        return (
            attempt_no,
            outcome,
            *sizes,
            *namespace.read(ORDERS_CURATED).agg(*totals).first(),
        )

    return create_local_dataframe(
        spark,
        [attempt(1, ""), *(attempt(attempt_no, "_next") for attempt_no in (2, 3, 4))],
        "attempt_no int, outcome string, source_orders bigint, source_changes bigint, versions bigint, "
        "curated_orders bigint, revenue double",
    )


DELIVERY_LOAD_ONCE_SQL = " UNION ALL ".join(
    f"""SELECT {attempt_no} AS attempt_no, '{outcome}' AS outcome, (SELECT count(*) FROM {orders}) AS source_orders,
               (SELECT count(*) FROM {changes}) AS source_changes,
               (SELECT count(*) FROM {sql.history(changes)}) AS versions,
               count(*) AS curated_orders, {sql.REVENUE} AS revenue
        FROM {sql.clean(orders)}"""
    for attempt_no, outcome, orders, changes in (
        (1, "loaded", "orders_source", "customers_cdf"),
        (2, "failed", "orders_source", "customers_cdf"),
        (3, "loaded", sql.ALL_ORDERS, sql.ALL_CHANGES),
        (4, "skipped", sql.ALL_ORDERS, sql.ALL_CHANGES),
    )
)


def rule_results_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the clean orders from each delivery in turn, and read the rule counts back from the update log."""
    namespace = ScratchNamespace(spark, "deliveries")
    updates = []
    for delivery in _ORDER_DELIVERIES:
        sources = replace(
            get_retail_sources(data_dir), orders=source(data_dir, delivery)
        )
        status = refresh(namespace, sources, {ORDERS_RAW, ORDERS_CLEAN})
        status.raise_unless_stopped_by_rule()
        updates.append((status.update_id, delivery))
    entries = update_log(namespace).join(
        create_local_dataframe(spark, updates, "update_id string, delivery string"),
        "update_id",
    )
    return entries.select("delivery", "is_success", inline("rule_results")).drop(
        "table"
    )


RULE_RESULTS_BY_DELIVERY_SQL = " UNION ALL ".join(
    f"""SELECT '{delivery}' AS delivery, {sql.passes_fail_rule(delivery)} AS is_success, '{name}' AS rule_name,
               '{policy}' AS policy, count(*) AS checked_rows, count(*) FILTER (WHERE {violated}) AS violations
        FROM {delivery}"""
    for delivery in _ORDER_DELIVERIES
    for name, policy, violated in sql.ORDER_RULES
)


def teardown_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a filled namespace and build it again under its name; no table or progress may survive."""
    namespace = _set_up_sources(ScratchNamespace(spark, "teardown"), data_dir)
    refresh(namespace, definitions=DEFINITIONS_WITHOUT_FAIL_RULE).raise_on_failure()
    namespace.drop()
    namespace.drop()
    survived = {
        table: namespace.exists(table)
        for table in retail.SOURCE_TABLES + retail.BUILT_TABLES
    }

    refresh(
        _set_up_sources(namespace, data_dir), definitions=DEFINITIONS_WITHOUT_FAIL_RULE
    ).raise_on_failure()
    sizes = {
        table: namespace.read(table).agg(
            lit(found).alias("survived_drop"), count("*").alias("row_count")
        )
        for table, found in survived.items()
    }
    return union_with_labels("table_name", sizes)


TEARDOWN_AND_REBUILD_SQL = f"""
    SELECT 'orders_source' AS table_name, false AS survived_drop, count(*) AS row_count FROM orders_source
    UNION ALL SELECT 'customers_cdf', false, count(*) FROM customers_cdf
    UNION ALL SELECT 'orders_raw', false, count(*) FROM orders_source
    UNION ALL SELECT 'orders_clean', false, count(*) FROM {sql.clean()}
    UNION ALL SELECT 'customers_history', false, count(*) FROM {sql.history()}
    UNION ALL SELECT 'orders_curated', false, count(*) FROM {sql.curated_orders()}"""


def namespace_move_and_retire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move all tables to another named namespace, drop the old one, and carry on there with the next deliveries."""
    root = get_shared_folder(spark)
    name = f"shop_{uuid.uuid4().hex}"
    old = _set_up_sources(Namespace(spark, name, root), data_dir)
    new = Namespace(spark, f"{name}_moved", root)
    refresh(old, definitions=DEFINITIONS_WITHOUT_FAIL_RULE).raise_on_failure()
    copy_tables(old, new)
    drop_namespace(spark, name, root)
    drop_namespace(spark, name, root)
    tables = retail.SOURCE_TABLES + retail.BUILT_TABLES
    left_behind = [
        spark.catalog.tableExists(old.qualified(table)) or old.files.exists(old.folder)
        for table in tables
    ]
    moved_rows = [new.read(table).count() for table in tables]

    _load_next_delivery(new, data_dir)
    refresh(new, definitions=DEFINITIONS_WITHOUT_FAIL_RULE).raise_on_failure()
    rows = zip(
        tables, left_behind, moved_rows, [new.read(table).count() for table in tables]
    )
    drop_namespace(spark, new.name, root)
    return create_local_dataframe(
        spark,
        rows,
        "table_name string, left_behind boolean, moved_rows bigint, final_rows bigint",
    )


def _expected_tables_sql(orders: str, changes: str) -> tuple[str, ...]:
    return (
        orders,
        changes,
        orders,
        sql.clean(orders),
        sql.history(changes),
        sql.curated_orders(orders, changes),
    )


NAMESPACE_MOVE_AND_RETIRE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, false AS left_behind,
               (SELECT count(*) FROM {moved}) AS moved_rows, (SELECT count(*) FROM {final}) AS final_rows"""
    for table, moved, final in zip(
        retail.SOURCE_TABLES + retail.BUILT_TABLES,
        _expected_tables_sql(*retail.SOURCE_TABLES),
        _expected_tables_sql(sql.ALL_ORDERS, sql.ALL_CHANGES),
    )
)


def mock_source_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut mock sources from one customer in twenty, and list all customers with their row counts."""
    orders = read(spark, data_dir, "orders_source")
    changes = read(spark, data_dir, "customers_cdf")
    return load_mock_sources(
        ScratchNamespace(spark, "mock"), orders, changes, MOCK_SHARE
    )


def _set_up_sources(namespace: Namespace, data_dir: str) -> Namespace:
    namespace.create()
    load_sources(
        namespace,
        *[read(namespace.spark, data_dir, table) for table in retail.SOURCE_TABLES],
    )
    return namespace


def _link_sources(namespace: Namespace, data_dir: str) -> None:
    for table in retail.SOURCE_TABLES:
        origin = source(data_dir, table)
        namespace.link(table, origin.streamable_path(namespace.spark), origin.schema)


def _load_next_delivery(namespace: Namespace, data_dir: str) -> None:
    tables = [
        read(namespace.spark, data_dir, f"{table}_next")
        for table in retail.SOURCE_TABLES
    ]
    deliver(namespace, *tables, delivery_id="next").raise_on_failure()


def _build_without_fail_rule(spark: SparkSession, data_dir: str) -> Namespace:
    namespace = ScratchNamespace(spark, "retail")
    refresh(
        namespace,
        get_retail_sources(data_dir),
        definitions=DEFINITIONS_WITHOUT_FAIL_RULE,
    ).raise_on_failure()
    return namespace

"""Shared test assertions, DataFrame builders and brute-force reference implementations."""

import uuid
from collections import Counter, defaultdict
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tierwise.operators.sizing import (
    MAX_BROADCAST_BYTES,
    MIN_GROUP_ROWS,
    SMALL_INPUT_BYTES,
)
from tierwise.queries.inputs import SCHEMAS
from tierwise.sources import schemas
from tierwise.sources.tables import TableSource, create_local_dataframe

# Lower the skew threshold and disable broadcasts so that small inputs exercise the large-input code paths.
LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES.name: "0",
    MIN_GROUP_ROWS.name: "4",
    MAX_BROADCAST_BYTES.name: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "0",
}


@contextmanager
def configured(spark, settings: dict[str, str]):
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding doubles to 12 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not unexpected and not missing
    ), f"Unexpected rows: {unexpected[:5]}. Missing rows: {missing[:5]}."


def run_sql(data_dir, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(data_dir, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def assert_matches_sql(actual: DataFrame, data_dir, statement: str) -> None:
    columns, rows = run_sql(data_dir, statement)
    assert (
        actual.columns == columns
    ), f"The columns are {actual.columns}, not {columns}."
    assert_rows(actual, rows)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def work_done(spark):
    """Yield Spark job metrics for the block: ``stages``, ``rows_read`` and ``rows_shuffled``, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    context.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(job_tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForTag(job_tag)
        for sid in tracker.getJobInfo(job_id).get().stageIds()
    }:
        stage = context.statusStore().lastStageAttempt(stage_id)
        if stage.numCompleteTasks():
            metrics.update(
                stages=1,
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
            )


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_orders_df(spark, orders) -> DataFrame:
    """Create an orders DataFrame, converting string prices to decimals."""
    return create_local_dataframe(
        spark,
        [(*order[:3], order[3] and Decimal(order[3])) for order in orders],
        schemas.ORDERS,
    )


def make_changes_df(spark, events) -> DataFrame:
    return create_local_dataframe(spark, events, schemas.CUSTOMER_CHANGES)


def make_table_stream(namespace, table: str, *batches: DataFrame) -> DataFrame:
    """Append each batch to a table as a single file, then stream the table one file per micro-batch."""
    for batch_df in batches:
        namespace.append(table, batch_df.coalesce(1))
    return TableSource(
        namespace.qualified(table), namespace.read(table).schema, 1
    ).stream(namespace.spark)


def brute_force_history(events) -> list[tuple]:
    """Build SCD Type 2 rows (customer, tier, city, start, end) from (customer, tier, city, operation, sequence) events."""

    def tie_break_key(event):
        _, tier, city, operation, _ = event
        return (
            operation == "DELETE",
            tier is not None,
            tier or "",
            city is not None,
            city or "",
        )

    events_by_key = defaultdict(list)
    for event in events:
        events_by_key[event[0], event[4]].append(event)
    versions = []
    for (customer, seq), candidates in events_by_key.items():
        _, tier, city, operation, _ = max(candidates, key=tie_break_key)
        later_seqs = [
            other_seq
            for other_customer, other_seq in events_by_key
            if other_customer == customer and other_seq > seq
        ]
        if operation != "DELETE":
            versions.append((customer, tier, city, seq, min(later_seqs, default=None)))
    return versions


def brute_force_current(events) -> list[tuple]:
    return [
        version[:4] for version in brute_force_history(events) if version[4] is None
    ]


def random_events(rng, count: int) -> list[tuple]:
    """Generate CDC events with many sequence ties, duplicates and deletes. About a third share one hot key."""
    return [
        (
            "hot" if is_hot else f"c{rng.randrange(count // 6 + 1)}",
            rng.choice([None, "", "Gold", "gold", "Écu"]),
            rng.choice([None, "Ash", "Birch"]),
            rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "delete"]),
            rng.randrange(-2, count // 2 if is_hot else 6),
        )
        for is_hot in (rng.random() < 1 / 3 for _ in range(count))
    ]

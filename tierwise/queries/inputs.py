"""Read input tables from a data directory, where each is a Parquet file or directory named ``<name>.parquet``."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tierwise import retail
from tierwise.operators import changes
from tierwise.plans.refresh import Sources
from tierwise.session import materialize_as_parquet
from tierwise.sources import schemas
from tierwise.sources.tables import ParquetSource, TableSource
from tierwise.storage.namespace import Namespace

SCHEMAS = {
    "orders_source": schemas.ORDERS,
    "orders_source_next": schemas.ORDERS,
    "orders_source_bad": schemas.ORDERS,
    "customers_cdf": schemas.CUSTOMER_CHANGES,
    "customers_cdf_next": schemas.CUSTOMER_CHANGES,
    "customers_cdf_bad": schemas.CUSTOMER_CHANGES,
    "order_files": schemas.ORDER_FILE_LINES,
    "change_messages": schemas.CHANGE_MESSAGES,
    "order_events": schemas.ORDER_EVENTS,
    "customer_events": schemas.CUSTOMER_EVENTS,
    "quality_rules": schemas.QUALITY_RULES,
}

# Split each micro-batch into several files, so tasks read it in parallel and a leftover file adds no extra batch.
_MIN_FILES_PER_PORTION = 2
_MAX_FILES_PER_PORTION = 64
_ROWS_PER_FILE = 50_000


def source(data_dir: str, name: str) -> ParquetSource:
    return ParquetSource(f"{data_dir}/{name}.parquet", SCHEMAS[name])


def get_retail_sources(data_dir: str) -> Sources:
    return Sources(source(data_dir, "orders_source"), source(data_dir, "customers_cdf"))


def read(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read one input table, or the union of several with the same schema."""
    return reduce(
        DataFrame.unionByName, [source(data_dir, name).read(spark) for name in names]
    )


def load_clean_orders(
    spark: SparkSession, data_dir: str, name: str = "orders_source"
) -> DataFrame:
    return retail.clean_orders(read(spark, data_dir, name))


def load_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.get_current_rows(
        read(spark, data_dir, "customers_cdf"), retail.CUSTOMER_FEED
    )


def load_current_tiers(
    spark: SparkSession, data_dir: str, *later_deliveries: str
) -> DataFrame:
    """Load the current customer rows without ``city``, which only breaks ties after ``tier`` and so can be pruned."""
    events = read(spark, data_dir, "customers_cdf", *later_deliveries)
    return changes.get_current_rows(events.drop("city"), retail.CUSTOMER_FEED)


def materialize_customer_history(
    spark: SparkSession, data_dir: str, without: Sequence[str] = ()
) -> DataFrame:
    """Materialize the customer history as Parquet for reports that scan it several times."""
    return materialize_as_parquet(
        changes.build_scd2_history(
            read(spark, data_dir, "customers_cdf").drop(*without), retail.CUSTOMER_FEED
        )
    )


def materialize_account_history(
    spark: SparkSession, data_dir: str, without: Sequence[str] = ()
) -> DataFrame:
    """Materialize the shop account history as Parquet for reports that scan it several times."""
    return materialize_as_parquet(
        changes.build_scd2_history(
            read(spark, data_dir, "customer_events").drop(*without), retail.ACCOUNT_FEED
        )
    )


def stream_in_batches(
    namespace: Namespace, data_dir: str, name: str, portions: int = 2
) -> DataFrame:
    return create_batched_source(namespace, data_dir, [name], portions).stream(
        namespace.spark
    )


def create_batched_source(
    namespace: Namespace, data_dir: str, names: Sequence[str], portions: int = 2
) -> ParquetSource:
    """Create a source that streams the inputs in order, in at least ``portions`` micro-batches given enough rows.

    A single input with enough files is read in place. Otherwise the data is copied and split into smaller files.
    """
    spark = namespace.spark
    parquet_source = source(data_dir, names[0])
    file_count = len(parquet_source.read(spark).inputFiles())
    if len(names) > 1 or file_count < portions:
        parquet_source = replace(
            parquet_source, path=f"{namespace.folder}/inbox/{'-'.join(names)}"
        )
        for df in (read(spark, data_dir, name) for name in names):
            row_count = df.count()
            files_per_batch = min(
                max(row_count // (portions * _ROWS_PER_FILE), _MIN_FILES_PER_PORTION),
                _MAX_FILES_PER_PORTION,
            )
            df.write.option(
                "maxRecordsPerFile",
                _compute_batch_size(row_count, portions * files_per_batch),
            ).parquet(parquet_source.path, "append")
        file_count = len(parquet_source.read(spark).inputFiles())
    return replace(
        parquet_source, files_per_portion=_compute_batch_size(file_count, portions)
    )


def arrive(namespace: Namespace, inbox: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to the landing table ``inbox`` and return a stream over the whole table."""
    namespace.append(inbox, rows)
    return TableSource(namespace.qualified(inbox), rows.schema).stream(namespace.spark)


def _compute_batch_size(item_count: int, batch_count: int) -> int:
    """Return the number of items per batch, rounding up unless that would produce too few batches."""
    batch_size = math.ceil(item_count / batch_count)
    return max(
        1, batch_size if batch_size * (batch_count - 1) < item_count else batch_size - 1
    )

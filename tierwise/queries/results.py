"""Build query results from the tables written by pipeline updates."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tierwise.plans.update import UpdateStatus
from tierwise.retail import ORDERS_CURATED, TABLE_COLUMNS
from tierwise.sources.tables import create_local_dataframe
from tierwise.storage.namespace import Namespace


def published(
    namespace: Namespace, status: UpdateStatus, table: str, schema: str | None = None
) -> DataFrame:
    """Read ``table`` after an update. Return an empty DataFrame if a rule aborted it; raise on any other failure."""
    status.raise_unless_stopped_by_rule()
    if status.is_success:
        return namespace.read(table)
    return create_local_dataframe(namespace.spark, [], schema or TABLE_COLUMNS[table])


def read_table_or_empty(namespace: Namespace, table: str) -> DataFrame:
    """Read a retail table, or return an empty DataFrame if it has not been written yet."""
    if namespace.exists(table):
        return namespace.read(table)
    return create_local_dataframe(namespace.spark, [], TABLE_COLUMNS[table])


def read_gold_table(namespace: Namespace, status: UpdateStatus) -> DataFrame:
    """Read ``orders_curated``, or return an empty DataFrame if a rule aborted the refresh."""
    return published(namespace, status, ORDERS_CURATED)


def union_with_labels(
    label_col: str, dfs_by_label: Mapping[int | str, DataFrame]
) -> DataFrame:
    """Union DataFrames by column name, adding each one's label as the first column."""
    labeled_dfs = [
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)

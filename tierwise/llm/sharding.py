"""Cut a corpus into shards that each have its mixture of sources, in built-in expressions.

The rows of a source are shuffled by a seed and spread evenly over [0, 1) by their rank. Sorting all
rows by that fraction interleaves the sources in proportion, so every stretch of the order, and
therefore every shard and every prefix of a shard, has the mixture of the whole.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from tierwise.llm.frames import (
    SLICE_COLUMNS,
    nest_input_columns,
    row_content_hash,
    deterministic_rand,
    restore_input_columns,
    with_slices,
    with_exclusive_prefix_sum,
)
from tierwise.operators.lookup import lookup
from tierwise.session import cut_lineage


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard``, and its ``slot`` there, gapless from 0. Row counts differ by at most one.

    Only ``doc_id`` and ``source`` decide, so equal texts are scattered like all others. Null is a
    source like any other. Rows with the same id, or none, get slots of their own, by a hash of
    all their columns.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}.")
    rows = nest_input_columns(
        docs,
        stratum=struct("source"),
        doc_id=col("doc_id"),
        chance=deterministic_rand(seed, "doc_id"),
    )
    strata = cut_lineage(rows.groupBy("stratum").agg(count("*").alias("stratum_rows")))
    total = strata.agg(F.sum("stratum_rows")).first()[0] or 1

    rows = with_slices(lookup(rows, strata, ["stratum"], "inner"), "chance")
    rows = with_exclusive_prefix_sum(
        rows,
        "rank",
        lit(1),
        ["stratum"],
        SLICE_COLUMNS,
        ["chance", "doc_id", row_content_hash()],
    )
    # Each source has a phase of its own, or all sources of one row would meet in the middle.
    fraction = (col("rank") + deterministic_rand(seed, "stratum")) / col("stratum_rows")
    rows = with_slices(rows.withColumn("fraction", fraction), "fraction")
    rows = with_exclusive_prefix_sum(
        rows, "position", lit(1), [], SLICE_COLUMNS, ["fraction", "stratum"]
    )

    rows = rows.withColumn("shard", expr(f"int(position * {shards} div {total})"))
    rows = rows.withColumn(
        "slot", expr(f"position - (shard * {total}L + {shards - 1}) div {shards}")
    )
    return restore_input_columns(rows, "shard", "slot")


def write_shards(docs: DataFrame, folder: str, shards: int, seed: int = 0) -> None:
    """Write the rows with their ``slot`` to a new Parquet folder that has one subfolder per shard."""
    placed = assign_shards(docs, shards, seed).sortWithinPartitions("shard", "slot")
    placed.write.partitionBy("shard").parquet(folder)

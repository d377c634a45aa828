"""Mix sources to target weights by systematic sampling, using built-in expressions only.

The documents of a source are assigned consecutive intervals, each as long as its expected number of
copies and all shifted by one random offset. A document is emitted once per integer in its interval.
Its expected copies are thus rounded down or up, and the rounding errors cancel within the source
instead of accumulating as they would with independent draws.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tierwise.llm.frames import (
    SLICE_COLUMNS,
    nest_input_columns,
    row_content_hash,
    deterministic_rand,
    restore_input_columns,
    with_slices,
    with_exclusive_prefix_sum,
    word_count,
)
from tierwise.operators.lookup import lookup
from tierwise.session import cut_lineage

# Decimal sums do not depend on the order of addition, so adjacent intervals share exactly the same boundary.
_DECIMAL_TYPE = "decimal(18, 12)"
_SIZE_BUCKETS_PER_DOUBLING = 8


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and the number of ``copies`` to sample of each row.

    A budget of ``total_share`` times the corpus size is allocated to the sources by ``weights`` (source,
    weight). Each target is capped at ``max_repeats`` times its source's size, and the excess is redistributed.
    ``size`` defaults to the word count.

    Documents are ordered by size bucket, then randomly within it, so that each source's sample approximates
    its target in total size as well as row count. A null source is treated like any other. A source
    with no positive weight or with zero size gets no copies. Duplicate rows are sampled individually;
    ties between duplicate or null ids are broken by a hash of all columns.
    """
    size = word_count("text") if size is None else coalesce(size, lit(0)).cast("long")
    df = nest_input_columns(
        docs,
        stratum=_source_join_key(),
        doc_id=col("doc_id"),
        size=size,
        chance=deterministic_rand(seed, "doc_id"),
    )
    df = lookup(
        df,
        _compute_source_targets(df, weights, total_share, max_repeats),
        ["stratum"],
        "inner",
    )
    size_bucket = floor(log2(col("size") + 1) * _SIZE_BUCKETS_PER_DOUBLING)
    df = with_slices(df, "chance").withColumn("size_class", zeroifnull(size_bucket))
    order_by = ["chance", "doc_id", "size", row_content_hash()]
    df = with_exclusive_prefix_sum(
        df,
        "before",
        col("expected"),
        ["stratum"],
        ["size_class", *SLICE_COLUMNS],
        order_by,
    )
    interval_start = col("before") + deterministic_rand(seed, "stratum").cast(
        _DECIMAL_TYPE
    )
    copies = (floor(interval_start + col("expected")) - floor(interval_start)).cast(
        "int"
    )
    return restore_input_columns(
        df.withColumn("copies", copies), "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once for every copy that ``plan_mix`` assigns to it."""
    size = word_count("text") if size is None else size
    df = nest_input_columns(docs, doc_id=col("doc_id"), source=col("source"), size=size)
    plan = plan_mix(df, weights, total_share, max_repeats, col("size"), seed)
    return restore_input_columns(
        plan.select("row", explode(array_repeat(lit(0), "copies")))
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").alias("source")).cast("struct<source: string>")


def _compute_source_targets(
    df: DataFrame, weights: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Return each source's size, target size, and expected number of copies per document."""
    sizes = df.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key().alias("stratum"))
        .agg(F.max("weight").alias("weight"))
    )
    sources = cut_lineage(sizes.join(weights, "stratum", "left"))
    weight = col("weight").cast("double")
    cap = col("source_size") * float(max_repeats)

    # Each iteration redistributes the budget left by the capped sources, which may push more sources to their cap.
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        remaining_budget = F.sum("source_size") * total_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_size_per_weight,) = sources.agg(
            remaining_budget / F.sum(when(~is_capped, weight))
        ).first()
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight

    target = least(cap, coalesce(weight, lit(0)) * size_per_weight)
    expected_copies = coalesce(try_divide(target, "source_size"), lit(0)).cast(
        _DECIMAL_TYPE
    )
    return sources.select(
        "stratum",
        "source_size",
        target.alias("target"),
        expected_copies.alias("expected"),
    )

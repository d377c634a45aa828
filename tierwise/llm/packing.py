"""Pack tokenized documents into training sequences with little padding and few splits.

Each document is split into full windows and a remainder. Spark counts the pieces by length, a packing
plan built from that histogram determines which lengths share a sequence, and each piece is assigned
a slot by its rank within its length bucket. The few pieces that fit no well-filled
sequence are concatenated and split at sequence boundaries.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    substr,
)
from pyspark.sql.types import StructType

from tierwise.llm.frames import (
    SLICE_COLUMNS,
    deterministic_rand,
    with_slices,
    with_exclusive_prefix_sum,
)
from tierwise.llm.pack_plan import PackingPattern, plan_packs
from tierwise.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    to_binary_array,
    map_texts,
    concat_ranges,
)
from tierwise.llm.tokens import Encoding
from tierwise.session import cut_lineage, materialize_as_parquet
from tierwise.sources.tables import create_local_dataframe

# Lengths are rounded up into buckets to bound the number of combinations for any window size.
_MAX_LENGTH_BUCKETS = 256


def pack_documents(
    docs_df: DataFrame,
    encoding: Encoding,
    window: int = 2048,
    max_gap_share: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Return one row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and packed ``ids``.

    Every token belongs to exactly one piece; ``start`` is the piece's token offset in its document.
    Sequences are numbered from 0 and filled contiguously from ``offset`` 0, up to ``window`` tokens.
    If a sequence's padding fraction would exceed ``max_gap_share``, its pieces are split instead; at 1,
    only documents longer than the window are split. Duplicate rows are each packed, as source mixing
    requires. An empty text produces only the end token.
    """
    spark = docs_df.sparkSession
    num_buckets = min(window, _MAX_LENGTH_BUCKETS)
    texts_df = docs_df.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    pieces_df = map_texts(
        texts_df, partial(_split_documents, encoding, window), schema, 2 * CHUNK_BYTES
    )
    pieces_df = materialize_as_parquet(
        pieces_df.withColumn("piece", monotonically_increasing_id())
    )

    bucketed_df = pieces_df.drop("ids").withColumns(
        {
            "grade": expr(f"(length * {num_buckets} + {window - 1}) div {window}"),
            "chance": deterministic_rand(seed, "doc_id", "start"),
        }
    )
    histogram = np.zeros(num_buckets + 1, np.int64)
    for bucket, count in bucketed_df.groupBy("grade").count().collect():
        histogram[bucket] = count
    patterns = plan_packs(histogram, int(max_gap_share * num_buckets))

    bucketed_df = with_slices(bucketed_df, "chance")
    ranked_df = with_exclusive_prefix_sum(
        bucketed_df,
        "rank",
        lit(1),
        ["grade"],
        SLICE_COLUMNS,
        ["chance", "doc_id", "start", "length"],
    )
    ranked_df = cut_lineage(
        ranked_df.select("piece", "length", "grade", "rank", *SLICE_COLUMNS, "chance")
    )
    slots_df = broadcast(_build_slots(spark, patterns))
    join_condition = expr(
        "grade = slot_grade AND rank >= first_rank AND rank < end_rank"
    )
    planned_df = _place_planned_pieces(ranked_df.join(slots_df, join_condition))
    num_planned_sequences = sum(pattern.repeats for pattern in patterns)
    placements_df = planned_df.unionByName(
        _place_remaining_pieces(
            ranked_df.join(slots_df, join_condition, "left_anti"),
            num_planned_sequences,
            window,
        )
    )

    bytes_per_token = expr("octet_length(ids) div length")
    return pieces_df.join(placements_df, "piece").select(
        "doc_id",
        (col("start") + col("skipped")).alias("start"),
        col("taken").alias("length"),
        "doc_tokens",
        "sequence_id",
        "offset",
        substr(
            "ids", col("skipped") * bytes_per_token + 1, col("taken") * bytes_per_token
        ).alias("ids"),
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per sequence: its unpadded packed ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def _split_documents(encoding: Encoding, window: int, batches: Batches) -> Batches:
    for batch in batches:
        token_ids, doc_offsets = encoding.encode(batch["text"])
        doc_tokens = np.diff(doc_offsets)
        piece_counts = -(-doc_tokens // window)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(np.zeros(len(batch), np.int64), piece_counts) * window
        piece_offsets = np.append(doc_offsets[row_indices] + starts, len(token_ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_tokens[row_indices],
                "ids": to_binary_array(token_ids, piece_offsets * token_ids.itemsize),
            }
        )


def _build_slots(spark: SparkSession, patterns: Sequence[PackingPattern]) -> DataFrame:
    """Build a lookup table from rank ranges to sequences, with one row per pattern and length bucket."""
    rows, next_rank, next_sequence = [], Counter(), 0
    for buckets, repeats in patterns:
        for bucket, count in Counter(buckets).items():
            rows.append(
                (
                    bucket,
                    next_rank[bucket],
                    next_rank[bucket] + count * repeats,
                    next_sequence,
                    repeats,
                )
            )
            next_rank[bucket] += count * repeats
        next_sequence += repeats
    schema_ddl = "slot_grade long, first_rank long, end_rank long, first_sequence long, repeats long"
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def _place_planned_pieces(slotted_df: DataFrame) -> DataFrame:
    placed_df = slotted_df.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) % repeats")
    )
    placed_df = with_exclusive_prefix_sum(
        placed_df,
        "offset",
        col("length"),
        ["sequence_id"],
        [],
        ["chance", "grade", "rank"],
    )
    return placed_df.selectExpr(
        "piece", "sequence_id", "offset", "0L AS skipped", "length AS taken"
    )


def _place_remaining_pieces(
    unplanned_df: DataFrame, first_sequence: int, window: int
) -> DataFrame:
    offsets_df = with_exclusive_prefix_sum(
        unplanned_df,
        "begin",
        col("length"),
        [],
        SLICE_COLUMNS,
        ["chance", "grade", "rank"],
    )
    sequence_numbers = expr(
        f"explode(sequence(begin div {window}, (begin + length - 1) div {window}))"
    )
    part_begin = f"greatest(begin, number * {window})"
    return offsets_df.withColumn("number", sequence_numbers).selectExpr(
        "piece",
        f"{first_sequence} + number AS sequence_id",
        f"{part_begin} - number * {window} AS offset",
        f"{part_begin} - begin AS skipped",
        f"least(begin + length, (number + 1) * {window}) - {part_begin} AS taken",
    )

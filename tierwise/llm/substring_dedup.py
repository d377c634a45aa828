"""Deduplicate substrings across a corpus by compacting its De Bruijn graph.

1. Word k-mers are the edges, and ``kmer_walks`` finds the walks along repeated ones.
2. The graph branches where a walk joins or leaves its source. The nonbranching path between two such
   junctions is a *unitig*. Joins on source coordinates compact each unitig into one row, and
   each walk into the unitigs that it traverses.
3. Every occurrence of a unitig is read back from its document by its coordinates. Among spans with
   identical words, the earliest is kept and the others are removed.

A document has at most two spans per word, and these are the only values collected into a single row.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lead,
    lit,
    struct,
)

from tierwise.llm.frames import (
    skew_safe_join,
    deduplicate_by_doc_id,
    restore_input_columns,
    word_count,
)
from tierwise.llm.kmer_walks import find_repeated_walks
from tierwise.llm.tasks import Batches, lengths_to_offsets, map_texts
from tierwise.llm.words import Words
from tierwise.session import cut_lineage

# Sources are joined in segments of this many edges, so a long source does not become a skewed join key.
_EDGES_PER_SEGMENT = 1024


def remove_repeated_spans(
    docs_df: DataFrame, k: int = 20, mark_bits: int = 32
) -> DataFrame:
    """Remove from ``text`` every ``k``-word span that also occurs earlier; add ``n_words`` and ``n_removed``.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Duplicates are
    detected on the original input. Each word is removed with its trailing whitespace and everything else
    is preserved, so null texts and texts shorter than ``k`` words are unchanged. Rows with a null id are
    excluded from matching and pass through unchanged. For duplicate ids, the row with the greatest text is kept.
    """
    docs_df = deduplicate_by_doc_id(docs_df)
    nested_df = docs_df.select(
        struct("*").withField("text", lit("")).alias("row"),
        col("doc_id").cast("long").alias("doc_id"),
        "text",
    )
    keyed_df = nested_df.filter("doc_id IS NOT NULL")
    spans_df = cut_lineage(
        _unitig_spans(
            find_repeated_walks(keyed_df.select("doc_id", "text"), k, mark_bits), k
        )
    )

    # Both passes over the texts select all columns, so their joins can reuse the same shuffle.
    docs_with_spans_df = keyed_df.join(_group_spans_by_document(spans_df), "doc_id")
    digests_df = map_texts(
        docs_with_spans_df,
        _hash_spans,
        "digest binary, doc_id long, start long, words long",
    )
    earliest_df = digests_df.groupBy("digest").agg(
        F.min(struct("doc_id", "start", "words")).alias("span")
    )
    duplicates_df = spans_df.filter("is_passage").join(
        earliest_df.select("span.*"), ["doc_id", "start", "words"], "left_anti"
    )

    null_id_df = nested_df.filter("doc_id IS NULL").select(
        "row",
        "text",
        word_count("text").alias("n_words"),
        lit(0).cast("long").alias("n_removed"),
    )
    result_df = map_texts(
        keyed_df.join(_group_spans_by_document(duplicates_df), "doc_id", "left"),
        _remove_spans,
        null_id_df.schema,
    ).union(null_id_df)
    return restore_input_columns(
        result_df.withColumn("row", col("row").withField("text", col("text"))),
        "n_words",
        "n_removed",
    )


def _unitig_spans(walks_df: DataFrame, k: int) -> DataFrame:
    """Return (doc_id, start, words, is_passage) for each unitig at its source and wherever a walk traverses it."""
    last_edge = "source_start + edges - 1"
    segments = expr(
        f"explode(sequence(source_start div {_EDGES_PER_SEGMENT}, ({last_edge}) div {_EDGES_PER_SEGMENT}))"
    )
    walks_df = walks_df.withColumn("stretch", segments).selectExpr(
        "source_id",
        "stretch",
        f"greatest(source_start, stretch * {_EDGES_PER_SEGMENT}) AS joins_at",
        f"least(source_start + edges, (stretch + 1) * {_EDGES_PER_SEGMENT}) AS leaves_at",
        "doc_id",
        "start - source_start AS shift",
    )
    walks_df = cut_lineage(walks_df)
    segment_keys = ["source_id", "stretch"]

    junctions_df = walks_df.select(
        *segment_keys, explode(array("joins_at", "leaves_at")).alias("head")
    ).distinct()
    paths_df = junctions_df.withColumn(
        "tail", lead("head").over(Window.partitionBy(*segment_keys).orderBy("head"))
    )
    traversals_df = skew_safe_join(walks_df, paths_df, segment_keys).filter(
        "joins_at <= head AND tail <= leaves_at"
    )

    word_count_expr = f"tail - head + {k - 1} AS words"
    unitigs_df = traversals_df.selectExpr(
        "source_id AS doc_id", "head AS start", word_count_expr, "false AS is_passage"
    ).distinct()
    return unitigs_df.union(
        traversals_df.selectExpr("doc_id", "head + shift", word_count_expr, "true")
    )


def _group_spans_by_document(spans_df: DataFrame) -> DataFrame:
    return (
        spans_df.groupBy("doc_id")
        .agg(collect_list(struct("start", "words")).alias("spans"))
        .hint("merge")
    )


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, starting word offset and word count of each span."""
    starts, lengths = spans.flatten().flatten()
    row_indices = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    return row_indices, starts.to_numpy(), lengths.to_numpy()


def _hash_spans(batches: Batches) -> Batches:
    """Compute a 128-bit digest of each span after normalizing whitespace."""
    for batch in batches:
        words = Words.of(batch["text"])
        normalized_bytes, byte_offsets = words.single_spaced()
        row_indices, starts, lengths = _flatten_spans(batch["spans"])
        start_indices = words.bounds[row_indices] + starts
        view, byte_ranges = memoryview(normalized_bytes), zip(
            byte_offsets[start_indices].tolist(),
            byte_offsets[start_indices + lengths].tolist(),
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(view[start:end]) for start, end in byte_ranges],
            pa.binary(),
        )
        doc_ids = batch["doc_id"].take(row_indices)
        yield pa.record_batch(
            {"digest": digests, "doc_id": doc_ids, "start": starts, "words": lengths}
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        words = Words.of(batch["text"])
        row_indices, starts, lengths = _flatten_spans(batch["spans"])
        start_indices = words.bounds[row_indices] + starts
        num_bins = len(words.starts) + 1
        open_spans = np.cumsum(
            np.bincount(start_indices, minlength=num_bins)
            - np.bincount(start_indices + lengths, minlength=num_bins)
        )
        is_removed = open_spans[:-1] > 0
        yield pa.record_batch(
            {
                "row": batch["row"],
                "text": pc.if_else(
                    batch["text"].is_valid(),
                    words.texts_without(is_removed).view(pa.string()),
                    None,
                ),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
            }
        )

"""Find repeated passages as walks over previously seen edges of the corpus's De Bruijn graph.

Every k-mer, a window of k words, is an edge from its first k - 1 words to its last k - 1. An edge is
identified by the coordinates (document, word position) of an earlier occurrence, its *source*. A *walk*
is a run of edges that are consecutive both in the document and at their source.

There is one edge per word, so edges are shuffled in compressed bundles, at a few bytes per edge, instead
of as rows. Each chunk of texts deduplicates its k-mers locally before the shuffle. However often
a passage occurs, the receiving task therefore gets it at most once per chunk.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tierwise.llm.bundles import BUNDLE_SCHEMA, Router, read_bucket_entries
from tierwise.llm.tasks import Batches, changes, map_texts, concat_ranges
from tierwise.llm.words import Words, mix64, window_hashes
from tierwise.session import get_shuffle_partitions

_TEXT_BYTES_PER_BUCKET = 4 * 2**20
# Above this many buckets (64 GiB of text), bundles are routed through a second shuffle.
MAX_FAN_OUT = 2**14

_WALK = ["doc_id", "start", "source_id", "source_start", "edges"]


def find_repeated_walks(texts: DataFrame, k: int, mark_bits: int) -> DataFrame:
    """Return walks (doc_id, start, source_id, source_start, edges) that cover each repeat of a k-mer exactly once.

    Within a bucket, k-mers are compared on only ``mark_bits`` bits of their hash. Hash collisions
    produce false positives as single-edge walks, so walks must be verified against the texts.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET),
    )
    router = Router.for_at_least(num_buckets, MAX_FAN_OUT)

    def match_bucket_kmers(bundles: pa.Table) -> pa.Table:
        walks = np.hstack(
            [
                _find_repeated_kmers(*read_bucket_entries(bundles, 3))[1],
                read_bucket_entries(bundles, len(_WALK)),
            ]
        )
        return router.send(walks, _document_hashes(walks), bundles["place"][0].as_py())

    def merge_bucket_walks(bundles: pa.Table) -> pa.Table:
        return pa.table(
            list(_merge_adjacent_walks(read_bucket_entries(bundles, len(_WALK)))), _WALK
        )

    # A task's output depends on its chunk boundaries, so sort the input to keep retries deterministic.
    texts = texts.sortWithinPartitions("doc_id")
    edge_bundles = map_texts(
        texts,
        partial(_route_edges, k, mark_bits, router),
        BUNDLE_SCHEMA,
        _TEXT_BYTES_PER_BUCKET,
    )
    by_document = router.deliver(
        router.deliver(edge_bundles).applyInArrow(match_bucket_kmers, BUNDLE_SCHEMA)
    )
    return by_document.applyInArrow(
        merge_bucket_walks, ", ".join(f"{name} long" for name in _WALK)
    )


def _route_edges(k: int, mark_bits: int, router: Router, batches: Batches) -> Batches:
    for batch in batches:
        kmers, doc_ids, starts = _extract_kmers(batch, k)
        repeat_idx, walks = _find_repeated_kmers(kmers, doc_ids, starts)
        kmers, doc_ids, starts = (
            np.delete(column, repeat_idx) for column in (kmers, doc_ids, starts)
        )
        fingerprints = (kmers >> 64 - mark_bits).view(np.int64)
        walks = _merge_adjacent_walks(walks)
        sender_id = int(mix64(batch["doc_id"].to_numpy().view(np.uint64))[0])
        yield from router.send(
            np.stack([fingerprints, doc_ids, starts]), kmers, sender_id
        ).to_batches()
        yield from router.send(walks, _document_hashes(walks), sender_id).to_batches()


def _extract_kmers(
    batch: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, document id and start position of every k-mer."""
    words = Words.of(batch["text"])
    kmer_counts = np.maximum(words.counts - k + 1, 0)
    kmers = window_hashes(words.hashes(), k)[
        concat_ranges(words.bounds[:-1], kmer_counts)
    ]
    return (
        kmers,
        np.repeat(batch["doc_id"].to_numpy(), kmer_counts),
        concat_ranges(np.zeros_like(kmer_counts), kmer_counts),
    )


def _document_hashes(walks: np.ndarray) -> np.ndarray:
    return mix64(walks[0].view(np.uint64))


def _find_repeated_kmers(
    kmers: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all but the earliest occurrence of each k-mer, and a single-edge walk for each."""
    order = np.argsort(kmers)
    is_first = changes(kmers[order])
    non_unique_idx = order[~(is_first & np.append(is_first[1:], True))]
    non_unique_idx = non_unique_idx[
        np.lexsort(
            [starts[non_unique_idx], doc_ids[non_unique_idx], kmers[non_unique_idx]]
        )
    ]
    is_first = changes(kmers[non_unique_idx])
    repeat_idx = non_unique_idx[~is_first]
    source_idx = non_unique_idx[is_first][np.cumsum(is_first)[~is_first] - 1]
    walks = (
        doc_ids[repeat_idx],
        starts[repeat_idx],
        doc_ids[source_idx],
        starts[source_idx],
        np.ones_like(repeat_idx),
    )
    return repeat_idx, np.stack(walks)


def _merge_adjacent_walks(walks: np.ndarray) -> np.ndarray:
    """Merge walks that are contiguous in both the document and the source."""
    walks = walks[:, np.lexsort([walks[1], walks[0]])]
    doc_ids, starts, source_ids, source_starts, edge_counts = walks
    edge_offsets = np.cumsum(edge_counts) - edge_counts
    run_starts = np.flatnonzero(
        changes(
            doc_ids, source_ids, starts - edge_offsets, source_starts - edge_offsets
        )
    )
    return np.vstack([walks[:4, run_starts], np.add.reduceat(edge_counts, run_starts)])

"""Synthetic test documents and vectors, and plain Python reference implementations of the operators."""

import re
import zlib
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tierwise.llm.tokens import vocabulary_file

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Texts covering whitespace variants (not all of which delimit words) and unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Leading and   trailing \n\n",
    "no break   em space \x1cfile\x85next 　wide    x",
    "ÉCOLE École école İstanbul ΟΔΟΣ ΟΔΟΣ. 中文 🙂🙂 nul\0byte",
    "It's 3.5, isn't it... <|endoftext|> a.<|endoftext|>, b 's",
    "x" * 5000 + " " + "x" * 4999 + "y",
]

# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMN_NAMES = """
    row SIZE slice rank score copies shard slot n_words spans stratum chance home ids a.b
    held_out predicted threshold others weight place levels terms block count""".split()


def random_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples. ``lang`` and ``source`` are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in _CONFLICTING_COLUMN_NAMES)
    )


def make_vectors_df(spark, rows) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def reference_token_ids(vocabulary: str, texts, end_id: int = 1) -> list[list[int]]:
    encodings = Tokenizer.from_file(vocabulary_file(vocabulary)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def crc32_of(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def brute_force_clusters(
    texts: dict[int, str], shingle_size: int = 5, threshold: float = 0.8
) -> list[tuple]:
    """Cluster documents by all-pairs Jaccard similarity and return (doc_id, class_id, n_links) tuples."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            hash(tuple(words[start : start + shingle_size]))
            for start in range(max(1, len(words) - shingle_size + 1))
        }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap / (len(shingles[left]) + len(shingles[right]) - overlap)
            >= threshold
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            if clusters[left] is not clusters[right]:
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts]


def brute_force_kept_words(texts: dict[int, str], k: int) -> dict[int, list[str]]:
    seen, kept_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_indices = split_words(texts[doc_id]), set()
        for start in range(len(words) - k + 1):
            ngram = tuple(words[start : start + k])
            if ngram in seen:
                removed_indices.update(range(start, start + k))
            seen.add(ngram)
        kept_words[doc_id] = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
    return kept_words

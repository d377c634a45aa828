"""Tests for the built-in corpus queries and the pipeline, using sample and edge-case tables."""

import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    brute_force_kept_words,
    crc32_of,
    make_documents_df,
    reference_token_ids,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows
from tierwise.llm import queries
from tierwise.session import materialize_as_parquet


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return read_column_by_id(data_dir, "documents", "text")


@pytest.mark.parametrize(
    "query, table, statement",
    [
        (queries.repeated_span_removal, "documents", queries.REPEATED_SPAN_REMOVAL_SQL),
        (queries.exact_top_matches, "embeddings", queries.EXACT_TOP_MATCHES_SQL),
    ],
    ids=["repeated_span_removal", "exact_top_matches"],
)
def test_query_matches_reference_sql(spark, data_dir, query, table, statement):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        assert_rows(query(spark, data_dir), connection.execute(statement).fetchall())


def test_source_mix_approximates_target_sizes(spark, data_dir, texts):
    rows = queries.source_mix(spark, data_dir).collect()
    sampled_words = Counter()
    for row in rows:
        assert (
            row.size == len(split_words(texts[row.doc_id]))
            and row.taken <= 2 * row.size
        )
        sampled_words[row.source_size, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert all(
        num_words == pytest.approx(target, rel=0.2)
        for (_, target), num_words in sampled_words.items()
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir, texts
):
    rows = queries.language_model_scores(spark, data_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in texts if zlib.crc32(str(n).encode()) % 10 == 0
    }
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_toxicity_model_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_column_by_id(data_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_shards_are_balanced_and_checksums_match_texts(spark, data_dir, texts):
    rows = queries.stratified_shards(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(n, len(t.encode()) + 1, zlib.crc32(t.encode())) for n, t in texts.items()],
    )
    counts = Counter(row.shard for row in rows)
    assert (
        sorted(counts) == list(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_near_duplicate_classes_match_brute_force(spark, data_dir, texts):
    assert_rows(
        queries.near_duplicate_classes(spark, data_dir), brute_force_clusters(texts)
    )


def test_token_record_round_trip_preserves_ids_and_order(spark, data_dir, texts):
    ids = reference_token_ids("word_bpe_49k.json", texts.values())
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(crc32_of, ids)
    )
    assert_rows(queries.token_record_round_trip(spark, data_dir), expected)


def test_approximate_neighbours_meet_recall_target(spark, data_dir):
    embeddings = read_column_by_id(data_dir, "embeddings", "embedding")
    ids = np.array(list(embeddings))
    matrix = np.array(list(embeddings.values()))
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    true_pairs = {
        (n, vec_id)
        for n, row in zip(ids, scores)
        if n % 20 == 0
        for vec_id in ids[np.argsort(-row)[:20]]
    }
    actual_pairs = {
        (row.query_id, row.vec_id)
        for row in queries.approximate_neighbours(spark, data_dir).collect()
    }
    assert len(actual_pairs) == len(true_pairs) and len(
        actual_pairs & true_pairs
    ) >= 0.9 * len(true_pairs)


def test_packed_sequences_contain_all_tokens_with_low_padding(spark, data_dir, texts):
    expected = dict(
        zip(texts, reference_token_ids("byte_bpe_50k.json", texts.values()))
    )
    actual = defaultdict(list)
    rows = sorted(queries.packed_sequences(spark, data_dir).collect())
    for row in rows:
        chunk = expected[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == crc32_of(chunk)
        actual[row.doc_id] += chunk
    assert actual == expected and sum(row.length for row in rows) > 0.99 * 2048 * len(
        {row.sequence_id for row in rows}
    )


def test_each_pipeline_stage_produces_expected_output(spark, data_dir, texts):
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_as_parquet(stage(spark, results[-1], data_dir)))
    assert all(docs.dtypes == results[0].dtypes for docs in results[:-1])
    non_toxic, deduped, span_deduped = (
        dict(docs.select("doc_id", "text").collect()) for docs in results[1:4]
    )

    labels = read_column_by_id(data_dir, "labels", "toxic")
    assert (
        non_toxic.items() <= texts.items()
        and np.mean([(n in non_toxic) != toxic for n, toxic in labels.items()]) > 0.95
    )
    assert deduped == {
        cluster_id: non_toxic[cluster_id]
        for _, cluster_id, _ in brute_force_clusters(non_toxic)
    }
    kept_words = {
        n: words for n, words in brute_force_kept_words(deduped, 20).items() if words
    }
    assert {
        n: split_words(text) for n, text in span_deduped.items()
    } == kept_words and span_deduped != deduped
    mixed_rows = results[4].collect()
    assert all(
        row.text == span_deduped[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed_rows
    )
    assert sum(len(kept_words[row.doc_id]) for row in mixed_rows) == pytest.approx(
        1.5 * sum(map(len, kept_words.values())), rel=0.05
    )
    num_tokens = sum(
        map(
            len,
            reference_token_ids("byte_bpe_50k.json", [row.text for row in mixed_rows]),
        )
    )
    assert results[5].agg(F.sum("length")).first()[0] == num_tokens


@pytest.fixture(
    scope="module",
    params=[[], [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]],
    ids=["empty", "odd"],
)
def awkward(request, spark, tmp_path_factory) -> tuple[list, str]:
    """Return document rows and a directory of derived tables whose other columns are null or have conflicting names."""
    input_dir = tmp_path_factory.mktemp("awkward")
    docs = make_documents_df(spark, request.param)
    tables = {
        "documents": docs.selectExpr("*", "bigint(NULL) AS n_chars"),
        "labels": docs.selectExpr("doc_id", "int(NULL) AS toxic"),
        "embeddings": docs.selectExpr(
            "doc_id AS vec_id", "array(float(doc_id + 1)) AS embedding"
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(str(input_dir / f"{name}.parquet"))
    return request.param, str(input_dir)


def test_queries_and_pipeline_handle_edge_case_tables(spark, awkward):
    rows, input_dir = awkward
    ids = [doc_id for doc_id, _ in rows]
    expected_ids = {
        # Documents 1 and 2 have no words, so they are dropped as duplicates of document 0.
        corpus_pipeline.run: set(ids) - {1, 2},
        queries.near_duplicate_classes: set(ids) - {None},
        queries.approximate_neighbours: set(ids) & {0},
        queries.exact_top_matches: set(ids) & {0},
        queries.source_mix: set(ids),
        queries.language_model_scores: set(ids),
        queries.toxicity_scores: set(ids),
        queries.stratified_shards: set(ids),
        queries.repeated_span_removal: set(ids),
        queries.token_record_round_trip: set(ids),
        queries.packed_sequences: set(ids),
    }
    with ThreadPoolExecutor(4) as pool:
        actual_ids = pool.map(
            lambda query: {row[0] for row in query(spark, input_dir).collect()},
            expected_ids,
        )
    assert dict(zip(expected_ids, actual_ids)) == expected_ids

from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_kept_words,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, get_query_plan
from tierwise.llm import kmer_walks
from tierwise.llm.substring_dedup import remove_repeated_spans


def assert_matches_brute_force(spark, texts: dict[int, str], k: int, **options) -> None:
    actual_rows = remove_repeated_spans(
        make_documents_df(spark, texts.items()), k, **options
    ).collect()
    expected_words = brute_force_kept_words(texts, k)
    assert (
        len(actual_rows) == len(texts)
        and {row.doc_id: split_words(row.text) for row in actual_rows} == expected_words
    )
    for row in actual_rows:
        assert (
            row.n_words
            == len(split_words(texts[row.doc_id]))
            == row.n_removed + len(expected_words[row.doc_id])
        )
        assert row.n_removed or row.text == texts[row.doc_id]


@pytest.mark.parametrize(
    "k, max_fan_out", [(1, 100), (4, 100), (9, 100), (4, 2), (9, 3)]
)
def test_highly_branching_kmer_graph_matches_brute_force(
    spark, monkeypatch, k, max_fan_out
):
    monkeypatch.setattr(kmer_walks, "MAX_FAN_OUT", max_fan_out)
    rng = Random(k)
    texts = {
        doc_id: random_text(rng, rng.randrange(60), 3)
        for doc_id in rng.sample(range(-(2**61), 2**61), 120)
    }
    assert_matches_brute_force(spark, texts, k)


@pytest.mark.parametrize("mark_bits", [22, 40])
def test_duplicates_and_edge_cases_match_brute_force_despite_hash_collisions(
    spark, mark_bits
):
    rng = Random(15)
    long_text = random_text(rng, 40_000)
    passage = random_text(rng, 55)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 30),
        "la " * 3000,
        "do re mi\n" * 500,
    ]
    texts += [
        f"{random_text(rng, 30)}\n{apply_random_edits(rng, passage, n % 2)}\t{random_text(rng, 9)}"
        for n in range(60)
    ]
    assert_matches_brute_force(
        spark,
        dict(zip(rng.sample(range(999), len(texts)), texts)),
        20,
        mark_bits=mark_bits,
    )


def test_removes_span_covered_by_kmers_from_different_earlier_documents(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c x"), (2, "y b c d"), (3, " keep\n a b\tc d  this\n")]
    )
    deduplicated_df = remove_repeated_spans(docs_df, k=3).filter("doc_id = 3")
    assert_rows(
        deduplicated_df.select("text", "n_words", "n_removed"),
        [(" keep\n this\n", 6, 4)],
    )


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b"), (2, "z a b")]
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(make_documents_df(spark, rows)), k=2
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text", "n_words", "n_removed", "spans"),
        [
            (1, "a b c", 3, 0, "mine"),
            (None, "a b c", 3, 0, "mine"),
            (2, "z ", 3, 2, "mine"),
        ],
    )


def test_empty_corpus(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).count() == 0


def test_texts_are_shuffled_once(spark, data_root):
    deduplicated_df = remove_repeated_spans(
        spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    )
    deduplicated_df.collect()
    assert any(
        "ReusedExchange" in line and "text#" in line
        for line in get_query_plan(deduplicated_df).splitlines()
    )

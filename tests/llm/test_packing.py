from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    reference_token_ids,
    with_conflicting_columns,
)
from tierwise.llm.pack_plan import (
    exact_fit_combinations,
    nonnegative_least_squares,
    plan_packs,
)
from tierwise.llm.packing import assemble_sequences, pack_documents
from tierwise.llm.tokens import Encoding, unpacked, vocabulary_file

VOCABULARY = "byte_bpe_50k.json"

histograms = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 100, 10**9]), min_size=1, max_size=24
).map(lambda counts: np.array([0, *counts]))


@pytest.fixture
def encoding():
    return Encoding(vocabulary_file(VOCABULARY), end_id=1)


def validate_and_measure_padding(chunks, rows, window: int) -> float:
    """Assert that each token is in exactly one chunk and sequences have no gaps, then return the padding ratio."""
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(VOCABULARY, [text for _, text in rows])
    ):
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    actual, sequences = Counter(), defaultdict(list)
    for row in chunks:
        ids = unpacked(row.ids, row.length).tolist()
        actual.update(
            (row.doc_id, row.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, row.start)
        )
        sequences[row.sequence_id].append((row.offset, row.length))
    assert actual == expected and sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= window
        )
    return 1 - actual.total() / (window * len(sequences))


@settings(deadline=None)
@given(histograms)
def test_least_squares_is_optimal_and_sparse(histogram):
    combinations = exact_fit_combinations(len(histogram) - 1)
    repeats = nonnegative_least_squares(combinations, histogram)
    residual = histogram - np.bincount(combinations.ravel(), repeats.repeat(3))
    gains = np.append(0, residual[1:])[combinations].sum(axis=1) / max(
        histogram.max(), 1
    )
    assert (
        repeats.min() >= 0 and gains.max() < 1e-7 and np.all(gains[repeats > 0] > -1e-7)
    )
    assert np.count_nonzero(repeats) < len(histogram)


@settings(deadline=None)
@given(histograms)
def test_packing_plan_uses_each_item_exactly_once(histogram):
    packed_counts = np.zeros_like(histogram)
    for lengths, repeats in plan_packs(histogram, max_gap=len(histogram)):
        assert sum(lengths) < len(histogram)
        np.add.at(packed_counts, list(lengths), repeats)
    assert packed_counts.tolist() == histogram.tolist()


def test_least_squares_outperforms_greedy_packing():
    histogram = np.bincount([5, 4, 4, 3, 2, 2], minlength=11) * 1000
    assert sum(pattern.repeats for pattern in plan_packs(histogram, max_gap=10)) <= 2001


@pytest.mark.parametrize("window", [64, 1000])
def test_edge_case_long_and_duplicate_rows_are_packed_with_low_padding(
    spark, encoding, window
):
    rng = Random(17)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 9000),
        *(random_text(rng, int(rng.lognormvariate(3, 1))) for _ in range(600)),
    ]
    rows = [*enumerate(texts), *enumerate(texts[:30]), (None, "no id")]
    chunks = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), encoding, window
    )
    assert validate_and_measure_padding(chunks.collect(), rows, window) < 0.02


def test_documents_that_do_not_fit_are_split_unless_padding_is_allowed(spark, encoding):
    rows = [(n, " the" * 59) for n in range(50)]
    assert (
        validate_and_measure_padding(
            pack_documents(make_documents_df(spark, rows), encoding, 100).collect(),
            rows,
            100,
        )
        == 0
    )
    unsplit = pack_documents(
        make_documents_df(spark, rows), encoding, 100, max_gap_share=1
    ).collect()
    assert len(unsplit) == 50 and validate_and_measure_padding(
        unsplit, rows, 100
    ) == pytest.approx(0.4)


def test_assembled_sequences_preserve_chunk_order(spark, encoding):
    texts = {1: "one two three", 2: "four", 3: "five"}
    (sequence,) = assemble_sequences(
        pack_documents(make_documents_df(spark, texts.items()), encoding, 8)
    ).collect()
    expected = reference_token_ids(
        VOCABULARY, [texts[doc_id] for doc_id in sequence.doc_ids]
    )
    assert unpacked(sequence.ids, 8).tolist() == sum(
        expected, []
    ) and sequence.lengths == list(map(len, expected))


def test_empty_corpus(spark, encoding):
    assert pack_documents(make_documents_df(spark, []), encoding).count() == 0

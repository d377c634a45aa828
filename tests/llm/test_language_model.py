import math
import string
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tierwise.llm.language_model import train_language_model
from tierwise.llm.log_bilinear import (
    CONTEXT_SIZE,
    EXAMPLES_PER_GROUP,
    NOISE_SAMPLES_PER_GROUP,
    NUM_SYMBOLS,
    LogBilinear,
)

UNIFORM = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return [*split_words((text or "").translate(LOWER)), None]


def test_conditional_probabilities_sum_to_one():
    model = LogBilinear(LogBilinear.untrained(UNIFORM, seed=1).parameters * 10)
    contexts = np.tile(np.arange(CONTEXT_SIZE), (NUM_SYMBOLS, 1))
    assert np.exp(
        model.log_probabilities(contexts, np.arange(NUM_SYMBOLS))
    ).sum() == pytest.approx(1, abs=1e-4)


def test_contrastive_gradient_matches_finite_difference():
    rng = np.random.default_rng(2)
    contexts = rng.integers(9, size=(EXAMPLES_PER_GROUP, CONTEXT_SIZE))
    symbols = rng.integers(9, size=EXAMPLES_PER_GROUP)
    noise_samples = np.random.default_rng(3).choice(
        NUM_SYMBOLS, NOISE_SAMPLES_PER_GROUP, p=UNIFORM
    )

    def loss(parameters):
        model = LogBilinear(parameters)
        predictions = np.einsum("ecd,cdk->ek", model.inputs[contexts], model.positions)
        logits = (
            predictions @ model.outputs.T
            + model.biases
            - np.log(NOISE_SAMPLES_PER_GROUP * UNIFORM)
        )
        target_logits = logits[np.arange(EXAMPLES_PER_GROUP), symbols]
        return (
            np.logaddexp(0, -target_logits).sum()
            + np.logaddexp(0, logits[:, noise_samples]).sum()
        ) / EXAMPLES_PER_GROUP

    initial_params = LogBilinear.untrained(UNIFORM, seed=1).parameters.astype(float)
    gradient = LogBilinear(initial_params).contrastive_gradient(
        contexts, symbols, UNIFORM, np.random.default_rng(3)
    )
    step = rng.normal(0, 1e-6, len(initial_params))
    assert (
        loss(initial_params + step) - loss(initial_params - step)
    ) / 2 == pytest.approx(gradient @ step, rel=1e-4)


@pytest.mark.parametrize("broadcast_words", [0, 10_000])
def test_token_counts_are_exact_regardless_of_broadcast_size(spark, broadcast_words):
    rng = Random(4)
    train_texts = [*EDGE_CASE_TEXTS, *(random_text(rng, 60, 600) for _ in range(30))]
    rows = [
        *enumerate([*train_texts, random_text(rng, 40_000, 900)]),
        (3, "one"),
        (None, "ONE unseen"),
    ]
    model = train_language_model(
        make_documents_df(spark, enumerate(train_texts)),
        syncs=1,
        broadcast_words=broadcast_words,
    )
    scores = model.score(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert model.vocabulary.tokens == counts.total()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        tokens = tokenize(dict(rows)[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),
            rel=1e-10,
        )
        assert -math.inf < row.score < 0


def test_learned_word_order_improves_held_out_scores(spark):
    rng = Random(5)

    def sample_markov_chain():
        return [
            f"w{n % 40}"
            for n in np.cumsum([rng.randrange(40), *rng.choices([1, 7], k=200)])
        ]

    model = train_language_model(
        make_documents_df(
            spark, [(n, " ".join(sample_markov_chain())) for n in range(3000)], 2
        )
    )
    words = sample_markov_chain()
    rows = [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    ordered, shuffled = sorted(model.score(make_documents_df(spark, rows)).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 2 * ordered.score
    assert ordered.score < 200 * math.log10(0.5) + 5


def test_empty_training_set_yields_no_known_tokens(spark):
    model = train_language_model(make_documents_df(spark, []), syncs=1)
    (row,) = model.score(make_documents_df(spark, [(1, "a b")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and row.score < 0
    assert model.score(make_documents_df(spark, [])).count() == 0

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_query_plan
from tierwise.llm import toxicity
from tierwise.llm.text_cnn import TextCNN
from tierwise.llm.toxicity import (
    fit_platt_scaling,
    calibrate_thresholds,
    train_toxicity_model,
)

# Synthetic insults. The last one is toxic only when its words are adjacent and in this order.
INSULTS = ["grumblewort", "Snarkface!", "soggy biscuit"]


def generate_text(rng: Random, is_toxic: bool) -> str:
    words = random_text(rng, rng.choice([0, 3, 10, 30, 30]), 300).split()
    positions = sorted(rng.choices(range(len(words) + 1), k=2), reverse=True)
    for position, word in zip(positions, ["soggy", "biscuit"]):
        words.insert(position, word if rng.random() < 0.7 else "")
    words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS) if is_toxic else "")
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(6)
    docs_df = make_documents_df(
        spark, [(n, generate_text(rng, n % 5 == 0), "en") for n in range(2000)]
    )
    return train_toxicity_model(
        docs_df,
        make_labels_df(
            spark, [(n, int(n % 5 == 0)) for n in range(2000)] + [(1, None), (5, 0)]
        ),
    )


def test_classifies_held_out_texts_accurately(spark, model):
    rng = Random(7)
    docs_df = make_documents_df(
        spark, [(n, generate_text(rng, n % 2 == 0), "en") for n in range(300)]
    )
    assert (
        sum(
            row.rejected != (row.doc_id % 2 == 0)
            for row in model.judge(docs_df).collect()
        )
        <= 6
    )


def test_detects_insult_at_end_of_very_long_text(spark, model):
    text = " ".join([generate_text(Random(8), False)] * 2000)
    docs_df = make_documents_df(
        spark, [(1, text, "en"), (2, f"{text} GRUMBLEWORT.", "en")]
    )
    assert [row.doc_id for row in model.accepted(docs_df).collect()] == [1]


def test_score_depends_only_on_document_text(spark, model, any_size):
    texts = [*EDGE_CASE_TEXTS, "soggy", "biscuit", "grumblewort"]
    rows = [(n, text, "en", "a") for n, text in enumerate(texts)] + [
        (None, text, None, None) for text in texts[::-1]
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows, 1))
    scored_rows = model.judge(docs_df).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({(row.text, round(row.score, 5)) for row in scored_rows}) == len(texts)
    assert_rows(model.accepted(docs_df), docs_df.filter("NOT text <=> 'grumblewort'"))


def test_filtering_scores_each_text_once(spark, model):
    assert (
        get_query_plan(
            model.accepted(make_documents_df(spark, [(1, "a", "en")]))
        ).count("EvalPython")
        == 1
    )


def test_platt_scaling_matches_observed_label_rates(spark):
    rows = [(0.0, 0), (0.0, 1)] * 1000 + [(-1.0, 0)] * 1800 + [(-1.0, 1)] * 200
    coefficients = fit_platt_scaling(
        spark.createDataFrame(rows, "log_odds double, toxic int")
    )
    assert coefficients == pytest.approx((math.log(9), 0), abs=0.02)


def test_per_language_thresholds_separate_classes(spark):
    rows = [
        ("loud", 0.7, 0),
        ("loud", 0.9, 1),
        (None, 0.1, 0),
        (None, 0.3, 1),
        ("plain", 0.0, 0),
        ("plain", 1.0, 1),
    ]
    scored_df = spark.createDataFrame(
        rows * 20 + [("rare", 0.05, 1)], "lang string, score double, toxic int"
    )
    assert_rows(
        calibrate_thresholds(scored_df),
        [("loud", 0.71), (None, 0.3), ("plain", 0.5), ("rare", 0.5)],
    )


def test_training_sample_respects_size_limits(spark, monkeypatch):
    samples = []
    original_sampled_texts = toxicity._sampled_texts

    def record_sampled_labels(*args):
        samples.append([row.toxic for row in original_sampled_texts(*args).collect()])
        return original_sampled_texts(*args)

    monkeypatch.setattr(toxicity, "_sampled_texts", record_sampled_labels)
    docs_df = make_documents_df(spark, [(n, f"{n:0100}", "en") for n in range(400)])
    for limits in ({"max_texts": 40}, {"max_bytes": 4000}):
        train_toxicity_model(
            docs_df, make_labels_df(spark, [(n, n % 2) for n in range(400)]), **limits
        )
    assert [(len(sample), sum(sample)) for sample in samples] == [(40, 10)] * 2


def test_training_handles_a_few_very_long_texts():
    filler = random_text(Random(9), 400_000, 300)
    texts = pa.array(
        [filler, f"{filler} grumblewort"] + ["w1 w2", "w1 grumblewort"] * 200
    )
    benign_logit, toxic_logit = TextCNN.fit(
        texts, np.arange(len(texts)) % 2, prior=0.5
    ).log_odds(texts[:2])
    assert benign_logit < 0 < toxic_logit


def test_rejects_nothing_when_labels_or_documents_are_empty(spark):
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    empty_df = make_documents_df(spark, [])
    assert_rows(
        train_toxicity_model(docs_df, make_labels_df(spark, [])).accepted(docs_df),
        docs_df,
    )
    assert (
        train_toxicity_model(empty_df, make_labels_df(spark, [(1, 1)]))
        .judge(empty_df)
        .count()
        == 0
    )

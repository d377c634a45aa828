"""Detect toxic documents with a convolutional classifier and per-language thresholds.

The classifier is trained on a bounded sample of labelled texts. One in ``_CALIBRATION_FOLDS`` labelled
texts is held out, and the full holdout set is used to calibrate the scores and tune the thresholds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tierwise.llm.descent import sigmoid
from tierwise.llm.frames import nest_input_columns, restore_input_columns
from tierwise.llm.tasks import Batches, ship_library, text_chunks
from tierwise.llm.text_cnn import TextCNN
from tierwise.operators.lookup import lookup
from tierwise.session import cut_lineage
from tierwise.sources.tables import create_local_dataframe

DEFAULT_THRESHOLD = 0.5

_CALIBRATION_FOLDS = 8
_MAX_LOG_ODDS, _CALIBRATION_STEPS = 20, 2000
_THRESHOLD_STEPS = 100
# Penalty, in misclassifications, for moving a threshold from the default to 0 or 1. Avoids overfitting a few labels.
_ERRORS_PER_FULL_MOVE = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A serialised ``TextCNN`` of bounded size, its Platt scaling coefficients and a (lang, threshold) table."""

    classifier: bytes
    correction: tuple[float, float]
    thresholds: DataFrame

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` based only on the full text, the ``threshold`` for ``lang``, and a ``rejected`` flag.

        Rows are scored independently, with no special handling for empty texts. A null ``lang`` is treated
        as its own language. Languages without labels use the default threshold.
        """
        df = nest_input_columns(
            docs,
            language=_language_join_key(),
            score=_calibrated_score(
                _predict_log_odds(self.classifier), self.correction
            ),
        )
        df = lookup(
            df,
            self.thresholds.select(_language_join_key().alias("language"), "threshold"),
            ["language"],
        )
        df = df.fillna({"threshold": DEFAULT_THRESHOLD})
        return restore_input_columns(
            df.withColumn("rejected", expr("score >= threshold")),
            "score",
            "threshold",
            "rejected",
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows and return the rest unchanged."""
        return restore_input_columns(
            self.judge(
                nest_input_columns(docs, text=col("text"), lang=col("lang"))
            ).filter("NOT rejected")
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 12_000,
    max_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the ``docs`` labelled 0 or 1 in ``labels`` (doc_id, toxic).

    The training set is a random sample capped at ``max_texts`` distinct texts and ``max_bytes``, with a
    quarter of each limit reserved for toxic texts. Null labels are ignored, and conflicting labels
    resolve to toxic. With no labels, the model rejects nothing.
    """
    ship_library(docs.sparkSession)
    toxic = col("toxic").cast("int")
    labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy(col("doc_id").cast("long"))
        .agg(F.max(toxic).alias("toxic"))
    )
    texts = docs.select(
        col("doc_id").cast("long"),
        "lang",
        "text",
        xxhash64(lit(seed), "text").alias("digest"),
    )
    is_holdout = pmod("digest", lit(_CALIBRATION_FOLDS)) == 0

    sizes = texts.filter(~is_holdout).select(
        "doc_id", "digest", zeroifnull(octet_length("text")).alias("size")
    )
    candidates = (
        lookup(sizes, labels, ["doc_id"], "inner")
        .groupBy("digest", "size")
        .agg(F.max("toxic").alias("toxic"))
    )
    candidates = cut_lineage(candidates)
    sample = _sampled_texts(texts, candidates, max_texts, max_bytes)
    total_count, toxic_count = candidates.agg(
        count("*"), count_if(col("toxic") == 1)
    ).first()
    prior = (toxic_count + 0.1) / (total_count + 1)
    fit = partial(_fit, prior, seed)
    # Spark runs no task for an empty sample, so fall back to fitting on the driver.
    fitted = sample.repartition(1).mapInArrow(
        fit, "classifier binary"
    ).toArrow() or next(fit(iter([])))
    classifier = fitted["classifier"][0].as_py()

    holdout_df = lookup(texts.filter(is_holdout), labels, ["doc_id"], "inner")
    holdout_df = cut_lineage(
        holdout_df.select(
            "lang", "toxic", _predict_log_odds(classifier).alias("log_odds")
        )
    )
    platt_params = fit_platt_scaling(holdout_df)
    thresholds = calibrate_thresholds(
        holdout_df.withColumn("score", _calibrated_score(col("log_odds"), platt_params))
    )
    return ToxicityModel(classifier, platt_params, cut_lineage(thresholds))


def fit_platt_scaling(scored_df: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate ``log_odds`` against the ``toxic`` labels (Platt 1999).

    The classifier is less confident on unseen texts than on its training data. The fit uses a bounded
    histogram and is regularised towards the identity, so a small number of labels has little effect.
    """
    rounded = F.round(
        greatest(least("log_odds", lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS)), 1
    )
    log_odds, labels, counts = (
        np.array(scored_df.groupBy(rounded, "toxic").count().collect()).reshape(-1, 3).T
    )
    features = np.stack([log_odds, np.ones_like(log_odds)])
    identity = np.array([1.0, 0.0])
    # Using an upper bound on the Hessian converges more slowly than Newton's method, but cannot overshoot.
    params = identity.copy()
    inv_hessian_bound = np.linalg.inv(features * counts @ features.T / 4 + np.eye(2))
    for _ in range(_CALIBRATION_STEPS):
        params -= inv_hessian_bound @ (
            features @ (counts * (sigmoid(params @ features) - labels))
            + params
            - identity
        )
    return tuple((params if params[0] > 0 else identity).tolist())


def calibrate_thresholds(scored_df: DataFrame) -> DataFrame:
    """Select the ``score`` threshold per ``lang`` that minimises misclassifications, regularised towards the default.

    Scores are binned, so each language's histogram has a bounded size regardless of its row count.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram = scored_df.groupBy("lang", "toxic", score_bin.alias("step")).count()
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    is_misclassified = (col("step") >= col("cut")) != (col("toxic") == 1)
    errors = candidates.groupBy(
        "lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(F.sum(when(is_misclassified, col("count")).otherwise(0)).alias("errors"))
    cost = (
        col("errors")
        + F.abs(col("threshold") / DEFAULT_THRESHOLD - 1) * _ERRORS_PER_FULL_MOVE
    )
    return errors.groupBy("lang").agg(
        min_by("threshold", struct(cost, "threshold")).alias("threshold")
    )


def _sampled_texts(
    texts: DataFrame, offered: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Return a stratified sample of full texts and labels. Sizes are checked first to bound the amount of text fetched."""
    sampled_rows = []
    for label, fraction in ((1, 0.25), (0, 0.75)):
        eligible_df = offered.filter(
            (col("toxic") == label) & (col("size") <= max_bytes * fraction)
        )
        rows = eligible_df.orderBy("digest").limit(int(max_texts * fraction)).collect()
        sampled_rows += [
            row
            for row, total_bytes in zip(rows, accumulate(row.size for row in rows))
            if total_bytes <= max_bytes * fraction
        ]
    sample_keys = broadcast(
        create_local_dataframe(texts.sparkSession, sampled_rows, offered.schema)
    )
    matched_df = texts.join(sample_keys, "digest").filter(
        zeroifnull(octet_length("text")) == col("size")
    )
    return matched_df.select(
        "digest", _valid_utf8_text().alias("text"), "toxic"
    ).distinct()


def _fit(prior: float, seed: int, batches: Batches) -> Batches:
    """Fit the classifier on the sample, sorted by digest so that the result does not depend on partitioning."""
    schema = pa.schema({"digest": pa.int64(), "text": pa.string(), "toxic": pa.int32()})
    sample = pa.Table.from_batches(
        (batch.cast(schema) for batch in batches), schema
    ).sort_by("digest")
    texts = sample["text"].combine_chunks()
    labels = sample["toxic"].to_numpy()
    yield pa.record_batch(
        {"classifier": [TextCNN.fit(texts, labels, prior, seed).to_bytes()]}
    )


def _calibrated_score(log_odds: Column, platt_params: tuple[float, float]) -> Column:
    slope, intercept = platt_params
    return 1 / (1 + exp(-(slope * log_odds + intercept)))


def _predict_log_odds(classifier: bytes) -> Column:
    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = TextCNN.from_bytes(classifier)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        [],
                        *(model.log_odds(texts[chunk]) for chunk in text_chunks(texts)),
                    ]
                )
            )

    # Mark the UDF as nondeterministic; otherwise Spark inlines it into filters and scores every text twice.
    return toxicity.asNondeterministic()(_valid_utf8_text())


def _valid_utf8_text() -> Column:
    return make_valid_utf8("text")


def _language_join_key() -> Column:
    """Wrap ``lang`` in a struct for use as a null-safe join key."""
    return struct(col("lang").alias("lang")).cast("struct<lang: string>")

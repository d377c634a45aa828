"""Score texts with a log-bilinear language model trained on a whole corpus.

A text is tokenized into its ASCII-lowercased words, followed by one end token. Embeddings for every
word of a large corpus would not fit in a task, so the probability of a token is factored by class:

    P(token | context) = P(class | classes of the context) * P(token | class)

The end token and the most frequent words each have their own class, and other words are classed by
suffix. The neural model gives the first factor. The second comes from exact counts of all words,
which stay in Spark: the most frequent are broadcast, and the rest are joined.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from tierwise.llm.descent import Adam
from tierwise.llm.log_bilinear import (
    CONTEXT_SIZE,
    EXAMPLES_PER_GROUP,
    NUM_SYMBOLS,
    LogBilinear,
)
from tierwise.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    lengths_to_offsets,
    from_binary_array,
    map_texts,
    concat_ranges,
)
from tierwise.llm.words import Words, mix64
from tierwise.session import cut_lineage

# Additive smoothing applied to the count of every token, including unseen ones.
SMOOTHING = 0.1

# Class id layout: the most frequent words, then the end token, then the suffix classes.
_NUM_WORD_CLASSES = _END = 127
_NUM_SUFFIX_CLASSES = NUM_SYMBOLS - _END - 1

_MAX_BROADCAST_WORD_BYTES = 64
_CHUNKS_PER_COUNT_BATCH = 16
_EXAMPLES_PER_STEP = 64 * EXAMPLES_PER_GROUP
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Vocabulary:
    """Token statistics of the training corpus.

    Attributes:
        counts: One row (word, ending, count) per distinct word, where ``ending`` is its suffix class.
        common: The top rows of ``counts``, in descending order of frequency.
        class_counts: The smoothed count of each class. Each suffix class also includes one unseen word.
    """

    counts: DataFrame
    common: pa.Table
    class_counts: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    parameters: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, base_score, score) for each row of ``docs``, including duplicates.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the smoothed unigram
        baseline. ``n_known`` counts the tokens seen in training. An empty text has only the end token.
        """
        vocabulary = self.vocabulary
        common = docs.sparkSession.sparkContext.broadcast(vocabulary.common)
        score_fn = partial(
            _score_texts,
            self.parameters,
            common,
            vocabulary.class_counts,
            vocabulary.texts,
        )
        schema = "doc_id long, n_tokens long, known long, log_counts double, log_classes double, rare array<binary>"
        scored = map_texts(
            docs.select(col("doc_id").cast("long"), "text"),
            score_fn,
            schema,
            2 * CHUNK_BYTES,
        )
        scored = cut_lineage(scored.withColumn("row_id", monotonically_increasing_id()))

        rare_stats = scored.select("row_id", explode("rare").alias("word")).join(
            vocabulary.counts, "word"
        )
        rare_stats = rare_stats.groupBy("row_id").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + SMOOTHING).cast("decimal(18, 14)"))
            .cast("double")
            .alias("rare_log_counts"),
        )
        num_known = col("known") + zeroifnull("rare_known")
        unknown_log_counts = (col("n_tokens") - num_known) * math.log10(SMOOTHING)
        log_counts = (
            col("log_counts") + zeroifnull("rare_log_counts") + unknown_log_counts
        )
        log_total = math.log10(
            vocabulary.tokens + SMOOTHING * (vocabulary.distinct_tokens + 1)
        )
        return scored.join(rare_stats, "row_id", "left").select(
            "doc_id",
            "n_tokens",
            num_known.alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_classes")).alias("score"),
        )


def train_language_model(
    docs: DataFrame, syncs: int = 3, broadcast_words: int = 2**18, seed: int = 0
) -> LanguageModel:
    """Count all tokens of ``docs`` and train for one epoch using noise-contrastive estimation.

    The texts are hashed into ``syncs`` shards. For each shard, every task trains a model replica
    on its texts, and Spark averages the replicas. The model thus depends slightly on how ``docs`` is
    partitioned; the counts do not. ``broadcast_words`` only moves work from a join to a broadcast.
    For an empty corpus, all suffix classes are equally likely.
    """
    texts = docs.select("text")
    vocabulary = _count_tokens(texts, max(broadcast_words, _NUM_WORD_CLASSES))
    noise = vocabulary.class_counts / vocabulary.class_counts.sum()
    own_words = pa.array(
        vocabulary.common["word"][:_NUM_WORD_CLASSES].to_pylist(), pa.binary()
    )
    parameters = LogBilinear.untrained(noise, seed).parameters
    for sync_round in range(syncs):
        shard = texts.filter(pmod(xxhash64("text"), lit(syncs)) == sync_round)
        train_fn = partial(
            _train_replica,
            parameters,
            own_words,
            noise,
            _LEARNING_RATE / (sync_round + 1),
            (seed, sync_round),
        )
        deltas = map_texts(shard, train_fn, "parameter int, move double, tokens long")
        weighted_sum = F.sum((col("move") * col("tokens")).cast("decimal(28, 9)")).cast(
            "double"
        )
        mean_deltas = (
            deltas.groupBy("parameter")
            .agg((weighted_sum / F.sum("tokens")).alias("move"))
            .toArrow()
        )
        parameters[mean_deltas["parameter"].to_numpy()] += mean_deltas[
            "move"
        ].to_numpy()
    return LanguageModel(vocabulary, parameters)


def _count_tokens(texts: DataFrame, broadcast_words: int) -> Vocabulary:
    counts = map_texts(texts, _count_words, "word binary, ending int, count long")
    counts = cut_lineage(
        counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    suffix_stats = counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    common = _most_frequent_words(
        counts.filter(length("word") <= _MAX_BROADCAST_WORD_BYTES), broadcast_words
    )
    text_count = texts.count()

    class_counts = np.full(NUM_SYMBOLS, SMOOTHING)
    class_counts[_END] += text_count
    for suffix_class, num_tokens, num_words in suffix_stats:
        class_counts[suffix_class] += num_tokens + SMOOTHING * num_words
    for word_class, word in enumerate(common[:_NUM_WORD_CLASSES].to_pylist()):
        class_counts[word_class] += word["count"]
        class_counts[word["ending"]] -= word["count"] + SMOOTHING
    num_tokens = sum(num_tokens for _, num_tokens, _ in suffix_stats) + text_count
    distinct_tokens = sum(num_words for _, _, num_words in suffix_stats) + min(
        text_count, 1
    )
    return Vocabulary(
        counts, common, class_counts, text_count, num_tokens, distinct_tokens
    )


def _most_frequent_words(counts: DataFrame, top_k: int) -> pa.Table:
    """Return the ``top_k`` rows by count. A histogram prefilters the candidates to keep the sort small."""
    histogram = counts.groupBy(floor(log2("count"))).agg(count("*")).collect()
    min_count, num_candidates = 1, 0
    for magnitude, num_rows in sorted(histogram, reverse=True):
        if num_candidates < top_k:
            min_count = 2**magnitude
            num_candidates = num_candidates + num_rows
    return (
        counts.filter(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(top_k)
        .toArrow()
    )


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return all words in the batch, ASCII-lowercased, and the word count of each text."""
    words = Words.of(pc.ascii_lower(batch["text"]))
    return words.as_array(), words.counts


def _suffix_classes(words: pa.Array) -> np.ndarray:
    data, offsets = from_binary_array(words)
    last_two_bytes = (
        data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.uint16) << 8
        | data[offsets[1:] - 1]
    )
    class_by_suffix = (
        _END + 1 + mix64(np.arange(2**16, dtype=np.uint64)) % _NUM_SUFFIX_CLASSES
    )
    return class_by_suffix.astype(np.int32)[last_two_bytes]


def _build_examples(
    words: pa.Array, counts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return each token's context classes followed by its own class. Texts are left-padded with end tokens."""
    classes = np.where(
        (ranks >= 0) & (ranks < _NUM_WORD_CLASSES), ranks, _suffix_classes(words)
    )
    offsets = lengths_to_offsets(CONTEXT_SIZE + counts + 1)
    padded_classes = np.full(offsets[-1], _END, np.int16)
    padded_classes[concat_ranges(offsets[:-1] + CONTEXT_SIZE, counts)] = classes
    return sliding_window_view(padded_classes, CONTEXT_SIZE + 1)[
        concat_ranges(offsets[:-1], counts + 1)
    ]


def _lookup_ranks(words: pa.Array, common_words: pa.Array) -> np.ndarray:
    return pc.index_in(words, common_words).fill_null(-1).to_numpy()


def _count_words(batches: Batches) -> Batches:
    for chunks in batched(
        (_tokenize_batch(batch)[0] for batch in batches), _CHUNKS_PER_COUNT_BATCH
    ):
        words, counts = pc.value_counts(pa.chunked_array(chunks)).flatten()
        yield pa.record_batch(
            {"word": words, "ending": _suffix_classes(words), "count": counts}
        )


def _train_replica(
    start: np.ndarray,
    own_words: pa.Array,
    noise: np.ndarray,
    rate: float,
    seed: tuple[int, ...],
    batches: Batches,
) -> Batches:
    """Train a model replica on this task's texts and yield each parameter's delta from ``start``."""
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    model, num_tokens = LogBilinear(start.copy()), 0
    optimiser = Adam(model.parameters)
    for batch in batches:
        words, counts = _tokenize_batch(batch)
        examples = _build_examples(words, counts, _lookup_ranks(words, own_words))
        num_tokens += len(examples)
        order = np.resize(
            rng.permutation(len(examples)),
            -(-len(examples) // EXAMPLES_PER_GROUP) * EXAMPLES_PER_GROUP,
        )
        for offset in range(0, len(order), _EXAMPLES_PER_STEP):
            minibatch = examples.take(
                order[offset : offset + _EXAMPLES_PER_STEP], axis=0
            ).astype(np.intp)
            optimiser.step(
                model.contrastive_gradient(
                    minibatch[:, :-1], minibatch[:, -1], noise, rng
                ),
                rate,
            )
    if num_tokens:
        deltas = (model.parameters - start).astype(float)
        param_idx = np.arange(len(deltas), dtype=np.int32)
        yield pa.record_batch(
            {
                "parameter": param_idx,
                "move": deltas,
                "tokens": np.full(len(deltas), num_tokens),
            }
        )


def _score_texts(
    parameters: np.ndarray,
    common: Broadcast,
    class_counts: np.ndarray,
    end_count: int,
    batches: Batches,
) -> Batches:
    """Yield partial scores for each text, along with the rare words whose counts still need to be joined."""
    model = LogBilinear(parameters)
    log_class_counts = np.log10(class_counts)
    common_words = common.value["word"].combine_chunks()
    # Rare words have rank -1, which indexes the appended 0, so they contribute nothing here.
    log_counts = np.append(np.log10(common.value["count"].to_numpy() + SMOOTHING), 0)
    known_end_tokens = min(end_count, 1)
    for batch in batches:
        words, counts = _tokenize_batch(batch)
        ranks = _lookup_ranks(words, common_words)
        examples = _build_examples(words, counts, ranks)
        classes = examples[:, -1]
        log_classes = (
            model.log_probabilities(examples[:, :-1], classes) / math.log(10)
            - log_class_counts[classes]
        )
        rare_counts = _sum_by_text(ranks < 0, counts).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": counts + 1,
                "known": counts - rare_counts + known_end_tokens,
                "log_counts": _sum_by_text(log_counts[ranks], counts)
                + known_end_tokens * math.log10(end_count + SMOOTHING),
                "log_classes": _sum_by_text(log_classes, counts + 1),
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(rare_counts).astype(np.int32),
                    words.filter(ranks < 0),
                ),
            }
        )


def _sum_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.repeat(np.arange(len(counts)), counts), values, len(counts))

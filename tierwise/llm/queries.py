"""Predefined queries that run the corpus operators on a directory of ``documents``, ``labels`` and ``embeddings``.

Each returns one summary row per input row, piece or match. Where the result can be expressed in DuckDB,
the equivalent SQL follows the query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_replace, sha2, trim

from tierwise.llm import recipe
from tierwise.llm.frames import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from tierwise.llm.jaccard_join import jaccard_join
from tierwise.llm.language_model import train_language_model
from tierwise.llm.mixing import plan_mix
from tierwise.llm.neighbours import nearest_neighbours
from tierwise.llm.recipe import fold, read
from tierwise.llm.sharding import assign_shards
from tierwise.llm.substring_dedup import remove_repeated_spans
from tierwise.llm.tasks import Batches
from tierwise.llm.token_records import map_records, write_records
from tierwise.llm.tokens import Encoding, ids_crc32, vocabulary_file
from tierwise.llm.top_k import exact_top_k, quantise_vectors
from tierwise.session import cut_lineage, new_scratch_path


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    sizes_df = cut_lineage(
        read(spark, data_dir, "documents").select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    plan_df = plan_mix(
        sizes_df,
        recipe.assign_source_weights(sizes_df),
        recipe.MIX_SHARE,
        recipe.MAX_REPEATS,
        col("size"),
    )
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained with a 10% holdout."""
    docs_df = read(spark, data_dir, "documents")
    is_held_out = fold(10) == 0
    model = train_language_model(docs_df.filter(~is_held_out))
    train_tokens = lit(model.vocabulary.tokens).cast("long")
    scores_df = model.score(docs_df).withColumns(
        {"held_out": is_held_out, "train_tokens": train_tokens}
    )
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its language's threshold rejects it."""
    docs_df = read(spark, data_dir, "documents")
    scores_df = recipe.fit_toxicity_model(
        docs_df, read(spark, data_dir, "labels")
    ).judge(docs_df)
    scores_df = scores_df.withColumns(
        {"held_out": recipe.is_label_held_out(), "predicted": expr("int(score >= 0.5)")}
    )
    return scores_df.select(
        "doc_id", "held_out", "score", "predicted", "threshold", "rejected"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 evenly sized shards, stratified by source."""
    digests_df = read(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "source",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(cut_lineage(digests_df), shards=16).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and near-duplicate count (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return jaccard_join(read(spark, data_dir, "documents"))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that also occur earlier, and return word counts and a hash of each remaining text."""
    deduplicated_df = remove_repeated_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), WHITESPACE_PATTERN, " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_SPAN_REMOVAL_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS span FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT *, span IS NOT NULL AND row_number() OVER (PARTITION BY span ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to binary record files, then read them back and checksum them."""
    records_dir = new_scratch_path(spark, "token_records")
    encoding = Encoding(vocabulary_file("word_bpe_49k.json"), recipe.END_ID)
    write_records(read(spark, data_dir, "documents"), records_dir, encoding)
    return map_records(
        spark,
        records_dir,
        _add_id_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def _add_id_checksums(records: Batches) -> Batches:
    for batch in records:
        yield batch.append_column(
            "ids_crc32", ids_crc32(batch["ids"], batch["n_tokens"])
        ).drop_columns("ids")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors_df = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=20)


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 matches by inner product for every 50th embedding, quantised in steps of 1/256."""
    vectors_df = quantise_vectors(read(spark, data_dir, "embeddings"), scale=256)
    return exact_top_k(vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=5)


EXACT_TOP_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS levels FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.levels, candidate.levels)]), 0) AS score
    FROM vectors query JOIN vectors candidate ON query.vec_id != candidate.vec_id WHERE query.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 5"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return recipe.pack_training_sequences(read(spark, data_dir, "documents")).drop(
        "ids"
    )

"""Inputs and production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, get, isnull, lit

from tierwise.llm.packing import pack_documents
from tierwise.llm.tokens import Encoding, ids_crc32, vocabulary_file
from tierwise.llm.toxicity import ToxicityModel, train_toxicity_model
from tierwise.operators.ordered import with_global_row_number

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
END_ID = 1
SEQUENCE_TOKENS = 2048


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(num_folds: int) -> Column:
    """Return a document's fold index, using the CRC32 of its id so that other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % num_folds


def is_label_held_out() -> Column:
    """Return whether a label is in the 20% held out from training to evaluate the classifier."""
    return fold(5) == 0


def fit_toxicity_model(docs_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    return train_toxicity_model(docs_df, labels_df.filter(~is_label_held_out()))


def assign_source_weights(docs_df: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    sources_df = docs_df.select("source", isnull("source").alias("is_null")).distinct()
    weight_index = ((col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weight = get(lit(list(SOURCE_WEIGHTS)), weight_index)
    return with_global_row_number(sources_df, ["is_null", "source"], "place").select(
        "source", weight.alias("weight")
    )


def pack_training_sequences(docs_df: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each piece with its token ids and their checksum."""
    pieces_df = pack_documents(
        docs_df, Encoding(vocabulary_file("byte_bpe_50k.json"), END_ID), SEQUENCE_TOKENS
    )
    checksum = arrow_udf(ids_crc32, "long")("ids", "length").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )

"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, data directory) and processes the output of the previous stage.
Every stage except the last preserves the input schema.

    spark-submit corpus_pipeline.py /data/corpus /data/training
"""

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tierwise.llm import recipe
from tierwise.llm.jaccard_join import drop_near_duplicates
from tierwise.llm.mixing import mix_sources
from tierwise.llm.substring_dedup import remove_repeated_spans
from tierwise.session import build_session, materialize_as_parquet
from tierwise.storage.files import HadoopFileSystem


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the ``labels`` table and keep documents scoring below their language's threshold."""
    return recipe.fit_toxicity_model(
        docs, recipe.read(spark, sf_dir, "labels")
    ).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans seen earlier in the corpus, recompute ``n_chars`` and drop documents that lose all their words."""
    metadata = struct("*").dropFields("text").alias("others")
    deduped = remove_repeated_spans(docs.select("doc_id", "text", metadata)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(col("n_removed") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return deduped.select([column.alias(name) for name, column in columns.items()])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their ``doc_id``."""
    return mix_sources(
        docs, recipe.assign_source_weights(docs), recipe.MIX_SHARE, recipe.MAX_REPEATS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk to a position in a training sequence."""
    return recipe.pack_training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared folder."""
    docs = recipe.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, out_dir: str
) -> dict[str, int]:
    """Run all stages, checkpoint each to ``out_dir/<stage name>`` and return the input and per-stage row counts.

    Each stage writes to a staging directory that is renamed on success, so a restarted job resumes
    after the last completed stage. Use a new ``out_dir`` when the inputs or settings change.
    """
    fs = HadoopFileSystem(spark, out_dir)
    docs = recipe.read(spark, data_dir, "documents")
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        checkpoint_dir = f"{out_dir}/{name}"
        staging_dir = f"{out_dir}/_{name}-{uuid.uuid4().hex}"
        if not fs.exists(checkpoint_dir):
            stage(spark, docs, data_dir).write.parquet(staging_dir, compression="zstd")
            fs.rename(staging_dir, checkpoint_dir)
        docs = spark.read.parquet(checkpoint_dir)
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out_dir",
        help="gets a subfolder per stage; stages that it holds already are not run again",
    )
    args = parser.parse_args()
    print(
        json.dumps(run_with_checkpoints(build_session(), args.data_dir, args.out_dir))
    )


if __name__ == "__main__":
    main()

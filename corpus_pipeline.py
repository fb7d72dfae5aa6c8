"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory described in
`pinmap.llm.queries`. All stages except the last preserve the columns of `docs`. Edge cases are
handled as documented by the underlying operators, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from pinmap.functions.columns import quoted
from pinmap.llm import bpe
from pinmap.llm.minhash import drop_near_duplicates
from pinmap.llm.mixing import mix_sources
from pinmap.llm.quality import fit_quality, with_quality
from pinmap.llm.queries import (
    build_quality_ratings,
    resolve_tokenizer_path,
    build_training_recipe,
)
from pinmap.llm.substrings import remove_repeated_passages
from pinmap.session import get_session
from pinmap.sources.dataset import read_table, read_tables
from pinmap.sources.files import Location, staging_folder
from pinmap.sources.scratch import new_scratch_path


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null and blank texts."""
    training_docs, labels = read_tables(spark, sf_dir, "documents", "labels")
    model = fit_quality(training_docs, build_quality_ratings(labels))
    return (
        with_quality(_select_with_row_struct(docs, "text"), model)
        .filter("kept")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the lowest-ID document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 20-word passages, update `n_chars`, and drop any documents this empties."""
    packed_df = _select_with_row_struct(docs, "doc_id", "text").withColumn(
        "row", col("row").dropFields("text")
    )
    deduped_df = remove_repeated_passages(packed_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(deduped_df.n_removed > 0, text_length).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the training recipe, emitting one row per document per sampled epoch."""
    packed_df = _select_with_row_struct(docs, "doc_id", "text", "lang", "source")
    return mix_sources(packed_df, build_training_recipe()).documents.select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null and empty texts produce no tokens."""
    encoded_df = bpe.encode(docs, resolve_tokenizer_path()).drop("text")
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_sound_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, with each stage reading the previous stage's output.

    Each stage's output is committed with a single directory rename, under `output_dir` or, by
    default, the shared scratch directory. Stages whose output already exists are skipped.
    """
    root = Location(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (root / name).exists():
            with staging_folder(root / name) as staging:
                stage(spark, docs, sf_dir).write.parquet(str(staging / name))
                (staging / name).move_to(root / name)
        docs = spark.read.parquet(str(root / name))
    return docs


def _select_with_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` plus a `row` struct that protects all columns from name collisions."""
    return docs.select(*input_cols, struct(*map(quoted, docs.columns)).alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    given = parser.parse_args()
    run(get_session(), given.corpus_dir, given.output_dir)

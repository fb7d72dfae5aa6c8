"""Predefined queries over a corpus directory, each a function of `(spark, data_dir)`.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, 0/1 quality and toxic flags, for a subset of documents) and `embeddings`
(vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from pinmap.llm import bpe
from pinmap.llm.batches import to_utf8_bytes
from pinmap.llm.bottom_k import SimilarityConfig
from pinmap.llm.embeddings import find_near_duplicate_vectors
from pinmap.llm.minhash import near_duplicates
from pinmap.llm.mixing import MixtureLevel, MixtureRecipe, mix_sources
from pinmap.llm.quality import fit_quality, with_quality
from pinmap.llm.sharding import assign_shards, record_size, text_digest
from pinmap.llm.substrings import remove_repeated_passages
from pinmap.llm.toxicity import fit_toxicity, build_severity_ratings, with_toxicity
from pinmap.sources.dataset import read_table, read_tables

TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 24

# Sources in each curated domain; all other sources default to "web".
DOMAIN_SOURCES = {
    "books": ["src10", "src11", "src12", "src13", "src14", "src15", "src16"],
    "journals": ["src17", "src18", "src19"],
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.3, "journals": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.02


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the tokenizer path under `folder`, which defaults to the `TOKENIZER_DIR` env var."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def build_training_recipe() -> MixtureRecipe:
    """Build a recipe that samples by domain, language and source.

    The budget is 80% of the corpus word count, with at most two epochs.
    """
    domain = lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = when(col("source").isin(sources), name).otherwise(domain)
    language_level = MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT)
    levels = [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        language_level,
        MixtureLevel("source"),
    ]
    return MixtureRecipe(levels, corpus_share=0.8, max_epochs=2)


def build_quality_ratings(labels: DataFrame) -> DataFrame:
    """Combine both labels into a `grade`: 0 is low quality, 1 good but toxic, 2 good and clean."""
    passing_grade = when(col("toxic") > 0, 1).otherwise(2)
    grade = when(col("quality") == 0, 0).when(col("quality") > 0, passing_grade)
    return labels.select("doc_id", grade.alias("grade"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 0.85."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(0.85)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and near-duplicate group at a cosine threshold of 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.95)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded_text")).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return word counts and a digest of the remaining text."""
    documents = read_table(spark, data_dir, "documents")
    deduped = remove_repeated_passages(documents.select("doc_id", "text"))
    normalized = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled with `build_training_recipe`, one row per document and epoch."""
    sampled = mix_sources(
        read_table(spark, data_dir, "documents"), build_training_recipe()
    ).documents
    return sampled.select("doc_id", "lang", "source", "n_chars", "epoch")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it passes the quality filter."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    scored = with_quality(
        documents, fit_quality(documents, build_quality_ratings(labels))
    )
    return scored.select("doc_id", "expected_grade", "keep_probability", "kept")


def toxicity_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (clean) to 3, and its toxicity flag."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    model = fit_toxicity(documents, build_severity_ratings(documents, labels))
    scored = with_toxicity(documents, model)
    return scored.select("doc_id", "expected_severity", "toxic_probability", "toxic")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    sharded = assign_shards(records, "digest", "size", shards=NUM_SHARDS)
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def _sha256(text: Column) -> Column:
    return sha2(to_utf8_bytes(text), 256)

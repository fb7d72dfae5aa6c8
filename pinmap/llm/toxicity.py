"""Score document toxicity with an ordinal regression model trained on severity grades."""

import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    split,
    when,
)

from pinmap.llm.cumulative_link import SparseRows
from pinmap.llm.ordinal import (
    OrdinalModel,
    SampleLimits,
    fit_ordinal,
    count_hashed_features,
)
from pinmap.llm.words import WHITESPACE, split_words
from pinmap.operators.joins import lookup_join

PENALTY = 0.5
STEM_BYTES = 4
# A word is abusive if at least this count and fraction of the documents containing it are toxic.
ABUSIVE_DOCUMENTS, ABUSIVE_SHARE = 3, 0.9
# Minimum number of distinct abusive words for a toxic document to have severity 2 and 3.
SEVERITY_THRESHOLDS = (3, 6)


def build_severity_ratings(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Derive a severity `grade` from 0 to 3 for each `doc_id` from binary `toxic` labels.

    Clean documents get 0. Toxic documents get 1, or higher if they contain many words that rarely
    occur in clean documents. Null labels produce a null grade; conflicting labels resolve to toxic.
    """
    flags = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    labelled = lookup_join(
        documents.select("doc_id", "text"), flags.dropna(), ["doc_id"]
    )
    words = array_remove(array_distinct(split(lower("text"), r"[\s\p{Punct}]+")), "")
    doc_words = labelled.select("doc_id", "toxic", explode(words).alias("word"))
    min_toxic_docs = greatest(count("*") * ABUSIVE_SHARE, lit(ABUSIVE_DOCUMENTS))
    vocab = doc_words.groupBy("word").agg(
        (count_if("toxic") >= min_toxic_docs).alias("abusive")
    )
    abusive_words = lookup_join(
        doc_words.filter("toxic"), vocab.filter("abusive"), ["word"], "semi"
    )
    counts = abusive_words.groupBy("doc_id").agg(count_distinct("word").alias("words"))
    increments = (when(col("words") >= n, 1).otherwise(0) for n in SEVERITY_THRESHOLDS)
    grade = sum(increments, col("toxic").cast("int"))
    return flags.join(counts, "doc_id", "left").select("doc_id", grade.alias("grade"))


def fit_toxicity(
    documents: DataFrame, ratings: DataFrame, limits: SampleLimits = SampleLimits()
) -> OrdinalModel:
    """Train on `ratings` (`doc_id`, `grade`), where higher is more severe (see `fit_ordinal`).

    Weights are sparse and non-negative, so adding benign text cannot lower the toxicity score.
    """
    return fit_ordinal(
        documents, ratings, word_features, PENALTY, evidence_only=True, bound=limits
    )


def with_toxicity(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add or replace `expected_severity`, `toxic_probability` and `toxic`.

    A row is toxic if its probability of `min_grade` or higher is at least `min_probability`. Null
    and blank texts have no features and get the lowest possible severity. A model trained without
    ratings returns null scores and flags nothing. Each row is scored on its full text alone, so
    IDs, duplicates and other columns have no effect. Empty input returns an empty result.
    """
    severity, probability = model.predictions(documents, min_grade)
    is_toxic = coalesce(probability >= min_probability, lit(False))
    return documents.withColumns(
        {
            "expected_severity": severity,
            "toxic_probability": probability,
            "toxic": is_toxic,
        }
    )


def word_features(texts: list[bytes]) -> SparseRows:
    """Build binary hashed features for words and word stems, ignoring case and punctuation."""
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    words = split_words(lowercased, WHITESPACE + string.punctuation.encode())
    text_ids, (stem_indices, stems) = words.owners(), words.stems(STEM_BYTES)
    text_ids = np.concatenate([text_ids, text_ids[stem_indices]])
    counts = count_hashed_features(
        len(texts), text_ids, np.concatenate([words.hashes(), stems])
    )
    return SparseRows(counts.lengths, counts.slots, np.ones_like(counts.values))

"""Score document quality with an ordinal regression model trained on ratings."""

import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from pinmap.llm.cumulative_link import SparseRows
from pinmap.llm.ordinal import (
    OrdinalModel,
    SampleLimits,
    fit_ordinal,
    count_hashed_features,
)
from pinmap.llm.words import WORD_PATTERN, mix64, positions_within_runs, split_words

PENALTY = 0.03

# Byte classes for word shape features: lowercase or non-ASCII, uppercase, and digits.
BYTE_CLASSES = np.arange(256, dtype=np.uint64)
BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
BYTE_CLASSES[list(string.digits.encode())] = ord("0")


def fit_quality(
    documents: DataFrame, ratings: DataFrame, bound: SampleLimits = SampleLimits()
) -> OrdinalModel:
    """Fit a model to `ratings` of `doc_id` and `grade`, where higher is better (see `fit_ordinal`)."""
    return fit_ordinal(documents, ratings, style_features, PENALTY, bound=bound)


def with_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add or replace `expected_grade`, `keep_probability` (of at least `min_grade`) and `kept`.

    A row is kept if that probability is at least `min_probability`, or if the model was fitted
    without any ratings, in which case both scores are null. Null and blank texts are never kept.
    Each row is scored on its full text alone, so ids, duplicates and other columns have no effect.
    Empty input produces empty output.
    """
    expected_grade, probability = model.predictions(documents, min_grade)
    has_words = coalesce(col("text").rlike(WORD_PATTERN), lit(False))
    is_kept = has_words & coalesce(probability >= min_probability, lit(True))
    return documents.withColumns(
        {
            "expected_grade": expected_grade,
            "keep_probability": probability,
            "kept": is_kept,
        }
    )


def style_features(texts: list[bytes]) -> SparseRows:
    """Return the square root of the relative frequency of each word and word shape in each text.

    A word's shape combines the classes of its first and last bytes with whether it repeats the
    previous word. One additional feature encodes the order of magnitude of the text's word count.
    """
    words = split_words(texts)
    word_hashes = words.hashes()
    text_indices = words.owners()
    is_repeat = (word_hashes == np.roll(word_hashes, 1)) & (
        positions_within_runs(words.counts) > 0
    )
    first_class = BYTE_CLASSES[words.data[words.starts]]
    last_class = BYTE_CLASSES[words.data[words.ends - 1]]
    shape_hashes = mix64(first_class << 16 | last_class << 8 | is_repeat)
    length_hashes = mix64(np.log2(words.counts + 1).astype(np.uint64) << 24)[
        text_indices
    ]
    hashes = np.concatenate([word_hashes, shape_hashes, length_hashes])
    counts = count_hashed_features(len(texts), np.tile(text_indices, 3), hashes)
    frequencies = counts.values / np.repeat(words.counts, counts.lengths)
    return SparseRows(
        counts.lengths, counts.slots, np.sqrt(frequencies, dtype=np.float32)
    )

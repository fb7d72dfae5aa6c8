"""Ordinal regression on hashed text features: fitted on a bounded sample, applied to every row."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, length, lit, xxhash64

from pinmap.llm.batches import list_array, map_texts, struct_array, to_utf8_bytes
from pinmap.llm.cumulative_link import SparseRows, fit_cumulative_link, sigmoid
from pinmap.operators.joins import lookup_join
from pinmap.sources.scratch import compact_partitions, materialize

SLOT_BITS = 20
NUM_SLOTS = 1 << SLOT_BITS

Featurizer = Callable[[list[bytes]], SparseRows]


@dataclass(frozen=True)
class SampleLimits:
    """Upper bounds on the training sample's document count and total text size in bytes."""

    documents: int = 20_000
    text_bytes: int = 48 << 20


@dataclass(frozen=True)
class OrdinalModel:
    """A model with one weight per feature slot, shared by ascending `thresholds` between `grades`."""

    features: Featurizer
    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def predictions(
        self, documents: DataFrame, min_grade: float
    ) -> tuple[Column, Column]:
        """Return the expected grade of each `text` and its probability of at least `min_grade`.

        Both columns are null if the model was fitted without any ratings.
        """
        if not len(self.grades):
            return (lit(None).cast("double"),) * 2
        featurizer = self.features
        grades = self.grades
        thresholds = self.thresholds
        weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        def predict(texts: list[bytes]) -> pa.Array:
            scores = featurizer(texts).times(weights.value)
            tail_probs = sigmoid(scores[:, None] - [-np.inf, *thresholds, np.inf])
            return struct_array(
                expected=-np.diff(tail_probs) @ grades,
                tail=tail_probs[:, np.searchsorted(grades, min_grade)].copy(),
            )

        prediction = map_texts("text", predict, "struct<expected:double,tail:double>")
        return prediction["expected"], prediction["tail"]


def fit_ordinal(
    documents: DataFrame,
    ratings: DataFrame,
    featurizer: Featurizer,
    penalty: float,
    evidence_only: bool = False,
    bound: SampleLimits = SampleLimits(),
) -> OrdinalModel:
    """Fit an ordinal model to the numeric `grade` in `ratings`, joined to `documents` on `doc_id`.

    Ratings with a null id, a null grade or no matching document are ignored, and a document with
    several ratings gets its median grade. The sample is stratified evenly by grade so that rare
    grades are learned too, and each row is weighted by its inverse sampling rate. Features found
    in only one sampled document get zero weight, as they could only overfit to that document.
    """
    sample = _sample_rated_documents(documents, ratings, bound)
    sample_ids = documents.sparkSession.createDataFrame(sample.select(["doc_id"]))
    texts = documents.select(col("doc_id").cast("long"), "text")
    sample_texts = texts.join(broadcast(sample_ids), "doc_id", "semi").dropDuplicates(
        ["doc_id"]
    )

    def featurize_batch(batch: list[bytes]) -> pa.Array:
        rows = featurizer(batch)
        slots, values = (
            list_array(flat, rows.lengths) for flat in (rows.slots, rows.values)
        )
        return struct_array(slots=slots, values=values)

    features = map_texts(
        "text", featurize_batch, "struct<slots:array<int>,values:array<float>>"
    )
    table = (
        sample_texts.select("doc_id", features.alias("found"))
        .select("doc_id", "found.*")
        .toArrow()
    )
    sample = sample.take(pc.index_in(table["doc_id"], sample["doc_id"]))
    used_slots, chunks = _compact_features(table)
    del table
    grades, ranks = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    sample_weights = sample["rated"].to_numpy() / np.bincount(ranks)[ranks]
    sample_weights *= len(sample_weights) / max(sample_weights.sum(), 1)
    coefficients, thresholds = fit_cumulative_link(
        chunks, len(used_slots), ranks, sample_weights, penalty, evidence_only
    )
    weights = np.zeros(NUM_SLOTS, np.float32)
    weights[used_slots] = coefficients
    return OrdinalModel(featurizer, grades, thresholds, weights)


def count_hashed_features(
    num_texts: int, text_indices: np.ndarray, hashes: np.ndarray
) -> SparseRows:
    """Count features per text and slot, given the text index and hash of every feature."""
    keys = (text_indices << SLOT_BITS) | (hashes >> (64 - SLOT_BITS)).view(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    lengths = np.bincount(keys >> SLOT_BITS, minlength=num_texts)
    return SparseRows(
        lengths, (keys % NUM_SLOTS).astype(np.int32), counts.astype(np.float32)
    )


def _sample_rated_documents(
    documents: DataFrame, ratings: DataFrame, bound: SampleLimits
) -> pa.Table:
    """Return a stratified sample of `doc_id` and `grade`, with each grade's total count as `rated`."""
    valid_ratings = ratings.select(
        col("doc_id").cast("long"), col("grade").cast("double")
    ).dropna()
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY grade)").alias("grade")
    sizes = documents.select(
        col("doc_id").cast("long"), length(to_utf8_bytes("text")).alias("bytes")
    )
    sizes = sizes.groupBy("doc_id").agg(F.max("bytes").alias("bytes"))
    rated_docs = materialize(
        compact_partitions(
            valid_ratings.groupBy("doc_id").agg(median).join(sizes, "doc_id")
        )
    )
    rated_docs = rated_docs.withColumn("draw", xxhash64("doc_id") / 2.0**64)
    grade_stats = rated_docs.groupBy("grade").agg(
        count("*").alias("rated"), F.min("draw").alias("least")
    )
    # Estimate each document's random rank within its grade without moving the grade to one task.
    approx_rank = expr("(draw - least) * rated")
    candidates = lookup_join(rated_docs, grade_stats, ["grade"]).filter(
        approx_rank <= 2 * bound.documents
    )
    sample = candidates.orderBy(approx_rank, "doc_id").limit(bound.documents).toArrow()
    return sample.filter(np.cumsum(sample["bytes"].to_numpy()) <= bound.text_bytes)


def _compact_features(table: pa.Table) -> tuple[np.ndarray, list[SparseRows]]:
    """Return the slots found in at least two rows, and chunks of rows reindexed to those slots."""
    batches = table.to_batches(max_chunksize=1024)
    doc_freq = np.zeros(NUM_SLOTS, np.int32)
    for batch in batches:
        np.add.at(doc_freq, batch["slots"].flatten().to_numpy(), np.int32(1))
    is_used = doc_freq > 1
    slot_to_index = np.cumsum(is_used, dtype=np.int32) - 1
    chunks = []
    for batch in batches:
        slots, values = (
            batch[name].flatten().to_numpy() for name in ("slots", "values")
        )
        used_mask = is_used[slots]
        row_indices = pc.list_parent_indices(batch["slots"]).to_numpy()[used_mask]
        lengths = np.bincount(row_indices, minlength=len(batch))
        chunks.append(
            SparseRows(lengths, slot_to_index[slots[used_mask]], values[used_mask])
        )
    return np.flatnonzero(is_used), chunks

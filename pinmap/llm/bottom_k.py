"""Bottom-k sketches of word shingles, and pairwise similarity for small batches of documents."""

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, array_union, get, least, lit, size

from pinmap.llm.batches import list_array, struct_array
from pinmap.llm.words import hash_ngrams, split_words

SKETCH_TYPE = "struct<digest:binary,n_bytes:long,n_shingles:long,sketch:array<long>>"
MISS_PROBABILITY = 1e-6
NO_CUTOFF = np.iinfo(np.int64).max
MATRIX_COLUMNS = 2048
# Compare in integer millionths so floating-point error cannot drop a pair exactly at the threshold.
MILLION = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle length and sketch size for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1] and a shingle must hold a word"
            )
        if not 1 <= self.sketch_size <= 1024:
            raise ValueError("a sketch must hold from 1 to 1024 values")

    @property
    def min_shared(self) -> int:
        """Minimum overlap required among `sketch_size` shingles sampled from a candidate pair.

        This is a binomial quantile. The false negative rate is `MISS_PROBABILITY` for a pair
        exactly at the threshold and much lower above it.
        """
        k, p = self.sketch_size, self.threshold
        pmf = (comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return max(1, sum(cdf <= MISS_PROBABILITY for cdf in accumulate(pmf)))

    def sketches(self, texts: list[bytes]) -> pa.StructArray:
        """Return each normalized text's digest, byte and shingle counts, and sorted sketch."""
        texts = [b" ".join(text.lower().split()) for text in texts]
        hash_sets = self._hash_sets(texts)
        return struct_array(
            digest=pa.array([hashlib.sha256(text).digest()[:16] for text in texts]),
            n_bytes=np.array([len(text) for text in texts]),
            n_shingles=np.array([len(hashes) for hashes in hash_sets]),
            sketch=_to_list_array([hashes[: self.sketch_size] for hashes in hash_sets]),
        )

    def shingle_hashes(self, texts: list[bytes]) -> pa.ListArray:
        """Return the hashes of all distinct shingles in each text."""
        return _to_list_array(self._hash_sets([text.lower() for text in texts]))

    def bounds_pass(
        self, num_shingles: Column, num_unshared: Column
    ) -> tuple[Column, Column]:
        """Return whether a document can have any near duplicate, and one at least its own size.

        Both bounds are exact. `num_unshared` counts its shingles that occur in no other document.
        """
        num_shared = num_shingles - num_unshared
        scaled_threshold = round(self.threshold * MILLION)
        return tuple(
            num_shared * MILLION >= union * scaled_threshold
            for union in (num_shingles, num_shingles + num_unshared)
        )

    def estimate_passes(self, left: Column, right: Column) -> Column:
        """Return whether two sketches form a candidate near-duplicate pair.

        Up to the lower of their two cutoffs, the sketches contain every hash of both documents.
        Those hashes are a sketch of the union, and the fraction present in both estimates
        the Jaccard similarity.
        """
        cutoffs = (get(sketch, self.sketch_size - 1) for sketch in (left, right))
        cutoff = least(*cutoffs, lit(NO_CUTOFF))
        union = size(F.filter(array_union(left, right), lambda value: value <= cutoff))
        return (
            size(array_intersect(left, right)) * self.sketch_size
            >= union * self.min_shared
        )

    def estimates_pass(
        self, left: list[np.ndarray], right: list[np.ndarray]
    ) -> np.ndarray:
        """Evaluate the `estimate_passes` condition for every pair of left and right sketches."""
        intersection = compute_intersection_sizes(
            [*left, *right], slice(len(left)), slice(len(left), None)
        )
        union = (
            self._within_cutoffs(left, right)
            + self._within_cutoffs(right, left).T
            - intersection
        )
        return intersection * self.sketch_size >= union * self.min_shared

    def verified(self, texts: list[bytes], left: slice, right: slice) -> np.ndarray:
        """Return a mask of the near-duplicate pairs between `texts[left]` and `texts[right]`.

        Computes exact Jaccard similarity on the shingles rather than their hashes. Every text must
        contain at least one word. Entries that pair a text with itself are not meaningful.
        """
        shingle_ids = defaultdict(count().__next__)
        shingle_sets = [
            np.fromiter(map(shingle_ids.__getitem__, self._shingles(t)), np.int64)
            for t in texts
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection = compute_intersection_sizes(shingle_sets, left, right)
        union = sizes[left, None] + sizes[right] - intersection
        return intersection * MILLION >= union * round(self.threshold * MILLION)

    def _hash_sets(self, lowercase_texts: list[bytes]) -> list[np.ndarray]:
        words = split_words(lowercase_texts)
        word_hashes = words.hashes()
        ngram_hashes = hash_ngrams(word_hashes, self.shingle_words)
        hash_sets = []
        for stop, length in zip(
            np.cumsum(words.counts).tolist(), words.counts.tolist()
        ):
            if length >= self.shingle_words:
                hashes = ngram_hashes[stop - length : stop - self.shingle_words + 1]
            else:
                hashes = hash_ngrams(word_hashes[stop - length : stop], length)[:1]
            hashes = np.sort(hashes.view(np.int64))
            hash_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return hash_sets

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(self.shingle_words)))) or {
            tuple(words)
        }

    def _within_cutoffs(
        self, sketches: list[np.ndarray], other_sketches: list[np.ndarray]
    ) -> np.ndarray:
        cutoffs = np.array(
            [s[-1] if len(s) == self.sketch_size else NO_CUTOFF for s in other_sketches]
        )
        return np.stack([sketch.searchsorted(cutoffs, "right") for sketch in sketches])


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return list_array(np.concatenate(arrays), [len(values) for values in arrays])


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Return pairwise intersection sizes between `sets[left]` and `sets[right]`.

    Entries that pair a set with itself are not meaningful.
    """
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    values = values[order]
    is_first = np.concatenate([[True], values[1:] != values[:-1]])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersection_sizes = np.zeros((len(sets[left]), len(sets[right])), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, MATRIX_COLUMNS):
        chunk = slice(*columns.searchsorted([start, start + MATRIX_COLUMNS]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes

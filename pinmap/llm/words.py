"""Vectorized word tokenization and 64-bit hashing for batches of texts, using flat arrays."""

from dataclasses import dataclass

import numpy as np

WHITESPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 8

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets of the words in a batch of texts, in input order.

    Word `i` is `data[starts[i]:ends[i]]`, and `counts[t]` is the number of words in text `t`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word, computed in eight-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = -(-lengths // BLOCK_BYTES)
        offsets = positions_within_runs(n_blocks) * BLOCK_BYTES
        starts = self.starts.repeat(n_blocks) + offsets
        remaining = lengths.repeat(n_blocks) - offsets
        return np.add.reduceat(
            self._block_hashes(starts, remaining), np.cumsum(n_blocks) - n_blocks
        )

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words with at least `length` bytes.

        Each hash covers the first `length` bytes, and `length` must be at most eight.
        """
        indices = np.flatnonzero(self.ends - self.starts >= length)
        return indices, mix64(
            self._block_hashes(self.starts[indices], np.array([length]))
        )

    def _block_hashes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash the `remaining` byte count at each start together with up to eight leading bytes."""
        windows = np.ndarray(
            len(self.data) - BLOCK_BYTES, "<u8", self.data, strides=(1,)
        )
        remaining = remaining.view(np.uint64)
        content = windows[starts] << 8 * (
            BLOCK_BYTES - np.minimum(remaining, BLOCK_BYTES)
        )
        return mix64(content + remaining * GOLDEN_GAMMA)


def split_words(texts: list[bytes], separators: bytes = WHITESPACE) -> WordSpans:
    """Split texts into words on the bytes in `separators`, which must include a space."""
    joined = b" ".join([*texts, b" " * BLOCK_BYTES])
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    word_mask = np.frombuffer(joined.translate(is_word_byte.tobytes()), bool)
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    counts = np.diff(np.searchsorted(starts, text_starts))
    return WordSpans(np.frombuffer(joined, np.uint8), starts, ends, counts)


def positions_within_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive runs of the given lengths."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word, including n-grams that cross a text boundary."""
    hashes = word_hashes.copy()
    for offset in range(1, ngram_size):
        hashes *= GOLDEN_GAMMA
        hashes[:-offset] += word_hashes[offset:]
    return mix64(hashes)

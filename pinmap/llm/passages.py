"""Find repeated passages in a corpus without shuffling every sliding window of words.

The corpus is partitioned into *shards* of a few megabytes. A window's *anchor* is its minimizer,
the smallest hash among its short n-grams, so equal windows have equal anchors. Consecutive windows
whose anchor comes from the same n-gram form a *stretch*. The first pass shuffles only anchors,
roughly one per seven words. The windows of each repeated anchor are then verified by fingerprint:
a stretch is treated as one *unit* if it is identical wherever the anchor occurs, and is checked
window by window otherwise.

Anchors and units are deduplicated within each shard before the shuffle, so even the most frequent
n-gram in the corpus produces only one row per shard.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    first,
    floor,
    lag,
    lit,
    pmod,
    when,
    xxhash64,
)

from pinmap.llm.words import hash_ngrams, positions_within_runs, split_words
from pinmap.operators.tiles import Schema

ANCHOR_SHARE = 0.4
MIXED = 0
# Together these limit a passage's size in bytes, and therefore its automaton's memory usage.
MAX_PASSAGE_WINDOWS = 512
MAX_UNHASHED_WORD_BYTES = 48


@dataclass(frozen=True)
class ShardedCorpus:
    """Rows of `shard`, `doc` and `text` (as bytes), shuffled once by shard for all passes."""

    rows: DataFrame
    count: int

    def meet(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: Schema,
    ) -> DataFrame:
        """Cogroup the documents with `other` by `shard` and apply `func` to each group."""
        cogrouped = self.rows.groupBy("shard").cogroup(other.groupBy("shard"))
        return cogrouped.applyInArrow(func, schema)


def get_shard_id(doc: Column | str, num_shards: int) -> Column:
    """Return a document's shard by hash partitioning its id."""
    return pmod(xxhash64(doc), lit(num_shards)).cast("int").alias("shard")


def serialize_words(words: list[bytes]) -> bytes:
    """Join words with spaces, replacing long words with digests that no short word can equal."""
    if max(map(len, words), default=0) > MAX_UNHASHED_WORD_BYTES:
        words = [
            (
                hashlib.sha256(word).hexdigest().encode()
                if len(word) > MAX_UNHASHED_WORD_BYTES
                else word
            )
            for word in words
        ]
    return b" ".join(words)


def find_repeated_passages(shards: ShardedCorpus, window: int) -> DataFrame:
    """Return each repeated `passage` in each `shard`, with its `first_doc` and `first_start`.

    Passages are split wherever their occurrences diverge. Each occurrence of a repeated window
    therefore lies inside a complete occurrence of exactly one of its shard's passages.
    """

    def list_anchors(documents: pa.Table) -> pa.Table:
        return _ShardWindows(documents, window).anchor_table()

    def list_units(documents: pa.Table, anchors: pa.Table) -> pa.Table:
        return _ShardWindows(documents, window).unit_table(anchors)

    schema = "anchor long, stretch long, repeated boolean, shard int"
    anchors = _find_repeated_anchors(
        shards.rows.groupBy("shard").applyInArrow(list_anchors, schema)
    )
    schema = "fingerprint long, doc long, start int, windows int, glued boolean, repeated boolean"
    spans = _merge_adjacent_units(
        _find_repeated_units(shards.meet(anchors, list_units, schema)), window
    )
    span_keys = ["first_doc", "first_start", "words"]
    requests = (
        spans.select(*span_keys)
        .distinct()
        .select(*span_keys, get_shard_id("first_doc", shards.count))
    )
    schema = "first_doc long, first_start int, words int, passage binary"
    passages = spans.join(shards.meet(requests, _extract_passages, schema), span_keys)
    return passages.select(
        get_shard_id("doc", shards.count), "first_doc", "first_start", "passage"
    )


def _find_repeated_anchors(anchors: DataFrame) -> DataFrame:
    """Return each shard's anchors that repeat in the corpus, flagged `uniform` if all stretches match."""
    anchor_window = Window.partitionBy("anchor")
    min_stretch, max_stretch = (
        agg("stretch").over(anchor_window) for agg in (F.min, F.max)
    )
    is_repeated = col("repeated") | (F.count("*").over(anchor_window) > 1)
    is_uniform = (min_stretch == max_stretch) & (min_stretch != MIXED)
    flagged = anchors.select(
        "shard", "anchor", is_uniform.alias("uniform"), is_repeated.alias("recurs")
    )
    return flagged.filter("recurs").drop("recurs")


def _find_repeated_units(units: DataFrame) -> DataFrame:
    """Return repeated units, each with the position of its first occurrence in the corpus."""
    fingerprint_window = Window.partitionBy("fingerprint").orderBy("doc", "start")
    running_window = fingerprint_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_occurrence = {
        f"first_{name}": first(name).over(running_window) for name in ("doc", "start")
    }
    return units.withColumns(first_occurrence).filter(
        "repeated OR doc != first_doc OR start != first_start"
    )


def _merge_adjacent_units(units: DataFrame, window: int) -> DataFrame:
    """Merge units that are always adjacent in a shard and also adjacent at their first occurrence.

    Long runs are split into overlapping passages so that each window lies entirely within one.
    """
    doc_window = Window.partitionBy("doc").orderBy("start")
    end_position = expr("array(first_doc, first_start + windows, start + windows)")
    is_adjacent = lag(end_position).over(doc_window) == array(
        "first_doc", "first_start", "start"
    )
    flagged = units.withColumn(
        "opens", when(col("glued") & is_adjacent, 0).otherwise(1)
    )
    runs = flagged.withColumn("run", F.sum("opens").over(doc_window))
    runs = runs.groupBy(
        "doc", "run", "first_doc", floor(col("first_start") / MAX_PASSAGE_WINDOWS)
    )
    word_count = (F.sum("windows") + window - 1).cast("int")
    return runs.agg(
        F.min("first_start").alias("first_start"), word_count.alias("words")
    )


def _extract_passages(documents: pa.Table, orders: pa.Table) -> pa.Table:
    """Extract the serialized `passage` for each span requested in `orders`."""
    spans_by_doc = defaultdict(list)
    for row_index, request in enumerate(orders.to_pylist()):
        spans_by_doc[request["first_doc"]].append(
            (row_index, request["first_start"], request["words"])
        )
    row_indices, passages = [], []
    for doc, text in zip(documents["doc"].to_pylist(), documents["text"]):
        words = text.as_py().split() if doc in spans_by_doc else []
        for row_index, start, length in spans_by_doc.pop(doc, ()):
            if start + length <= len(words):
                row_indices.append(row_index)
                passages.append(serialize_words(words[start : start + length]))
    matched_requests = orders.drop_columns("shard").take(
        pa.array(row_indices, pa.int64())
    )
    return matched_requests.append_column("passage", pa.array(passages, pa.binary()))


class _ShardWindows:
    """All sliding windows of a shard's documents, in corpus order and grouped into stretches."""

    def __init__(self, documents: pa.Table, window: int):
        self.shard = documents["shard"][0].as_py()
        documents = documents.select(["doc", "text"]).filter(
            pc.is_valid(documents["doc"])
        )
        documents = documents.sort_by("doc")
        words = split_words(documents["text"].to_pylist())
        word_hashes = words.hashes()
        starts = positions_within_runs(words.counts)
        ngram_size = max(1, round(window * ANCHOR_SHARE))
        ngram_hashes = hash_ngrams(word_hashes, ngram_size).view(np.int64)
        anchors = ngram_hashes.copy()
        for offset in range(1, window - ngram_size + 1):
            np.minimum(anchors[:-offset], ngram_hashes[offset:], out=anchors[:-offset])
        is_stretch_start = (
            (starts == 0)
            | (anchors != np.roll(anchors, 1))
            | np.roll(ngram_hashes == anchors, 1)
        )
        is_full_window = starts + window <= np.repeat(words.counts, words.counts)
        self.docs = np.repeat(documents["doc"].to_numpy(), words.counts)[is_full_window]
        self.starts = starts[is_full_window]
        self.hashes = hash_ngrams(word_hashes, window).view(np.int64)[is_full_window]
        self.opens = is_stretch_start[is_full_window]
        self.anchors = anchors[is_full_window & is_stretch_start]

    def anchor_table(self) -> pa.Table:
        """Return each distinct anchor with its stretch fingerprint, or `MIXED` if it has several."""
        stretches, _ = self._fingerprints(self.opens)
        order = np.argsort(self.anchors)
        anchors, first_indices, counts = np.unique(
            self.anchors[order], True, return_counts=True
        )
        min_stretch, max_stretch = (
            f.reduceat(stretches[order], first_indices)
            for f in (np.minimum, np.maximum)
        )
        return pa.table(
            {
                "anchor": anchors,
                "stretch": np.where(min_stretch == max_stretch, min_stretch, MIXED),
                "repeated": counts > 1,
                "shard": np.full(len(anchors), self.shard, np.int32),
            }
        )

    def unit_table(self, repeated_anchors: pa.Table) -> pa.Table:
        """Return each distinct unit of `repeated_anchors` at its first occurrence in the shard.

        A unit is `glued` if it and the preceding unit always occur together in this shard.
        """
        stretch_indices = np.cumsum(self.opens) - 1
        anchors = repeated_anchors["anchor"].to_numpy()
        is_repeated = np.isin(self.anchors, anchors)[stretch_indices]
        is_mixed = np.isin(
            self.anchors, anchors[~repeated_anchors["uniform"].to_numpy()]
        )[stretch_indices]
        is_unit_start = self.opens | is_mixed
        fingerprints, lengths = (
            values[is_repeated[is_unit_start]]
            for values in self._fingerprints(is_unit_start)
        )
        positions = np.flatnonzero(is_unit_start & is_repeated)
        unique_fingerprints, first_indices, unit_ids, counts = np.unique(
            fingerprints, True, True, True
        )
        is_adjacent = (np.roll(positions + lengths, 1) == positions) & (
            self.starts[positions] > 0
        )
        predecessors = np.where(is_adjacent, np.roll(unit_ids, 1), -1)
        first_predecessors = predecessors[first_indices]
        predecessor_varies = (
            np.bincount(
                unit_ids,
                predecessors != first_predecessors[unit_ids],
                len(unique_fingerprints),
            )
            > 0
        )
        return pa.table(
            {
                "fingerprint": unique_fingerprints,
                "doc": self.docs[positions[first_indices]],
                "start": self.starts[positions[first_indices]].astype(np.int32),
                "windows": lengths[first_indices].astype(np.int32),
                "glued": (first_predecessors >= 0)
                & ~predecessor_varies
                & (counts[first_predecessors] == counts),
                "repeated": counts > 1,
            }
        )

    def _fingerprints(self, is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint and length of each run of windows, given a mask of run starts."""
        run_starts = np.flatnonzero(is_run_start)
        lengths = np.diff(run_starts, append=len(is_run_start))
        return (
            np.add.reduceat(
                self.hashes * (2 * positions_within_runs(lengths) + 1), run_starts
            ),
            lengths,
        )

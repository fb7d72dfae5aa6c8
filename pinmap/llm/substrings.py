"""Deduplicate exact substrings across a corpus using sharded Aho-Corasick automata.

Repeated passages are verified first (see `passages`). Each shard then compiles only the passages
it contains into its own automaton and streams its documents through it, so every document is
scanned by one small automaton regardless of the total number of passages in the corpus.
"""

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pinmap.functions.columns import quoted
from pinmap.llm.batches import slice_by_size, to_utf8_bytes
from pinmap.llm.passages import (
    ShardedCorpus,
    find_repeated_passages,
    get_shard_id,
    serialize_words,
)
from pinmap.llm.words import split_words

SHARD_BYTES = 2 << 20
ROW_BYTES = 64
# An automaton uses about 70 bytes of memory per byte of passage text.
AUTOMATON_BYTES = 1 << 20
SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start position, based on the input text. Words are
    split on ASCII whitespace and compared exactly. Whitespace following a removed span is also
    removed; everything else is preserved. Adds or replaces `n_words` (the input word count),
    `n_removed` and `removed_spans` (zero-based word ranges with an exclusive `end`).

    Null, blank and short texts and rows with a null ID are returned unchanged. Duplicate rows
    share the same position, so neither counts as earlier. Empty input returns an empty result.
    `shard_bytes` affects performance only.
    """
    if window < 1:
        raise ValueError("a window must hold a word")
    total_bytes = F.sum(coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES)
    num_shards = (documents.agg(total_bytes).first()[0] or 0) // shard_bytes + 1
    other_cols = [name for name in documents.columns if name != "text"]
    passthrough = [col("text").isNull(), *(col(quoted(name)) for name in other_cols)]
    doc_id = col("doc_id").cast("long")
    records = documents.select(
        get_shard_id(coalesce(doc_id, xxhash64("text")), num_shards),
        doc_id.alias("doc"),
        to_utf8_bytes("text").alias("text"),
        struct(*(value.alias(f"_{i}") for i, value in enumerate(passthrough))).alias(
            "carried"
        ),
    )
    shards = ShardedCorpus(records.repartition("shard"), num_shards)
    ddl = "text binary, n_words long, n_removed long, spans array<struct<start:int,end:int>>"
    schema = StructType.fromDDL(ddl).add("carried", records.schema["carried"].dataType)
    deduped = shards.meet(
        find_repeated_passages(shards, window), _remove_shard_repeats, schema
    )
    restored = {name: col(f"carried._{i}") for i, name in enumerate(other_cols, 1)}
    restored["text"] = when(~col("carried._0"), col("text").cast("string"))
    new_cols = {
        "n_words": deduped.n_words,
        "n_removed": deduped.n_removed,
        "removed_spans": deduped.spans,
    }
    input_cols = {
        name: restored[name]
        for name in documents.columns
        if name.lower() not in new_cols
    }
    return deduped.select(
        *(value.alias(name) for name, value in (input_cols | new_cols).items())
    )


def _remove_shard_repeats(documents: pa.Table, passages: pa.Table) -> pa.Table:
    texts = documents["text"].to_pylist()
    doc_ids = documents["doc"].to_pylist()
    lines = [_to_padded_line(serialize_words(text.split())) for text in texts]
    duplicate_spans = defaultdict(list)
    for automaton in _build_automata(passages):
        for row_idx, (doc_id, line) in enumerate(zip(doc_ids, lines)):
            if doc_id is not None:
                duplicate_spans[row_idx] += _find_duplicate_spans(
                    automaton, doc_id, line
                )
    spans = [_merge_spans(duplicate_spans[row_idx]) for row_idx in range(len(texts))]
    return pa.table(
        {
            "text": pa.array(map(_remove_spans, texts, spans), pa.binary()),
            "n_words": split_words(texts).counts,
            "n_removed": pa.array(
                [sum(b - a for a, b in ranges) for ranges in spans], pa.int64()
            ),
            "spans": pa.array(spans, pa.list_(SPAN_TYPE)),
            "carried": documents["carried"],
        }
    )


def _to_padded_line(words: bytes) -> str:
    """Decode to one character per byte and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _build_automata(passages: pa.Table) -> Iterator[ahocorasick.Automaton]:
    """Yield one automaton per size-limited batch of a shard's passages, usually just one."""
    for batch in slice_by_size(
        pc.binary_length(passages["passage"]).to_numpy(), AUTOMATON_BYTES
    ):
        automaton = ahocorasick.Automaton()
        for row in passages[batch].to_pylist():
            first_pos = (row["first_doc"], row["first_start"])
            n_words = row["passage"].count(b" ") + 1
            automaton.add_word(_to_padded_line(row["passage"]), (first_pos, n_words))
        automaton.make_automaton()
        yield automaton
        automaton.clear()


def _find_duplicate_spans(
    automaton: ahocorasick.Automaton, doc_id: int, line: str
) -> Iterator[tuple[int, int]]:
    """Yield the word range of each passage match, except its first occurrence in the corpus."""
    scan_offset, end = 0, 0
    for last_space, (first_pos, n_words) in automaton.iter(line):
        scan_offset, end = last_space, end + line.count(" ", scan_offset, last_space)
        if first_pos < (doc_id, end - n_words):
            yield end - n_words, end


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    offsets = np.append(split_words([text]).starts, len(text))
    boundaries = [0, *offsets[np.ravel(spans)].tolist(), len(text)]
    remaining = b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
    return remaining.rstrip() if boundaries[-2] == len(text) else remaining

"""Byte-level BPE encoding and decoding using `tokenizer.json` files.

Encoding runs the backtracking encoder once per distinct word. Decoding looks up token bytes in an
offset table.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from pinmap.llm.backtracking import WordEncoder, build_token_tables
from pinmap.llm.batches import slice_by_size, list_array, map_texts, struct_array
from pinmap.llm.pretokenizer import SPECIAL_MARKER, Pretokenizer, token_bytes

# Large enough that most words in a batch are duplicates. A batch uses 20x its size in memory.
ENCODE_BATCH_BYTES = 1 << 20
DECODE_BATCH_IDS = 1 << 19
WORD_CACHE_SIZE = 400_000
MAX_CACHED_LENGTH = 48
# Offset added to a word's last byte when the vocabulary uses an end-of-word suffix.
WORD_END = 0x100


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize the full `text` column, adding or replacing `token_ids`.

    No tokens are added, and there is no truncation or padding. Special tokens that appear in the
    text map to their ids. Null and empty texts produce an empty array. Rows are encoded
    independently, regardless of ids, duplicates or other columns. Empty input returns no rows.
    """
    encode_batch = _make_encoder(documents.sparkSession, tokenizer_path)
    return documents.withColumn(
        "token_ids", _map_text_column(encode_batch, "array<int>")
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the `token_ids` column, adding or replacing `decoded_text`.

    Special tokens are preserved. If the tokenizer defines no decoder, tokens are joined by spaces.
    Null and unknown ids are skipped, a null or empty array decodes to an empty string, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    decode_batch = _make_decoder(df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                decode_batch(batch[chunk])
                for chunk in slice_by_size(_lengths(batch), DECODE_BATCH_IDS)
            )

    return df.withColumn(
        "decoded_text", arrow_udf(decode_batches, "string")(col("token_ids"))
    )


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and then decode, using one Python worker per task instead of two."""
    spark = documents.sparkSession
    encode_batch = _make_encoder(spark, tokenizer_path)
    decode_batch = _make_decoder(spark, tokenizer_path)

    def encode_and_decode(texts: list[bytes]) -> pa.Array:
        ids = encode_batch(texts)
        return struct_array(ids=ids, text=decode_batch(ids))

    result = _map_text_column(encode_and_decode, "struct<ids:array<int>,text:string>")
    return documents.withColumns(
        {"token_ids": result["ids"], "decoded_text": result["text"]}
    )


def _map_text_column(
    batch_fn: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    return map_texts(
        make_valid_utf8(col("text").cast("string")),
        batch_fn,
        return_type,
        ENCODE_BATCH_BYTES,
    )


def _make_encoder(
    spark: SparkSession, path: str
) -> Callable[[list[bytes]], pa.ListArray]:
    definition = _read_tokenizer_definition(path)
    model = definition.pop("model")
    suffix = model.get("end_of_word_suffix") or ""
    vocab = {
        _token_to_symbols(token, suffix): token_id
        for token, token_id in model["vocab"].items()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (_token_to_symbols(left, suffix), _token_to_symbols(right, suffix))
        for left, right in pairs
    ]
    broadcast_tables = spark.sparkContext.broadcast(build_token_tables(vocab, merges))
    encoder_cache = []

    def encode_batch(texts: list[bytes]) -> pa.ListArray:
        if not encoder_cache:
            encoder_cache.append(
                _TextEncoder(
                    definition, WordEncoder(*broadcast_tables.value), bool(suffix)
                )
            )
        return encoder_cache[0].encode(texts)

    return encode_batch


def _make_decoder(spark: SparkSession, path: str) -> Callable[[pa.ListArray], pa.Array]:
    decoded_tokens, separator = _build_decode_table(_read_tokenizer_definition(path))
    # An Arrow binary array stores all token bytes in one buffer, indexed by an offset table.
    broadcast_table = spark.sparkContext.broadcast(
        pa.array([*decoded_tokens, b""], pa.large_binary())
    )
    return lambda batch: _gather_texts(
        broadcast_table.value, batch.flatten(), _lengths(batch), len(separator)
    )


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _read_tokenizer_definition(path: str) -> dict:
    definition = json.loads(Path(path).read_bytes())
    model = definition["model"]
    pretokenizer = definition.get("pre_tokenizer") or {}
    last_step = pretokenizer.get("pretokenizers", [pretokenizer])[-1]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model.get("type") != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step.get("add_prefix_space")
        or (definition.get("decoder") or last_step)["type"] != "ByteLevel"
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in definition["added_tokens"]
            for flag in unsupported_token_flags
        )
        or any(
            re.search(r"\s", token["content"]) for token in definition["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def _token_to_symbols(token: str, suffix: str) -> str:
    ends_word = bool(suffix) and token.endswith(suffix)
    return _word_to_symbols(token_bytes(token.removesuffix(suffix)), ends_word)


def _word_to_symbols(word: bytes, mark_end: bool) -> str:
    """Convert a word to a string with one character per base BPE symbol."""
    symbols = word.decode("latin-1")
    return symbols[:-1] + chr(word[-1] + WORD_END) if word and mark_end else symbols


class _TextEncoder:
    """Splits texts into chunks and then words, deduplicating at both levels before encoding."""

    def __init__(self, definition: dict, encoder: WordEncoder, mark_ends: bool):
        self._cutter = Pretokenizer(definition)
        self._encoder = encoder
        self._mark_ends = mark_ends
        self._specials = {
            SPECIAL_MARKER + token["content"].encode(): _pack_ids([token["id"]])
            for token in definition["added_tokens"]
        }
        self._known = dict(self._specials)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        return _flat_map_lists(self._cutter.chunks(texts), self._chunk_ids)

    def _chunk_ids(self, chunks: np.ndarray) -> pa.ListArray:
        words, counts = [], []
        for chunk_words in map(self._cutter.words, chunks):
            words += chunk_words
            counts.append(len(chunk_words))
        return _flat_map_lists(
            list_array(pa.array(words, pa.binary()), counts), self._word_ids
        )

    def _word_ids(self, words: np.ndarray) -> pa.ListArray:
        if len(self._known) > WORD_CACHE_SIZE:
            self._known = dict(self._specials)
        packed_ids = [self._known.get(word) or self._learn(word) for word in words]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return list_array(ids, [len(buffer) // ids.itemsize for buffer in packed_ids])

    def _learn(self, word: bytes) -> bytes:
        packed_ids = _pack_ids(
            self._encoder.encode(_word_to_symbols(word, self._mark_ends))
        )
        if len(word) <= MAX_CACHED_LENGTH:
            self._known[word] = packed_ids
        return packed_ids


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _flat_map_lists(
    lists: pa.ListArray, expand_fn: Callable[[np.ndarray], pa.ListArray]
) -> pa.ListArray:
    """Flat-map `expand_fn` over each list, expanding each distinct item only once."""
    items = lists.flatten().dictionary_encode()
    expanded = expand_fn(items.dictionary.to_numpy(zero_copy_only=False)).take(
        items.indices
    )
    return pa.ListArray.from_arrays(
        expanded.offsets.take(lists.offsets), expanded.values
    )


def _build_decode_table(definition: dict) -> tuple[list[bytes], bytes]:
    """Return the separator-prefixed bytes for each token id, along with the separator."""
    to_bytes, separator = (
        (token_bytes, b"") if definition.get("decoder") else (str.encode, b" ")
    )
    id_to_bytes = {
        token_id: to_bytes(token)
        for token, token_id in definition["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    return [
        separator + id_to_bytes[i] if i in id_to_bytes else b""
        for i in range(max(id_to_bytes) + 1)
    ], separator


def _gather_texts(
    table: pa.Array, ids: pa.Array, lengths: np.ndarray, separator_length: int
) -> pa.Array:
    """Decode `ids` into texts of `lengths` tokens each, stripping each text's leading separator."""
    ids = ids.fill_null(-1).to_numpy()
    empty_token_id = len(table) - 1
    tokens = table.take(
        np.where((ids >= 0) & (ids < empty_token_id), ids, empty_token_id)
    )
    _, offsets, data = tokens.buffers()
    text_offsets = np.frombuffer(offsets, np.int64)[np.cumsum([0, *lengths])].tolist()
    data = memoryview(data or b"")
    texts = (
        str(data[start + separator_length : end], "utf-8", "replace")
        for start, end in zip(text_offsets, text_offsets[1:])
    )
    return pa.array(texts, pa.string())

"""Normalize and pre-tokenize texts into the words within which a tokenizer applies merges.

This is delegated to the `tokenizers` library, since tokenizer files rely on its Unicode tables.
A fast path handles the most common case: Latin letters, optionally followed by punctuation. It is
enabled only if its output matches the library's on all of those characters.
"""

import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# This byte never occurs in valid UTF-8. It prefixes special tokens and delimits chunks.
SPECIAL_MARKER = b"\xff"
LATIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
PUNCTUATION = ".,:;!?"
SIMPLE_CHUNK = re.compile(f"( ?{LATIN_LETTER}+)([{PUNCTUATION}]*)")

# Vocabularies map printable Latin-1 bytes to themselves, and the rest in order from U+0100.
PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(0x100)) - PRINTABLE_BYTES), 0x100)
)


def token_bytes(token: str) -> bytes:
    """Decode a token from a byte-level vocabulary into its raw bytes."""
    return token.translate(NON_PRINTABLE_BYTES).encode("latin-1")


class Pretokenizer:
    """Applies the normalization and pre-tokenization steps of a `tokenizer.json` config."""

    def __init__(self, config: dict):
        empty_vocab = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab))
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, reversed(special_tokens))) or '(?!)'})"
        )
        self._keeps_spaces = bool(self._any_words(" \n"))
        self._recase = str.lower if self._normalise("A") == "a" else str

        letters = "".join(
            re.findall(LATIN_LETTER, bytes(range(0x100)).decode("latin-1"))
        )
        probes = (
            " " * self._keeps_spaces + 2 * letters + suffix
            for suffix in (PUNCTUATION, *special_tokens)
        )
        matches = filter(None, map(SIMPLE_CHUNK.fullmatch, probes))
        self._has_shortcut = all(
            self._simple_words(m) == self._any_words(m[0]) for m in matches
        )

    def chunks(self, texts: list[bytes]) -> pa.ListArray:
        """Split each text into chunks at whitespace, without splitting any word."""
        if not self._keeps_spaces:
            return pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        delimited = pc.replace_substring_regex(
            pa.array(texts), b"([!-~]) ", rb"\1%b " % SPECIAL_MARKER
        )
        return pc.split_pattern(delimited, SPECIAL_MARKER).cast(pa.list_(pa.string()))

    def words(self, chunk: str) -> list[bytes]:
        """Split a chunk into possibly empty words, prefixing special tokens with `SPECIAL_MARKER`."""
        if self._has_shortcut and (match := SIMPLE_CHUNK.fullmatch(chunk)):
            return self._simple_words(match)
        return self._any_words(chunk)

    def _simple_words(self, match: re.Match) -> list[bytes]:
        return [self._recase(match[1]).encode(), match[2].encode()]

    def _any_words(self, chunk: str) -> list[bytes]:
        words = []
        for i, part in enumerate(self._special.split(chunk)):
            if i % 2:
                words.append(SPECIAL_MARKER + part.encode())
            else:
                words += [
                    token_bytes(word) for word, _ in self._cut(self._normalise(part))
                ]
        return words

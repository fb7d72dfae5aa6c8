"""Keyword extraction for posts and tokenization of offense text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    rtrim,
    split,
    transform,
    when,
)

from pinmap.functions.columns import ColumnOrName, column

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"


def keywords(text: ColumnOrName) -> Column:
    """Lowercase and split on commas, preserving order, spaces, duplicates and empty elements."""
    return split(lower(text), ",")


def distinct_keywords(keyword_list: ColumnOrName) -> Column:
    """Deduplicate keywords and drop empty strings."""
    return array_remove(array_distinct(keyword_list), "")


def has_keyword(keyword_list: ColumnOrName, keyword: str) -> Column:
    """Check for an exact match of `keyword`, which is treated as a literal, never as SQL."""
    return array_contains(keyword_list, lit(keyword))


def tokens(text: ColumnOrName) -> Column:
    """Tokenize text like MLlib's `Tokenizer`, treating null as an empty string.

    Text is lowercased and split on each whitespace character. Only trailing empty tokens are
    dropped. An empty string yields one empty token, and a whitespace-only string yields none.
    """
    non_null_text = coalesce(column(text), lit(""))
    trimmed = rtrim(non_null_text, lit(ASCII_WHITE_SPACE))
    is_whitespace = (trimmed == "") & (non_null_text != "")
    return when(is_whitespace, array()).otherwise(split(lower(trimmed), r"\s"))


def prefixed_tokens(text: ColumnOrName, prefix: str) -> Column:
    """Return distinct non-empty tokens, prefixed so several columns can share one vocabulary."""
    distinct = array_remove(array_distinct(tokens(text)), "")
    return transform(distinct, lambda token: concat(lit(prefix), token))

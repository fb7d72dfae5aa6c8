import random
from hashlib import sha256

import pytest

from pinmap.llm.queries import repeated_passage_removal
from pinmap.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    corpus,
    random_text,
    replace_random_words,
    with_conflicting_columns,
    reference_retained_words,
    split_words,
)
from tests.support import assert_same_rows, read_table_rows


def make_overlapping_texts():
    """Generate excerpts with varied overlaps, near-duplicates, and texts with internal repetition."""
    rng = random.Random(0)
    source_words = random_text(1, 300).split()

    def sample_excerpt():
        start = rng.randrange(280)
        return " ".join(source_words[start : start + rng.randrange(10, 70)])

    texts = [
        f"{sample_excerpt()} {random_text(seed, seed % 4)}\n{sample_excerpt()}"
        for seed in range(10, 130)
    ]
    texts += [
        replace_random_words(random_text(2, 200), seed, seed % 6) for seed in range(40)
    ]
    texts += [
        f"{random_text(seed % 7, 1 + seed % 9)} " * (5 + seed) for seed in range(40)
    ]
    texts += [random_text(seed, 400, vocabulary=2) for seed in range(30)]
    return texts + [random_text(3, 45)] * 110


@pytest.mark.parametrize(
    "window, shard_bytes", [(20, 1 << 21), (20, 3000), (7, 900), (1, 20_000)]
)
def test_retained_words_match_brute_force_reference(spark, window, shard_bytes):
    rows = [
        ((7919 * n) % 1009 - 500, text)
        for n, text in enumerate(make_overlapping_texts())
    ]
    result = remove_repeated_passages(
        corpus(spark, rows), window, shard_bytes
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in result
    } == reference_retained_words(rows, window)
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text)) for row in result
    )


def test_preserves_edge_case_rows_whitespace_and_other_columns(shuffling_spark):
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "a b é\n"),
        (3, "a b é\n"),
        (None, "a b é"),
    ]
    rows += [(4, " x\n\na\tb  é\ny "), (5, "z a b é ")]
    rows += [(6, "A b é"), (7, "a b\u00a0é"), (8, "a b é")]
    documents = with_conflicting_columns(corpus(shuffling_spark, rows))
    result = remove_repeated_passages(
        documents.withColumn("n_words", documents.doc), window=3
    )
    assert result.columns == [
        *documents.columns,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    expected_changes = {
        4: (" x\n\ny ", [(1, 4)]),
        5: ("z", [(1, 4)]),
        8: ("", [(0, 3)]),
    }
    expected = [
        (doc_id, *expected_changes.get(doc_id, (text, [])), "mine")
        for doc_id, text in rows
    ]
    actual = [
        (r.doc_id, r.text, list(map(tuple, r.removed_spans)), r.shard)
        for r in result.collect()
    ]
    assert_same_rows(actual, expected)


def test_removes_repeats_throughout_very_long_texts(spark):
    long_text = random_text(4, 250_000)
    texts = [
        long_text,
        long_text,
        replace_random_words(long_text, 0, 30),
        "again " * 100_000,
    ]
    texts += [
        f"{random_text(5, 15)} {'w' * 500_000}{suffix} {random_text(6, 15)}"
        for suffix in "aab"
    ]
    rows = list(enumerate(texts))
    result = remove_repeated_passages(corpus(spark, rows)).collect()
    assert {
        row.doc_id: split_words(row.text) for row in result
    } == reference_retained_words(rows, 20)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force_reference(spark, medium_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_data, "documents")
    ]
    retained_words = reference_retained_words(rows, 20)
    expected = []
    for doc_id, text in rows:
        num_words = len(split_words(text))
        digest = sha256(" ".join(retained_words[doc_id]).encode()).hexdigest()
        expected.append(
            (doc_id, num_words, num_words - len(retained_words[doc_id]), digest)
        )
    assert_same_rows(repeated_passage_removal(spark, medium_data), expected)

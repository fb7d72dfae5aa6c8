import pytest
from pyspark.sql.functions import col, lit, when

from pinmap.llm.fingerprints import (
    FINGERPRINT_DTYPE,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpora import corpus, with_conflicting_columns


def make_paragraphs(start, stop):
    return "\n".join(f"paragraph {index}" for index in range(start, stop))


def test_fingerprints_match_iff_paragraphs_match(either_spark):
    long_text = make_paragraphs(0, 40_000)
    groups = [
        [None, "", "\n\n"],
        ["a\nb é", "b é\na", "\na\r\n\nb é\n"],
        ["a\nb é\na"],
        ["a b é"],
        ["a\n" * 65_536],
        [long_text, "\n".join(reversed(long_text.split("\n")))],
        [long_text + "!"],
    ]
    rows = [(group_id, text) for group_id, texts in enumerate(groups) for text in texts]
    documents = with_conflicting_columns(corpus(either_spark, [*rows, (None, "no id")]))
    actual = with_fingerprint(documents.withColumn("fingerprint", lit(0))).collect()
    pairs = {(row.doc_id, bytes(row.fingerprint)) for row in actual}
    assert len(actual) == len(rows) + 1
    assert (
        len(pairs)
        == len(dict(pairs))
        == len(set(dict(pairs).values()))
        == len(groups) + 1
    )
    assert dict(pairs)[0] == bytes(FINGERPRINT_DTYPE.itemsize)


def test_incremental_update_matches_recomputed_fingerprint(shuffling_spark):
    edits = [("a\nb\nb\nc", "b\nc", "d\na", "a\na\nb\nd"), (None, None, "x", "x")]
    edits.append(("x", "x", None, ""))
    df = shuffling_spark.createDataFrame(edits * 3, ["old", "cut", "added", "new"])
    fingerprinted = df.withColumn(
        "stored", when(col("old").isNotNull(), fingerprint("old"))
    )
    updated = insert_paragraphs(delete_paragraphs("stored", "cut"), "added")
    assert all(
        row[0] for row in fingerprinted.select(updated == fingerprint("new")).collect()
    )


def test_similarity_approximates_paragraph_jaccard(spark):
    shifts = (0, 10, 50, 100)
    documents = corpus(
        spark, [(shift, make_paragraphs(shift, 100 + shift)) for shift in shifts]
    )
    score = fingerprint_similarity(
        fingerprint("text"), fingerprint(lit(make_paragraphs(0, 100)))
    )
    actual = dict(documents.select("doc_id", score).collect())
    assert actual == pytest.approx({s: (100 - s) / (100 + s) for s in shifts}, abs=0.15)
    assert actual[0] == 1 and actual[100] >= 0


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprint(corpus(spark, [])).collect() == []

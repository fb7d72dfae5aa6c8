import numpy as np
import pytest
from pyspark.sql.functions import col

from pinmap.llm.bottom_k import SimilarityConfig
from pinmap.llm.minhash import drop_near_duplicates, near_duplicates
from pinmap.llm.queries import near_duplicate_documents
from tests.llm.corpora import (
    corpus,
    reference_near_duplicates,
    random_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows


def make_near_duplicate_texts():
    """Generate near-threshold clusters, shared boilerplate, and chain- and star-shaped components.

    One third of the texts are exact duplicates.
    """
    base_text = random_text(1, 160)
    boilerplate = random_text(2, 60)
    texts = [replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(90)]
    texts += [
        f"{boilerplate} {random_text(100 + seed, 2 + seed % 25)}" for seed in range(70)
    ]
    chain_text = random_text(3, 150)
    for seed in range(40):
        texts.append(chain_text := replace_random_words(chain_text, 500 + seed, 2))
    texts += [
        f"{random_text(12, 60)} {random_text(200 + seed, seed and 9 + seed % 8)}"
        for seed in range(40)
    ]
    return [*texts, *[random_text(4, 30)] * 120]


@pytest.mark.parametrize("block_documents", [1024, 12])
def test_components_match_brute_force(spark, block_documents):
    rows = [
        ((7919 * index) % 1009 - 500, text)
        for index, text in enumerate(make_near_duplicate_texts())
    ]
    expected = reference_near_duplicates(rows, 0.8)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 200
    assert_same_rows(
        near_duplicates(corpus(spark, rows), SimilarityConfig(), block_documents),
        expected,
    )


def test_avoids_all_pairs_comparison_for_templated_and_edited_texts(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("sketches were compared in a tile")

    monkeypatch.setattr(SimilarityConfig, "estimates_pass", fail_if_called)
    pages = [
        f"{random_text(10, 100)} {random_text(seed, 14)}" for seed in range(1000, 4000)
    ]
    # Most variants are near-duplicates only of the original text, which comes last.
    variants = [
        *(replace_random_words(random_text(11, 200), seed, 4) for seed in range(2999)),
        random_text(11, 200),
    ]
    component_sizes = (
        near_duplicates(corpus(spark, pages + variants)).groupBy("component_id").count()
    )
    assert_same_rows(
        component_sizes, [*((doc_id, 1) for doc_id in range(3000)), (3000, 3000)]
    )


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(shuffling_spark):
    words = random_text(5, 24).split()
    long_text = random_text(6, 150_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "one",
        "ONE",
        "É",
        "é",
        "a b",
        "a\u00a0b",
        "a\v\fb",
    ]
    texts += [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    texts += ["x " * 9, "x " * 500, long_text, replace_random_words(long_text, 7, 20)]
    rows = [*enumerate(texts), (4, "one"), (2**62, "one")]
    expected = reference_near_duplicates(rows, 0.85)
    assert [row[2] for row in expected[11:14]] == [11, 11, 13]
    documents = with_conflicting_columns(
        corpus(shuffling_spark, [*rows, (None, "one")])
    )
    actual = near_duplicates(documents, SimilarityConfig(0.85))
    assert_same_rows(actual, [*expected, (None, 1, None, True)])


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(8, 200)
    rows = [
        (3, text),
        (3, text),
        (5, replace_random_words(text, 0, 1)),
        (6, None),
        (7, None),
        (None, text),
    ]
    documents = with_conflicting_columns(corpus(spark, rows))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        deduplicated.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in (3, 6, 7, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(corpus(spark, [])).collect() == []


def test_numpy_and_spark_estimates_agree_and_reject_dissimilar_texts(spark):
    config = SimilarityConfig()
    base_text = random_text(9, 300)
    texts = [replace_random_words(base_text, seed, 3 * seed) for seed in range(14)] + [
        base_text[:200],
        base_text[:220],
    ]
    sketches = (
        config.sketches([text.encode() for text in texts]).field("sketch").to_pylist()
    )
    matrix = config.estimates_pass(*[list(map(np.array, sketches))] * 2)
    pairs = [
        (i, j, a, b) for i, a in enumerate(sketches) for j, b in enumerate(sketches)
    ]
    df = spark.createDataFrame(pairs, "i int, j int, a array<long>, b array<long>")
    matches = df.filter(config.estimate_passes(col("a"), col("b"))).select("i", "j")
    assert_same_rows(matches, np.argwhere(matrix).tolist())
    assert matrix[0, 1] and matrix[14, 15] and not matrix[0, 13] and not matrix[0, 14]


def test_sample_corpus_matches_brute_force(spark, medium_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_data, "documents")
    ]
    assert_same_rows(
        near_duplicate_documents(spark, medium_data),
        reference_near_duplicates(rows, 0.85),
    )

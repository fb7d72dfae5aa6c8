import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, regexp_replace

from pinmap.llm.cumulative_link import SparseRows, fit_cumulative_link, log_loss
from pinmap.llm.ordinal import SampleLimits
from pinmap.llm.quality import fit_quality, with_quality
from pinmap.llm.queries import (
    quality_grades,
    build_quality_ratings,
    toxicity_severities,
)
from pinmap.llm.toxicity import fit_toxicity, build_severity_ratings, with_toxicity
from pinmap.sources.dataset import read_tables
from tests.llm.corpora import corpus, random_text, with_conflicting_columns
from tests.support import assert_same_rows

# Synthetic insults used only in these tests.
INSULTS = ("blargh", "snorf", "grubnik", "zonker", "plonkit", "wazzle")


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def insulting(doc):
    """Generate a text with toxicity severity `doc % 4`, adding two insults per severity level."""
    return " ".join(
        [random_text(doc, 40, 300), *random.Random(doc).sample(INSULTS, 2 * (doc % 4))]
    )


def cluttered(doc):
    """Generate a text with quality grade `doc % 4`; higher grades have fewer corrupted words."""
    words = random_text(doc, 60, 300).split()
    return " ".join(w + "###" * (index % 3 >= doc % 4) for index, w in enumerate(words))


@pytest.fixture(scope="module")
def first_half_rated(spark):
    edge_case_rows = [(None, 3), (7, None), (9999, 0), (4, 0), (4, 3)]
    return make_ratings_df(
        spark, [(doc, doc % 4) for doc in range(400)] + edge_case_rows
    )


@pytest.fixture(scope="module")
def quality_model(spark, first_half_rated):
    return fit_quality(corpus(spark, map(cluttered, range(800))), first_half_rated)


@pytest.fixture(scope="module")
def toxicity_model(spark, first_half_rated):
    documents = corpus(
        spark, [*map(insulting, range(800)), (1, insulting(1)), (None, None)]
    )
    return fit_toxicity(with_conflicting_columns(documents), first_half_rated)


def test_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    ranks = np.arange(12) % 4
    sample_weights = rng.uniform(0.5, 2, 12)
    params = np.concatenate([rng.normal(size=12), [-1, 0.2, 0.9]])

    def evaluate_loss(values):
        return log_loss(values[:12], values[12:], ranks, sample_weights)

    numerical_gradients = [
        (evaluate_loss(params + step)[0] - evaluate_loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(15)
    ]
    assert np.concatenate(evaluate_loss(params)[1:]) == pytest.approx(
        numerical_gradients, abs=1e-5
    )


@pytest.mark.parametrize("evidence_only", [False, True])
def test_fit_recovers_true_weights_and_thresholds(evidence_only):
    rng = np.random.default_rng(1)
    weights = [2, 0, 0.7]
    thresholds = [-1, 0.5, 3]
    features = rng.normal(size=(20_000, 3))
    ranks = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    rows = SparseRows(np.full(20_000, 3), np.tile([0, 1, 2], 20_000), features.ravel())
    fitted = fit_cumulative_link([rows], 3, ranks, np.ones(20_000), 0.01, evidence_only)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.1)


def test_predicts_quality_grade_for_unlabeled_documents(spark, quality_model):
    documents = corpus(spark, [(doc, cluttered(doc)) for doc in range(400, 800)])
    for row in with_quality(documents, quality_model, min_grade=2).collect():
        assert round(row.expected_grade) == row.doc_id % 4
        assert row.kept == (row.doc_id % 4 >= 2) == (row.keep_probability >= 0.5)


def test_predicts_severity_for_unlabeled_documents(spark, toxicity_model):
    documents = corpus(spark, [(doc, insulting(doc)) for doc in range(400, 800)])
    assert np.all(np.diff(toxicity_model.thresholds) > 0)
    for row in with_toxicity(documents, toxicity_model).collect():
        assert (round(row.expected_severity), row.toxic) == (
            row.doc_id % 4,
            row.doc_id % 4 > 0,
        )


def test_quality_model_scores_edge_case_rows(shuffling_spark, quality_model):
    rows = [(0, None), (1, ""), (2, " \n"), (3, random_text(0, 200_000, 300))]
    rows += [(None, cluttered(3))] * 2
    scored = with_quality(
        with_conflicting_columns(corpus(shuffling_spark, rows)), quality_model
    )
    predictions = [
        (row.doc_id, row.kept) for row in scored.collect() if row.value == "mine"
    ]
    assert sorted(predictions, key=str) == [
        (doc, doc not in (0, 1, 2)) for doc, _ in rows
    ]


def test_flags_insults_at_end_of_long_text_but_not_empty_or_benign_rows(
    spark, toxicity_model
):
    long_text = random_text(0, 200_000, 300)
    rows = [
        (0, None),
        (1, ""),
        (2, long_text),
        *[(None, f"{long_text} BLARGH, (snorfs) zonker!")] * 2,
    ]
    documents = with_conflicting_columns(corpus(spark, rows)).withColumn(
        "toxic", lit("unknown")
    )
    scored = with_toxicity(documents, toxicity_model)
    predictions = [(row.doc_id, row.toxic) for row in scored.collect()]
    assert sorted(predictions, key=str) == [(doc, doc is None) for doc, _ in rows]


def test_derives_severity_from_binary_labels_and_abusive_words(shuffling_spark):
    documents = with_conflicting_columns(
        corpus(shuffling_spark, [*map(insulting, range(60)), None])
    )
    documents = documents.withColumn("text", regexp_replace("text", r"w(\d)\d*", "w$1"))
    label_rows = [(doc, int(doc % 4 > 0)) for doc in range(60)] + [
        (1, 0),
        (60, 1),
        (61, None),
    ]
    labels = shuffling_spark.createDataFrame(label_rows, "doc_id long, toxic int")
    expected = [(doc, doc % 4) for doc in range(60)] + [(60, 1), (61, None)]
    assert_same_rows(build_severity_ratings(documents, labels), expected)


def test_small_sample_includes_rare_grade(spark):
    documents = corpus(
        spark, [cluttered(4 * doc + 3 * (doc >= 5)) for doc in range(300)]
    )
    ratings = make_ratings_df(spark, [(doc, 5 * (doc >= 5)) for doc in range(300)])
    assert fit_quality(
        documents, ratings, SampleLimits(documents=4)
    ).grades.tolist() == [0, 5]
    assert (
        fit_quality(documents, ratings, SampleLimits(text_bytes=10)).grades.tolist()
        == []
    )


@pytest.mark.parametrize(
    "given, expected", [([], (None, None, True)), ([(0, 2)], (2, 1, True))]
)
def test_keeps_all_documents_when_trained_on_fewer_than_two_grades(
    spark, given, expected
):
    documents = corpus(spark, ["some words"])
    scored = with_quality(
        documents, fit_quality(documents, make_ratings_df(spark, given))
    )
    assert scored.first()[2:] == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = corpus(spark, [])
    ratings = make_ratings_df(spark, [(0, 0), (1, 1)])
    assert with_quality(empty_df, fit_quality(empty_df, ratings)).collect() == []
    assert with_toxicity(empty_df, fit_toxicity(empty_df, ratings)).collect() == []


def test_predicts_holdout_labels_of_sample_corpus(spark, samples):
    documents, labels = read_tables(spark, f"{samples}/sf0.1", "documents", "labels")
    train_labels = labels.filter("doc_id % 5 > 0")
    test_labels = labels.filter("doc_id % 5 = 0")
    test_df = documents.join(
        test_labels.withColumnRenamed("toxic", "insulting"), "doc_id"
    )
    test_df = with_quality(
        test_df, fit_quality(documents, build_quality_ratings(train_labels))
    )
    test_df = with_toxicity(
        test_df,
        fit_toxicity(documents, build_severity_ratings(documents, train_labels)),
    )
    accuracy_df = test_df.selectExpr(
        "avg(int(kept = (quality = 1)))", "avg(int(toxic = (insulting = 1)))"
    )
    quality_accuracy, toxicity_accuracy = accuracy_df.first()
    assert quality_accuracy > 0.99 and toxicity_accuracy > 0.97


@pytest.mark.parametrize("query", [quality_grades, toxicity_severities])
def test_queries_score_every_document(spark, small_data, query):
    rows = query(spark, small_data).collect()
    assert len({row.doc_id for row in rows}) == len(rows) == 200
    assert {row[-1] for row in rows} == {False, True}

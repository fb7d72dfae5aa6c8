import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from pinmap.llm.mixing import MixtureLevel, MixtureRecipe, allocate_budget, mix_sources
from pinmap.llm.queries import DOMAIN_SOURCES, DOMAIN_WEIGHTS, source_mixture
from tests.llm.corpora import with_conflicting_columns, split_words
from tests.support import assert_same_rows, read_table_rows

LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
]
DOCUMENT_SCHEMA = "doc_id long, text string, domain string, lang string, source string"


def compute_quotas(spark, available, **recipe_kwargs):
    rows = [(path.split("/"), tokens) for path, tokens in available.items()]
    leaves = spark.createDataFrame(rows, "path array<string>, available long")
    allocations = allocate_budget(
        leaves, MixtureRecipe(LEVELS, **recipe_kwargs)
    ).collect()
    quota_by_path = {"/".join(row.path): row.quota for row in allocations}
    return [quota_by_path[path] for path in available]


@pytest.mark.parametrize(
    "available, expected",
    [
        ((9000, 9000, 9000, 9000), (300, 300, 300, 300)),
        ((100, 9000, 9000, 9000), (100, 500, 300, 300)),
        ((100, 200, 9000, 9000), (100, 200, 600, 300)),
        ((100, 200, 250, 9000), (100, 200, 250, 650)),
        ((100, 200, 250, 50), (100, 200, 250, 50)),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, available, expected
):
    leaves = dict(zip(("web/en/a", "web/en/b", "web/de/a", "books/en/a"), available))
    assert compute_quotas(spark, leaves | {"spam/en/a": 9000}, tokens=1200) == [
        *expected,
        0,
    ]


def test_applies_per_source_weights_at_high_cardinality(spark):
    weights = {f"site{index}": 1 + index % 3 for index in range(1500)}
    rows = [([name], 100) for name in (*weights, "unlisted", None)]
    leaves = spark.createDataFrame(rows, "path array<string>, available long")
    recipe = MixtureRecipe(
        [MixtureLevel("source", weights, default_weight=5)], tokens=3010
    )
    actual = {
        row.path[0]: row.quota for row in allocate_budget(leaves, recipe).collect()
    }
    assert actual == weights | {"unlisted": 5, None: 5}


def test_each_leaf_samples_full_epochs_then_shortest_prefix_meeting_quota(spark):
    rng = random.Random(0)
    paths = [("web", "en", "hot")] * 6
    paths += [("web", "de", "a"), ("web", None, None), ("books", "en", "a")]
    rows = [
        (doc_id, "w " * rng.randrange(1, 40), *rng.choice(paths))
        for doc_id in range(3000)
    ]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    recipe = MixtureRecipe(LEVELS, corpus_share=0.9, max_epochs=2.5, seed=11)
    mixture = mix_sources(documents, recipe)
    sort_key_cols = (
        xxhash64(lit(11).cast("long"), lit(epoch), "doc_id") for epoch in range(3)
    )
    sort_keys = dict(documents.select("doc_id", array(*sort_key_cols)).collect())
    expected = []
    for path, _, remaining_quota in mixture.budgets.collect():
        leaf_rows = [row for row in rows if list(row[2:]) == path]
        for epoch in range(3):
            for doc_id, text, *_ in sorted(
                leaf_rows, key=lambda row: sort_keys[row[0]][epoch]
            ):
                if remaining_quota > 0:
                    expected.append((doc_id, epoch))
                    remaining_quota -= len(split_words(text))
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert_same_rows(mixture.documents.select("doc_id", "epoch"), expected)
    reseeded = mix_sources(documents, replace(recipe, seed=12)).documents
    assert set(map(tuple, reseeded.select("doc_id", "epoch").collect())) != set(
        expected
    )


def test_edge_case_rows_are_sampled_if_they_have_tokens(shuffling_spark):
    texts = [
        (0, None),
        (1, " \n"),
        (2, "a b"),
        (2, "a b"),
        (None, "c"),
        (3, "long " * 200_000),
    ]
    rows = [(*pair, None, None, None) for pair in texts] + [(4, "d", "spam", "en", "a")]
    documents = with_conflicting_columns(
        shuffling_spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    )
    recipe = MixtureRecipe(LEVELS, tokens=10**12, max_epochs=2)
    sampled = mix_sources(documents.withColumn("epoch", lit("old")), recipe).documents
    assert sampled.columns == [*documents.columns, "epoch"]
    expected = [
        (doc_id, "mine", epoch) for doc_id in (2, 2, None, 3) for epoch in (0, 1)
    ]
    assert_same_rows(sampled.select("doc_id", "path", "epoch"), expected)


def test_uses_precomputed_token_counts(spark):
    rows = [(doc_id, "w", "web", "en", "a") for doc_id in range(100)]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumn(
        "n_tokens", lit(10)
    )
    recipe = MixtureRecipe(LEVELS, tokens=250, token_count="n_tokens")
    assert mix_sources(documents, recipe).documents.count() == 25


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            spark.createDataFrame([], DOCUMENT_SCHEMA), MixtureRecipe(LEVELS)
        ).documents.collect()
        == []
    )


def test_sample_corpus_mixture_matches_domain_weights(spark, medium_data):
    word_counts = {
        r["doc_id"]: len(split_words(r["text"]))
        for r in read_table_rows(medium_data, "documents")
    }
    domain_by_source = {
        source: domain
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    }
    tokens_by_domain = Counter()
    for row in source_mixture(spark, medium_data).collect():
        tokens_by_domain[domain_by_source.get(row.source, "web")] += word_counts[
            row.doc_id
        ]
    shares = {
        domain: tokens / tokens_by_domain.total()
        for domain, tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=0.03)
    assert 0.8 <= tokens_by_domain.total() / sum(word_counts.values()) < 0.9

import random

import pytest
from pyspark.sql.functions import col, when

from pinmap.llm.urls import ALLOW, BLOCK, UrlRule, entropy, fit_url_model, classify_urls
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, get_query_plan

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "example.org", "/es/ok"),
    UrlRule(ALLOW, "a.example.org", "/e"),
]


def invented_url(number):
    """Return a synthetic URL and a label that is true if it follows one of three blocked patterns."""
    rng, category = random.Random(number), number % 9
    name = rng.choice(["news", "library", "garden", "recipes", "travel-notes"])
    host = f"{rng.getrandbits(60):x}" if category == 0 else name
    suffix = "invalid" if category == 1 else rng.choice(["example", "test"])
    query = "&".join(f"p{n}=a" for n in range(rng.randrange(2) + 5 * (category == 2)))
    return (
        f"https://{host}.{suffix}/{'a/' * rng.randrange(4)}{number}?{query}",
        category < 3,
    )


def make_labelled_urls_df(spark, rows):
    return spark.createDataFrame(list(rows), "url string, blocked boolean")


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(invented_url, range(1500)), (None, True), ("https://a.test/", None)]
    return fit_url_model(
        with_conflicting_columns(make_labelled_urls_df(spark, rows)),
        max_rows=600,
        trees=6,
    )


def test_classifies_unseen_urls_without_python_udfs_or_shuffle(spark, model, capsys):
    classified_df = classify_urls(
        make_labelled_urls_df(spark, map(invented_url, range(5000, 6000))), model
    )
    rows = classified_df.collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in rows) >= 990
    assert sum(abs(row.block_probability - row.blocked) for row in rows) < 100
    plan = get_query_plan(classified_df, capsys)
    assert not any(
        keyword in plan for keyword in ("EvalPython", "UDF", "hashpartitioning")
    )


def test_longest_matching_rule_applies_and_malformed_urls_parse_as_empty(spark, model):
    long_path = "/" + "é1" * 100_000
    cases = [
        (
            "HTTP://M.Example.ORG/es/1?x=/y#z",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/es/okay",
            "example.org",
            "/es/okay",
            "example.org/es/ok",
            ALLOW,
        ),
        ("http://a.example.org/es/", "a.example.org", "/es/", "example.org/es/", BLOCK),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", ALLOW),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("x?://É.org/a://b\n", "É.org", "/a://b\n", "org/", ALLOW),
        (f"http://org{long_path}", "org", long_path, "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
        *[
            (url, "", "", None, None)
            for url in (None, None, "", "example.org/es/", "://")
        ],
    ]
    urls_df = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string")
    )
    classified_df = classify_urls(urls_df, model, RULES)
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", rule_verdict), cases
    )
    assert all(
        row.verdict in (ALLOW, BLOCK) and row.row == "mine"
        for row in classified_df.collect()
    )


def test_blocklist_table_matches_brute_force_reference(either_spark):
    rng = random.Random(0)

    def random_host_path(max_labels, max_path_chars):
        host = ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(0, max_path_chars)))

    def apply_rules(host, path):
        matches = (
            r
            for r in rules
            if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])
        )
        _, verdict, rule = max(
            ((len(h + p), v, h + p) for v, h, p in matches), default=[None] * 3
        )
        return host, path, rule, verdict

    rules = [(rng.choice([ALLOW, BLOCK]), *random_host_path(3, 3)) for _ in range(60)]
    rules += [(BLOCK, "forum.test", f"/user/{number}") for number in range(5000)]
    rules += [(ALLOW, "forum.test", "/user/7"), (ALLOW, "test", "/")]
    host_paths = [random_host_path(5, 5) for _ in range(300)] + [
        ("", ""),
        ("a", ""),
        ("odd.example", "/"),
    ]
    host_paths += [
        ("m.forum.test", path) for path in ("/user/7", "/user/71234", "/about")
    ] * 2
    invalid_rules = [
        (ALLOW, "test", None),
        (BLOCK, None, "/"),
        ("maybe", "example", "/"),
        (None, "a", "/"),
    ]
    rules_df = either_spark.createDataFrame(
        rules[:-1] + invalid_rules, ["verdict", "host", "path"]
    )
    urls_df = either_spark.createDataFrame(
        [(f"http://{h}{p}",) for h, p in host_paths], "url string"
    )
    constant_model = fit_url_model(make_labelled_urls_df(either_spark, []))
    classified_df = classify_urls(
        with_conflicting_columns(urls_df), constant_model, rules_df
    )
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    assert_same_rows(
        classified_df.select("host", "path", "rule", rule_verdict),
        [apply_rules(*p) for p in host_paths],
    )
    assert {
        row.rule
        for row in classify_urls(urls_df, constant_model, rules_df.limit(0)).collect()
    } == {None}


def test_entropy_is_in_bits_per_character(spark):
    texts = spark.createDataFrame(
        [("",), ("aaa",), ("abab",), ("aaé😀",)], "text string"
    )
    assert [row[0] for row in texts.select(entropy(texts.text)).collect()] == [
        0,
        0,
        1,
        1.5,
    ]


@pytest.mark.parametrize(
    "rows, verdict", [([], ALLOW), ([("https://a.test/", True)], BLOCK)]
)
def test_fits_constant_model_with_fewer_than_two_classes(spark, rows, verdict):
    constant_model = fit_url_model(make_labelled_urls_df(spark, rows))
    assert (
        classify_urls(make_labelled_urls_df(spark, [invented_url(0)]), constant_model)
        .first()
        .verdict
        == verdict
    )
    assert (
        classify_urls(make_labelled_urls_df(spark, []), constant_model, RULES).collect()
        == []
    )

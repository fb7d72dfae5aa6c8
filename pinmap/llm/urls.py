"""Classify URLs using site rules, falling back to gradient-boosted trees on lexical features.

All rows stay in the JVM. The trees are trained with MLlib and compiled to CASE expressions, so
scoring runs in the scan's generated code. Small rule sets are inlined; large blocklists are joined.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract,
    replace,
    sequence,
    size,
    struct,
    substring,
    substring_index,
    translate,
    try_divide,
    when,
)

from pinmap.functions.columns import quoted
from pinmap.operators.joins import lookup_join
from pinmap.operators.ranking import hash_sample
from pinmap.sources.scratch import (
    Measured,
    compact_partitions,
    materialize,
    materialize_with_stats,
)

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Pseudo-count used to smooth each suffix's block rate toward the global rate.
PRIOR_URLS = 20
SUFFIX_STATISTICS = ("suffix_share", "suffix_block_rate")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching `path` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """SQL tree expressions that sum to the log-odds of blocking, plus host suffix statistics."""

    trees: Sequence[str]
    suffixes: Measured
    block_rate: float


def fit_url_model(
    labelled_df: DataFrame, max_rows: int = 50_000, trees: int = 16, max_depth: int = 4
) -> UrlModel:
    """Train a classifier on `url` and its `blocked` label, ignoring nulls and duplicate rows.

    Suffix statistics use all rows. The trees train on a stratified sample of at most `max_rows`,
    up to half from each class, weighted by inverse sampling rate. With fewer than two classes,
    no trees are trained: the model predicts the only class, or allows all URLs if there is none.
    """
    train_df = labelled_df.select("url", col("blocked").cast("boolean")).dropna()
    train_df = materialize(compact_partitions(train_df.distinct())).withColumns(
        _parse_url_parts(col("url"))
    )
    counts = train_df.groupBy("suffix").agg(
        count("*").alias("n"), count_if("blocked").alias("b")
    )
    counts = materialize_with_stats(
        compact_partitions(counts), urls=F.sum("n"), blocked=F.sum("b")
    )
    n_urls, n_blocked = (counts.statistics[name] or 0 for name in ("urls", "blocked"))
    block_rate = n_blocked / max(n_urls, 1)
    smoothed_rate = (col("b") + PRIOR_URLS * block_rate) / (col("n") + PRIOR_URLS)
    stats_df = counts.frame.select("suffix", col("n") / max(n_urls, 1), smoothed_rate)
    base_model = UrlModel(
        [], counts.reshaped(stats_df.toDF("suffix", *SUFFIX_STATISTICS)), block_rate
    )
    if n_blocked in (0, n_urls):
        return base_model

    def sample_class(label: bool, class_size: int) -> DataFrame:
        sample_size = min(class_size, max(1, max_rows // 2))
        class_df = hash_sample(
            train_df.filter(col("blocked") == label), "url", class_size, sample_size
        )
        return class_df.withColumns(
            {"label": lit(float(label)), "weight": lit(class_size / sample_size)}
        )

    sample_df = _with_features(
        sample_class(True, n_blocked).union(sample_class(False, n_urls - n_blocked)),
        base_model,
    )
    feature_names = [*_lexical_features(), *SUFFIX_STATISTICS]
    sample_df = materialize(sample_df.select("label", "weight", *feature_names))
    assembled_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(sample_df)
    classifier = GBTClassifier(
        weightCol="weight", maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0
    )
    return UrlModel(
        _compile_trees_to_sql(classifier.fit(assembled_df), feature_names),
        base_model.suffixes,
        block_rate,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] | DataFrame = (),
    min_probability: float = 0.5,
) -> DataFrame:
    """Add or replace `host`, `path`, `rule`, `verdict` and `block_probability` for each `url`.

    The host follows the first `://`, with ASCII letters lowercased, and the path ends at `?` or
    `#`. Both are empty if the URL is null or lacks `://`. The longest matching rule applies, with
    block rules winning ties. If no rule matches, a URL is blocked when the predicted probability
    is at least `min_probability`. Rows are classified independently; empty input returns no rows.

    For more than a few dozen rules, pass a DataFrame of any size with `verdict`, `host` and `path`.
    Null paths default to `/`, and rules with a null host or an unknown verdict are ignored.
    """
    apply_rules = (
        _with_joined_rule if isinstance(rules, DataFrame) else _with_compiled_rule
    )
    df = pages.select(struct(*map(quoted, pages.columns)).alias("row"), "url")
    df = _with_features(
        apply_rules(df.withColumns(_parse_url_parts(col("url"))), rules), model
    )
    # Use one column per tree to keep the generated methods small enough for the JVM to compile.
    tree_scores = {
        f"tree_{index}": expr(tree) for index, tree in enumerate(model.trees)
    }
    allow_odds = exp(-sum(map(col, tree_scores), lit(0.0)))
    probability = 1 / (1 + allow_odds) if tree_scores else lit(model.block_rate)
    prediction = when(probability >= min_probability, BLOCK).otherwise(ALLOW)
    added_cols = {name: col(name) for name in ("host", "path", "rule")}
    added_cols |= {
        "verdict": coalesce("ruling", prediction),
        "block_probability": probability,
    }
    passthrough_cols = {
        name: col("row")[name]
        for name in pages.columns
        if name.lower() not in added_cols
    }
    return df.withColumns(tree_scores).select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | added_cols).items()
        )
    )


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy of `text` in bits, or 0 for an empty string."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - try_divide(length(replace(text, character)), length(text))
        return acc - coalesce(probability * log2(probability), lit(0.0))

    return aggregate(array_distinct(F.split(text, "")), lit(0.0), add_term)


def _parse_url_parts(url: Column) -> dict[str, Column]:
    url = coalesce(url.cast("string"), lit(""))
    host, path, query = (
        regexp_extract(url, URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    suffix = substring_index(host, ".", -1)
    return {"url": url, "host": host, "path": path, "query": query, "suffix": suffix}


def _with_compiled_rule(parts: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest matching `rule` and its `ruling` using CASE expressions over all rules."""
    rule_name = verdict = lit(None).cast("string")
    for rule in sorted(
        rules, key=lambda rule: (len(str(rule)), rule.verdict, str(rule))
    ):
        is_match = rule.fits(col("host"), col("path"))
        rule_name = when(is_match, str(rule)).otherwise(rule_name)
        verdict = when(is_match, rule.verdict).otherwise(verdict)
    return parts.withColumns({"rule": rule_name, "ruling": verdict})


def _with_joined_rule(parts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching `rule` and its `ruling` by joining against the rules table.

    Join keys pair each host suffix with the path truncated to each prefix length in that site's
    rules. Lookups therefore scale with a site's distinct prefix lengths, not its rule count.
    """

    def count_host_labels(host_col: str) -> Column:
        return size(F.split(host_col, r"\."))

    normalized_rules = rules.selectExpr(
        "verdict", "host AS site", "coalesce(path, '/') AS prefix"
    ).dropna()
    grouped_rules = normalized_rules.filter(col("verdict").isin(ALLOW, BLOCK)).groupBy(
        "site", "prefix"
    )
    deduped_rules = compact_partitions(
        grouped_rules.agg(F.max("verdict").alias("ruling"))
    )
    rule_lookup = materialize_with_stats(
        deduped_rules,
        depth=F.max(count_host_labels("site")),
        reach=F.max(length("prefix")),
    )
    prefix_lengths_df = rule_lookup.frame.selectExpr(
        "site", "length(prefix) AS length"
    ).distinct()
    parts = parts.withColumn(
        "stem", substring("path", 1, rule_lookup.statistics["reach"] or 0)
    )
    depths = sequence(
        lit(1),
        least(count_host_labels("host"), lit(rule_lookup.statistics["depth"] or 1)),
    )
    sites_df = (
        parts.select("host", "stem").distinct().withColumn("depth", explode(depths))
    )
    sites_df = sites_df.withColumn("site", expr("substring_index(host, '.', -depth)"))
    candidates_df = lookup_join(sites_df, prefix_lengths_df, ["site"]).withColumn(
        "prefix", left("stem", "length")
    )
    matches_df = lookup_join(candidates_df, rule_lookup, ["site", "prefix"]).selectExpr(
        "*", "site || prefix AS rule"
    )
    longest_match = F.max(struct(length("rule"), "ruling", "rule"))
    best_matches_df = matches_df.groupBy("host", "stem").agg(
        *(longest_match[name].alias(name) for name in ("rule", "ruling"))
    )
    return lookup_join(parts, best_matches_df, ["host", "stem"], "left")


def _lexical_features() -> dict[str, Column]:
    def count_chars(part: str, characters: str) -> Column:
        return length(part) - length(translate(part, characters, ""))

    def char_ratio(part: str, characters: str) -> Column:
        return count_chars(part, characters) / greatest(length(part), lit(1))

    has_query = (col("query") != "").cast("int")
    return {
        **{
            f"{part}_length": length(part)
            for part in ("url", "host", "path", "query", "suffix")
        },
        "host_depth": count_chars("host", "."),
        "path_depth": count_chars("path", "/"),
        "url_digit_ratio": char_ratio("url", "0123456789"),
        "host_digit_ratio": char_ratio("host", "0123456789"),
        "host_vowel_ratio": char_ratio("host", "aeiou"),
        "host_hyphens": count_chars("host", "-"),
        "url_entropy": entropy(col("url")),
        "host_entropy": entropy(col("host")),
        "parameters": count_chars("query", "&;") + has_query,
        "escapes": count_chars("url", "%"),
        "extension_length": length(regexp_extract("path", r"\.(\w{1,8})$", 1)),
    }


def _with_features(parts: DataFrame, model: UrlModel) -> DataFrame:
    suffix_defaults = dict(zip(SUFFIX_STATISTICS, (0.0, model.block_rate)))
    joined_df = lookup_join(parts, model.suffixes, ["suffix"], "left").fillna(
        suffix_defaults
    )
    return joined_df.withColumns(_lexical_features())


def _compile_trees_to_sql(
    model: GBTClassificationModel, feature_names: Sequence[str]
) -> list[str]:
    """Compile each tree to a CASE expression, doubling MLlib's margin to get log-odds."""

    def compile_subtree(lines: Iterator[str], scale: float) -> str:
        line = next(lines).strip()
        if not (split := re.fullmatch(r"If \(feature (\d+) <= (.+)\)", line)):
            return f"{scale * float(line.removeprefix('Predict: '))!r}D"
        left_sql = compile_subtree(lines, scale)
        _ = next(lines)
        right_sql = compile_subtree(lines, scale)
        return f"CASE WHEN {feature_names[int(split[1])]} <= {split[2]}D THEN {left_sql} ELSE {right_sql} END"

    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return [
        compile_subtree(lines, 2 * weight)
        for lines, weight in zip(tree_dumps, model.treeWeights)
    ]

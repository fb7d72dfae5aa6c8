"""Sample a corpus to target mixture weights by allocating a token budget over a hierarchy."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from pinmap.functions.columns import ColumnOrName, column, quoted
from pinmap.llm.words import WORD_PATTERN
from pinmap.operators.joins import lookup_join
from pinmap.sources.scratch import (
    compact_partitions,
    materialize,
    materialize_with_stats,
)

DOCUMENTS_PER_BUCKET = 256
MAX_BUCKET_BITS = 20


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that names each node, and the sibling weights."""

    value: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self):
        if not all(
            isfinite(w) and w >= 0
            for w in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, name: Column) -> Column:
        position = array_position(lit(list(self.weights)).cast("array<string>"), name)
        weights = lit([float(w) for w in (self.default_weight, *self.weights.values())])
        return weights[coalesce(position, lit(0))]


@dataclass(frozen=True)
class MixtureRecipe:
    """Hierarchy levels from the root down (e.g. domain, language, source) and a token budget.

    The budget is `tokens` if set, otherwise `corpus_share` of the corpus tokens. No leaf is read
    more than `max_epochs` times. `token_count` is each document's token count and defaults to its
    word count.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0
    token_count: ColumnOrName | None = None

    def __post_init__(self):
        if (
            not self.levels
            or min(self.tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError(
                "a recipe needs a level, and its amounts cannot be negative"
            )


@dataclass(frozen=True)
class Mixture:
    """The sampled `documents`, and `budgets` with each leaf's `path`, `available` and `quota`."""

    documents: DataFrame
    budgets: DataFrame


def mix_sources(documents: DataFrame, recipe: MixtureRecipe) -> Mixture:
    """Sample documents so that each node's token count follows the recipe's weights.

    Budget that a node cannot use is redistributed to its siblings by weight; only what they cannot
    use goes to its parent's siblings. Each leaf then contributes full epochs of its documents, plus
    the shortest prefix of one more epoch, shuffled by the seed, that meets its quota. A row appears
    once per epoch in which it is sampled, and the `epoch` column is added or replaced.

    Null and unlisted names get the level's default weight. Documents without tokens, including
    null texts, are never sampled. Rows with a null id are shuffled by their text. Duplicate rows
    all count and are sampled together. A budget above the available tokens selects everything, and
    empty input produces empty output. The result depends on the seed, not on the partitioning or
    row order.
    """
    path = array(*(column(level.value).cast("string") for level in recipe.levels))
    doc_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    if recipe.token_count is None:
        token_count = regexp_count("text", lit(WORD_PATTERN)).cast("long")
        eligible_docs = documents.filter(col("text").rlike(WORD_PATTERN))
    else:
        token_count = column(recipe.token_count).cast("long")
        eligible_docs = documents.filter(token_count > 0)
    doc_sizes = materialize_with_stats(
        eligible_docs.select(path, doc_key, token_count).toDF("path", "id", "tokens")
    )
    leaves = doc_sizes.frame.groupBy("path").agg(F.sum("tokens").alias("available"))
    budgets = materialize(
        compact_partitions(
            allocate_budget(materialize(compact_partitions(leaves)), recipe)
        )
    )
    cutoffs = _compute_cutoffs(doc_sizes.frame, doc_sizes.rows, budgets, recipe.seed)

    row_struct = struct(*map(quoted, documents.columns)).alias("row")
    rows = eligible_docs.select(row_struct, path.alias("path"), doc_key.alias("id"))
    in_prefix = coalesce(_sampling_key(recipe.seed) <= col("cutoff"), lit(False))
    num_copies = col("epochs") + in_prefix.cast("int")
    sampled = lookup_join(rows, cutoffs, ["path"]).filter(num_copies > 0)
    epoch = explode(sequence(lit(0), num_copies - 1)).alias("epoch")
    output_columns = (
        col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() != "epoch"
    )
    return Mixture(sampled.select(*output_columns, epoch), budgets)


def allocate_budget(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Add a token `quota` to each leaf, given its `path` of names and its `available` tokens.

    Uses weighted water-filling: each sibling gets its weight times a common fill level, capped at
    its capacity. With siblings sorted by capacity / weight, each yields a candidate level by
    assuming that all preceding siblings are saturated. The fill level is the largest candidate.
    """
    weights = [level.weight_of(col("path")[i]) for i, level in enumerate(recipe.levels)]
    has_positive_weights = array_min(array(*weights)) > 0
    capacity = F.sum(col("available") * float(recipe.max_epochs)).alias("capacity")
    total_budget = (
        F.sum("available") * recipe.corpus_share
        if recipe.tokens is None
        else recipe.tokens
    )
    root = F.slice("path", 1, 0).alias("parent")
    budgets = leaves.groupBy(root).agg(lit(total_budget).cast("double").alias("budget"))
    sibling_window = Window.partitionBy("parent")
    ascending_window = sibling_window.orderBy(col("capacity") / col("weight"), "node")
    preceding_window = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    descending_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("node")
    )
    remaining_budget = col("budget") - coalesce(
        F.sum("capacity").over(preceding_window), lit(0)
    )
    fill_level = remaining_budget / F.sum("weight").over(descending_window)
    allocation = least("capacity", col("weight") * F.max("height").over(sibling_window))
    for depth, weight in enumerate(weights):
        keys = F.slice("path", 1, depth), F.slice("path", 1, depth + 1), weight
        nodes = leaves.filter(has_positive_weights).groupBy(*keys).agg(capacity)
        nodes = nodes.toDF("parent", "node", "weight", "capacity").join(
            budgets, "parent"
        )
        budgets = (
            nodes.withColumn("height", fill_level)
            .select("node", allocation)
            .toDF("parent", "budget")
        )
    quotas = budgets.select(col("parent").alias("path"), F.round("budget").cast("long"))
    return leaves.join(quotas.toDF("path", "quota"), "path", "left").fillna(
        0, ["quota"]
    )


def _sampling_key(seed: int) -> Column:
    """Return the hash that orders documents in the partial epoch after a leaf's full `epochs`."""
    return xxhash64(lit(seed).cast("long"), "epochs", "id")


def _compute_cutoffs(
    doc_sizes: DataFrame, num_rows: int, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's full `epochs` and the sampling key `cutoff` of its partial epoch, if any.

    Tokens are summed in buckets by the key's leading bits, and only the bucket where the quota is
    reached is sorted. This avoids skew: a leaf with a third of the corpus never lands in one task.
    """
    epoch_plans = budgets.selectExpr(
        "path", "int(quota div available) AS epochs", "quota % available AS owed"
    )
    bucket_bits = min(
        (num_rows // DOCUMENTS_PER_BUCKET + 1).bit_length(), MAX_BUCKET_BITS
    )
    keyed_docs = lookup_join(
        doc_sizes, epoch_plans.filter("owed > 0"), ["path"]
    ).withColumn("place", _sampling_key(seed))
    keyed_docs = keyed_docs.withColumn("bucket", shiftright("place", 64 - bucket_bits))
    boundary_buckets = _find_quota_boundary(keyed_docs, "bucket")
    boundary_docs = lookup_join(
        keyed_docs.drop("owed"), boundary_buckets, ["path", "bucket"]
    )
    cutoffs = _find_quota_boundary(boundary_docs, "place").selectExpr(
        "path", "place AS cutoff"
    )
    return epoch_plans.join(cutoffs, "path", "left").drop("owed")


def _find_quota_boundary(df: DataFrame, order_column: str) -> DataFrame:
    """Find the `order_column` value at which each leaf's cumulative token count reaches `owed`.

    The returned `owed` is the quota remaining after all preceding values.
    """
    totals = df.groupBy("path", "owed", order_column).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_column)
    ) - col("tokens")
    remaining = totals.withColumn("owed", col("owed") - preceding_tokens)
    return remaining.filter("owed > 0 AND owed <= tokens").drop("tokens")

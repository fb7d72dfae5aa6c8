"""Labels, train/test splits, tokenisation and feature hashing for the offense text.

Offense texts are highly repetitive, so incidents are aggregated into `examples`: one row per
distinct combination of texts and label, with the incident count as `weight`. Models train on this
small table, so incidents are scanned once regardless of the iteration count or grid size.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, Tokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    unwrap_udt,
    when,
    xxhash64,
)

from pinmap.analysis.records import is_arrest, is_labelled
from pinmap.functions.columns import ColumnOrName, evaluate_once
from pinmap.functions.text import tokens
from pinmap.operators.joins import lookup_join

TEXT_COLUMNS = ("primary_type", "description")
DEFAULT_NUM_FEATURES = 1000
TEST_FRACTION = 0.2
SPLIT_BUCKETS = 1_000_000


def filter_labelled(incidents: DataFrame) -> DataFrame:
    """Return incidents with a valid label, casting `arrest` to string."""
    return incidents.filter(is_labelled()).withColumn(
        "arrest", col("arrest").cast("string")
    )


def build_weighted_examples(df: DataFrame, *extra_keys: ColumnOrName) -> DataFrame:
    """Group by the text columns, label and `extra_keys`, with the row count as `weight`."""
    return df.groupBy(*TEXT_COLUMNS, "arrest", *extra_keys).agg(
        count("*").alias("weight")
    )


def is_held_out(
    seed: int, fraction: float = TEST_FRACTION, purpose: str = "test"
) -> Column:
    """Flag holdout rows by a seeded hash of `incident_id`, so duplicates stay in the same split.

    `purpose` salts the hash, making splits for different purposes independent.
    """
    bucket = pmod(xxhash64(lit(f"{purpose}:{seed}"), "incident_id"), lit(SPLIT_BUCKETS))
    return bucket < fraction * SPLIT_BUCKETS


def is_fixed_holdout() -> Column:
    """Flag every fifth id, giving reproducible training and holdout sets for comparing models."""
    return col("incident_id") % 5 == 0


def split_incidents(incidents: DataFrame, seed: int) -> DataFrame:
    """Return each labelled incident with its row count and `side` (`train` or `test`)."""
    counts = (
        filter_labelled(incidents)
        .groupBy("incident_id", "arrest")
        .agg(expr("count(*) row_count"))
    )
    return counts.withColumn("side", when(is_held_out(seed), "test").otherwise("train"))


def label_index(incidents: DataFrame) -> DataFrame:
    """Count each `arrest` value and index valid ones from 0 by descending frequency, then name."""
    counts = incidents.groupBy("arrest").agg(count("*").alias("row_count"))
    flagged = counts.withColumn("is_valid", coalesce(is_labelled(), lit(False)))
    # Give each invalid value its own window partition to avoid skew when there are many of them.
    window = Window.partitionBy("is_valid", when(~col("is_valid"), col("arrest")))
    rank = row_number().over(window.orderBy(desc("row_count"), "arrest"))
    return flagged.withColumn("label", when(col("is_valid"), rank - 1.0))


def token_counts(incidents: DataFrame) -> DataFrame:
    """Return occurrence, row and arrest counts for each token in each text column."""
    texts = (
        incidents.unpivot("arrest", list(TEXT_COLUMNS), "source_column", "text")
        .groupBy("source_column", "text")
        .agg(count("*").alias("rows"), count_if(is_arrest()).alias("arrests"))
        .withColumn("tokens", evaluate_once(sort_array(tokens("text"))))
    )
    return (
        texts.selectExpr("*", "posexplode(tokens) AS (place, token)")
        .selectExpr("*", "token <=> get(tokens, place - 1) AS again")
        .groupBy("source_column", "token")
        .agg(
            F.sum("rows").alias("occurrence_count"),
            expr("sum(IF(again, 0, rows)) AS row_count"),
            expr("sum(IF(again, 0, arrests)) AS arrest_count"),
        )
    )


def with_text_inputs(df: DataFrame) -> DataFrame:
    """Add the `hashing_stages` inputs. Nulls become empty strings, as `Tokenizer` rejects them."""
    return df.withColumns(
        {f"{name}_text": coalesce(name, lit("")) for name in TEXT_COLUMNS}
    )


def hashing_stages(
    num_features: Sequence[int] = (DEFAULT_NUM_FEATURES, DEFAULT_NUM_FEATURES)
) -> list[Transformer]:
    """Build stages that tokenise and hash each text column separately, then assemble the vectors."""
    tokenizers = [
        Tokenizer(inputCol=f"{name}_text", outputCol=f"{name}_tokens")
        for name in TEXT_COLUMNS
    ]
    hashers = [
        HashingTF(
            inputCol=f"{name}_tokens", outputCol=f"{name}_counts", numFeatures=size
        )
        for name, size in zip(TEXT_COLUMNS, num_features, strict=True)
    ]
    count_cols = [hasher.getOutputCol() for hasher in hashers]
    return [
        *tokenizers,
        *hashers,
        VectorAssembler(inputCols=count_cols, outputCol="features"),
    ]


def join_on_texts(df: DataFrame, per_text: DataFrame, *extra_keys: str) -> DataFrame:
    """Null-safe join to `per_text`, a lookup table keyed by the text columns and `extra_keys`."""
    join_key = struct(*TEXT_COLUMNS, *extra_keys).alias("_texts")
    lookup = per_text.select("*", join_key).drop(*TEXT_COLUMNS, *extra_keys)
    return lookup_join(df.select("*", join_key), lookup, ["_texts"]).drop("_texts")


def hashed_term_counts(incidents: DataFrame) -> DataFrame:
    """Return each labelled incident's non-zero features as rows of `slot` and `term_count`."""
    labelled = filter_labelled(incidents).select("incident_id", *TEXT_COLUMNS)
    texts = with_text_inputs(labelled.select(*TEXT_COLUMNS).distinct())
    vectors = PipelineModel(hashing_stages()).transform(texts)
    # Dense vectors have no indices, so fall back to the array position.
    entries_sql = """transform(vector.values, (count, place) ->
        named_struct('slot', coalesce(vector.indices[place], place), 'term_count', int(count)))"""
    per_text = vectors.withColumn("vector", unwrap_udt("features")).selectExpr(
        *TEXT_COLUMNS,
        f"filter({entries_sql}, entry -> entry.term_count > 0) AS entries",
    )
    return join_on_texts(labelled.distinct(), per_text).select(
        "incident_id", inline("entries")
    )

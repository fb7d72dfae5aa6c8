"""Vocabulary of post keywords, split into frequency tiers by lookup strategy.

- Common keywords are the most frequent ones that fit in `COMMON_BYTES`. Each has an index
  (`place`), so tasks can look up their weights in an array without shuffling the posts.
- Rare keywords are all others that appear in multiple posts. They are looked up with a join.
- Singleton keywords appear in one post and carry no signal for others. They only add to its length.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    arrow_udf,
    coalesce,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from pinmap.operators.ranking import with_running_totals
from pinmap.sources.scratch import (
    WORD_BYTES,
    compact_partitions,
    materialize,
    materialize_with_stats,
)

COMMON_BYTES = 24 << 20
IS_RARE = "place IS NULL AND posts > 1"


@dataclass(frozen=True)
class Vocabulary:
    """Each `keyword`'s `posts` count, post-length-normalised `weight`, and index `place` if common."""

    table: DataFrame
    common: Broadcast
    has_rare: bool

    @classmethod
    def of(cls, posts: DataFrame, weights_per_keyword: int) -> "Vocabulary":
        """Build a vocabulary from deduplicated `keywords` arrays, sized for `weights_per_keyword`."""
        exploded = posts.selectExpr(
            "1 / size(keywords) AS weight", "explode(keywords) AS keyword"
        )
        aggs = count("*").alias("posts"), F.sum("weight").alias("weight")
        counts = materialize(exploded.groupBy("keyword").agg(*aggs))
        entry_bytes = octet_length("keyword") + weights_per_keyword * WORD_BYTES
        ranked = with_running_totals(
            counts, [desc("posts"), "keyword"], rank=lit(1), bytes=entry_bytes
        )
        index_sql = (
            f"IF(posts > 1 AND bytes <= {COMMON_BYTES}, int(rank - 1), NULL) AS place"
        )
        table = materialize_with_stats(
            ranked.selectExpr(*counts.columns, index_sql), rare=count_if(expr(IS_RARE))
        )
        common_table = (
            table.frame.filter("place IS NOT NULL").select("place", "keyword").toArrow()
        )
        keywords = common_table.sort_by("place")["keyword"].combine_chunks()
        broadcast_keywords = posts.sparkSession.sparkContext.broadcast(keywords)
        return cls(table.frame, broadcast_keywords, table.statistics["rare"] > 0)

    def encode(self, posts: DataFrame) -> DataFrame:
        """Encode rows with `post_id` and `keywords`, and materialize them for repeated scans.

        Each distinct row gets an id (`post`), duplicate count (`repeats`), keyword count (`length`),
        `common` keyword indices and `rare` keywords. Other columns are preserved.
        """
        common_keywords = self.common

        @arrow_udf("array<int>")
        def lookup_indices(keywords: pa.Array) -> pa.Array:
            indices = pc.index_in(keywords.values, common_keywords.value)
            return pa.ListArray.from_arrays(keywords.offsets, indices)

        deduplicated = posts.groupBy(posts.columns).agg(count("*").alias("repeats"))
        indexed = deduplicated.withColumn(
            "places", lookup_indices("keywords")
        ).selectExpr(
            "* EXCEPT (post_id, keywords, places)",
            "size(keywords) AS length",
            "array_compact(places) AS common",
            f"filter(keywords, (keyword, n) -> {self.has_rare} AND places[n] IS NULL) AS rare",
        )
        encoded = materialize(
            compact_partitions(indexed).withColumn(
                "post", monotonically_increasing_id()
            )
        )
        if not self.has_rare:
            return encoded
        # Separating rare keywords from singletons requires a join with the vocabulary table.
        candidates = encoded.filter("size(rare) > 0")
        exploded = candidates.select("post", explode("rare").alias("keyword"))
        exploded = exploded.join(
            self.table.filter(IS_RARE).hint("merge"), "keyword", "semi"
        )
        rare_by_post = exploded.groupBy("post").agg(array_agg("keyword").alias("rare"))
        resolved = candidates.drop("rare").join(
            rare_by_post.hint("merge"), "post", "left"
        )
        resolved = materialize(
            compact_partitions(resolved.withColumn("rare", coalesce("rare", array())))
        )
        return encoded.filter("size(rare) = 0").unionByName(resolved)

"""Topic modelling of post keywords, and topic distributions per county.

Posts have too few keywords to mix topics as LDA assumes, so the model is a mixture of unigrams
(Nigam et al., 2000): one topic per post, fitted by expectation-maximisation (EM). It is stored as
a table with one row per keyword. Each iteration computes every post's topic responsibilities and
sums them per keyword. Both steps run map-side for common keywords, so an iteration shuffles only
their partial sums and the posts that contain a rare keyword (see `vocabulary`).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, explode, expr, lit

from pinmap.functions.text import distinct_keywords
from pinmap.ml.vocabulary import IS_RARE, Vocabulary
from pinmap.operators.joins import spread
from pinmap.operators.ranking import top_k
from pinmap.operators.spatial_join import spatial_join
from pinmap.sources.scratch import materialize

# A keyword's topic distribution gets 50% weight when it appears in this many other posts. Without
# smoothing, rare keywords would lock their posts into their randomly initialised topics.
SMOOTHING_POSTS = 4
LABEL_KEYWORDS = 8


@dataclass(frozen=True)
class TopicModel:
    """Topic model storing each `keyword`'s `posts` count and expected count per topic (`topic_<n>`).

    `totals` holds each topic's expected number of `posts` and of keyword occurrences (`keywords`).
    """

    table: DataFrame
    totals: dict[str, list[float]]
    topics: list[str]
    vocabulary: Vocabulary

    @classmethod
    def at_random(
        cls, vocabulary: Vocabulary, topics: list[str], seed: int
    ) -> "TopicModel":
        """Initialise each keyword's topic distribution from a seeded hash of its text."""
        draws = (
            f"-ln((pmod(xxhash64({seed}, '{t}', keyword), 999) + 1) / 1000)"
            for t in topics
        )
        random_weights = vocabulary.table.withColumns(
            dict(zip(topics, map(expr, draws)))
        )
        random_weights = random_weights.withColumn("total", expr(" + ".join(topics)))
        total_aggs = (
            array(*(expr(f"sum({t} / total * {count_col})") for t in topics)).alias(
                total_name
            )
            for total_name, count_col in (("posts", "weight"), ("keywords", "posts"))
        )
        expected_counts = (f"{topic} / total * posts AS {topic}" for topic in topics)
        table = random_weights.selectExpr("keyword", "place", "posts", *expected_counts)
        return cls(
            table, random_weights.agg(*total_aggs).first().asDict(), topics, vocabulary
        )

    def shares(self, total_name: str) -> list[float]:
        """Return each topic's share of the `posts` or `keywords` total, with add-one smoothing."""
        counts = [(count or 0) + 1 for count in self.totals[total_name]]
        return [count / sum(counts) for count in counts]

    def evidence(self) -> DataFrame:
        """Return each keyword's smoothed log lift per topic, relative to its overall frequency."""
        confidence = f"((posts - 1) / (posts - 1 + {SMOOTHING_POSTS}))"
        lifts = (
            f"ln({confidence} * {topic} / posts / {share!r}D + 1 - {confidence}) AS {topic}"
            for topic, share in zip(self.topics, self.shares("keywords"))
        )
        return self.table.selectExpr("keyword", "place", "posts", *lifts)

    def claims(self, posts: DataFrame) -> DataFrame:
        """Deduplicate posts and replace `post_id` and `keywords` with per-topic probabilities."""
        passthrough = posts.drop("post_id", "keywords")
        topics = self.topics
        predict = self._claimer()
        columns = passthrough.columns

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = [*batch.select(columns).columns, *predict(batch)]
                yield pa.record_batch(values, names=[*columns, *topics])

        schema = passthrough.withColumns(
            dict.fromkeys(topics, lit(None).cast("double"))
        ).schema
        return self._with_rare_lifts(self.vocabulary.encode(posts)).mapInArrow(
            predict_batches, schema
        )

    def refitted(self, encoded: DataFrame) -> "TopicModel":
        """Run one EM iteration over the encoded posts and return the updated model."""
        topics = self.topics
        common_keywords = self.vocabulary.common
        predict = self._claimer()

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_responsibilities(
                ((batch, predict(batch)) for batch in batches),
                common_keywords.value,
                topics,
            )

        fields = ["total_of string", "keyword string", "place int", "posts long"]
        schema = ", ".join([*fields, *(f"{topic} double" for topic in topics)])
        partial_sums = self._with_rare_lifts(encoded).mapInArrow(
            aggregate_batches, schema
        )
        sums = (F.sum(name).alias(name) for name in ("posts", *topics))
        aggregated = materialize(
            partial_sums.groupBy("total_of", "keyword", "place").agg(*sums)
        )
        totals = dict.fromkeys(self.totals, [0.0] * len(topics))
        for total_name, *counts in (
            aggregated.select("total_of", *topics).dropna().collect()
        ):
            totals[total_name] = counts
        # Singleton keywords always have zero log lift, so their responsibilities are not summed.
        singletons = self.vocabulary.table.filter("place IS NULL AND posts = 1").drop(
            "weight"
        )
        singletons = singletons.withColumns(dict.fromkeys(topics, lit(0.0)))
        table = (
            aggregated.filter("total_of IS NULL")
            .drop("total_of")
            .unionByName(singletons)
        )
        return replace(self, table=table, totals=totals)

    def labels(self) -> dict[str, str]:
        """Return each topic's most distinctive keywords as a comma-separated label."""
        lifts = self.evidence().unpivot(
            ["keyword", "posts"], self.topics, "topic", "lift"
        )
        order = [expr("-posts * exp(lift) * lift"), "keyword"]
        top_keywords = (
            top_k(lifts, ["topic"], order, LABEL_KEYWORDS, "place")
            .orderBy("place")
            .collect()
        )
        return {
            t: ",".join(row.keyword for row in top_keywords if row.topic == t)
            for t in self.topics
        }

    def _with_rare_lifts(self, encoded: DataFrame) -> DataFrame:
        """Add `rare_lifts`: the summed log lift of a post's rare keywords per topic, empty if none."""
        # Spark converts null arrays to Arrow many times more slowly than empty arrays.
        empty_array = array().cast("array<double>")
        with_empty_lifts = encoded.withColumn("rare_lifts", empty_array)
        if not self.vocabulary.has_rare:
            return with_empty_lifts
        posts_with_rare = encoded.filter("size(rare) > 0")
        lifts = (
            posts_with_rare.select("post", explode("rare").alias("keyword"))
            .join(self.evidence().filter(IS_RARE).hint("merge"), "keyword")
            .groupBy("post")
            .agg(array(*map(F.sum, self.topics)).alias("rare_lifts"))
        )
        posts_with_rare = posts_with_rare.join(lifts.hint("merge"), "post", "left")
        posts_with_rare = posts_with_rare.withColumn(
            "rare_lifts", coalesce("rare_lifts", empty_array)
        )
        return with_empty_lifts.filter("size(rare) = 0").unionByName(posts_with_rare)

    def _claimer(self) -> Callable[[pa.RecordBatch], np.ndarray]:
        """Build an executor-side function that returns a batch's (topics x posts) responsibilities."""
        common_lifts = (
            self.evidence().filter("place IS NOT NULL").select("place", *self.topics)
        )
        common_lifts = common_lifts.toArrow().sort_by("place")
        lifts = np.stack([common_lifts[topic].to_numpy() for topic in self.topics])
        broadcast_lifts = self.table.sparkSession.sparkContext.broadcast(lifts)
        log_priors = np.log(self.shares("posts"))[:, None]

        def predict(batch: pa.RecordBatch) -> np.ndarray:
            (post_idx, keyword_idx), rare_lifts = (
                _flatten_lists(batch["common"]),
                batch["rare_lifts"],
            )
            sums = [
                np.bincount(post_idx, lift[keyword_idx], batch.num_rows)
                for lift in broadcast_lifts.value
            ]
            logits = np.stack(sums, dtype=float)
            has_rare = rare_lifts.value_lengths().to_numpy() > 0
            logits[:, has_rare] += (
                rare_lifts.flatten().to_numpy().reshape(-1, len(logits)).T
            )
            logits = logits * batch["repeats"].to_numpy() + log_priors
            odds = np.exp(logits - logits.max(axis=0))
            return odds / odds.sum(axis=0)

        return predict


def fit_topics(posts: DataFrame, topics: int, passes: int, seed: int) -> TopicModel:
    """Fit a randomly initialised topic model to materialized rows of `post_id` and `keywords`."""
    vocabulary = Vocabulary.of(posts, topics)
    encoded = vocabulary.encode(posts)
    model = TopicModel.at_random(
        vocabulary, [f"topic_{i}" for i in range(topics)], seed
    )
    for _ in range(passes):
        model = model.refitted(encoded)
    return model


def county_topic_mix(
    posts: DataFrame,
    counties: DataFrame,
    topics: int = 12,
    passes: int = 15,
    seed: int = 42,
) -> DataFrame:
    """Return one row per county and topic with its keywords, `topic_share` and county post count.

    `posts` must have `post_id`, `keywords`, `x` and `y`, and is deduplicated. The model is fitted
    on all posts with a keyword, including those outside every county. Topics are numbered by
    descending size, and each county's shares sum to 1.
    """
    keywords = distinct_keywords("keywords").alias("keywords")
    posts = posts.select("post_id", keywords, "x", "y").filter(
        "array_size(keywords) > 0"
    )
    posts = materialize(spread(posts, "post_id").distinct())
    model = fit_topics(posts.drop("x", "y"), topics, passes, seed)
    labels = model.labels()
    shares = dict(zip(model.topics, model.shares("posts")))
    ranked_topics = sorted(model.topics, key=shares.get, reverse=True)
    label = lit([labels[topic] for topic in ranked_topics])[col("topic_no")]
    return (
        model.claims(spatial_join(posts, counties, ["geoid"]).drop("x", "y"))
        .groupBy("geoid")
        .agg(
            array(*map(avg, ranked_topics)).alias("shares"),
            F.count("*").alias("post_count"),
        )
        .selectExpr("*", "posexplode(shares) AS (topic_no, topic_share)")
        .select(
            "geoid",
            "topic_no",
            label.alias("topic_keywords"),
            "topic_share",
            "post_count",
        )
    )


def _sum_responsibilities(
    scored_batches: Iterator[tuple[pa.RecordBatch, np.ndarray]],
    common_keywords: pa.Array,
    topics: list[str],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums: a row per rare keyword occurrence, common keyword and total."""

    def build_batch(
        sums: np.ndarray, post_counts: np.ndarray, **keys: pa.Array
    ) -> pa.RecordBatch:
        key_types = {
            "total_of": common_keywords.type,
            "keyword": common_keywords.type,
            "place": pa.int32(),
        }
        null_keys = {
            name: pa.nulls(len(post_counts), dtype) for name, dtype in key_types.items()
        }
        return pa.record_batch(
            null_keys | keys | {"posts": post_counts} | dict(zip(topics, sums))
        )

    sums = np.zeros((len(topics), len(common_keywords)))
    post_counts = np.zeros(len(common_keywords), np.int64)
    totals = np.zeros((len(topics), 2))
    for batch, responsibilities in scored_batches:
        totals[:, 0] += responsibilities.sum(axis=1)
        totals[:, 1] += (responsibilities * batch["length"].to_numpy()).sum(axis=1)
        post_idx, keyword_idx = _flatten_lists(batch["common"])
        np.add.at(post_counts, keyword_idx, 1)
        for topic_sums, topic_responsibilities in zip(sums, responsibilities):
            np.add.at(topic_sums, keyword_idx, topic_responsibilities[post_idx])
        if len(post_idx := batch["rare"].value_parent_indices().to_numpy()):
            yield build_batch(
                responsibilities[:, post_idx],
                np.ones_like(post_idx),
                keyword=batch["rare"].flatten(),
            )
    seen_idx = np.flatnonzero(post_counts).astype(np.int32)
    yield build_batch(
        sums[:, seen_idx],
        post_counts[seen_idx],
        keyword=common_keywords.take(seen_idx),
        place=pa.array(seen_idx),
    )
    yield build_batch(
        totals,
        np.zeros(2, np.int64),
        total_of=pa.array(["posts", "keywords"], common_keywords.type),
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer lists into parallel arrays of parent row indices and values."""
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy().astype(
        np.intp
    )

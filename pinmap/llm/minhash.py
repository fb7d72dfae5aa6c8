"""Near-duplicate detection using bottom-k MinHash, verified against the full shingle sets.

Documents with identical words are deduplicated first. Candidate pairs come from an inverted index
of the sketch values, are filtered by the similarity estimated from the sketch of their union, and
are verified with exact Jaccard similarity. This runs in two passes, so that a very large cluster
of near duplicates takes linear time without losing any links:

1. Each document is assigned to the first leader of its posting lists that passes the estimate.
   Each leader's group is verified in blocks, and a few central anchor documents are replicated to
   every block.
2. Documents already connected or compared in the first pass form a cluster (the `circle` column).
   Where a leader's posting lists still span several clusters, documents with too many unshared
   shingles are pruned, the remaining cross-cluster pairs are estimated in tiles, and those that
   pass are verified.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_agg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pinmap.functions.columns import zero_if_null
from pinmap.llm.batches import map_texts, to_utf8_bytes
from pinmap.llm.bottom_k import SKETCH_TYPE, SimilarityConfig
from pinmap.llm.forests import merge_roots
from pinmap.operators.components import with_component
from pinmap.operators.joins import lookup_join, salted_join
from pinmap.operators.ranking import top_k
from pinmap.operators.tiles import block_count, map_groups, map_tiles
from pinmap.sources.scratch import (
    compact_partitions,
    materialize,
    materialize_with_stats,
)

DOCUMENTS_PER_BLOCK = 1024
BLOCK_BYTES = 1 << 20
NUM_ANCHORS = 8


def near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept`
    for each input row.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle
    counts as one shingle. Null and blank texts have no shingles and never match. Rows with a null
    id never match either, and are kept with a null component. Duplicate rows produce duplicate
    results, empty input produces empty output, and other columns are ignored. `block_documents`
    affects performance only, never the result.
    """
    sketch = map_texts("text", similarity.sketches, SKETCH_TYPE).alias("sketched")
    texts = documents.select(col("doc_id").cast("long").alias("doc"), "text")
    sketches = materialize(texts.select("doc", sketch).select("doc", "sketched.*"))
    by_digest = sketches.filter("n_shingles > 0 AND doc IS NOT NULL").groupBy("digest")
    block_share = greatest(F.max("n_bytes") / BLOCK_BYTES, lit(1 / block_documents))
    unique_docs = materialize(
        by_digest.agg(
            F.min("doc").alias("doc"),
            count("*").alias("copies"),
            *(any_value(name).alias(name) for name in ("n_shingles", "sketch")),
            block_share.alias("share"),
        )
    )

    candidates = materialize(
        compact_partitions(_find_candidate_documents(unique_docs, similarity))
    )
    assigned_docs = lookup_join(texts, _assign_blocks(candidates, similarity), ["doc"])
    assigned_docs = materialize(assigned_docs.withColumn("text", to_utf8_bytes("text")))
    block_results = materialize(
        compact_partitions(_verify_blocks(assigned_docs, similarity))
    )
    probes = _find_remaining_candidates(
        _get_unresolved_members(candidates, block_results), assigned_docs, similarity
    )
    edges = block_results.select("doc", "root").union(
        _verify_cross_block_candidates(probes, assigned_docs, similarity)
    )

    components = with_component(
        unique_docs.select("digest", "doc", "copies"), "doc", edges
    )
    duplicates = components.filter("copies > 1 OR component != doc").select(
        "digest", "component"
    )
    component = when(col("doc").isNotNull(), coalesce("component", "doc"))
    return lookup_join(sketches, duplicates, ["digest"], "left").select(
        col("doc").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `near_duplicates`, with all columns and one row per non-null id."""
    doc_status = (
        near_duplicates(documents, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    doc_status = doc_status.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    affected = materialize_with_stats(
        compact_partitions(doc_status.filter("NOT kept OR rows > 1")),
        repeated=count_if("kept"),
    )
    deduplicated = lookup_join(documents, affected, ["doc_id"], "anti")
    if affected.statistics["repeated"]:
        duplicate_ids = affected.reshaped(affected.frame.filter("kept"))
        duplicate_rows = lookup_join(documents, duplicate_ids, ["doc_id"], "semi")
        deduplicated = deduplicated.unionByName(
            duplicate_rows.dropDuplicates(["doc_id"])
        )
    return deduplicated.to(documents.schema)


def _find_candidate_documents(
    unique_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return possible near duplicates, each with the `leaders` of the posting lists to search.

    Uses prefix filtering: two sketches that pass the estimate share at least `needed` values, so
    they still share a posting list when each skips its `needed - 1` longest ones. This keeps
    boilerplate out of the search.
    """
    min_overlap = ceil(
        size("sketch") * similarity.min_shared / similarity.sketch_size
    ).cast("int")
    postings = unique_docs.select(
        "doc", min_overlap.alias("needed"), explode("sketch").alias("value")
    )
    posting_lists = postings.groupBy("value").agg(
        count("*").alias("size"), F.min("doc").alias("leader")
    )
    posting_lists = materialize(compact_partitions(posting_lists.filter("size > 1")))
    list_sizes = posting_lists.selectExpr("value", "size AS count")
    shared_by_doc = salted_join(
        postings, posting_lists, ["value"], key_counts=list_sizes
    ).groupBy("doc", "needed")
    shortest_first = sort_array(collect_list(struct("size", "value", "leader")))
    candidates = (
        shared_by_doc.agg(shortest_first.alias("shared"))
        .filter("size(shared) >= needed")
        .selectExpr(
            "doc",
            "array_distinct(slice(shared.leader, 1, size(shared) - needed + 1)) AS leaders",
            "aggregate(shared.size, 0L, (total, size) -> total + size) AS centrality",
        )
    )
    return candidates.join(unique_docs.drop("digest"), "doc")


def _assign_blocks(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each document a `leader`, a `block` out of that leader's `blocks`, and `is_anchor`.

    Anchors are the documents most similar to the rest of their group, such as the original text
    that the others were edited from.
    """
    doc_columns = ["doc", "share", "centrality", "copies"]
    leader_pairs = candidates.select(
        *doc_columns, "sketch", explode("leaders").alias("leader")
    )
    leaders = candidates.selectExpr("doc AS leader", "sketch AS theirs")
    leader_pairs = salted_join(leader_pairs, leaders, ["leader"], "left")
    passes_estimate = similarity.estimate_passes(col("sketch"), col("theirs"))
    first_leader = F.min(
        when(col("theirs").isNotNull() & passes_estimate, col("leader"))
    )
    members = leader_pairs.groupBy(doc_columns).agg(
        coalesce(first_leader, "doc").alias("leader")
    )
    members = materialize(compact_partitions(members))
    block_counts = members.groupBy("leader").agg(
        block_count(col("share")).alias("blocks")
    )
    order = [desc("centrality"), desc("copies"), "doc"]
    most_central = top_k(members, ["leader"], order, NUM_ANCHORS, "place").groupBy(
        "leader"
    )
    anchors = most_central.agg(array_agg("doc").alias("anchors"))
    large_groups = block_counts.filter("blocks > 1").join(anchors, "leader")
    with_block_counts = lookup_join(members, large_groups, ["leader"], "left").fillna(
        1, ["blocks"]
    )
    return with_block_counts.select(
        "doc",
        "share",
        "leader",
        "blocks",
        pmod(xxhash64("doc"), "blocks").cast("int").alias("block"),
        expr("coalesce(array_contains(anchors, doc), false) AS is_anchor"),
    )


def _verify_blocks(assigned_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify all pairs within each block, replicating anchors to every block of their group.

    Returns each document's `root` in every block it appears in. Its cluster id, `circle`, is set
    only in its assigned block.
    """

    def verify_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_anchor", "descending"), ("doc", "ascending")])
        doc_ids = block["doc"].to_numpy()
        indices = np.arange(block.num_rows)
        matches = similarity.verified(
            block["text"].to_pylist(), slice(None), slice(None)
        )
        roots = doc_ids[merge_roots(indices, matches, indices, indices)]
        cluster_ids = np.where(block["blocks"].to_numpy() == 1, doc_ids[0], roots)
        is_replica = block["block"].to_numpy() != block["met"].to_numpy()
        result = block.select(["doc", "leader", "block"]).append_column(
            "root", pa.array(roots)
        )
        return result.append_column("circle", pa.array(cluster_ids, mask=is_replica))

    target_block = explode(expr("if(is_anchor, sequence(0, blocks - 1), array(block))"))
    schema = "doc long, leader long, block int, root long, circle long"
    return map_groups(
        assigned_docs.withColumn("met", target_block),
        ["leader", "met"],
        verify_block,
        schema,
    )


def _get_unresolved_members(
    candidates: DataFrame, block_results: DataFrame
) -> DataFrame:
    """Return the members of each posting `list` that spans several clusters.

    `in_main` flags members of the list's largest cluster. Posting lists with the same leader
    mostly have the same members, so they are treated as one.
    """
    assignments = block_results.filter("circle IS NOT NULL").drop("root")
    members = materialize(
        compact_partitions(
            candidates.drop("centrality", "copies").join(assignments, "doc")
        )
    )
    postings = members.withColumn("list", explode("leaders")).drop("leaders")
    cluster_sizes = postings.groupBy("list", "circle").count().groupBy("list")
    largest_cluster = F.max(struct("count", "circle"))["circle"]
    unresolved_lists = cluster_sizes.agg(
        largest_cluster.alias("main"), count("*").alias("circles")
    ).filter("circles > 1")
    postings = lookup_join(postings, unresolved_lists.drop("circles"), ["list"])
    return materialize(
        postings.withColumn("in_main", expr("circle = main")).drop("main")
    )


def _count_unshared_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the shingles unique to each `doc` in `texts`, omitting documents that have none."""
    shingle = explode(map_texts("text", similarity.shingle_hashes, "array<long>"))
    by_shingle = texts.select("doc", shingle.alias("shingle")).groupBy("shingle")
    unshared = by_shingle.agg(
        F.min("doc").alias("doc"), F.max("doc").alias("last")
    ).filter("doc = last")
    return unshared.groupBy("doc").agg(count("*").alias("unshared"))


def _find_remaining_candidates(
    postings: DataFrame, assigned_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `leader` and `block` of every block where a `doc` has an unverified candidate."""

    def estimate_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        sketches = (list(side["sketch"].to_numpy()) for side in (left, right))
        is_earlier_cluster = (
            left["circle"].to_numpy()[:, None] > right["circle"].to_numpy()
        )
        is_candidate = similarity.estimates_pass(*sketches) & (
            is_earlier_cluster | right["in_main"].to_numpy()
        )
        block_keys = np.stack(
            [right["leader"].to_numpy(), right["block"].to_numpy()], axis=1
        )
        _, first_indices, row_to_block = np.unique(
            block_keys, axis=0, return_index=True, return_inverse=True
        )
        probe_mask = np.zeros((left.num_rows, len(first_indices)), bool)
        left_indices, right_indices = np.nonzero(is_candidate)
        probe_mask[left_indices, row_to_block.ravel()[right_indices]] = True
        left_indices, block_indices = np.nonzero(probe_mask)
        result = right.select(["leader", "block"]).take(first_indices[block_indices])
        return result.append_column("doc", left["doc"].take(left_indices))

    texts = lookup_join(assigned_docs, postings.select("doc"), ["doc"], "semi")
    postings = lookup_join(
        postings, _count_unshared_shingles(texts, similarity), ["doc"], "left"
    )
    can_link, can_be_smaller = similarity.bounds_pass(
        postings.n_shingles, zero_if_null("unshared")
    )
    postings = postings.filter(can_link).withColumn("can_be_smaller", can_be_smaller)
    # Only documents outside the largest cluster go on the probe (left) side. A document that must
    # be the larger of a pair is compared only with those that can be the smaller.
    roles = """stack(3,
        true, can_be_smaller, NOT in_main,
        false, true, true,
        false, false, can_be_smaller) AS (is_left, meets_all, applies)"""
    rows = postings.selectExpr("*", roles).filter("applies")
    schema = "leader long, block int, doc long"
    return map_tiles(rows, ["list", "meets_all"], "doc", estimate_tile, schema)


def _verify_cross_block_candidates(
    probes: DataFrame, assigned_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting each probe document to its near duplicates in the probed blocks."""

    def verify_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        combined = pa.concat_tables([left, right])
        indices = np.arange(combined.num_rows)
        sides = (slice(len(left)), slice(len(left), None))
        matches = similarity.verified(combined["text"].to_pylist(), *sides)
        roots = merge_roots(indices, matches, *(indices[side] for side in sides))
        return pa.table({"doc": combined["doc"], "root": combined["doc"].take(roots)})

    block_docs = assigned_docs.select("doc", "leader", "block", "text", "share")
    probe_docs = lookup_join(
        block_docs.drop("leader", "block"), probes.distinct(), ["doc"]
    )
    rows = probe_docs.withColumn("is_left", lit(True))
    rows = rows.unionByName(block_docs.withColumn("is_left", lit(False)))
    return map_tiles(
        rows, ["leader", "block"], "doc", verify_tile, "doc long, root long"
    )

import numpy as np
import pytest

from pinmap.llm.embeddings import find_near_duplicate_vectors
from pinmap.llm.queries import near_duplicate_embeddings
from tests.llm.corpora import reference_components, with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows

NAN, INFINITY = float("nan"), float("inf")


def table(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def brute_force_deduplicate(ids, vectors, min_cosine):
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(ids), dtype=bool
    )
    components = reference_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (i, int(degree), components[i], components[i] == i)
        for i, degree in zip(ids, adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize(
    "length, min_cosine", [(3, 0.99), (6, 0.95), (48, 0.95), (4, -0.2)]
)
def test_pairs_across_cell_boundaries_are_counted_exactly_once(
    spark, length, min_cosine
):
    rng = np.random.default_rng(length)
    random_vectors = rng.normal(size=(400, length))
    dense_cluster = random_vectors[0] + 0.22 * rng.normal(size=(250, length))
    duplicates = np.repeat(random_vectors[:3], 30, axis=0)
    vectors = np.concatenate(
        [random_vectors, dense_cluster, duplicates, 2 * dense_cluster[:9]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    actual = find_near_duplicate_vectors(
        table(spark, list(zip(ids, vectors.tolist()))), min_cosine, 25
    )
    assert_same_rows(actual, brute_force_deduplicate(ids, vectors, min_cosine))


def test_invalid_vectors_never_match_and_extreme_magnitudes_still_match(
    shuffling_spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INFINITY],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.1]),
        (22, [1.0, 1.1]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (23, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.1]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 23, None)]
    expected += [(vec_id, 2, 20, vec_id == 20) for vec_id, _ in valid_rows]
    vectors = with_conflicting_columns(table(shuffling_spark, rows))
    assert_same_rows(find_near_duplicate_vectors(vectors), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []


def test_sample_embeddings_match_brute_force(spark, small_data):
    rows = read_table_rows(small_data, "embeddings")
    ids, vectors = ([row[name] for row in rows] for name in ("vec_id", "embedding"))
    expected = brute_force_deduplicate(ids, vectors, 0.95)
    assert_same_rows(near_duplicate_embeddings(spark, small_data), expected)

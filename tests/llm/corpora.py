"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

from pyspark.sql.functions import lit

ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
# Names that collide with the operators' own columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "path",
    "shard",
    "size",
    "kept",
    "count",
    "value",
    "a.b",
    "a `b",
)


def corpus(spark, rows, num_partitions=3):
    """Build a (`doc_id`, `text`) DataFrame from tuples, or from texts using their index as ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def random_text(seed, num_words, vocabulary=5000):
    """Generate a text of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, seed, num_replacements):
    """Replace `num_replacements` randomly chosen words in `text` with new words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text, shingle_size=5):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def reference_near_duplicates(rows, threshold):
    """Return (`doc_id`, `n_shingles`, `component_id`, `kept`) rows from all-pairs Jaccard similarity."""
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    min_similarity = Fraction(str(threshold))

    def is_similar(left, right):
        if not left or min(len(left), len(right)) < 0.99 * threshold * max(
            len(left), len(right)
        ):
            return False
        intersection_size = len(left & right)
        return intersection_size >= min_similarity * (
            len(left) + len(right) - intersection_size
        )

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    components = reference_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def reference_retained_words(rows, window_size):
    """Map each `doc_id` to the words left after removing n-grams seen earlier in the corpus."""
    seen, retained_words = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(ngram)
        retained_words[doc_id] = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
    return retained_words

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pinmap.llm.batches import slice_by_size
from pinmap.llm.forests import merge_roots
from pinmap.llm.words import hash_ngrams, split_words
from tests.llm.corpora import reference_components

TEXTS = st.lists(
    st.text("ab\0é \t\n\v\x1c\xa0", max_size=40).map(str.encode), max_size=6
)


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = split_words(texts)
    expected = [word for text in texts for word in text.split()]
    assert [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    stems = [word[:3] for word in expected if len(word) >= 3]
    for tokens, hashes in ((expected, words.hashes()), (stems, words.stems(3)[1])):
        assert (
            len(set(tokens))
            == len(set(hashes))
            == len(set(zip(tokens, hashes, strict=True)))
        )


def test_hashes_depend_on_block_and_word_order():
    hashes = split_words(
        [b"aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaabbbbbbbb"]
    ).hashes()
    assert hashes[0] == hashes[2] != hashes[1]
    assert len(set(hash_ngrams(hashes, 2)[:2])) == 2


@given(st.lists(st.integers(0, 30), max_size=20))
def test_batches_cover_all_items_and_exceed_limit_by_at_most_one_item(sizes):
    batches = [sizes[batch_slice] for batch_slice in slice_by_size(sizes, 10)]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch[:-1]) < 10 for batch in batches)


@given(st.lists(st.tuples(st.integers(0, 7), st.integers(0, 8)), max_size=20))
def test_merge_roots_finds_connected_components_from_adjacency_matrix(edges):
    adjacency = np.zeros((8, 9), bool)
    nodes = np.arange(17)
    for left, right in edges:
        adjacency[left, right] = True
    expected = reference_components(
        range(17), [(left, 8 + right) for left, right in edges]
    )
    assert merge_roots(nodes, adjacency, nodes[:8], nodes[8:]).tolist() == list(
        expected.values()
    )

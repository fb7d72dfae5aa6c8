"""Linear-time byte-pair encoding of a single word, without replaying the merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*:
encoding the pair's concatenated text yields the same two tokens. Each word has exactly one such
sequence. The encoder works right to left, taking the longest token ending at each position (from
a single Aho-Corasick scan) and backtracking to shorter ones. Failed positions are never retried,
so the cost is bounded by the word length times the number of tokens that can end at one position.
"""

from collections.abc import Mapping, Sequence

import ahocorasick

NO_TOKEN = -1
PAIR_CACHE_SIZE = 1 << 18


def build_token_tables(
    vocab: Mapping[str, int], merges: Sequence[tuple[str, str]]
) -> tuple:
    """Build `WordEncoder` lookup tables as plain containers from a vocabulary and ordered merges."""
    size = max(vocab.values()) + 1
    lengths = [0] * size
    suffix_tokens = [NO_TOKEN] * size
    token_merges = [(-1, NO_TOKEN, NO_TOKEN)] * size
    ranks, automaton = {}, ahocorasick.Automaton()
    tables = automaton, lengths, suffix_tokens, token_merges, ranks
    reachable = {text: token for text, token in vocab.items() if len(text) == 1}
    partial_encoder = WordEncoder(*tables)
    for rank, (left, right) in enumerate(merges):
        # A merge is unreachable if earlier merges prevent its two tokens from being adjacent.
        if left in reachable and right in reachable:
            pair = reachable[left], reachable[right]
            if partial_encoder.never_merge_across(*pair):
                token = reachable[left + right] = vocab[left + right]
                token_merges[token], ranks[pair] = (rank, *pair), rank
    for text, token in reachable.items():
        suffixes = (text[start:] for start in range(1, len(text)))
        suffix_tokens[token] = next(
            (reachable[suffix] for suffix in suffixes if suffix in reachable), NO_TOKEN
        )
        lengths[token] = len(text)
        automaton.add_word(text, token)
    automaton.make_automaton()
    return tables


class WordEncoder:
    """Encodes words whose symbols are all in the vocabulary, lazily caching pair compatibility."""

    def __init__(self, automaton, lengths, suffix_tokens, token_merges, ranks):
        self._automaton = automaton
        self._lengths = lengths
        self._shorter = suffix_tokens
        self._made_by, self._ranks = token_merges, ranks
        self._compatible: dict[int, bool] = {}

    def encode(self, word: str) -> list[int]:
        """Return the token ids that applying the merges to `word` in rank order would produce."""
        lengths = self._lengths
        suffix_tokens = self._shorter
        pair_cache = self._compatible
        if len(pair_cache) > PAIR_CACHE_SIZE:
            pair_cache.clear()
        longest_match = [None] * (len(word) + 1)
        for end, token in self._automaton.iter(word):
            # The automaton reports the longest match first at each end position.
            if longest_match[end] is None:
                longest_match[end] = token
        tokens = []
        failed_positions = set()
        end = len(word) - 1
        token = longest_match[end]
        while end >= 0:
            prefix_end = end - lengths[token]
            is_valid = prefix_end not in failed_positions
            if is_valid and tokens:
                pair_key = token * len(lengths) + tokens[-1]
                if (is_valid := pair_cache.get(pair_key)) is None:
                    is_valid = pair_cache[pair_key] = self.never_merge_across(
                        token, tokens[-1]
                    )
            if is_valid:
                tokens.append(token)
                end, token = prefix_end, longest_match[prefix_end]
                continue
            while (token := suffix_tokens[token]) == NO_TOKEN:
                failed_positions.add(end)
                token = tokens.pop()
                end += lengths[token]
        return tokens[::-1]

    def never_merge_across(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible.

        Their merges are undone in reverse rank order. At each step, the two tokens adjacent to
        the boundary must not have a merge that takes priority over the one just undone. Ties
        go to the leftmost merge.
        """
        token_merges, ranks = self._made_by, self._ranks
        rank_limit = float("inf")
        while ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank = token_merges[left][0]
            right_rank = token_merges[right][0]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = token_merges[left][2]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = token_merges[right][1]
            else:
                return True
        return False

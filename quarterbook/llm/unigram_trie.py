"""Viterbi decoding for a unigram tokenizer, with shared prefixes scored once in a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it, so its forward score is computed once, at
the prefix's node. The trie is built level by level, and scoring is vectorized over all nodes of a level.
"""

from collections import deque
from collections.abc import Mapping, Sequence

import numpy as np

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21
# The smallest code points that take one, two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = np.array([0, 0x80, 0x800, 0x10000])
_NO_MATCH = -1
_INT64_MAX = np.iinfo(np.int64).max
# Longer pre-tokens rarely share prefixes and are scored individually, since single-node levels vectorize poorly.
_TRIE_DEPTH = 256


class UnigramTrie:
    """Counts the tokens in the most likely segmentation, breaking ties by fewest tokens."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._scores = scores
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._longest = max(map(len, scores), default=1)
        # Pieces are matched by an automaton with one state per piece prefix, plus a trailing dead state.
        prefixes = dict.fromkeys(
            ["", *(piece[:end] for piece in scores for end in range(1, len(piece) + 1))]
        )
        states = {text: state for state, text in enumerate(prefixes)}
        transitions = sorted(
            (states[text[:-1]] << _CODE_POINT_BITS | ord(text[-1]), states[text])
            for text in states
            if text
        )
        self._moves, self._next_states = np.array(
            [*transitions, (_INT64_MAX, _NO_MATCH)]
        ).T.copy()
        self._state_scores = np.array(
            [*(scores.get(text, -np.inf) for text in states), -np.inf]
        )
        self.nodes_scored = 0

    def terminal_counts(self, pre_tokens: Sequence[str]) -> dict[str, int]:
        """Return the token count at each pre-token's terminal node."""
        short_pre_tokens = [
            pre_token for pre_token in pre_tokens if len(pre_token) <= _TRIE_DEPTH
        ]
        long_counts = {
            pre_token: self._count_alone(pre_token)
            for pre_token in pre_tokens
            if len(pre_token) > _TRIE_DEPTH
        }
        return (
            dict(zip(short_pre_tokens, self._insert(short_pre_tokens).tolist()))
            | long_counts
        )

    def _insert(self, pre_tokens: list[str]) -> np.ndarray:
        """Build and score the trie, and return the token count of each pre-token.

        The score, count and state arrays have one column per node in the level and one row per ancestor, nearest first.
        """
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        offsets = np.cumsum(lengths) - lengths
        terminal_counts = np.zeros_like(lengths)
        active = np.flatnonzero(lengths)
        node = np.zeros_like(active)
        scores = np.zeros((1, 1))
        counts = np.zeros((1, 1), np.int64)
        states = np.zeros((0, 1), np.int64)
        for depth in range(lengths.max(initial=0)):
            edges = node << _CODE_POINT_BITS | code_points[offsets[active] + depth]
            edges, node = np.unique(edges, return_inverse=True)
            parent, edge_labels = np.divmod(edges, 1 << _CODE_POINT_BITS)
            self.nodes_scored += len(edges)

            states = self._advance(
                np.vstack([np.zeros_like(edge_labels), states[:, parent]]), edge_labels
            )
            scores = scores[: len(states), parent]
            counts = counts[: len(states), parent]
            candidate_scores = np.vstack(
                [scores + self._state_scores[states], scores[0] + self._unknown_score]
            )
            candidate_counts = np.vstack(
                [counts + 1, counts[0] + self._unknown_tokens(edge_labels)]
            )
            best_scores = candidate_scores.max(axis=0)
            best_counts = np.where(
                candidate_scores == best_scores, candidate_counts, _INT64_MAX
            ).min(axis=0)
            scores = np.vstack([best_scores, scores])
            counts = np.vstack([best_counts, counts])

            is_terminal = lengths[active] == depth + 1
            terminal_counts[active[is_terminal]] = best_counts[node[is_terminal]]
            active = active[~is_terminal]
            node = node[~is_terminal]
        return terminal_counts

    def _advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each ancestor's match by one code point, and prune the farthest ancestors with no active match."""
        is_active = states != _NO_MATCH
        transitions = (states << _CODE_POINT_BITS | code_points)[is_active]
        indices = self._moves.searchsorted(transitions)
        states[is_active] = np.where(
            self._moves[indices] == transitions, self._next_states[indices], _NO_MATCH
        )
        return states[
            : np.flatnonzero((states != _NO_MATCH).any(axis=1)).max(initial=0) + 1
        ]

    def _unknown_tokens(self, code_points: np.ndarray | int) -> np.ndarray | int:
        return (
            _UTF8_LENGTH_BOUNDARIES.searchsorted(code_points, "right")
            if self._byte_fallback
            else 1
        )

    def _count_alone(self, pre_token: str) -> int:
        """Count the tokens of a single pre-token without the trie.

        Scores are negated, so the minimum ``(cost, count)`` is the most likely segmentation with the fewest tokens.
        """
        ancestors = deque([(0.0, 0)], self._longest)
        for end, character in enumerate(pre_token, start=1):
            cost, count = ancestors[0]
            best = cost - self._unknown_score, count + int(
                self._unknown_tokens(ord(character))
            )
            for length, (cost, count) in enumerate(ancestors, start=1):
                if (
                    score := self._scores.get(pre_token[end - length : end])
                ) is not None:
                    best = min(best, (cost - score, count + 1))
            ancestors.appendleft(best)
        return ancestors[0][1]

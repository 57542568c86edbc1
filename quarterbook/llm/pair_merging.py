"""Batched byte pair encoding (BPE) merges using segment trees.

Each piece of text has a tree over its byte positions. A leaf packs the rank of the pair starting there with its
position, so the root is always the leftmost lowest-ranked pair. A merge updates three leaves, and a piece of n
bytes takes O(n log n). A batch stores its trees as rows of one array, so each merge step is vectorized.
Batches too small to benefit from vectorization, such as those of very long pieces, are merged one piece at a time.
"""

from array import array
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import compress, pairwise

import numpy as np

ID_TYPE = np.dtype("<u4")

_NO_RANK = 2**31 - 1
_POSITION_BITS = 32
_NO_PAIR = _NO_RANK << _POSITION_BITS
_NO_TOKEN = -1
_MIN_DEPTH = 3
_LEAF_BATCH_SIZE = 2**16
_MIN_BATCH_SIZE = 12


def build_pair_table(ranks: Mapping[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of all mergeable token pairs and the ranks of the merged tokens."""
    pair_ranks = {
        _pair_key(ranks[token[:split]], ranks[token[split:]]): rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    # A maximal sentinel key keeps every binary search result in bounds.
    pair_ranks[np.iinfo(np.int64).max] = _NO_RANK
    keys = sorted(pair_ranks)
    return np.array(keys, np.int64), np.array(
        [pair_ranks[key] for key in keys], np.int64
    )


class PairMerger:
    """Applies BPE merges in rank order. The vocabulary must have a token for every byte."""

    def __init__(
        self, ranks: Mapping[bytes, int], pair_table: tuple[np.ndarray, np.ndarray]
    ):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int64
        )
        self._pair_keys, self._pair_ranks = pair_table

    def merge(self, pieces: Sequence[bytes]) -> dict[bytes, bytes]:
        """Return the token ids of each piece, packed as ``ID_TYPE``."""
        by_depth = defaultdict(list)
        for piece in pieces:
            by_depth[max((len(piece) + 1).bit_length(), _MIN_DEPTH)].append(piece)
        merged = {}
        for depth, group in by_depth.items():
            batch_size = max(_LEAF_BATCH_SIZE >> depth, 1)
            for batch in (
                group[start : start + batch_size]
                for start in range(0, len(group), batch_size)
            ):
                if len(batch) >= _MIN_BATCH_SIZE:
                    merged.update(zip(batch, self._merge_batch(batch, depth)))
                else:
                    merged.update(
                        (piece, self._merge_alone(piece, depth)) for piece in batch
                    )
        return merged

    def _merge_alone(self, piece: bytes, depth: int) -> bytes:
        size, width = len(piece), 1 << depth
        tree = array("q", [_NO_PAIR]) * (2 * width)
        prev_pos = array("q", range(-1, size))
        next_pos = array("q", range(1, size + 2))

        def update_leaf(position: int, end: int | None) -> None:
            """Set a leaf to the pair ending at ``end``, or clear it, and propagate the change toward the root."""
            rank = self._ranks.get(piece[position:end]) if end and end <= size else None
            node = width + position
            minimum = _NO_PAIR if rank is None else rank << _POSITION_BITS | position
            while node and tree[node] != minimum:
                tree[node] = minimum
                node, minimum = node >> 1, min(minimum, tree[node ^ 1])

        for position in range(size):
            update_leaf(position, position + 2)
        is_start = bytearray([True]) * (size + 1)
        while tree[1] < _NO_PAIR:
            merge_pos = tree[1] % (1 << _POSITION_BITS)
            removed_pos = next_pos[merge_pos]
            right = next_pos[next_pos[merge_pos]]
            next_pos[merge_pos], prev_pos[right] = right, merge_pos
            is_start[removed_pos] = False
            update_leaf(removed_pos, None)
            if merge_pos:
                update_leaf(prev_pos[merge_pos], right)
            update_leaf(merge_pos, next_pos[right])
        spans = pairwise(compress(range(size + 1), is_start))
        return np.fromiter(
            (self._ranks[piece[start:end]] for start, end in spans), ID_TYPE
        ).tobytes()

    def _merge_batch(self, pieces: list[bytes], depth: int) -> list[bytes]:
        """Merge pieces that fit in ``2**depth`` positions, with the first and last reserved as padding."""
        width = 1 << depth
        positions = np.arange(width)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        tokens = np.full((len(pieces), width), _NO_TOKEN)
        byte_mask = (positions >= 1) & (positions <= lengths[:, None])
        tokens[byte_mask] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        prev_pos, next_pos = (
            np.tile(positions + step, (len(pieces), 1)) for step in (-1, 1)
        )
        trees = _SegmentTrees(
            self._leaves(tokens, np.roll(tokens, -1, axis=1), positions), depth
        )

        rows = np.arange(len(pieces))
        while len(rows := rows[trees.least(rows) < _NO_PAIR]):
            token, merge_pos = np.divmod(trees.least(rows), 1 << _POSITION_BITS)
            left = prev_pos[rows, merge_pos]
            removed_pos = next_pos[rows, merge_pos]
            right = next_pos[rows, removed_pos]
            tokens[rows, merge_pos], tokens[rows, removed_pos] = token, _NO_TOKEN
            next_pos[rows, merge_pos], prev_pos[rows, right] = right, merge_pos
            left_pairs = self._leaves(tokens[rows, left], token, left)
            right_pairs = self._leaves(token, tokens[rows, right], merge_pos)
            trees.update(
                rows,
                [left, merge_pos, removed_pos],
                [left_pairs, right_pairs, np.full(len(rows), _NO_PAIR)],
            )

        token_mask = tokens != _NO_TOKEN
        packed = tokens[token_mask].astype(ID_TYPE).tobytes()
        ends = np.cumsum(token_mask.sum(axis=1)) * ID_TYPE.itemsize
        return [packed[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def _leaves(
        self, left_ids: np.ndarray, right_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        keys = _pair_key(left_ids, right_ids)
        idx = self._pair_keys.searchsorted(keys)
        return (
            np.where(self._pair_keys[idx] == keys, self._pair_ranks[idx], _NO_RANK)
            << _POSITION_BITS
            | positions
        )


class _SegmentTrees:
    """One min segment tree per row of leaves. Node 1 is the root, and node i has children 2i and 2i + 1."""

    def __init__(self, leaves: np.ndarray, depth: int):
        nodes = np.concatenate([np.empty_like(leaves), leaves], axis=1)
        for level_start in (1 << level for level in reversed(range(depth))):
            children = nodes[:, 2 * level_start : 4 * level_start]
            nodes[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes, self._depth = nodes.ravel(), depth

    def least(self, rows: np.ndarray) -> np.ndarray:
        return self._nodes[(rows << self._depth + 1) + 1]

    def update(
        self, rows: np.ndarray, positions: list[np.ndarray], values: list[np.ndarray]
    ) -> None:
        """Set the given leaves in each row and recompute their ancestors."""
        nodes = self._nodes
        tree_offsets = rows << self._depth + 1
        node = np.array(positions) + (1 << self._depth)
        flat_idx = tree_offsets + node
        nodes[flat_idx] = minimum = np.array(values)
        for _ in range(self._depth):
            minimum = np.minimum(minimum, nodes[flat_idx ^ 1])
            node >>= 1
            flat_idx = tree_offsets + node
            nodes[flat_idx] = minimum


def _pair_key(
    left_id: int | np.ndarray, right_id: int | np.ndarray
) -> int | np.ndarray:
    """Pack two token ids into a lookup key. If either token is missing, the key is negative and never matches."""
    return left_id << 32 | right_id

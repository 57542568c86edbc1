"""MinHash sketches of word shingle sets, and exact Jaccard comparison of a bounded number of sets.

Texts are split on ASCII whitespace, and only A to Z are lowercased. Each shingle is stored as a 64-bit hash.
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

MINWISE_TOKENS = 128
TOKEN_BYTES = 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each MinHash token uses its own permutation x -> ax + b of the 32-bit integers, where a is odd.
_SEEDS = np.array(
    [xxh3_64_intdigest(b"", seed) for seed in range(MINWISE_TOKENS)], np.uint64
)
_FACTORS = _SEEDS.astype(np.uint32) | 1
_OFFSETS = (_SEEDS >> 32).astype(np.uint32)
_SHINGLE_BATCH_SIZE = 2048


def shingle_set(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return a text's sorted, distinct shingles. A text with too few words has one shingle; a blank text has none."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(words_per_shingle, len(word_hashes))
    if not width:
        return word_hashes
    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (
            shingles + word_hashes[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def sketch(shingles: np.ndarray) -> dict:
    """Return the set's size, a 128-bit ``fingerprint`` of its contents and its MinHash ``signature``.

    For an empty set, only the size is returned.
    """
    if not len(shingles):
        return {"n_shingles": 0}
    hashes = shingles.astype(np.uint32)[:, None]
    batches = (
        hashes[start : start + _SHINGLE_BATCH_SIZE]
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
    )
    min_hashes = np.min(
        [(batch * _FACTORS + _OFFSETS).min(axis=0) for batch in batches], axis=0
    )
    signature = min_hashes.astype(f"<u{TOKEN_BYTES}").tobytes()
    return {
        "n_shingles": len(shingles),
        "fingerprint": xxh3_128_digest(shingles.tobytes()),
        "signature": signature,
    }


def find_component_links(
    labels: np.ndarray,
    sets: Sequence[np.ndarray],
    min_percent: int,
    leaves: Sequence[np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs of sets and link each label to the smallest label in its connected component.

    Two sets are connected if their Jaccard similarity is at least ``min_percent`` percent or they have the same
    label. There are always fewer links than sets, however many pairs are similar. If ``leaves`` gives the leaves
    containing each set, only sets that share a leaf can count as similar.
    """
    candidate_mask = leaves is None or _intersection_sizes(leaves) > 0
    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = _intersection_sizes(sets)
    overlaps *= candidate_mask
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    roots = np.arange(len(unique_labels))
    for row in range(len(sets)):
        is_similar = 100 * overlaps[row] >= min_percent * (
            sizes[row] + sizes - overlaps[row]
        )
        matched_roots = roots[label_indices[is_similar]]
        if matched_roots.min() < matched_roots.max():
            merge_mask = np.zeros(len(unique_labels), bool)
            merge_mask[matched_roots] = True
            roots[merge_mask[roots]] = matched_roots.min()
    is_merged = roots != np.arange(len(unique_labels))
    return unique_labels[roots[is_merged]], unique_labels[is_merged]


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as A @ A.T, where A is the incidence matrix of the shared shingles."""
    sizes = [len(shingles) for shingles in sets]
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    product = np.zeros((len(sets), len(sets)), np.int64)
    for first_col in range(0, columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        start, end = columns.searchsorted([first_col, first_col + _SHINGLE_BATCH_SIZE])
        incidence = np.zeros((len(sets), columns[end - 1] - first_col + 1), np.float32)
        incidence[rows[start:end], columns[start:end] - first_col] = 1
        np.add(product, incidence @ incidence.T, out=product, casting="unsafe")
    np.fill_diagonal(product, sizes)
    return product

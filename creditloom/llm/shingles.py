"""Word n-gram shingle sets, MinHash signatures and pairwise intersection sizes."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa

from creditloom.llm.texts import (
    extend,
    is_not_space,
    sizes_to_offsets,
    offsets_to_segment_ids,
    mix64,
    split_words,
)

SIGNATURE_TOKENS = 128
TOKEN_BYTES = 4
_COLUMNS_PER_CHUNK = 2048


def build_shingle_sets(texts: list[str], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's lowercased word n-grams.

    Words are split on whitespace. Texts under `shingle_size` words give one shingle; none if blank.
    """
    words = split_words(texts, is_not_space)
    n_following = (
        words.offsets[1:][offsets_to_segment_ids(words.offsets)]
        - np.arange(len(words.hashes))
        - 1
    )
    hashes = words.hashes
    for step in range(1, shingle_size):
        hashes = extend(hashes, np.roll(words.hashes, -step) * (n_following >= step))
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        shingles = np.sort(
            hashes[start : max(stop - shingle_size + 1, min(start + 1, stop))]
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def compute_minhash_signatures(sets: list[np.ndarray], seed: int) -> np.ndarray:
    """Compute each set's MinHash signature from its minimum under each random permutation.

    Two signatures match at a position with probability equal to the sets' Jaccard similarity.
    """
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = (
        mix64(np.arange(SIGNATURE_TOKENS, dtype=np.uint64) + np.uint64(seed << 16)) | 1
    )
    minima = np.zeros((SIGNATURE_TOKENS, len(sets)), np.uint64)
    permuted = np.empty_like(shingles)
    for position, multiplier in enumerate(multipliers):
        np.multiply(shingles, multiplier, out=permuted)
        minima[position, sizes > 0] = np.minimum.reduceat(permuted, starts)
    return mix64(minima.T).astype(np.uint32, order="C")


def compute_set_digests(sets: list[np.ndarray]) -> list[bytes | None]:
    """Return a content digest for each set, or None for an empty set."""
    return [
        hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets
    ]


def compute_intersection_sizes(
    sets: pa.Array, left: slice = slice(None), right: slice = slice(None)
) -> np.ndarray:
    """Return the intersection size of each `left` set with every other set in `right`.

    Multiplies binary membership matrices with one column per element shared by at least two sets.
    """
    elements = sets.flatten().to_numpy()
    rows = offsets_to_segment_ids(sets.offsets.to_numpy())
    order = np.argsort(elements)
    is_repeat = np.concatenate([[False], np.diff(elements[order]) == 0, [False]])[
        : len(order) + 1
    ]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = rows[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    n_columns = int(columns[-1]) + 1 if len(columns) else 0
    set_indices = range(len(sets))

    counts = np.zeros((len(set_indices[left]), len(set_indices[right])), np.int32)
    for start in range(0, n_columns, _COLUMNS_PER_CHUNK):
        span = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_CHUNK]))
        membership = np.zeros(
            (len(sets), min(n_columns - start, _COLUMNS_PER_CHUNK)), np.float32
        )
        membership[rows[span], columns[span] - start] = 1
        np.add(
            counts, membership[left] @ membership[right].T, out=counts, casting="unsafe"
        )
    return counts

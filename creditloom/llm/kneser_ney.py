"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998) in sorted hash arrays."""

from typing import NamedTuple

import numpy as np

from creditloom.llm.texts import to_code_points, factorize, fold_case, is_letter, mix64

# Unigrams back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16


def _hash_ngrams(columns: np.ndarray) -> np.ndarray:
    """Hash each n-gram in an array with one row per position and one column per n-gram."""
    hashes = np.zeros(columns.shape[1], np.uint64)
    for symbols, factor in zip(
        columns, mix64(np.arange(1, len(columns) + 1, dtype=np.uint64))
    ):
        hashes += symbols * factor
    return hashes


class CharNgrams(NamedTuple):
    """Dictionary-encoded n-grams for a batch of texts, one ending at each symbol."""

    # The distinct n-grams, one row of symbols each.
    distinct: np.ndarray
    # Row index into `distinct` for each symbol. Text i spans offsets[i]:offsets[i + 1].
    numbers: np.ndarray
    offsets: np.ndarray


def extract_char_ngrams(texts: list[str], order: int) -> CharNgrams:
    """Extract n-grams of lowercase letters, with one separator (0) after each run of letters."""
    code_points, starts = to_code_points(texts)
    folded = fold_case(code_points, is_letter)
    is_symbol = folded > 0
    is_symbol[1:] |= folded[:-1] > 0
    positions = np.flatnonzero(is_symbol)
    offsets = np.searchsorted(positions, starts)
    if not len(positions):
        return CharNgrams(np.empty((0, order), np.uint64), positions, offsets)

    # Left-pad each text with separators so that contexts do not cross text boundaries.
    padding = np.repeat(offsets[:-1], order - 1)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.insert(folded[positions], padding, 0), order
    )
    ends = np.flatnonzero(
        np.insert(np.ones(len(positions), bool), padding, False)[order - 1 :]
    )
    ngram_ids, unique_indices = factorize(_hash_ngrams(windows.T)[ends])
    return CharNgrams(windows[ends[unique_indices]], ngram_ids, offsets)


class _SortedTable(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class _NgramLevel(NamedTuple):
    # Discounted relative frequency of each n-gram.
    direct: _SortedTable
    # Backoff weight of each context: the probability mass reserved for the lower order.
    handed_down: _SortedTable


# One language's n-gram levels, from unigrams to the highest order.
CharModel = list[_NgramLevel]


def estimate_char_model(ngrams: np.ndarray, counts: np.ndarray) -> CharModel:
    """Estimate a model from the distinct highest-order n-grams and their counts.

    Lower orders use continuation counts (distinct preceding symbols) instead of raw frequencies.
    """
    levels = []
    while ngrams.shape[1]:
        n_singletons = (counts == 1).sum()
        n_doubletons = (counts == 2).sum()
        discount = np.clip(
            n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9
        )
        contexts, context_ids = np.unique(
            _hash_ngrams(ngrams.T[:-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        hashes = _hash_ngrams(ngrams.T)
        sort_order = np.argsort(hashes)
        discounted = _SortedTable(
            hashes[sort_order], ((counts - discount) / totals[context_ids])[sort_order]
        )
        backoff_weights = _SortedTable(
            contexts, discount * np.bincount(context_ids) / totals
        )
        levels.insert(0, _NgramLevel(discounted, backoff_weights))
        _, unique_indices, counts = np.unique(
            _hash_ngrams(ngrams.T[1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[unique_indices, 1:]
    return levels


def compute_cross_entropies(
    models: list[CharModel], texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cross-entropy (bits per symbol) under each model, and its symbol count."""
    distinct, distinct_ids, offsets = extract_char_ngrams(texts, order=len(models[0]))
    lengths = np.diff(offsets)
    # Deduplicate and sort each level's n-gram and context hashes once, for reuse by all models.
    lookups = [
        [
            np.unique(_hash_ngrams(distinct.T[-n:end]), return_inverse=True)
            for end in (None, -1)
        ]
        for n in range(1, distinct.shape[1] + 1)
    ]
    bits = np.zeros((len(texts), len(models)))
    for model_index, model in enumerate(models):
        probs = np.full(len(distinct), 1 / ALPHABET_SIZE)
        for level, ((ngrams, ngram_ids), (contexts, context_ids)) in zip(
            model, lookups
        ):
            probs *= level.handed_down.get(contexts, 1.0)[context_ids]
            probs += level.direct.get(ngrams, 0.0)[ngram_ids]
        surprisal = (-np.log2(probs)).take(distinct_ids)
        bits[lengths > 0, model_index] = np.add.reduceat(
            surprisal, offsets[:-1][lengths > 0]
        )
    return bits / np.maximum(lengths, 1)[:, np.newaxis], lengths

"""Test embedding deduplication against brute-force cosine similarity in double precision."""

import numpy as np
import pytest

from creditloom.llm.embedding_dedup import find_near_duplicate_vectors, quantise
from creditloom.sources.small import create_small_table
from tests.llm.corpora import reference_components, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def collect_components(spark, rows, **options) -> dict[int, tuple[int, int]]:
    vectors_df = with_conflicting_columns(
        create_small_table(spark, rows, VECTOR_SCHEMA)
    )
    actual = find_near_duplicate_vectors(vectors_df, **options).collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)
    assert len(actual) == len({row.vec_id for row in actual})
    return {row.vec_id: (row.component_id, row.n_links) for row in actual}


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_matches_are_exact_across_tiles_and_near_threshold(spark, as_if_large):
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(300, 24)) ** 3)
    vectors += [
        make_vector_at_cosine(rng, vectors[i], 0.9 + (-1) ** i * 1e-9)
        for i in range(120)
    ]
    vectors += [
        make_vector_at_cosine(rng, vectors[200], 0.95) * 1000 for _ in range(200)
    ]
    vectors += [vectors[201]] * 150
    for _ in range(12):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.91))
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = rng.permutation(len(vectors)) - 50
    expected = reference_components(
        ids.tolist(),
        ids[np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1))].tolist(),
    )
    rows = zip(ids.tolist(), np.array(vectors).tolist())
    assert collect_components(spark, rows, vectors_per_block=100) == expected


@pytest.mark.parametrize("dimension", [1, 3, 64, 1500])
def test_quantisation_error_bound_holds_and_is_small(dimension):
    vectors = np.random.default_rng(dimension).standard_t(3, size=(200, dimension))
    codes, scales, errors = quantise(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    dequantised = codes * scales[:, np.newaxis]
    bound = np.add.outer(errors, errors) + np.outer(errors, errors)
    assert (
        np.abs(unit_vectors @ unit_vectors.T - dequantised @ dequantised.T)
        <= bound + 1e-12
    ).all()
    assert codes.dtype == np.int8 and np.median(bound) < 0.06


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *enumerate(2 * invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (21, [1e300, -0.0]),
        (22, [1e-300, 1e-302]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
    ]
    assert collect_components(spark, rows) == reference_components(
        [*range(12), *range(20, 25)], [(20, 21), (20, 22), (21, 22)]
    )


def test_handles_empty_input(spark):
    assert collect_components(spark, []) == {}

"""Exact near-duplicate detection for embeddings, using tiled products of int8-quantised vectors.

A unit vector u is quantised to scale * q, with q in int8, and the norm e of the quantisation error
is recorded. By Cauchy-Schwarz, the cosine similarity of two vectors differs from their quantised
dot product by at most e_u + e_v + e_u * e_v. Candidate generation uses the int8 codes instead of
the full vectors. Only pairs that reach the threshold within this bound are verified in double
precision, so there are no false negatives or false positives.

Each pair of distinct vectors is compared in one tile, so the cost is quadratic in their number.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.batches import as_matrix, as_vectors
from creditloom.llm.linking import Items, verify_candidates, assign_block, screen
from creditloom.llm.relations import lookup_join

VECTORS_PER_BLOCK = 4096
_ROWS_PER_CHUNK = 128
_INT8_MAX = 127
# Well above the rounding error from scaling a dot product in single precision.
_ROUNDING_TOLERANCE = 1e-5

_QUANTISED_SCHEMA = "id long, digest binary, vector array<double>, code array<byte>, scale double, error double"


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise each row and return its int8 code, scale and quantisation error norm."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / _INT8_MAX
    codes = np.rint(unit_vectors / scales)
    return (
        codes.astype(np.int8),
        scales.ravel(),
        np.linalg.norm(unit_vectors - codes * scales, axis=1),
    )


def _quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"])
        for dimension in dimensions.unique():
            rows = batch.filter(pc.equal(dimensions, dimension))
            vectors = _rescale_vectors(as_matrix(rows["vector"])) + 0.0
            codes, scales, errors = quantise(vectors)
            digests = [
                hashlib.blake2b(row.tobytes(), digest_size=16).digest()
                for row in vectors
            ]
            columns = [
                rows["id"],
                digests,
                as_vectors(vectors),
                as_vectors(codes),
                scales,
                errors,
            ]
            yield pa.record_batch(
                columns, ["id", "digest", "vector", "code", "scale", "error"]
            )


def _find_candidate_pairs(
    threshold: float, tile: pa.RecordBatch, left: slice, right: slice
) -> np.ndarray:
    """Return a mask of the pairs whose cosine upper bound is at least `threshold`."""
    codes = as_matrix(tile["code"])
    # NumPy has no fast integer matmul, but float arithmetic is exact for integers this small.
    codes = codes.astype(
        np.float32 if codes.shape[1] * _INT8_MAX**2 < 2**24 else np.float64
    )
    scales = tile["scale"].to_numpy()
    errors = tile["error"].to_numpy()
    right_codes = codes[right].T
    right_scales = scales[right]
    right_errors = errors[right]
    is_candidate = np.zeros((len(codes[left]), len(right_errors)), bool)
    for start in range(0, len(is_candidate), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        scale = scales[left][chunk, np.newaxis]
        error = errors[left][chunk, np.newaxis]
        products = codes[left][chunk] @ right_codes
        products *= right_scales.astype(products.dtype)
        cutoffs = threshold - _ROUNDING_TOLERANCE - error
        row_bounds = (
            products.max(axis=1, keepdims=True) * scale
            + (1 + error) * right_errors.max()
        )
        rows = np.flatnonzero(row_bounds >= cutoffs)
        pair_bounds = products[rows] * scale[rows] + (1 + error[rows]) * right_errors
        is_candidate[start + rows] = pair_bounds >= cutoffs[rows]
    return is_candidate


def _make_cosine_verifier(threshold: float, tile: pa.RecordBatch):
    vectors = as_matrix(tile["vector"])
    squared_norms = (vectors * vectors).sum(axis=1)

    def are_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        products = (vectors[candidates] * vectors[row]).sum(axis=1)
        return (
            products / np.sqrt(squared_norms[candidates] * squared_norms[row])
            >= threshold
        )

    return are_similar


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Link the (vec_id, embedding) rows whose cosine similarity is at least `threshold`.

    Returns one row per vector with `vec_id`, `n_links`, `component_id` (the smallest id in its
    connected component) and `kept` (true for the vector with that id).

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Vectors of different dimensions are not linked to each other. Rows with a null id are dropped.
    Rows that share an id are deduplicated deterministically. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine cannot be {threshold}")
    vector = F.col("embedding").cast("array<double>").alias("vector")
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), vector)
    all_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (all_finite & F.exists("vector", lambda x: x != 0)).eqNullSafe(True)
    quantised = rows.filter(is_valid).mapInArrow(_quantise_batches, _QUANTISED_SCHEMA)
    invalid_ids = rows.filter(~is_valid).select("id")
    items = Items.of(quantised.unionByName(invalid_ids, allowMissingColumns=True))

    dimension = F.size("code").cast("long").alias("bucket")
    codes = items.distinct.select("id", "code", "scale", "error", dimension)
    n_blocks = F.ceil(F.count("*") / vectors_per_block).alias("n_blocks")
    buckets = codes.groupBy("bucket").agg(n_blocks)
    members = lookup_join(codes, buckets, "bucket", buckets.count(), spread_by="id")
    with_blocks = members.withColumn("block", assign_block("n_blocks"))
    candidates = screen(with_blocks, partial(_find_candidate_pairs, threshold))
    with_vectors = candidates.join(
        items.distinct.select("id", "copies", "vector"), "id"
    )
    return items.classes(
        verify_candidates(with_vectors, partial(_make_cosine_verifier, threshold))
    ).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id = class_id AS kept"
    )

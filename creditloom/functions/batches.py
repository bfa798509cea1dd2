"""Glue for code that runs NumPy on Arrow batches inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Given a column of vectors in some stored form: their matrix, and which of its entries are null.
Unpacker = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix. Null entries become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def with_nulls_marked(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The `Unpacker` of plain arrays."""
    matrix = as_matrix(vectors).astype(float, copy=False)
    return matrix, np.asarray(vectors.flatten().is_null()).reshape(matrix.shape)


def as_vectors(matrix: np.ndarray, is_null: np.ndarray | None = None) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = is_null.ravel() if np.any(is_null) else None
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), mask=mask))


def as_binary(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of `rows` as a column, with one value for the rows from each bound to the next."""
    offsets = pa.array(bounds * rows[:1].nbytes, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def concat_binary(values: pa.Array | pa.ChunkedArray) -> bytes:
    """All values of a binary column, one after another."""
    return b"".join(values.to_numpy(zero_copy_only=False))


def rebatch(n_rows: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of `n_rows`. Only the last may be shorter."""
    rest = None
    for batch in batches:
        rest = pa.concat_batches([rest, batch]) if rest else batch
        while len(rest) >= n_rows:
            yield rest.slice(0, n_rows)
            rest = rest.slice(n_rows)
    if rest:
        yield rest

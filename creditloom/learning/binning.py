"""Encode training rows as bin indices, bit-packed so that features with few bins share a byte."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.batches import as_binary, as_matrix
from creditloom.learning.cuts import NO_CUT
from creditloom.learning.trees import Tree

_MIN_CODE_BITS = 8


def _pack_bit_fields(
    widths: np.ndarray, code_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack bit fields using first-fit decreasing and return each field's code index and shift."""
    used_bits, code_indices, shifts = np.zeros((3, len(widths)), int)
    for field in np.argsort(-widths, kind="stable"):
        code_idx = np.argmax(used_bits + widths[field] <= code_bits)
        code_indices[field], shifts[field] = code_idx, used_bits[code_idx]
        used_bits[code_idx] += widths[field]
    return code_indices, shifts


class Binning(NamedTuple):
    """Mapping from cuts to bins, and from bins to the bit-packed codes of a row.

    Each feature with cuts becomes a binned column, and `NO_CUT` gets its own column. A histogram
    has one slot per bin per column. A code packs one or more columns as bit fields, so a single
    update to a code's sums covers all of its columns. `codes` arrays have shape
    (n_codes, n_rows).
    """

    # Per column: feature index, bin count, first histogram slot, and bit field in the codes.
    features: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    code_nos: np.ndarray
    shifts: np.ndarray
    masks: np.ndarray
    # Per cut: threshold, column index, and the highest bin at or below the threshold.
    values: np.ndarray
    columns: np.ndarray
    limits: np.ndarray
    n_slots: int
    n_codes: int
    n_code_values: int

    @classmethod
    def of(cls, features: Sequence[int], thresholds: Sequence[float]) -> "Binning":
        is_first_cut = np.diff([-2, -1, *features[1:]]) > 0
        first_cuts = np.flatnonzero(is_first_cut)
        columns = np.cumsum(is_first_cut) - 1
        n_cuts = np.bincount(columns)
        widths = np.array([n.bit_length() for n in n_cuts.tolist()])
        code_bits = max(_MIN_CODE_BITS, int(widths.max()))
        code_dtype = np.min_scalar_type(2**code_bits - 1)
        code_indices, shifts = _pack_bit_fields(widths, code_bits)
        return cls(
            features=np.take(features, first_cuts),
            sizes=n_cuts + 1,
            starts=first_cuts + np.arange(len(first_cuts)),
            code_nos=code_indices,
            shifts=shifts.astype(code_dtype),
            masks=(2**widths - 1).astype(code_dtype),
            values=np.array(thresholds),
            columns=columns,
            limits=(np.arange(len(columns)) - first_cuts[columns]).astype(code_dtype),
            n_slots=len(columns) + len(first_cuts),
            n_codes=int(code_indices.max()) + 1,
            n_code_values=2**code_bits,
        )

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Encode a feature matrix as packed codes. Missing values go to the lowest bin."""
        codes = np.zeros((self.n_codes, len(matrix)), self.masks.dtype)
        _, *feature_edges = np.split(self.values, np.cumsum(self.sizes - 1)[:-1])
        for column, edges in enumerate(feature_edges, start=1):
            bins = np.searchsorted(
                edges, np.fmax(matrix[:, self.features[column]], -np.inf)
            )
            codes[self.code_nos[column]] |= (
                bins.astype(codes.dtype) << self.shifts[column]
            )
        return codes

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Unpack `codes` into bin indices of shape (n_rows, n_columns)."""
        fields = codes[self.code_nos] >> self.shifts[:, np.newaxis]
        return (fields & self.masks[:, np.newaxis]).T.copy()

    def row_codes(self) -> Column:
        """Encode the `features` column as a binary `codes` column."""

        @F.arrow_udf("binary")
        def encode(vectors: pa.Array) -> pa.Array:
            return as_binary(
                self.encode(as_matrix(vectors)).T, np.arange(len(vectors) + 1)
            )

        return encode("features").alias("codes")

    def from_bytes(self, row_codes: bytes) -> np.ndarray:
        """Deserialize concatenated `row_codes` values into a codes array."""
        return (
            np.frombuffer(row_codes, self.masks.dtype)
            .reshape(-1, self.n_codes)
            .T.copy()
        )

    def nodes(self, codes: np.ndarray, levels: Sequence[Sequence[int]]) -> np.ndarray:
        """Return the index of the node each row reaches after applying the splits in `levels`.

        One vectorized comparison over all rows per split is much faster than a per-row gather.
        """
        nodes = np.zeros(codes.shape[1], np.min_scalar_type(2 ** len(levels) - 1))
        for cuts in levels:
            goes_right = np.zeros(len(nodes), bool)
            for node, cut in enumerate(cuts):
                if cut != NO_CUT:
                    column = self.columns[cut]
                    shift = self.shifts[column]
                    field = codes[self.code_nos[column]] & (self.masks[column] << shift)
                    goes_right |= (field > self.limits[cut] << shift) & (nodes == node)
            nodes += goes_right.view(np.uint8) * nodes.dtype.type(len(cuts))
        return nodes

    def add_trees(self, codes: np.ndarray, margins: np.ndarray, trees: Iterable[Tree]):
        """Return `margins` plus each row's leaf values from `trees`."""
        for levels, leaves in trees:
            margins = margins + np.take(leaves, self.nodes(codes, levels))
        return margins

    def sums_by_slot(self, by_code: np.ndarray) -> np.ndarray:
        """Reduce sums from (code, histogram, code value, weights) to (histogram, slot, weights)."""
        by_code = np.ascontiguousarray(by_code.transpose(0, 2, 1, 3))
        fields = (self.code_nos, self.shifts.tolist(), self.masks.tolist(), self.sizes)
        by_column = [
            by_code[idx]
            .reshape(-1, mask + 1, 2**shift, *by_code.shape[2:])
            .sum(axis=(0, 2))[:size]
            for idx, shift, mask, size in zip(*fields)
        ]
        return np.concatenate(by_column).transpose(1, 0, 2)

    def sums_below(self, histograms: np.ndarray) -> np.ndarray:
        """Convert per-slot sums to cumulative sums over the bins at or below each cut."""
        cumsums = np.cumulative_sum(histograms, axis=-1, include_initial=True)
        starts = self.starts[self.columns]
        return cumsums.take(starts + self.limits + 1, axis=-1) - cumsums.take(
            starts, axis=-1
        )

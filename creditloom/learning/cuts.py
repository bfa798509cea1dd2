"""Compute the candidate splits (cuts) `feature <= value` for tree training.

Cuts are based on exact ranks, computed without exploding values into rows. Tasks count values in
packed arrays, one per span (a range of floats with the same leading bits). A span has at most about
a million distinct values regardless of row count, and only span totals need a global ordering.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.batches import as_binary, as_matrix, rebatch, concat_binary
from creditloom.sources.scratch import store
from creditloom.sources.tables import union_by_name

MAX_BINS = 256

# Cut 0 is a sentinel that sends every row to the left child. It marks an unsplit node, and its
# left-side sum equals the node total.
NO_CUT = 0

# Position of a threshold within the gap between two bins. The midpoint would often coincide with a
# value in unseen data, such as 4 between 3 and 5, so rounding would decide that value's side.
_CUT_GAP_FRACTION = math.sqrt(2) - 1

_FEATURE_KEYS = ["table_no", "feature_no"]
_SPAN_KEYS = [*_FEATURE_KEYS, "span_no"]
# Number of low-order bits in which the values of a span may differ.
_SPAN_BITS = 20
_ROWS_PER_BATCH = 40_000

_KEY_SCHEMA = "table_no long, feature_no long"
_VALUE_COUNTS_SCHEMA = f"{_KEY_SCHEMA}, span_no long, values binary, counts binary"
_MERGED_COUNTS_SCHEMA = f"{_VALUE_COUNTS_SCHEMA}, n long, commonest array<long>"
_SPAN_OFFSETS_SCHEMA = (
    f"{_KEY_SCHEMA}, span_no long, bin_size long, weight_before long, weight_total long"
)
_BIN_BOUNDS_SCHEMA = f"{_KEY_SCHEMA}, bin_no long, low double, high double"


def _count_values(
    table_no: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct non-missing values and their counts, per feature and span."""
    for batch in rebatch(_ROWS_PER_BATCH, batches):
        # Casting to float32 merges sums that differ only because of summation order.
        columns = as_matrix(batch["features"]).T.astype(np.float32, order="C")
        count_batches = []
        for feature_no, column in enumerate(columns):
            # Adding zero normalizes -0.0 to 0.0.
            values, counts = np.unique(
                column[~np.isnan(column)] + 0, return_counts=True
            )
            magnitudes = np.abs(values).view(np.int32) >> _SPAN_BITS
            spans = np.where(values < 0, ~magnitudes, magnitudes).astype(np.int64)
            span_ids, starts = np.unique(spans, return_index=True)
            keys = [
                np.full_like(span_ids, table_no),
                np.full_like(span_ids, feature_no),
                span_ids,
            ]
            packed = [
                as_binary(arr, np.append(starts, len(values)))
                for arr in (values, counts)
            ]
            count_batches.append(
                pa.record_batch(keys + packed, [*_SPAN_KEYS, "values", "counts"])
            )
        if count_batches:
            yield pa.concat_batches(count_batches)


def _merge_span_counts(
    max_bins: int, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Merge a span's partial counts into one row, with total `n` and top counts in `commonest`."""
    values = np.empty(0, np.float32)
    counts = np.empty(0, np.int64)
    for batch in batches:
        values = np.append(
            values, np.frombuffer(concat_binary(batch["values"]), np.float32)
        )
        counts = np.append(
            counts, np.frombuffer(concat_binary(batch["counts"]), np.int64)
        )
        values, inverse_indices = np.unique(values, return_inverse=True)
        counts = np.bincount(inverse_indices, counts).astype(np.int64)
    merged = {
        "values": [values.tobytes()],
        "counts": [counts.tobytes()],
        "n": [counts.sum()],
        "commonest": [np.sort(counts)[-max_bins - 1 :]],
    }
    return pa.record_batch({name: batch[name][:1] for name in _SPAN_KEYS} | merged)


def _compute_bin_size(counts: np.ndarray, n_rows: int, max_bins: int) -> int:
    """Return the target rows per bin after giving the most frequent values a bin each.

    For each k, divide the rows outside the top k values by the remaining bins; take the minimum.
    """
    if len(counts) <= max_bins:
        return 1
    top_counts = np.sort(counts)[::-1][:max_bins]
    remaining_rows = n_rows - (np.cumsum(top_counts) - top_counts)
    return int(-(-remaining_rows // np.arange(max_bins, 0, -1)).max())


def _compute_span_offsets(max_bins: int, spans: pa.Table) -> pa.Table:
    """Compute cumulative weight offsets for a feature's spans, capping counts at the bin size.

    At most `max_bins` values exceed the cap, so their counts are all present in `commonest`.
    """
    spans = spans.sort_by("span_no")
    sizes = spans["n"].to_numpy()
    top_counts = spans["commonest"].to_numpy()
    bin_size = _compute_bin_size(np.concatenate(top_counts), sizes.sum(), max_bins)
    weights = sizes - [np.maximum(counts - bin_size, 0).sum() for counts in top_counts]
    offsets = {
        "bin_size": np.full_like(weights, bin_size),
        "weight_before": np.cumsum(weights) - weights,
        "weight_total": np.full_like(weights, weights.sum()),
    }
    return pa.table({name: spans[name] for name in _SPAN_KEYS} | offsets)


def _compute_bin_bounds(
    max_bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum and maximum value for each span and bin."""
    for span in (row for batch in batches for row in batch.to_pylist()):
        values = np.frombuffer(span["values"], np.float32).astype(float)
        weights = np.minimum(np.frombuffer(span["counts"], np.int64), span["bin_size"])
        cumulative_weights = span["weight_before"] + np.cumsum(weights)
        bin_ids = (
            (2 * cumulative_weights - weights) * max_bins // (2 * span["weight_total"])
        )
        bin_starts = np.flatnonzero(np.diff(bin_ids, prepend=-1))
        keys = [np.full(len(bin_starts), span[name]) for name in _FEATURE_KEYS]
        bounds = [
            bin_ids[bin_starts],
            values[bin_starts],
            np.maximum.reduceat(values, bin_starts),
        ]
        yield pa.record_batch(keys + bounds, [*_FEATURE_KEYS, "bin_no", "low", "high"])


@dataclass(frozen=True)
class Cuts:
    """Feature index and threshold of each cut: `NO_CUT`, then sorted by feature and threshold."""

    features: list[int]
    values: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, max_bins: int = MAX_BINS) -> "Cuts":
        """Fit exact quantile cuts that split each feature into at most `max_bins` bins.

        Low-cardinality features get one bin per distinct value. Otherwise bins have roughly equal
        row counts, except that a repeated value never occupies more than one bin.
        """
        return cls.fit_each([rows], max_bins)[0]

    @classmethod
    def fit_each(
        cls, dfs: Sequence[DataFrame], max_bins: int = MAX_BINS
    ) -> list["Cuts"]:
        """Fit cuts independently for each DataFrame, as in `fit`, in one batched computation."""

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _merge_span_counts(max_bins, batches)

        counts_df = union_by_name(
            df.select("features").mapInArrow(
                partial(_count_values, table_no), _VALUE_COUNTS_SCHEMA
            )
            for table_no, df in enumerate(dfs)
        )
        spans_df = store(
            counts_df.groupBy(*_SPAN_KEYS).applyInArrow(
                merge_counts, _MERGED_COUNTS_SCHEMA
            )
        )
        by_feature = spans_df.drop("values", "counts").groupBy(*_FEATURE_KEYS)
        offsets_df = by_feature.applyInArrow(
            lambda spans: _compute_span_offsets(max_bins, spans), _SPAN_OFFSETS_SCHEMA
        )
        joined_df = spans_df.drop("n", "commonest").join(
            offsets_df.hint("shuffle_hash"), _SPAN_KEYS
        )
        span_bounds_df = joined_df.mapInArrow(
            partial(_compute_bin_bounds, max_bins), _BIN_BOUNDS_SCHEMA
        )
        by_bin = span_bounds_df.groupBy(*_FEATURE_KEYS, "bin_no")
        bin_bounds = by_bin.agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        ).collect()

        cuts_by_table = [cls([0], [float(np.finfo(float).max)]) for _ in dfs]
        for lower, upper in pairwise(sorted(bin_bounds)):
            if lower[:2] == upper[:2]:
                cuts = cuts_by_table[lower.table_no]
                cuts.features.append(lower.feature_no)
                cuts.values.append(
                    lower.high + _CUT_GAP_FRACTION * (upper.low - lower.high)
                )
        return cuts_by_table

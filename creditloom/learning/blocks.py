"""Executor side of a training pass: compute row weights and accumulate them into histograms.

A pass visits each code of a row at most once per model, regardless of the number of bins and nodes.
Weights are high-precision fixed-point numbers, so sums are exact and a model does not depend on how
rows are partitioned across blocks and tasks.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.batches import rebatch, concat_binary
from creditloom.learning.binning import Binning
from creditloom.learning.trees import Tree

ROWS_PER_BLOCK = 2**16
_WEIGHT_BITS = 40
# Integer addition in doubles is exact as long as the sums stay below this limit.
_MAX_EXACT_DOUBLE_INT = 2**53
# Each histogram slot holds two 64-bit sums.
BYTES_PER_SLOT = 16
# Gathering more than this fraction of a block's rows costs more than zero-weighting the rest.
_ROW_SELECTION_THRESHOLD = 0.7


def get_weight_scale(n_rows: int) -> int:
    """Return the fixed-point scale: the integer that represents the maximum weight of 1.

    Sums over all rows must fit in 64 bits. That allows 40 bits of precision for up to four million
    rows, and 25 bits for a hundred billion.
    """
    return 2 ** min(_WEIGHT_BITS, 62 - n_rows.bit_length())


class Block(NamedTuple):
    """A columnar batch of rows from the training set identified by `lesson_no`."""

    lesson_no: int
    binning: Binning
    codes: np.ndarray
    target: np.ndarray
    # 64 random bits per row, used by learners for row subsampling.
    chance: np.ndarray
    # One row of margins per learner fitted on this training set.
    margins: np.ndarray


# Maps a block to the indices of the rows to accumulate and the histogram index of each row.
RowSelector = Callable[[Block], tuple[np.ndarray, np.ndarray]]
# Maps the targets and margins of those rows to integer-valued weights of shape (2, n_rows).
WeightFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class HistogramRequest(NamedTuple):
    """Specification of the histograms to compute for one learner in a pass."""

    learner_no: int
    # The learner's trees that have not yet been applied to the block margins.
    recent_trees: list[Tree]
    n_histograms: int
    choose: RowSelector
    weigh: WeightFunction


def _pack_rows(
    binning: Binning, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(ROWS_PER_BLOCK, batches):
        columns = (
            binning.from_bytes(concat_binary(batch["codes"])),
            batch["target"].to_numpy().astype(bool),
            batch["chance"].to_numpy().view(np.uint64),
        )
        yield pa.record_batch({"block": [pickle.dumps(columns)]})


def pack_blocks(df: DataFrame, binning: Binning, n_partitions: int) -> DataFrame:
    """Pack (features or codes, target, chance) into one row per block, encoding before shuffle."""
    codes = "codes" if "codes" in df.columns else binning.row_codes()
    partitioned_df = df.select(codes, "target", "chance").repartition(
        n_partitions, "chance"
    )
    return partitioned_df.mapInArrow(partial(_pack_rows, binning), "block binary")


def unpack_rows(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize a block from `pack_blocks` into its `codes`, `target` and `chance` arrays."""
    return pickle.loads(packed)


def unpack_block(
    lesson_no: int, binning: Binning, base_margins: list[float], packed: Sequence[bytes]
) -> Block:
    """Build a `Block` from a `pack_blocks` row, initializing each learner to its base margin."""
    codes, target, random_bits = unpack_rows(packed[0])
    margins = np.outer(base_margins, np.ones(len(target)))
    return Block(lesson_no, binning, codes, target, random_bits, margins)


def with_trees_added(recent_trees: list[list[list[Tree]]], block: Block) -> Block:
    pairs = zip(block.margins, recent_trees[block.lesson_no])
    margins = [block.binning.add_trees(block.codes, *pair) for pair in pairs]
    return block._replace(margins=np.array(margins))


def _accumulate_rows(
    totals: np.ndarray, codes: np.ndarray, hist_ids: np.ndarray, weights: np.ndarray
):
    """Add row weights in place to `totals`, indexed by (code, histogram, code value, weights)."""
    if np.abs(weights).sum(axis=1).max() >= _MAX_EXACT_DOUBLE_INT:
        for half in (slice(len(hist_ids) // 2), slice(len(hist_ids) // 2, None)):
            _accumulate_rows(totals, codes[:, half], hist_ids[half], weights[:, half])
        return
    n_codes, n_histograms, n_values, _ = totals.shape
    if n_histograms > 1:
        codes = (
            codes
            + hist_ids.astype(np.min_scalar_type(n_histograms * n_values)) * n_values
        )
    # Pack both weights of a row into one complex number so a single scatter-add handles both.
    weight_pairs = np.empty(len(hist_ids), complex)
    sums = np.zeros(totals.shape)
    weight_pairs.real, weight_pairs.imag = weights
    for code_sums, code_values in zip(sums.reshape(n_codes, -1).view(complex), codes):
        np.add.at(code_sums, code_values.astype(np.intp), weight_pairs)
    totals += sums.astype(np.int64)


def _accumulate_block(
    totals: np.ndarray, block: Block, request: HistogramRequest
) -> None:
    row_indices, hist_ids = request.choose(block)
    codes, target, margins = (
        block.codes,
        block.target,
        block.margins[request.learner_no],
    )
    is_sparse_selection = len(row_indices) < _ROW_SELECTION_THRESHOLD * len(target)
    if is_sparse_selection or (
        request.n_histograms > 1 and len(row_indices) < len(target)
    ):
        # All indices are in range, so use mode="wrap" to skip the slower bounds check.
        codes, target, margins = (
            array.take(row_indices, axis=-1, mode="wrap")
            for array in (codes, target, margins)
        )
    weights = request.weigh(
        target, block.binning.add_trees(codes, margins, request.recent_trees)
    )
    if len(row_indices) < len(target):
        selection_mask = np.zeros(len(target))
        selection_mask[row_indices] = 1
        weights = weights * selection_mask
        hist_ids = np.zeros(len(target), hist_ids.dtype)
    _accumulate_rows(totals, codes, hist_ids, weights)


def task_sums(
    requests: Mapping[int, Sequence[HistogramRequest]], blocks: Iterable[Block]
) -> Iterable[tuple[tuple[int, int], np.ndarray]]:
    """Sum a task's blocks into a (histogram, slot, weights) array per training set and learner."""
    totals, binnings = {}, {}
    for block in blocks:
        binning = binnings[block.lesson_no] = block.binning
        for request in requests[block.lesson_no]:
            if (key := (block.lesson_no, request.learner_no)) not in totals:
                shape = (
                    binning.n_codes,
                    request.n_histograms,
                    binning.n_code_values,
                    2,
                )
                totals[key] = np.zeros(shape, np.int64)
            _accumulate_block(totals[key], block, request)
    return [(key, binnings[key[0]].sums_by_slot(sums)) for key, sums in totals.items()]

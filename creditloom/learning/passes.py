"""Train any number of boosted models together, in shared passes over the distributed rows.

A boosted learner only needs the sums of row weights below each candidate cut. In each pass, every
task builds histograms of its partition for every learner, Spark aggregates them, and each learner
picks its next splits from the totals. Task output size is independent of the row count.

The rows are held as an RDD of NumPy blocks because training takes hundreds of short passes, and a
DataFrame would be planned and converted again for each. Up to 16,000 rows use a single partition.
That needs no aggregation across tasks, so one task runs all passes without synchronisation.
"""

import math
import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from creditloom.learning import blocks
from creditloom.learning.binning import Binning
from creditloom.learning.blocks import (
    Block,
    RowSelector,
    HistogramRequest,
    WeightFunction,
)
from creditloom.learning.cuts import Cuts
from creditloom.learning.trees import Tree, TreeModel
from creditloom.operators.roc import count_classes
from creditloom.sources.scratch import ensure_checkpoint_folder
from creditloom.sources.tables import union_by_name

_MIN_ROWS_PER_TASK = 16_000
_MAX_ROWS_PER_TASK = 1_000_000
# Histograms are collected directly if no group exceeds this task count and their total size is
# within the byte limit. Otherwise they are reduced on the executors to one sum per learner.
_SUMS_PER_REDUCER = 64
_MAX_UNREDUCED_BYTES = 2 << 20

# Tasks apply recent trees on the fly. These are periodically added to the cached margins, and less
# often the margins are checkpointed, which limits recomputation after an executor is lost.
_PASSES_PER_REFRESH = 24
_PASSES_PER_CHECKPOINT = 96

# PySpark compresses data cached in serialized form, so every pass would have to decompress it.
_CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class Learner(ABC):
    """Base class for incremental model trainers. `settings` has at least `max_bins` and `rate`."""

    def __init__(self, settings):
        self.settings = settings

    def start(self, cuts: Cuts, n_negative: int, n_positive: int) -> None:
        """Initialise an empty `model` from the class counts of this learner's rows."""
        self.unit = blocks.get_weight_scale(n_negative + n_positive)
        base_margin = self.prepare(n_negative, n_positive)
        self.model = TreeModel(
            cuts, base_margin, trees=[], gains=[0.0] * len(cuts.values)
        )

    @abstractmethod
    def prepare(self, n_negative: int, n_positive: int) -> float:
        """Reset the training state and return the base margin."""

    @abstractmethod
    def request(self) -> tuple[int, RowSelector, WeightFunction] | None:
        """Return the next histogram count, row selector and weight function, or None if done."""

    @abstractmethod
    def advance(self, sums: np.ndarray) -> None:
        """Grow the model, given the requested sums, indexed by weights, histogram and cut."""

    def outcome(self) -> tuple:
        """Return the fitted trees and gains as plain values that a task can send to the driver."""
        return list(map(tuple, self.model.trees)), self.model.gains

    def adopt(self, trees: list[tuple], gains: list[float]) -> None:
        self.model.trees[:], self.model.gains[:] = map(Tree._make, trees), gains


class TrainingGroup(NamedTuple):
    """Learners that share the same cuts and training rows of (features, target, chance).

    `chance` is a seeded hash of the row's key. Instead of `features`, the rows may contain
    `codes` already binned with these cuts.
    """

    rows: DataFrame
    cuts: Cuts
    learners: Sequence[Learner]


def _is_same_call(left: Callable, right: Callable) -> bool:
    if isinstance(left, partial) and isinstance(right, partial):
        return (left.func, left.args, left.keywords) == (
            right.func,
            right.args,
            right.keywords,
        )
    return left is right


class _LearnerPool:
    """Advances the learners of all training groups in lockstep."""

    def __init__(self, groups: Sequence[TrainingGroup]):
        self.learners = [group.learners for group in groups]
        self.binnings = [
            Binning.of(cuts.features, cuts.values) for _, cuts, _ in groups
        ]
        self._n_applied = {
            learner: 0 for learners in self.learners for learner in learners
        }
        # Maps (group, requesting learner) to all learners that share the request.
        self._served: dict[tuple[int, int], list[Learner]] = {}

    def requests(self, group_idx: int) -> list[HistogramRequest]:
        """Return a group's histogram requests for the next pass, deduplicated across learners."""
        requests = []
        for learner_idx, learner in enumerate(self.learners[group_idx]):
            if spec := learner.request():
                request = HistogramRequest(
                    learner_idx, self._recent_trees(learner), *spec
                )
                if existing := next(
                    filter(partial(self._are_twins, group_idx, request), requests), None
                ):
                    self._served[group_idx, existing.learner_no].append(learner)
                else:
                    self._served[group_idx, learner_idx] = [learner]
                    requests.append(request)
        return requests

    def advance(self, sums: Iterable[tuple[tuple[int, int], np.ndarray]]) -> None:
        totals = {}
        for key, partial_sum in sums:
            totals[key] = totals[key] + partial_sum if key in totals else partial_sum
        for (group_idx, learner_idx), histograms in totals.items():
            sums_by_cut = self.binnings[group_idx].sums_below(
                histograms.transpose(2, 0, 1)
            )
            for learner in self._served[group_idx, learner_idx]:
                learner.advance(sums_by_cut)

    def take_recent_trees(self) -> list[list[list[Tree]]]:
        """Return the trees to add to the cached margins, and exclude them from later requests."""
        recent_trees = [
            list(map(self._recent_trees, learners)) for learners in self.learners
        ]
        self._n_applied = {
            learner: len(learner.model.trees) for learner in self._n_applied
        }
        return recent_trees

    def finish_lesson(
        self, partition: Iterable[Block]
    ) -> Iterator[tuple[int, list[tuple]]]:
        """Run all passes for a training group whose rows are all in this partition."""
        if local_blocks := list(partition):
            group_idx = local_blocks[0].lesson_no
            while requests := self.requests(group_idx):
                self.advance(blocks.task_sums({group_idx: requests}, local_blocks))
                local_blocks = list(
                    map(
                        partial(blocks.with_trees_added, self.take_recent_trees()),
                        local_blocks,
                    )
                )
            yield group_idx, [learner.outcome() for learner in self.learners[group_idx]]

    def _are_twins(
        self, group_idx: int, left: HistogramRequest, right: HistogramRequest
    ) -> bool:
        """Check whether two requests select and weight the same rows at the same margins.

        Learners with different learning rates are not compared, as even their first trees differ.
        """
        left_learner, right_learner = (
            self.learners[group_idx][req.learner_no] for req in (left, right)
        )
        return (
            left_learner.settings.rate == right_learner.settings.rate
            and left.n_histograms == right.n_histograms
            and _is_same_call(left.choose, right.choose)
            and _is_same_call(left.weigh, right.weigh)
            and left_learner.model.base_margin == right_learner.model.base_margin
            and left_learner.model.trees == right_learner.model.trees
        )

    def _recent_trees(self, learner: Learner) -> list[Tree]:
        return learner.model.trees[self._n_applied[learner] :]


def _allocate_tasks(
    sizes: Sequence[int], n_learners: Sequence[int], cores: int
) -> list[int]:
    """Return the number of tasks for each training group, in proportion to its workload.

    Every task costs a round trip and returns histograms, and a pass waits for the slowest one, so
    the groups together use as few full waves of tasks as their row counts allow.
    """
    workloads = list(map(operator.mul, sizes, n_learners))
    n_tasks = cores * math.ceil(
        max(sum(sizes) / _MAX_ROWS_PER_TASK, 2 * len(sizes)) / cores
    )
    return [
        (
            max(
                2,
                min(
                    n_tasks * workload // sum(workloads),
                    math.ceil(workload / _MIN_ROWS_PER_TASK),
                ),
            )
            if size > _MIN_ROWS_PER_TASK
            else 1
        )
        for size, workload in zip(sizes, workloads)
    ]


class _CachedRows:
    """The training rows cached on the executors, along with every learner's margins."""

    def __init__(self, groups: Sequence[TrainingGroup], sizes: Sequence[int]):
        spark = groups[0].rows.sparkSession
        ensure_checkpoint_folder(spark)
        self._cohort = _LearnerPool(groups)
        n_learners = [len(group.learners) for group in groups]
        self._n_tasks = _allocate_tasks(
            sizes, n_learners, spark.sparkContext.defaultParallelism
        )
        group_rdds = [
            self._load(group_idx, group) for group_idx, group in enumerate(groups)
        ]
        self._blocks = spark.sparkContext.union(group_rdds)

    def run(self) -> None:
        if max(self._n_tasks) == 1:
            for group_idx, results in self._blocks.mapPartitions(
                self._cohort.finish_lesson
            ).collect():
                for learner, result in zip(self._cohort.learners[group_idx], results):
                    learner.adopt(*result)
            return
        self._blocks.persist(_CACHE_LEVEL).checkpoint()
        n_passes = 0
        while any(
            requests := list(map(self._cohort.requests, range(len(self._n_tasks))))
        ):
            build_histograms = partial(blocks.task_sums, dict(enumerate(requests)))
            self._cohort.advance(
                self._combined(self._blocks.mapPartitions(build_histograms), requests)
            )
            if (n_passes := n_passes + 1) % _PASSES_PER_REFRESH == 0:
                self._refresh(checkpoint=n_passes % _PASSES_PER_CHECKPOINT == 0)

    def close(self) -> None:
        self._blocks.unpersist()

    def _load(self, group_idx: int, group: TrainingGroup) -> RDD:
        binning = self._cohort.binnings[group_idx]
        packed_df = blocks.pack_blocks(group.rows, binning, self._n_tasks[group_idx])
        base_margins = [learner.model.base_margin for learner in group.learners]
        return packed_df.rdd.map(
            partial(blocks.unpack_block, group_idx, binning, base_margins)
        )

    def _combined(
        self, sums: RDD, requests: Sequence[Sequence[HistogramRequest]]
    ) -> list:
        """Collect each learner's histograms, with a tree reduce unless they are few and small."""
        n_bytes = sum(
            n_tasks * request.n_histograms * binning.n_slots * blocks.BYTES_PER_SLOT
            for group_requests, n_tasks, binning in zip(
                requests, self._n_tasks, self._cohort.binnings
            )
            for request in group_requests
        )
        if max(self._n_tasks) <= _SUMS_PER_REDUCER and n_bytes <= _MAX_UNREDUCED_BYTES:
            return sums.collect()
        n_partitions = sums.getNumPartitions()
        min_reducers = min(n_partitions, sum(map(len, requests)))
        sums = sums.mapPartitionsWithIndex(
            lambda idx, pairs: (((key, idx), s) for key, s in pairs)
        )
        while n_partitions > 1:
            n_partitions = math.ceil(n_partitions / _SUMS_PER_REDUCER)
            rekeyed = sums.map(
                lambda kv: ((kv[0][0], kv[0][1] // _SUMS_PER_REDUCER), kv[1])
            )
            sums = rekeyed.reduceByKey(operator.add, max(n_partitions, min_reducers))
        return [(key, histograms) for (key, _), histograms in sums.collect()]

    def _refresh(self, checkpoint: bool) -> None:
        previous_rdd = self._blocks
        recent_trees = self._cohort.take_recent_trees()
        self._blocks = previous_rdd.map(partial(blocks.with_trees_added, recent_trees))
        self._blocks.persist(_CACHE_LEVEL)
        if checkpoint:
            self._blocks.checkpoint()
        try:
            self._blocks.count()
        finally:
            previous_rdd.unpersist()


def train(groups: Sequence[TrainingGroup]) -> list[TreeModel]:
    """Train all learners in `groups` to completion and return their models in input order."""
    labels_df = union_by_name(
        group.rows.selectExpr("target", f"{idx} AS no")
        for idx, group in enumerate(groups)
    )
    count_rows = count_classes(labels_df, "no").collect()
    counts_by_group = {row.no: (row.n_negative, row.n_positive) for row in count_rows}
    counts = [counts_by_group.get(idx, (0, 0)) for idx in range(len(groups))]
    for group, class_counts in zip(groups, counts):
        for learner in group.learners:
            learner.start(group.cuts, *class_counts)

    with closing(_CachedRows(groups, list(map(sum, counts)))) as cached_rows:
        cached_rows.run()
    return [learner.model for group in groups for learner in group.learners]

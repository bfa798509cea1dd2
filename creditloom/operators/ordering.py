"""Exact, skew-resistant running totals within groups of any size.

A window function sorts each group in a single task, which fails when the data is heavily skewed
towards one applicant, model or feature. Large groups are therefore range-partitioned into slices
at sampled boundaries. Each slice is sorted independently, then offset by the totals of preceding
slices. Sampling affects only the partitioning, never the result, and small groups are rarely split.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creditloom.functions.numbers import constant_array
from creditloom.schemas import INT, schema
from creditloom.settings import SEED
from creditloom.sources.small import create_small_table

SLICE_COLUMN = "_slice"
ROWS_PER_SLICE = 10_000
# Caps the number of boundaries to limit broadcast size. Larger inputs get larger slices.
MAX_SPLITTERS = 100_000
# Maximum number of tasks that downsample to that cap before the final single-task limit.
_DOWNSAMPLING_TASKS = 64


class GroupSlicer:
    """Range-partitions large groups, sampling about one boundary per `rows_per_slice` in one scan."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_slice: int | None = None,
    ):
        is_single_numeric = len(order) == 1 and isinstance(
            rows.schema[order[0]].dataType, NumericType
        )
        self._keys = list(keys)
        self._place = F.col(*order) if is_single_numeric else F.struct(*order)
        sample_df = (
            rows.select(*keys, self._place.alias("_place"))
            .sample(1 / (rows_per_slice or ROWS_PER_SLICE), SEED)
            .repartition(F.pmod(F.hash(*keys, "_place"), F.lit(_DOWNSAMPLING_TASKS)))
            .orderBy(F.rand(SEED + 1))
            .limit(MAX_SPLITTERS)
        )
        # Store all boundaries in one list, along with each sliced group's index range in that list.
        boundaries, index_ranges = [], []
        for *key, group_bounds in (
            sample_df.groupBy(*keys)
            .agg(F.sort_array(F.collect_set("_place")))
            .collect()
        ):
            index_ranges.append(
                (*key, len(boundaries), len(boundaries) + len(group_bounds))
            )
            boundaries += (
                group_bounds
                if is_single_numeric
                else [bound.asDict() for bound in group_bounds]
            )
        self.n_splitters = len(boundaries)
        # Binary search covers only the row's own group, so its depth is independent of group count.
        self.n_steps = max(
            (stop - start for *_, start, stop in index_ranges), default=0
        ).bit_length()
        self._splitters = constant_array(
            boundaries, sample_df.schema["_place"].dataType.simpleString()
        )
        ranges_schema = schema(sample_df.schema[:-1], _from=INT, _to=INT)
        self._stretches = F.broadcast(
            create_small_table(rows.sparkSession, index_ranges, ranges_schema)
        )

    def assign(self, rows: DataFrame, cut_groups_only: bool = False) -> DataFrame:
        """Add `SLICE_COLUMN`, which increases with the sort order and is null for unsliced groups."""
        if not self.n_splitters and not cut_groups_only:
            return rows.withColumn(SLICE_COLUMN, F.lit(None).cast("int"))

        def advance_search(index: Column, stride: Column) -> Column:
            boundary = F.when(
                index + stride <= F.col("_to"), self._splitters[index + stride - 1]
            )
            return F.when(boundary <= self._place, index + stride).otherwise(index)

        strides = [2**bit for bit in reversed(range(self.n_steps))]
        binary_search = F.aggregate(
            constant_array(strides, "int"), F.col("_from"), advance_search
        )
        joined_df = rows.join(
            self._stretches, self._keys, "inner" if cut_groups_only else "left"
        )
        sliced_df = joined_df.withColumn(
            SLICE_COLUMN, F.when(F.col("_from").isNotNull(), binary_search)
        )
        return sliced_df.drop("_from", "_to")


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Column],
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Add an inclusive running total `<name>_so_far` and a group total `<name>_total` per measure.

    `order` must be unique within each group, and measures must be non-null. `rows` is read up to
    three times but shuffled only once, so it should be a scan or a materialized table.
    """
    slicer = GroupSlicer(rows, keys, order, rows_per_slice)
    local_sum_cols = _window_sums(measures, [*keys, SLICE_COLUMN], order, "so_far", 0)
    local_sums_df = slicer.assign(rows).withColumns(local_sum_cols)
    if not slicer.n_splitters:
        return local_sums_df.drop(SLICE_COLUMN)

    slice_totals_df = (
        slicer.assign(rows, cut_groups_only=True)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*(F.sum(measure).alias(f"_{name}") for name, measure in measures.items()))
    )
    total_cols = {f"_{name}": F.col(f"_{name}") for name in measures}
    # Small enough to broadcast: there are at most two slices per boundary.
    offsets_df = F.broadcast(
        slice_totals_df.withColumns(
            _window_sums(total_cols, keys, [SLICE_COLUMN], "before", -1)
        )
    )
    adjusted_exprs = [
        expr
        for name in measures
        for expr in (
            f"{name}_so_far + coalesce(_{name}_before, 0) AS {name}_so_far",
            f"coalesce(_{name}_total, {name}_total) AS {name}_total",
        )
    ]
    return local_sums_df.join(offsets_df, [*keys, SLICE_COLUMN], "left").selectExpr(
        *rows.columns, *adjusted_exprs
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `place`, the 1-based row number within each group. See `with_running_totals`."""
    numbered_df = with_running_totals(rows, keys, order, {"rows": F.lit(1)})
    return numbered_df.selectExpr(*rows.columns, "int(rows_so_far) AS place")


def _window_sums(
    measures: Mapping[str, Column],
    keys: Sequence[str],
    order: Sequence[str],
    suffix: str,
    end: int,
) -> dict[str, Column]:
    """Build window sums `<name>_<suffix>`, ending at row offset `end`, and `<name>_total`."""
    window = Window.partitionBy(*keys).orderBy(*order)
    frame_ends = {suffix: end, "total": Window.unboundedFollowing}
    return {
        f"{name}_{label}": F.sum(measure).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for name, measure in measures.items()
        for label, frame_end in frame_ends.items()
    }

"""Compute the area under the ROC curve (AUC) from (keys, target, score) rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.ordering import SLICE_COLUMN, GroupSlicer
from creditloom.operators.quantiles import sketch_quantiles

_POINTS_PER_CLASS = 1_000


def filter_valid_scores(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows with non-null keys, a 0/1 target and a score that is neither null nor NaN."""
    is_valid = (
        F.col("target").isin(0, 1) & F.col("score").isNotNull() & ~F.isnan("score")
    )
    for key in keys:
        is_valid &= F.col(key).isNotNull()
    return scores.filter(is_valid).select(*keys, "target", "score")


def count_classes(scores: DataFrame, *keys) -> DataFrame:
    """Compute the class counts `n_positive` and `n_negative`, grouped by `keys`."""
    return scores.groupBy(*keys).agg(
        F.count_if(F.col("target") == 1).alias("n_positive"),
        F.count_if(F.col("target") == 0).alias("n_negative"),
    )


def _merge_ranges(
    ranges_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge the consecutive score ranges of each group into one.

    `points` is twice the Mann-Whitney U statistic: 2 per (positive, negative) pair in a range where
    the positive scores higher, and 1 per tie. A positive outranks all negatives in lower ranges.
    `points` is a double because the pair count overflows 64 bits at a few billion rows.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(F.sum("n_negative").over(preceding_window), F.lit(0))
    points = F.expr("points + 2D * n_positive * beaten")
    return (
        ranges_df.withColumn("beaten", negatives_below)
        .groupBy(*keys)
        .agg(
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_negative").alias("n_negative"),
            F.sum(points).alias("points"),
        )
    )


def _group_by_score(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one range per distinct score, within which every (positive, negative) pair is tied."""
    tied_pairs = F.expr("1D * n_positive * n_negative")
    return count_classes(scores, *keys, "score").withColumn("points", tied_pairs)


def _with_auc(merged_df: DataFrame) -> DataFrame:
    auc = F.expr("try_divide(points, 2D * n_positive * n_negative)")
    return merged_df.withColumn("auc", auc).drop("points")


def exact_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_positive`, `n_negative` and `auc` per group. `auc` is null if a class is absent.

    `auc` is the fraction of correctly ranked (positive, negative) pairs, with ties counting as
    half. Tied scores are aggregated first, then each group's slices are sorted in parallel and
    merged. `scores` is read twice.
    """
    valid_df = filter_valid_scores(scores, keys)
    sliced_df = GroupSlicer(valid_df, keys, ["score"]).assign(
        _group_by_score(valid_df, keys)
    )
    return _with_auc(
        _merge_ranges(
            _merge_ranges(sliced_df, [*keys, SLICE_COLUMN], "score"), keys, SLICE_COLUMN
        )
    )


def approx_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate `exact_auc` to within 0.0015 in a single pass that shuffles only sketches.

    Each class is represented by 1,000 evenly spaced quantiles. This adds at most 0.0005 of rank
    error per class, plus 0.0002 from the sketch, regardless of score distribution or ties.
    """
    probabilities = [(i + 0.5) / _POINTS_PER_CLASS for i in range(_POINTS_PER_CLASS)]
    class_quantiles_df = (
        filter_valid_scores(scores, keys)
        .groupBy(*keys, "target")
        .agg(
            F.count("*").alias("n"),
            sketch_quantiles("score", probabilities).alias("stand_ins"),
        )
    )
    class_counts = {
        name: F.sum(F.expr(f"IF(target = {target}, n, 0)")).over(
            Window.partitionBy(*keys)
        )
        for name, target in (("positives", 1), ("negatives", 0))
    }
    quantile_scores_df = class_quantiles_df.withColumns(class_counts).withColumn(
        "score", F.explode("stand_ins")
    )
    group_cols = [*keys, *class_counts]
    auc_df = _with_auc(
        _merge_ranges(
            _group_by_score(quantile_scores_df, group_cols), group_cols, "score"
        )
    )
    return auc_df.selectExpr(
        *keys, "positives AS n_positive", "negatives AS n_negative", "auc"
    )

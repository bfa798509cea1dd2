"""Threshold-based classification metrics and decision threshold tuning.

Input rows are (keys, target, score). A single pass bins the scores between adjacent candidate
thresholds; everything else is computed from at most 1,000 counts per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import flag
from creditloom.operators.roc import count_classes, exact_auc, filter_valid_scores

# Candidate thresholds are the floating-point products step * STEP_SIZE, for step below N_STEPS.
N_STEPS = 1_000
STEP_SIZE = 0.001

CONFUSION_COLUMNS = ["tn", "fp", "fn", "tp"]


def apply_threshold(score: Column, threshold: Column | float) -> Column:
    """Return 1 for a score at or above the threshold, else 0."""
    return (score >= threshold).cast("int")


def with_decision_metrics(confusion: DataFrame) -> DataFrame:
    """Add `accuracy`, `f1` for class 1 and `hard_label_auc` (balanced accuracy)."""
    return confusion.selectExpr(
        "*",
        "try_divide(tn + tp, tn + fp + fn + tp) AS accuracy",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
        "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2 AS hard_label_auc",
    )


def compute_confusion_metrics(
    scores: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Compute each group's confusion matrix and classification metrics at one threshold."""
    cell_index = F.col("target") * 2 + apply_threshold(F.col("score"), threshold)
    cell_counts = [
        F.count_if(cell_index == i).alias(name)
        for i, name in enumerate(CONFUSION_COLUMNS)
    ]
    return with_decision_metrics(
        filter_valid_scores(scores, keys).groupBy(*keys).agg(*cell_counts)
    )


def score_histogram(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count classes by `reached`, the highest step whose threshold a score meets (-1 if none)."""
    clamped_score = F.least(
        F.greatest("score", F.lit(-STEP_SIZE)), F.lit((N_STEPS - 1) * STEP_SIZE)
    )
    # Division and multiplication round differently, so check the nearest step's actual threshold.
    nearest_step = F.rint(clamped_score / STEP_SIZE).cast("int")
    bin_index = nearest_step - flag(nearest_step * STEP_SIZE > clamped_score)
    return count_classes(
        filter_valid_scores(scores, keys), *keys, bin_index.alias("reached")
    )


def sweep_thresholds(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and metrics at every threshold from a `score_histogram`."""
    window = Window.partitionBy(*keys).orderBy("reached")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Each bin covers the steps since the previous non-empty bin; the last also covers all higher ones.
    first_step = F.lag("reached", default=-1).over(window) + 1
    is_last = F.lead("reached").over(window).isNull()
    step_ranges = histogram.select(
        "*",
        F.least(first_step, "reached").alias("first_step"),
        F.when(is_last, N_STEPS - 1).otherwise(F.col("reached")).alias("last_step"),
        F.sum("n_positive").over(cumulative_window).alias("positives_so_far"),
        F.sum("n_negative").over(cumulative_window).alias("negatives_so_far"),
        F.sum("n_positive").over(full_window).alias("positives"),
        F.sum("n_negative").over(full_window).alias("negatives"),
    )
    steps = step_ranges.withColumn(
        "step", F.explode(F.sequence("first_step", "last_step"))
    )
    tn = F.expr("negatives_so_far - IF(step <= reached, n_negative, 0)")
    fn = F.expr("positives_so_far - IF(step <= reached, n_positive, 0)")
    confusion = steps.filter(F.col("step") >= 0).select(
        *keys,
        F.col("positives").alias("n_positive"),
        F.col("negatives").alias("n_negative"),
        "step",
        (F.col("step") * STEP_SIZE).alias("threshold"),
        tn.alias("tn"),
        (F.col("negatives") - tn).alias("fp"),
        fn.alias("fn"),
        (F.col("positives") - fn).alias("tp"),
    )
    return with_decision_metrics(confusion)


def select_best_candidates(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each group's `sweep_thresholds` row with the highest `hard_label_auc`.

    Ties go to the lowest step. If a group is missing a class, all columns except its keys and
    class counts are null.
    """
    # Rank by balanced accuracy scaled to an integer, so rounding error cannot affect ties.
    rank_score = F.expr(
        "CAST(tp AS decimal(18)) * n_negative + CAST(tn AS decimal(18)) * n_positive"
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(rank_score.desc(), "step")
    )
    candidates = sweep_thresholds(histogram, keys)
    base_cols = [*keys, "n_positive", "n_negative"]
    has_both_classes = F.expr("n_positive > 0 AND n_negative > 0")
    masked_cols = [
        F.when(has_both_classes, F.col(name)).alias(name)
        for name in candidates.columns
        if name not in base_cols
    ]
    return (
        candidates.withColumn("place", rank)
        .filter("place = 1")
        .select(*base_cols, *masked_cols)
    )


def select_best_thresholds(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each group's best threshold with its step, class counts and `hard_label_auc`."""
    columns = ["n_positive", "n_negative", "step", "threshold", "hard_label_auc"]
    return select_best_candidates(histogram, keys).select(*keys, *columns)


def evaluate(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's best threshold, the metrics at that threshold, and its exact `auc`."""
    best = select_best_candidates(score_histogram(scores, keys), keys)
    return best.join(exact_auc(scores, keys).select(*keys, "auc"), list(keys))

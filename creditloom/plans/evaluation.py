"""Jobs that evaluate models on their holdout scores, regardless of where they were trained."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.operators import roc, thresholds
from creditloom.operators.thresholds import CONFUSION_COLUMNS
from creditloom.sources.small import broadcast_if_small
from creditloom.sources.tables import read_table

MODEL_KEYS = ["model_name"]


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return roc.exact_auc(_read_holdout_scores(spark, data_dir), MODEL_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC in a single pass, without sorting."""
    return roc.approx_auc(_read_holdout_scores(spark, data_dir), MODEL_KEYS)


def confusion_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, F1 and balanced accuracy at `threshold`."""
    return thresholds.compute_confusion_metrics(
        _read_holdout_scores(spark, data_dir), MODEL_KEYS, threshold
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and metrics at all 1,000 candidate thresholds."""
    metrics = thresholds.sweep_thresholds(
        thresholds.score_histogram(_read_holdout_scores(spark, data_dir), MODEL_KEYS),
        MODEL_KEYS,
    )
    return metrics.select(
        *MODEL_KEYS, "step", "threshold", *CONFUSION_COLUMNS, "f1", "hard_label_auc"
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lowest candidate threshold that maximises each model's balanced accuracy."""
    histogram = thresholds.score_histogram(
        _read_holdout_scores(spark, data_dir), MODEL_KEYS
    )
    return thresholds.select_best_thresholds(histogram, MODEL_KEYS)


def flagged_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores at or above their model's best threshold, including unlabelled rows."""
    scores = _read_holdout_scores(spark, data_dir)
    best_thresholds = broadcast_if_small(
        best_threshold(spark, data_dir).select(*MODEL_KEYS, "threshold")
    )
    flagged = scores.join(best_thresholds, MODEL_KEYS).filter(
        "score >= threshold AND NOT isnan(score)"
    )
    return flagged.select(*scores.columns, "threshold")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models scored on both classes by ROC AUC, with metrics at their best thresholds."""
    metrics = thresholds.evaluate(
        _read_holdout_scores(spark, data_dir), MODEL_KEYS
    ).filter("auc IS NOT NULL")
    rank = (
        F.row_number().over(Window.orderBy(F.desc("auc"), *MODEL_KEYS)).alias("place")
    )
    return metrics.select(
        *MODEL_KEYS,
        rank,
        "auc",
        "threshold",
        "hard_label_auc",
        *CONFUSION_COLUMNS,
        "f1",
        "accuracy"
    )

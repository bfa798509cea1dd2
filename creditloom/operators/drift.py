"""Measure feature drift between the train and test splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import round_to
from creditloom.operators.applicants import explode_features, with_feature_names
from creditloom.operators.ordering import with_running_totals
from creditloom.settings import SPLITS
from creditloom.sources.scratch import materialize


def compute_drift(applicants: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each feature's non-null count, null count and mean per split, and its `distance`.

    `distance` is the exact Kolmogorov-Smirnov statistic between the splits, on values rounded to
    six decimals. Equal values are aggregated before sorting, and each feature is sorted in chunks.
    """
    exploded = explode_features(applicants, "split")
    in_split = {split: F.col("split") == split for split in SPLITS}
    split_values = {
        split: F.when(condition, F.col("value"))
        for split, condition in in_split.items()
    }
    counts = [
        F.count(value).alias(f"n_{split}") for split, value in split_values.items()
    ]
    summary = exploded.groupBy("feature_no").agg(
        *counts,
        *(
            F.count_if(in_split[s] & F.isnull("value")).alias(f"{s}_missing")
            for s in SPLITS
        ),
        *(F.avg(value).alias(f"{split}_mean") for split, value in split_values.items()),
    )

    rounded = round_to(F.col("value"), 6).alias("level")
    value_counts = materialize(
        exploded.filter("value IS NOT NULL").groupBy("feature_no", rounded).agg(*counts)
    )
    cumulative = with_running_totals(
        value_counts, ["feature_no"], ["level"], {s: F.col(f"n_{s}") for s in SPLITS}
    )
    cdf_diff = "abs(try_divide(train_so_far, train_total) - try_divide(test_so_far, test_total))"
    distances = cumulative.groupBy("feature_no").agg(
        F.expr(f"max({cdf_diff}) AS distance")
    )

    all_features = applicants.sparkSession.range(len(names)).selectExpr(
        "int(id) AS feature_no"
    )
    report = all_features.join(summary, "feature_no", "left").join(
        distances, "feature_no", "left"
    )
    return with_feature_names(report.fillna(0, summary.columns[1:-2]), names)

"""Standardise feature vectors to mean 0 and population standard deviation 1."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.batches import Unpacker, as_vectors, with_nulls_marked
from creditloom.functions.numbers import constant_array

_MOMENTS_SCHEMA = (
    "feature_no long, n long, total double, squares double, low double, high double"
)


def _compute_batch_moments(
    unpack: Unpacker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's count, sum, sum of squared deviations, min and max per batch.

    Features that are entirely null in a batch are omitted.
    """
    for batch in filter(len, batches):
        matrix, is_null = unpack(batch["features"])
        reduce_kwargs = {"axis": 0, "where": ~is_null if is_null.any() else True}
        n = len(matrix) - is_null.sum(axis=0)
        total = matrix.sum(**reduce_kwargs)
        moments = {
            "feature_no": np.arange(len(n)),
            "n": n,
            "total": total,
            "squares": ((matrix - total / n.clip(1)) ** 2).sum(**reduce_kwargs),
            "low": matrix.min(initial=np.inf, **reduce_kwargs),
            "high": matrix.max(initial=-np.inf, **reduce_kwargs),
        }
        yield pa.record_batch(moments).filter(n > 0)


@dataclass(frozen=True)
class Scaler:
    """Per-feature standard scaler. Constant features scale to 0, and nulls are preserved."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(
        cls, df: DataFrame, n_features: int, unpack: Unpacker = with_nulls_marked
    ) -> "Scaler":
        """Fit on the `features` column, which holds arrays or any format `unpack` can decode."""
        batch_moments = df.select("features").mapInArrow(
            partial(_compute_batch_moments, unpack), _MOMENTS_SCHEMA
        )
        feature_window = Window.partitionBy("feature_no")
        global_mean = F.sum("total").over(feature_window) / F.sum("n").over(
            feature_window
        )
        global_stddev = F.expr(
            "sqrt(sum(squares + n * pow(total / n - mean, 2)) / sum(n))"
        )
        moments = (
            batch_moments.withColumn("mean", global_mean)
            .groupBy("feature_no")
            .agg(F.first("mean"), global_stddev, F.min("low"), F.max("high"))
        )
        means = [0.0] * n_features
        stddevs = [1.0] * n_features
        for index, mean, stddev, min_value, max_value in moments.collect():
            is_constant = min_value == max_value or stddev == 0
            means[index], stddevs[index] = (
                (min_value, 1.0) if is_constant else (mean, stddev)
            )
        return cls(means, stddevs)

    def transform(self, df: DataFrame) -> DataFrame:
        means = constant_array(self.means, "double")
        stddevs = constant_array(self.deviations, "double")
        scaled = F.transform(
            "features", lambda value, i: (value - means[i]) / stddevs[i]
        )
        return df.withColumn("features", scaled)

    def transform_compact(self, df: DataFrame, unpack: Unpacker) -> DataFrame:
        """Decode `features` with `unpack` and standardise them, one Arrow batch at a time."""

        @F.arrow_udf("array<double>")
        def scale_batch(packed: pa.Array) -> pa.Array:
            matrix, is_null = unpack(packed)
            return as_vectors((matrix - self.means) / self.deviations, is_null)

        return df.withColumn("features", scale_batch("features"))

    def unscale(self, feature_index: int, scaled: float) -> float:
        """Convert a scaled value back to the feature's original units."""
        return scaled * self.deviations[feature_index] + self.means[feature_index]

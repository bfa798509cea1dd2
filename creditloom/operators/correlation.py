"""Pearson correlations between the elements of a vector column."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.batches import as_matrix, as_vectors
from creditloom.functions.numbers import constant_array, nulls_as_zero, round_to
from creditloom.operators.scaling import Scaler
from creditloom.sources.scratch import materialize

_FEATURES_PER_CHUNK = 256


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's Gram matrix in chunks of rows."""
    for batch in batches:
        matrix = as_matrix(batch["features"])
        for start in range(0, matrix.shape[1], _FEATURES_PER_CHUNK):
            sums = matrix[:, start : start + _FEATURES_PER_CHUNK].T @ matrix
            yield pa.record_batch(
                {"a": start + np.arange(len(sums)), "sums": as_vectors(sums)}
            )


def compute_correlations(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute pairwise correlations of `features`, named by `names`, rounded to six decimals.

    Each pair's names are in code-point order. The correlation is the mean product of the
    standardised values, or null if either feature is constant or entirely null. The pairs are not
    collected to the driver.
    """
    scaled = Scaler.fit(df, len(names)).transform(df).select(nulls_as_zero("features"))
    # A row of zeros leaves the sums unchanged but ensures every pair appears even for empty input.
    zeros = df.sparkSession.range(1).selectExpr(
        f"array_repeat(0D, {len(names)}) AS features"
    )
    partial_sums = zeros.union(scaled).mapInArrow(
        _sum_products, "a long, sums array<double>"
    )
    cells = partial_sums.select("a", F.posexplode("sums").alias("b", "total"))
    totals = materialize(cells.groupBy("a", "b").agg(F.sum("total").alias("total")))

    diagonal = [row.total for row in sorted(totals.filter("a = b").collect())]
    a, b = F.col("a").cast("int"), F.col("b")
    name_array = constant_array(names, "string")
    sum_squares = constant_array(diagonal, "double")
    correlation = F.try_divide("total", F.sqrt(sum_squares[a] * sum_squares[b]))
    pairs = totals.select(
        name_array[a].alias("feature_a"),
        name_array[b].alias("feature_b"),
        round_to(correlation, 6).alias("correlation"),
    )
    return pairs.filter("feature_a < feature_b")

"""Order statistics of the `value` column within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import constant_array
from creditloom.operators.ordering import with_running_totals
from creditloom.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its rank within the group.

    `n` is the value's frequency, `n_below` the count of smaller values, and `n_total` and
    `sum_total` the group's count and sum. Equal values are aggregated before sorting, so ties
    cannot cause skew. `extra_aggs` are additional aggregates over the rows of each value.
    """
    non_null_df = df.filter(F.col("value").isNotNull())
    counts_df = materialize(
        non_null_df.groupBy(*keys, "value").agg(F.count("*").alias("n"), *extra_aggs)
    )
    measures = {"n": F.col("n"), "sum": F.col("n") * F.col("value")}
    ranked_df = with_running_totals(counts_df, keys, ["value"], measures)
    return ranked_df.withColumn("n_below", F.expr("n_so_far - n")).drop(
        "n_so_far", "sum_so_far"
    )


def _interpolate_quantile(probability: float) -> Column:
    """Aggregate `rank_distinct_values` output by interpolating at rank probability * (n - 1)."""
    rank = (F.col("n_total") - 1) * probability

    def get_value_at(integer_rank: Column) -> Column:
        return F.max(F.when(F.col("n_below") <= integer_rank, F.col("value")))

    low = get_value_at(F.floor(rank))
    high = get_value_at(F.ceil(rank))
    return low + F.max(rank - F.floor(rank)) * (high - low)


def describe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample variance and stddev, min, max and exact quartiles per group."""
    mean = F.col("sum_total") / F.col("n_total")
    deviation = F.col("value") - mean
    summary_df = (
        rank_distinct_values(df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_values"),
            F.max(mean).alias("mean"),
            F.sum(F.col("n") * deviation * deviation).alias("squares"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(
                _interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
        )
    )
    variance = F.expr("try_divide(IF(min_value = max_value, 0, squares), n_values - 1)")
    return summary_df.withColumns(
        {"variance": variance, "std_dev": F.sqrt(variance)}
    ).drop("squares")


def sketch_quantiles(column: Column | str, probabilities: Sequence[float]) -> Column:
    """Aggregate to an array of approximate quantiles using a mergeable, bounded-size sketch."""
    probability_array = F.expr(
        f"array({', '.join(f'{probability!r}D' for probability in probabilities)})"
    )
    return F.percentile_approx(column, probability_array, SKETCH_ACCURACY)


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return one row per group and `percent`, with the group's `n_values` and estimated `value`."""
    quantiles_df = (
        df.filter(F.col("value").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_values"),
            sketch_quantiles("value", [percent / 100 for percent in percents]).alias(
                "values"
            ),
        )
    )
    percentile_map = F.map_from_arrays(constant_array(percents, "int"), "values")
    return quantiles_df.select(
        *keys, "n_values", F.explode(percentile_map).alias("percent", "value")
    )

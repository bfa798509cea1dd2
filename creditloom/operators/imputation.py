"""Impute missing applicant features: 0 for binary (two-valued) features, otherwise the mean."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions.numbers import constant_array
from creditloom.operators.applicants import explode_features
from creditloom.sources.small import create_small_table

# Sentinels counted alongside indicator indices, marking rows with a non-null or null index array.
_KNOWN, _MISSING = -1, -2


@dataclass(frozen=True)
class MissingValueStats:
    """Missing-value statistics for one feature in one split. Defaults describe an empty split."""

    n_known: int = 0
    n_missing: int = 0
    two_valued: bool = False
    mean: float | None = None

    @property
    def fill_value(self) -> float | None:
        """The value to impute. None only for a feature with no known values, which stays null."""
        return 0.0 if self.two_valued else self.mean


def compute_missing_stats(
    df: DataFrame, splits: Sequence[str], n_features: int
) -> dict[str, list[MissingValueStats]]:
    """Compute missing-value statistics for every feature, by split, in feature vector order."""
    values_df = explode_features(df, "split")
    summaries = (
        values_df.groupBy("split", "feature_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_known"),
            F.avg("value").alias("mean"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.expr("bool_and(value = rint(value)) AS all_whole"),
            F.expr(
                "bit_count(bit_or(IF(value IS NULL, 0, shiftleft(1L, hash(value))))) AS n_hashes"
            ),
        )
        .collect()
    )
    binary_features = _find_binary_features(values_df, summaries)
    stats_by_split = {split: [MissingValueStats()] * n_features for split in splits}
    for row in summaries:
        stats_by_split[row.split][row.feature_no] = MissingValueStats(
            n_known=row.n_known,
            n_missing=row.n_rows - row.n_known,
            two_valued=(row.split, row.feature_no) in binary_features,
            # Keep constant features constant despite floating-point error in the mean.
            mean=row.low if row.low == row.high else row.mean,
        )
    return stats_by_split


def compute_indicator_missing_stats(
    df: DataFrame, splits: Sequence[str], vector_sizes: Mapping[str, int]
) -> dict[str, list[MissingValueStats]]:
    """Compute missing-value statistics for sparse 0/1 features without densifying them.

    `vector_sizes` maps each column to its feature count. A column holds the indices of the ones,
    or null.
    """
    index_exprs = (
        f"coalesce(array_append({name}, {_KNOWN}), array({_MISSING}))"
        for name in vector_sizes
    )
    arrays_df = df.selectExpr(
        "split", f"posexplode(array({', '.join(index_exprs)})) AS (list_no, places)"
    )
    indices_df = arrays_df.select(
        "split", "list_no", F.explode("places").alias("place")
    )
    counts = Counter(
        {
            row[:3]: row[3]
            for row in indices_df.groupBy(indices_df.columns).count().collect()
        }
    )

    def build_stats(split: str, list_no: int, index: int) -> MissingValueStats:
        n_ones, n_known, n_missing = (
            counts[split, list_no, key] for key in (index, _KNOWN, _MISSING)
        )
        return MissingValueStats(
            n_known,
            n_missing,
            0 < n_ones < n_known,
            n_ones / n_known if n_known else None,
        )

    features = [
        (list_no, index)
        for list_no, size in enumerate(vector_sizes.values())
        for index in range(size)
    ]
    return {
        split: [build_stats(split, *feature) for feature in features]
        for split in splits
    }


def _find_binary_features(
    values_df: DataFrame, summaries: list[Row]
) -> set[tuple[str, int]]:
    """Find each (split, feature_no) with exactly two distinct values, without shuffling values.

    A non-constant feature is binary if no value lies strictly between its min and max. Three
    distinct hashes rule this out, while all-integer values with a range of 1 confirm it. Only the
    remaining features need a second scan.
    """
    candidates = [row for row in summaries if row.low != row.high and row.n_hashes <= 2]
    unconfirmed = [
        (row.split, row.feature_no, row.low, row.high)
        for row in candidates
        if not (row.all_whole and row.high - row.low == 1)
    ]
    binary_features = {(row.split, row.feature_no) for row in candidates}
    if unconfirmed:
        schema = "split string, feature_no int, low double, high double"
        ranges_df = F.broadcast(
            create_small_table(values_df.sparkSession, unconfirmed, schema)
        )
        interior_df = values_df.join(ranges_df, ["split", "feature_no"]).filter(
            "low < value AND value < high"
        )
        binary_features -= set(
            map(tuple, interior_df.select("split", "feature_no").distinct().collect())
        )
    return binary_features


def impute_features(
    df: DataFrame, fill_values: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Replace nulls in `features` with the fill values for each row's split."""
    fill_array = F.coalesce(
        *(
            F.when(F.col("split") == split, constant_array(values, "double"))
            for split, values in fill_values.items()
        )
    )
    imputed = F.zip_with(
        "features", fill_array, lambda value, fill_value: F.coalesce(value, fill_value)
    )
    return df.withColumn("features", imputed)

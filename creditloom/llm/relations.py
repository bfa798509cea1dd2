"""Skew-resistant joins and prefix sums.

Only DataFrame functions are used here, so no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.settings import SEED
from creditloom.sources.scratch import store
from creditloom.sources.small import MAX_BROADCAST_ROWS

# Hot keys get salt buckets in proportion to their sampled frequency, up to a limit.
_SAMPLED_SHARE = 0.01
_SALTS_PER_SAMPLED_ROW = 50
_MAX_SALTS = 4096
_MAX_HOT_KEYS = 4096
_SMALL_INPUT_BYTES = 64 << 20
_ROWS_PER_FILE = 500_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small single-file input that would otherwise be processed by one task."""
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size_bytes > _SMALL_INPUT_BYTES or len(rows.inputFiles()) != 1:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def store_compactly(rows: DataFrame, n_rows: int) -> DataFrame:
    """Materialise about `n_rows` narrow rows with `store`, repartitioning to avoid small files."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    # Avoid `coalesce`: join memory is only released when a task ends, so it would accumulate.
    return store(rows.repartition(max(parallelism, n_rows // _ROWS_PER_FILE)))


def with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a narrow table of at most `n_rows` rows: broadcast if small, otherwise shuffle hash.

    Both strategies avoid sorting the other side of the join, which may hold full texts.
    """
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df.hint("shuffle_hash")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, n_keys: int, spread_by: str
) -> DataFrame:
    """Left join `rows` to `lookup_df`, which has one row per key and at most `n_keys` keys.

    The join is null-safe, and unmatched rows get nulls. If the lookup table is too large to
    broadcast, hot keys are salted by `spread_by` and `rows` is read twice. Hot keys are detected by
    sampling, which affects only the partitioning and not the result.
    """
    if n_keys <= MAX_BROADCAST_ROWS:
        return _left_join(rows, F.broadcast(lookup_df), [key])
    key_counts_df = rows.select(key).sample(_SAMPLED_SHARE, SEED).groupBy(key).count()
    hot_keys_df = key_counts_df.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS)
    salts_per_key = F.least(F.col("count") * _SALTS_PER_SAMPLED_ROW, F.lit(_MAX_SALTS))
    salts_df = F.broadcast(store(hot_keys_df.select(key, salts_per_key.alias("_salt"))))

    n_salts = F.coalesce("_salt", F.lit(1))
    row_salt = F.pmod(F.xxhash64(spread_by), n_salts)
    all_salts = F.sequence(F.lit(0), n_salts - 1)
    salted_df = _left_join(rows, salts_df, [key]).withColumn("_salt", row_salt)
    replicated_df = _left_join(lookup_df, salts_df, [key]).withColumn(
        "_salt", F.explode(all_salts)
    )
    return _left_join(salted_df, replicated_df, [key, "_salt"]).drop("_salt")


def _left_join(rows: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    aliases = {key: f"_their_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(right_df.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def with_range_partitions(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order` and add `range_no`. Materialised because bounds are sampled."""
    return store(
        rows.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id())
    )


def sum_preceding(
    value_col: str, keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    """Sum `value_col` over the preceding rows of a window partition, whose size must be bounded."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def with_prefix_sums(
    rows: DataFrame, order: Sequence[Column | str], value_cols: Sequence[str]
) -> DataFrame:
    """Add `<column>_before`, the exclusive prefix sum in `order`, for each of `value_cols`.

    Each range partition is summed independently and offset by the totals of preceding partitions.
    """
    ranged_df = with_range_partitions(rows, order)
    totals_df = ranged_df.groupBy("range_no").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = [
        sum_preceding(name, [], ["range_no"]).alias(f"_{name}") for name in value_cols
    ]
    # The totals have one row per partition, so they are safe to broadcast.
    joined_df = ranged_df.join(
        F.broadcast(totals_df.select("range_no", *offsets)), "range_no"
    )
    prefix_sums = [
        (F.col(f"_{name}") + sum_preceding(name, ["range_no"], order)).alias(
            f"{name}_before"
        )
        for name in value_cols
    ]
    return joined_df.select(*rows.columns, *prefix_sums)

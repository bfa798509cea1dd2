"""Train/validation splits, cross-validation folds and resampling with exact sizes.

All sampling is based on a seeded hash of the row's key columns, so results are deterministic
regardless of input order, partitioning or task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import constant_array, flag, seeded_hash
from creditloom.settings import SEED
from creditloom.sources.small import MAX_BROADCAST_ROWS
from creditloom.sources.tables import union_by_name

FIT, VALIDATION = "fit", "validation"
VALIDATION_PERCENT = 15
N_FOLDS = 5

_MAX_BUCKET_BITS = 16


class ShuffledOrder:
    """A pseudo-random row ordering, optionally with all of class 0 before all of class 1.

    Rows are bucketed evenly by the leading bits of their hash. Per-bucket counts give each
    bucket's start offset, so rows are only sorted within a bucket, avoiding a global sort.
    """

    def __init__(
        self,
        rows: DataFrame,
        salt: str,
        seed: int,
        identity: Sequence[str] = ("uid",),
        by_class: bool = False,
    ):
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bits = min((8 * n_partitions).bit_length(), _MAX_BUCKET_BITS)
        row_hash = F.shiftrightunsigned(seeded_hash(seed, salt, *identity), 1)
        stratum = F.col("target") if by_class else F.lit(0)
        self._rows = rows
        self._bucket = (stratum * 2**bits + F.shiftright(row_hash, 63 - bits)).cast(
            "int"
        )
        self._sort_key = [self._bucket, row_hash, *map(F.col, identity)]

        counts = dict(rows.groupBy(self._bucket).count().collect())
        self._starts = [
            0,
            *accumulate(counts.get(bucket, 0) for bucket in range(2 * 2**bits)),
        ]
        self.size = self._starts[-1]
        positive_offset = self._starts[2**bits]
        self.class_places = (range(positive_offset), range(positive_offset, self.size))

    def numbered(self, index_col: str) -> DataFrame:
        """Return the rows with their zero-based index in the column `index_col`."""
        return self._rows.withColumn(index_col, self._place())

    def segment(self, boundaries: Sequence[int]) -> Column:
        """Return each row's segment: the number of `boundaries` at or below its index.

        Only buckets containing a boundary are sorted, to find the boundary row's sort key. All
        other rows are compared with that key, so they need no shuffle, however wide they are.
        """
        valid_boundaries = [boundary for boundary in boundaries if boundary < self.size]
        buckets = [
            sum(start <= boundary for start in self._starts) - 1
            for boundary in valid_boundaries
        ]
        candidates = self._rows.filter(self._bucket.isin(buckets))
        indexed = candidates.select(self._place().alias("place"), *self._sort_key)
        keys = {
            index: key
            for index, *key in indexed.filter(
                F.col("place").isin(valid_boundaries)
            ).collect()
        }
        return sum(
            (
                flag(self._is_at_or_after(keys[boundary]))
                for boundary in valid_boundaries
            ),
            F.lit(0),
        )

    def _place(self) -> Column:
        bucket, *order_cols = self._sort_key
        rank_in_bucket = F.row_number().over(
            Window.partitionBy(bucket).orderBy(*order_cols)
        )
        return constant_array(self._starts, "long")[bucket] + rank_in_bucket - 1

    def _is_at_or_after(self, key: Sequence) -> Column:
        condition = F.lit(True)
        for column, value in reversed(list(zip(self._sort_key, key, strict=True))):
            condition = (column > value) | ((column == value) & condition)
        return condition


def with_validation_split(
    labelled: DataFrame, validation_percent: int = VALIDATION_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add `part`, a stratified 'fit'/'validation' split. The validation size is rounded up."""
    order = ShuffledOrder(labelled, "parts", seed, by_class=True)
    positive_indices = order.class_places[1]
    n_validation = -(-order.size * validation_percent // 100)
    n_validation_positive = (
        2 * n_validation * len(positive_indices) + order.size
    ) // max(2 * order.size, 1)
    # The validation range spans the boundary between the two classes.
    end = positive_indices.start + n_validation_positive
    is_validation = order.segment([end - n_validation, end]) == 1
    return labelled.withColumn("part", F.when(is_validation, VALIDATION).otherwise(FIT))


def with_folds(rows: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Add a zero-based, unstratified `fold` column. Remainder rows go to the first folds."""
    order = ShuffledOrder(rows, "folds", seed)
    fold_size, remainder = divmod(order.size, n_folds)
    starts = [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]
    return rows.withColumn("fold", order.segment(starts))


def sample_index(indices: range, salt: str, seed: int, sample_id_col: str) -> Column:
    """Sample uniformly from `indices` for each value of the column `sample_id_col`."""
    return (
        F.pmod(seeded_hash(seed, salt, sample_id_col), F.lit(max(len(indices), 1)))
        + indices.start
    )


class ClassSampler:
    """Rebalances the classes of a narrow labelled DataFrame by sampling with replacement.

    Each output row has a `draw_no`, which together with its uid forms a unique key.
    """

    def __init__(self, labelled: DataFrame, seed: int = SEED):
        self._labelled, self._seed = labelled, seed
        self._order = ShuffledOrder(labelled, "pool", seed, by_class=True)
        self.n_negative, self.n_positive = map(len, self._order.class_places)

    def oversampled_minority(self) -> DataFrame:
        """Keep every class 0 row once and oversample class 1 to the same size."""
        negatives = self._labelled.filter("target = 0").withColumn("draw_no", F.lit(-1))
        return union_by_name([negatives, self.draw({1: self.n_negative})])

    def both_resampled(self) -> DataFrame:
        """Resample each class to a quarter of the size of class 0."""
        return self.draw(dict.fromkeys((0, 1), self.n_negative // 4))

    def draw(self, counts: Mapping[int, int]) -> DataFrame:
        """Sample the given number of rows from each class. An empty class yields no rows."""
        return union_by_name(
            self._draw(target, count) for target, count in counts.items()
        )

    def shuffled(self, sampled: DataFrame) -> DataFrame:
        """Assign a `row_no` to the sampled rows in pseudo-random order."""
        order = ShuffledOrder(
            sampled, "shuffle", self._seed, identity=("uid", "draw_no")
        )
        return order.numbered("row_no").select("row_no", *self._labelled.columns)

    def _draw(self, target: int, count: int) -> DataFrame:
        indices = self._order.class_places[target]
        sample_ids = self._labelled.sparkSession.range(count if indices else 0).toDF(
            "draw_no"
        )
        sampled_index = sample_index(indices, f"class {target}", self._seed, "draw_no")
        class_rows = self._order.numbered("_at").filter(F.col("target") == target)
        # Broadcast a small class to avoid join skew; samples spread evenly over a large class.
        class_rows = (
            F.broadcast(class_rows)
            if len(indices) <= MAX_BROADCAST_ROWS
            else class_rows
        )
        return (
            sample_ids.withColumn("_at", sampled_index)
            .join(class_rows, "_at")
            .drop("_at")
        )

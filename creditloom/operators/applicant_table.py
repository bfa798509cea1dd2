"""The applicant table, computed once and shared by everything that is fitted on it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.batches import Unpacker
from creditloom.kinds import DATE_EXTREMES, KINDS, NUMERIC_FEATURES
from creditloom.operators.applicants import (
    DESCRIPTIVE_COLUMNS,
    build_packed_applicants,
    build_source_profiles,
    unpack_vectors,
    with_compact_vectors,
    with_feature_vectors,
    with_numeric_vectors,
)
from creditloom.operators.encoding import TypeCensus, Vocabulary
from creditloom.operators.imputation import (
    MissingValueStats,
    impute_features,
    compute_missing_stats,
    compute_indicator_missing_stats,
)
from creditloom.operators.quality import (
    FeatureValidator,
    count_null_features_by_split,
    diff_column_names,
)
from creditloom.operators.type_sets import fit_encoders
from creditloom.settings import SPLITS, TEST, TRAIN
from creditloom.sources.scratch import store
from creditloom.sources.small import create_small_table
from creditloom.sources.tables import CreditData


@dataclass(frozen=True)
class ApplicantTable:
    """Train and, optionally, test applicants, encoded with the training vocabulary."""

    # Materialised output of `build_packed_applicants`.
    packed: DataFrame
    vocabulary: Vocabulary
    splits: Sequence[str]

    @classmethod
    def build(
        cls, cleaned: CreditData, type_counts: TypeCensus, splits: Sequence[str]
    ) -> "ApplicantTable":
        """Aggregate and join once, then write Parquet partitioned by split so scans are pruned."""
        encoders = fit_encoders(cleaned.histories, type_counts)
        vocabulary = Vocabulary(
            {kind.name: encoder.kept for kind, encoder in encoders.items()}
        )
        packed = build_packed_applicants(
            build_source_profiles(cleaned.histories, encoders), cleaned.flags
        )
        return cls(store(packed, ["split"]), vocabulary, splits)

    @cached_property
    def unfilled(self) -> DataFrame:
        return with_feature_vectors(self.packed, self.vocabulary)

    @property
    def feature_names(self) -> list[str]:
        return self.vocabulary.feature_names

    @cached_property
    def gaps(self) -> dict[str, list[MissingValueStats]]:
        vectors = with_numeric_vectors(self.packed)
        numeric_stats = compute_missing_stats(
            vectors, self.splits, len(NUMERIC_FEATURES)
        )
        widths = {
            kind.types_column: len(self.vocabulary.kept[kind.name]) for kind in KINDS
        }
        indicator_stats = compute_indicator_missing_stats(
            self.packed, self.splits, widths
        )
        return {
            split: numeric_stats[split] + indicator_stats[split]
            for split in self.splits
        }

    def size(self, split: str) -> int:
        """Return the number of applicants in a split."""
        stats = self.gaps[split][0]
        return stats.n_known + stats.n_missing

    def fill_values(self, split: str) -> list[float | None]:
        return [stats.fill_value for stats in self.gaps[split]]

    def fill(self, df: DataFrame) -> DataFrame:
        return impute_features(
            df, {split: self.fill_values(split) for split in self.splits}
        )

    @cached_property
    def filled(self) -> DataFrame:
        """Applicants with missing values imputed from each split's own statistics."""
        return self.fill(self.unfilled)

    @property
    def compact(self) -> DataFrame:
        """(split, uid, target, features) rows for tasks that build imputed vectors with `unpacker`.

        `filled` is several times more expensive, as Spark interprets its lambdas per element.
        """
        return with_compact_vectors(self.packed)

    @property
    def unpacker(self) -> Unpacker:
        fill_values = {split: self.fill_values(split) for split in self.splits}
        return partial(unpack_vectors, self.vocabulary, fill_values)

    def check(
        self, df: DataFrame, flag_columns: Mapping[str, Sequence[str]]
    ) -> FeatureValidator:
        """Compare the splits of `unfilled` or `filled`, given the columns of each flag table."""
        return self._compare(count_null_features_by_split(df), flag_columns)

    def check_filled(
        self, flag_columns: Mapping[str, Sequence[str]]
    ) -> FeatureValidator:
        """Compare the splits using the imputed vectors that `unpacker` passes to a model."""
        unpack = self.unpacker
        count_nulls = F.arrow_udf(
            lambda compact: pa.array(unpack(compact)[1].sum(axis=1)), "long"
        )
        null_counts = self.compact.groupBy("split").agg(F.sum(count_nulls("features")))
        return self._compare(dict(null_counts.collect()), flag_columns)

    def _compare(
        self, null_counts: Mapping[str, int], flag_columns: Mapping[str, Sequence[str]]
    ) -> FeatureValidator:
        shared_columns = [*self.feature_names, *DATE_EXTREMES]
        train_columns, test_columns = (
            [*shared_columns, *flag_columns[split]] for split in SPLITS
        )
        return FeatureValidator(
            n_features=len(self.feature_names),
            train_only=diff_column_names(train_columns, test_columns),
            test_only=diff_column_names(test_columns, train_columns),
            train_nulls=null_counts.get(TRAIN, 0),
            test_nulls=null_counts.get(TEST, 0),
        )

    def gap_report(self) -> DataFrame:
        """Return missing-value statistics and the fill value for each split and feature."""
        rows = [
            (
                split,
                name,
                stats.n_known,
                stats.n_missing,
                stats.two_valued,
                stats.fill_value,
            )
            for split, split_stats in self.gaps.items()
            for name, stats in zip(self.feature_names, split_stats, strict=True)
        ]
        schema = (
            "split string, feature string, n_known long, n_missing long, two_valued boolean, "
            "fill_value double"
        )
        return create_small_table(self.unfilled.sparkSession, rows, schema)

    def null_report(self) -> DataFrame:
        """Report columns with nulls before imputation, after zero fill and after mean fill."""
        stages = ("merged", "zero_filled", "mean_filled")
        rows = []
        for split, split_stats in self.gaps.items():
            for name, stats in zip(self.feature_names, split_stats, strict=True):
                n_null_stages = 1 if stats.two_valued else 2 if stats.n_known else 3
                rows += [
                    (split, stage, name, stats.n_missing)
                    for stage in stages[:n_null_stages]
                ]

        unimputed_columns = [*DESCRIPTIVE_COLUMNS, "target"]
        null_counts = self.unfilled.groupBy("split").agg(
            *(F.count_if(F.isnull(c)) for c in unimputed_columns)
        )
        for split, *counts in null_counts.collect():
            for name, count in zip(unimputed_columns, counts, strict=True):
                if (split, name) != (TEST, "target"):
                    rows += [(split, stage, name, count) for stage in stages]

        schema = "split string, stage string, column_name string, n_null long"
        return create_small_table(self.unfilled.sparkSession, rows, schema).filter(
            "n_null > 0"
        )

"""Jobs that split and resample the labelled applicants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.applicants import (
    explode_features,
    filter_labelled,
    with_feature_names,
)
from creditloom.operators.neighbours import nearest_neighbours
from creditloom.operators.sampling import (
    ClassSampler,
    with_folds,
    with_validation_split,
)
from creditloom.operators.synthetic import defaulter_points, synthetic_defaulters
from creditloom.plans.inputs import load_scaled_applicants
from creditloom.settings import RUN_DATE, SEED
from creditloom.sources.tables import read_table


def _read_labelled_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(read_table(spark, data_dir, "train_flags"))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign 15% of each class of labelled applicants to validation and the rest to training."""
    return with_validation_split(
        _read_labelled_flags(spark, data_dir).select("uid", "target"), seed=seed
    )


def kfold_assign(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign the labelled applicants to five shuffled folds of near-equal size."""
    return with_folds(
        _read_labelled_flags(spark, data_dir).select("uid", "target"), seed=seed
    )


def oversample_minority(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Keep all non-defaulters, oversample defaulters to match, and shuffle the result."""
    sampler = ClassSampler(_read_labelled_flags(spark, data_dir), seed)
    return sampler.shuffled(sampler.oversampled_minority())


def resample_both_classes(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Resample each class to a quarter of the non-defaulter count and shuffle the result."""
    sampler = ClassSampler(_read_labelled_flags(spark, data_dir), seed)
    return sampler.shuffled(sampler.both_resampled())


def minority_neighbours(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find each defaulter's five nearest neighbours among defaulters by standardised features."""
    scaled_df, _ = load_scaled_applicants(spark, data_dir, run_date)
    return nearest_neighbours(defaulter_points(scaled_df))


def synthetic_minority_rows(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, seed: int = SEED
) -> DataFrame:
    """Generate synthetic defaulters to balance the classes, with one row per feature."""
    scaled_df, feature_names = load_scaled_applicants(spark, data_dir, run_date)
    provenance_columns = ["base_uid", "neighbour_uid", "gap"]
    values_df = explode_features(
        synthetic_defaulters(scaled_df, seed=seed), "synthetic_no", *provenance_columns
    )
    features_df = with_feature_names(values_df, feature_names)
    return features_df.selectExpr(
        "synthetic_no", "feature", *provenance_columns, "value AS scaled"
    )

"""Shared job inputs: raw records, cleaned records and the applicant table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.kinds import NUMERIC_FEATURES
from creditloom.operators.applicant_table import ApplicantTable
from creditloom.operators.applicants import filter_labelled, build_numeric_applicants
from creditloom.operators.cleaning import clean_accounts, clean_sources, clean_enquiries
from creditloom.operators.encoding import TypeCensus
from creditloom.operators.scaling import Scaler
from creditloom.settings import TRAIN
from creditloom.sources.scratch import materialize
from creditloom.sources.tables import CreditData, read_splits


def read_raw_data(
    spark: SparkSession, data_dir: str, splits: Sequence[str]
) -> CreditData:
    """Read the raw accounts, enquiries and flags for the given splits."""
    kinds = ("accounts", "enquiries", "flags")
    return CreditData(*(read_splits(spark, data_dir, kind, splits) for kind in kinds))


def cleaned_accounts(
    spark: SparkSession, data_dir: str, splits: Sequence[str], run_date: date
) -> DataFrame:
    return clean_accounts(read_splits(spark, data_dir, "accounts", splits), run_date)


def load_cleaned_enquiries(
    spark: SparkSession, data_dir: str, splits: Sequence[str]
) -> DataFrame:
    return clean_enquiries(read_splits(spark, data_dir, "enquiries", splits))


def load_cleaned_data(
    spark: SparkSession, data_dir: str, splits: Sequence[str], run_date: date
) -> CreditData:
    return clean_sources(read_raw_data(spark, data_dir, splits), run_date)


def build_applicant_table(
    spark: SparkSession, data_dir: str, splits: Sequence[str], run_date: date
) -> ApplicantTable:
    raw_data = read_raw_data(spark, data_dir, splits)
    type_census = TypeCensus.of_readable(raw_data.histories)
    return ApplicantTable.build(clean_sources(raw_data, run_date), type_census, splits)


def numeric_features(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    names: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Materialize the train applicants' `target` and selected numeric `features`, unimputed."""
    data = load_cleaned_data(spark, data_dir, [TRAIN], run_date)
    return materialize(build_numeric_applicants(data.histories, data.flags, names))


def load_scaled_applicants(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[DataFrame, list[str]]:
    """Return labelled applicants as standardised (uid, target, features), plus feature names."""
    table = build_applicant_table(spark, data_dir, [TRAIN], run_date)
    labelled_df = filter_labelled(table.compact).drop("split")
    feature_names = table.feature_names
    scaler = Scaler.fit(labelled_df, len(feature_names), table.unpacker)
    return scaler.transform_compact(labelled_df, table.unpacker), feature_names

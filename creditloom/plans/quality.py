"""Data quality jobs that validate the inputs and the applicant table before training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.operators import quality
from creditloom.operators.encoding import collect_typed_records
from creditloom.plans.features import account_profile
from creditloom.plans.inputs import (
    build_applicant_table,
    load_cleaned_data,
    read_raw_data,
)
from creditloom.settings import RUN_DATE, SPLITS
from creditloom.sources.scratch import materialize
from creditloom.sources.small import create_small_table
from creditloom.sources.tables import read_table, union_by_name, read_flag_columns

_CONTROL_TOTAL_COLUMNS = {
    "train_accounts": ["loan_amount", "amount_overdue"],
    "test_accounts": ["loan_amount", "amount_overdue"],
    "train_enquiries": ["enquiry_amt"],
    "test_enquiries": ["enquiry_amt"],
    "train_flags": ["target"],
}
_CATEGORICAL_COLUMNS = {
    "train_accounts": ["credit_type"],
    "test_accounts": ["credit_type"],
    "train_enquiries": ["enquiry_type"],
    "test_enquiries": ["enquiry_type"],
    "train_flags": ["name_contract_type", "target"],
    "test_flags": ["name_contract_type"],
}


def _with_table_name(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), "*")


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, completeness and cardinality of every column in the six input tables."""
    table_names = [f"{split}_{kind}" for split in SPLITS for kind in schemas.RECORDS]
    return union_by_name(
        _with_table_name(
            name, quality.summarize_columns(read_table(spark, data_dir, name))
        )
        for name in table_names
    )


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts, sums and means of the amounts and label for source reconciliation."""
    return union_by_name(
        _with_table_name(
            name,
            quality.compute_control_totals(read_table(spark, data_dir, name), columns),
        )
        for name, columns in _CONTROL_TOTAL_COLUMNS.items()
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each credit type, enquiry type, contract type and label."""
    values_df = union_by_name(
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS table_name",
            f"'{column}' AS column_name",
            f"string({column}) AS value",
        )
        for name, columns in _CATEGORICAL_COLUMNS.items()
        for column in columns
    )
    return quality.rank_frequencies(values_df, ["table_name", "column_name"])


def complete_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw train account records that have no missing values."""
    return quality.drop_rows_with_nulls(read_table(spark, data_dir, "train_accounts"))


def incomplete_profiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return account profiles with nulls caused by a value missing from all their accounts."""
    return quality.find_rows_with_nulls(account_profile(spark, data_dir, run_date))


def unmatched_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicants with valid accounts but no valid enquiries, or vice versa."""
    data = load_cleaned_data(spark, data_dir, SPLITS, RUN_DATE)
    return quality.find_unmatched_applicants(data.accounts, data.enquiries)


def applicant_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicants and their labels by which of the three sources they appear in."""
    return quality.compute_source_coverage(read_raw_data(spark, data_dir, SPLITS))


def null_profile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report applicant columns with nulls after the join, zero fill and mean imputation."""
    return build_applicant_table(spark, data_dir, SPLITS, run_date).null_report()


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that only one split would have if each were encoded independently."""
    records_df = collect_typed_records(
        load_cleaned_data(spark, data_dir, SPLITS, RUN_DATE).histories
    )
    types_df = materialize(
        records_df.select("split", "pattern", "type_name").distinct()
    )
    baselines_df = types_df.groupBy("split", "pattern").agg(
        F.min("type_name").alias("type_name")
    )
    # Safe to broadcast: there is only one baseline category per split and kind.
    encoded_types_df = types_df.join(
        F.broadcast(baselines_df), types_df.columns, "anti"
    )
    flag_columns = read_flag_columns(spark, data_dir)
    flag_rows = [
        (split, name) for split, columns in flag_columns.items() for name in columns
    ]
    columns_df = create_small_table(
        spark, flag_rows, "split string, column_name string"
    ).union(encoded_types_df.selectExpr("split", "printf(pattern, type_name)"))
    splits_df = columns_df.groupBy("column_name").agg(
        F.collect_set("split").alias("splits")
    )
    return splits_df.filter("size(splits) = 1").selectExpr(
        "column_name", "splits[0] || '_only' AS side"
    )


def verify_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check that the splits differ only by the label and have no nulls, pre and post imputation."""
    table = build_applicant_table(spark, data_dir, SPLITS, run_date)
    flag_columns = read_flag_columns(spark, data_dir)
    rows = []
    for stage, applicants_df in {
        "merged": table.unfilled,
        "filled": table.filled,
    }.items():
        result = table.check(applicants_df, flag_columns)
        mismatched_columns = ("|".join(result.train_only), "|".join(result.test_only))
        null_counts = (result.train_nulls, result.test_nulls)
        rows.append(
            (stage, result.n_features, *mismatched_columns, *null_counts, result.passed)
        )
    schema = (
        "stage string, n_features int, train_only string, test_only string, train_nulls long, "
        "test_nulls long, passed boolean"
    )
    return create_small_table(spark, rows, schema)

"""Exploratory data analysis jobs: data distributions and factors associated with default."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.kinds import NUMERIC_FEATURES
from creditloom.operators import exploration
from creditloom.operators.applicant_table import ApplicantTable
from creditloom.operators.applicants import filter_labelled, select_features
from creditloom.operators.cleaning import clean_accounts
from creditloom.operators.correlation import compute_correlations
from creditloom.operators.quality import cast_booleans_to_int, numeric_columns
from creditloom.operators.quantiles import approx_percentiles
from creditloom.operators.timelines import most_overdue
from creditloom.plans.inputs import (
    build_applicant_table,
    cleaned_accounts,
    load_cleaned_data,
    load_cleaned_enquiries,
    numeric_features,
    read_raw_data,
)
from creditloom.settings import RUN_DATE, SPLITS, TRAIN
from creditloom.sources.scratch import resolve_output_folder
from creditloom.sources.tables import CreditData, read_table, union_by_name
from creditloom.sources.versions import publish

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def _compute_histograms(raw: CreditData) -> DataFrame:
    values = union_by_name(
        [
            exploration.amounts(
                raw.accounts, ["loan_amount", "amount_overdue"], "split"
            ),
            exploration.amounts(raw.enquiries, ["enquiry_amt"], "split"),
        ]
    )
    return exploration.compute_histograms(values, ["split", "measure"])


def _compute_correlations(table: ApplicantTable) -> DataFrame:
    variables = F.array_append("features", F.col("target").cast("double")).alias(
        "features"
    )
    return compute_correlations(
        filter_labelled(table.filled).select(variables),
        [*table.feature_names, "target"],
    )


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of loan, overdue and enquiry amounts, with bins shared by both splits."""
    return _compute_histograms(read_raw_data(spark, data_dir, SPLITS))


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of the train loan and enquiry amounts by type, in a single pass."""
    measures = {
        "train_accounts": ("loan_amount", "credit_type"),
        "train_enquiries": ("enquiry_amt", "enquiry_type"),
    }
    values = union_by_name(
        exploration.amounts(
            read_table(spark, data_dir, name),
            [amount_col],
            F.col(type_col).alias("type_name"),
        )
        for name, (amount_col, type_col) in measures.items()
    )
    keys = ["measure", "type_name"]
    estimates = approx_percentiles(
        values.filter("type_name IS NOT NULL"), keys, percents
    )
    return estimates.selectExpr(*keys, "percent", "n_values", "value AS amount")


def approx_applicants_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct train applicants per year and credit or enquiry type."""
    return exploration.summarise_yearly_activity(
        load_cleaned_data(spark, data_dir, [TRAIN], RUN_DATE).histories
    )


def feature_distributions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each numeric feature's mean, stddev, min, max and exact quartiles before imputation."""
    return exploration.summarise_distributions(
        numeric_features(spark, data_dir, run_date)
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute pairwise correlations between all model features and the target."""
    return _compute_correlations(
        build_applicant_table(spark, data_dir, [TRAIN], run_date)
    )


def single_feature_auc(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each numeric feature's univariate AUC as a predictor of default."""
    return exploration.separation(numeric_features(spark, data_dir, run_date))


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by contract type, by credit type and by enquiry type."""
    return exploration.rates_by_category(read_raw_data(spark, data_dir, [TRAIN]))


def default_rate_by_overdue_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by worst past payment delay and current overdue status."""
    accounts = cleaned_accounts(spark, data_dir, [TRAIN], RUN_DATE)
    flags = read_table(spark, data_dir, "train_flags")
    return exploration.rates_by_overdue_pattern(accounts, flags)


def default_rate_by_enquiry_activity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute default rates by the number of enquiries in the last month, quarter and year."""
    enquiries = load_cleaned_enquiries(spark, data_dir, [TRAIN])
    flags = read_table(spark, data_dir, "train_flags")
    return exploration.rates_by_enquiry_activity(enquiries, flags, run_date)


def default_rate_by_decile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute default rates by decile of the main amount, delay and duration features."""
    applicants = numeric_features(
        spark, data_dir, run_date, exploration.DECILE_FEATURES
    )
    return exploration.rates_by_decile(applicants)


def delay_by_history_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delinquency curves over the life of an account, for each credit type."""
    return exploration.compute_delay_curves(
        cleaned_accounts(spark, data_dir, [TRAIN], RUN_DATE)
    )


def top_overdue_applicants(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top train applicants by overdue amount for each credit type, with their labels."""
    # Spark evaluates predicates in order, so filtering first skips costlier checks for most accounts.
    overdue = read_table(spark, data_dir, "train_accounts").filter("amount_overdue > 0")
    flags = read_table(spark, data_dir, "train_flags")
    return most_overdue(clean_accounts(overdue, RUN_DATE), flags, places)


def _to_report_section(
    name: str, df: DataFrame, subject: str, segment: str | None = None
) -> DataFrame:
    """Unpivot an analysis result to the report's long format, with one row per numeric value."""
    df = cast_booleans_to_int(df)
    stat_cols = [
        column for column in numeric_columns(df) if column not in (subject, segment)
    ]
    return df.selectExpr(
        f"'{name}' AS section",
        f"string({subject}) AS subject",
        f"string({segment or 'NULL'}) AS segment",
        *(f"double({column}) AS {column}" for column in stat_cols),
    ).unpivot(["section", "subject", "segment"], stat_cols, "statistic", "value")


def exploratory_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the full analysis of the train split as one long-format table, ready to chart.

    `section` names the analysis, `subject` the feature or dimension analysed, and `segment` an
    optional bin, category or second feature. Each row holds the `value` of one `statistic`.
    """
    raw = read_raw_data(spark, data_dir, [TRAIN])
    data = load_cleaned_data(spark, data_dir, [TRAIN], run_date)
    table = build_applicant_table(spark, data_dir, [TRAIN], run_date)
    numeric_df, decile_features_df = (
        select_features(table.unfilled, table.feature_names, names)
        for names in (NUMERIC_FEATURES, exploration.DECILE_FEATURES)
    )
    by_pattern = exploration.rates_by_overdue_pattern(data.accounts, data.flags)
    by_activity = exploration.rates_by_enquiry_activity(
        data.enquiries, data.flags, run_date
    )
    yearly_activity = exploration.summarise_yearly_activity(data.histories)
    sections = [
        _to_report_section(
            "overall",
            exploration.compute_default_rates(filter_labelled(raw.flags), "split"),
            "split",
        ),
        _to_report_section("amounts", _compute_histograms(raw), "measure", "bin_from"),
        _to_report_section(
            "distribution", exploration.summarise_distributions(numeric_df), "feature"
        ),
        _to_report_section("separation", exploration.separation(numeric_df), "feature"),
        _to_report_section(
            "correlation", _compute_correlations(table), "feature_a", "feature_b"
        ),
        _to_report_section(
            "by_decile",
            exploration.rates_by_decile(decile_features_df),
            "feature",
            "decile",
        ),
        _to_report_section(
            "by_category", exploration.rates_by_category(raw), "dimension", "category"
        ),
        _to_report_section(
            "by_overdue_pattern", by_pattern, "delay_band", "has_overdue"
        ),
        _to_report_section(
            "by_enquiry_activity", by_activity, "window_days", "n_enquiries"
        ),
        _to_report_section(
            "delay_curve",
            exploration.compute_delay_curves(data.accounts),
            "credit_type",
            "month_no",
        ),
        _to_report_section(
            "yearly_volume", yearly_activity, "concat(kind, ': ', type_name)", "year"
        ),
    ]
    return publish(
        union_by_name(sections),
        resolve_output_folder(spark, output_dir) / "exploratory_report",
    )

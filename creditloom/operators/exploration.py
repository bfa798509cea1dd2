"""Exploratory analysis: default rates by segment, amount distributions and trends over time."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.history import max_delay
from creditloom.functions.numbers import finite_or_null, one_two_five_floor, round_to
from creditloom.kinds import NUMERIC_FEATURES, HistoryKind
from creditloom.operators.applicants import (
    explode_features,
    filter_labelled,
    with_feature_names,
)
from creditloom.operators.quantiles import QUARTILES, describe, rank_distinct_values
from creditloom.operators.roc import exact_auc
from creditloom.operators.row_features import explode_monthly_delays
from creditloom.sources.small import create_small_table
from creditloom.sources.tables import CreditData, union_by_name

# Bands for an applicant's maximum delay, mapped to their lower bounds in days.
DELAY_BANDS = {"90+": 90, "60-89": 60, "30-59": 30, "1-29": 1, "0": 0}

ENQUIRY_WINDOWS = (30, 90, 365)
# Recent enquiry counts are capped at this value, so the top bucket includes all higher counts.
TOP_ENQUIRY_COUNT = 10

DECILE_FEATURES = (
    "loan_amount_count",
    "loan_amount_max",
    "amount_overdue_max",
    "max_delay_sum",
    "loan_duration_m_max",
    "enquiry_amt_count",
    "enquiry_amt_sum",
)

# A HyperLogLog sketch with 2**14 registers counts distinct values with a standard error below 1%.
_DISTINCT_SKETCH_BITS = 14


def amounts(df: DataFrame, columns: Sequence[str], *id_cols: Column | str) -> DataFrame:
    """Unpivot amount columns into (id_cols, measure, value) rows, keeping only finite values."""
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            finite_or_null(F.col(name).cast("double")).alias("value"),
        )
        for name in columns
    ]
    return df.select(*id_cols, F.inline(F.array(*measure_structs))).filter(
        "value IS NOT NULL"
    )


def compute_histograms(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's value count and share in fixed bins starting at 1, 2, 5, 10, 20, ..."""
    by_bin = df.groupBy(*keys, one_two_five_floor(F.col("value")).alias("bin_from"))
    share = F.col("n_values") / F.sum("n_values").over(Window.partitionBy(*keys))
    return by_bin.agg(F.count("*").alias("n_values")).withColumn("share", share)


def _with_default_rate(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "default_rate", F.col("n_defaults") / F.col("n_applicants")
    )


def compute_default_rates(
    applicants_df: DataFrame, *segment_cols: Column | str
) -> DataFrame:
    """Compute counts and the default rate per segment, given one labelled row per member."""
    counts_df = applicants_df.groupBy(*segment_cols).agg(
        F.count("*").alias("n_applicants"), F.sum("target").alias("n_defaults")
    )
    return _with_default_rate(counts_df)


def rates_by_category(data: CreditData) -> DataFrame:
    """Compute default rates by contract type, by credit type and by enquiry type."""

    def select_categories(
        df: DataFrame, category_col: str, passthrough_col: str
    ) -> DataFrame:
        categories_df = df.selectExpr(
            passthrough_col,
            f"'{category_col}' AS dimension",
            f"{category_col} AS category",
        )
        return categories_df.filter("category IS NOT NULL")

    applicants_df = filter_labelled(data.flags)
    history_types_df = union_by_name(
        select_categories(records_df, kind.type_column, "uid")
        for kind, records_df in data.histories.items()
    )
    by_history_df = (
        history_types_df.distinct()
        .join(applicants_df.select("uid", "target"), "uid")
        .drop("uid")
    )
    by_contract_df = select_categories(applicants_df, "name_contract_type", "target")
    return compute_default_rates(
        union_by_name([by_contract_df, by_history_df]), "dimension", "category"
    )


def rates_by_overdue_pattern(accounts_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Compute default rates by maximum past delay and whether any amount is currently overdue."""
    patterns_df = (
        accounts_df.select(
            "uid", "amount_overdue", max_delay(F.col("payment_hist")).alias("delay")
        )
        .groupBy("uid")
        .agg(F.max("delay").alias("delay"), F.max("amount_overdue").alias("overdue"))
    )
    bands = [
        F.when(F.col("delay") >= min_days, name)
        for name, min_days in DELAY_BANDS.items()
    ]
    return compute_default_rates(
        filter_labelled(flags_df).join(patterns_df, "uid", "left"),
        F.coalesce(*bands, F.lit("no_accounts")).alias("delay_band"),
        F.coalesce(F.col("overdue") > 0, F.lit(False)).alias("has_overdue"),
    )


def rates_by_enquiry_activity(
    enquiries_df: DataFrame,
    flags_df: DataFrame,
    run_date: date,
    windows: Sequence[int] = ENQUIRY_WINDOWS,
) -> DataFrame:
    """Compute default rates by enquiry count per lookback window (in days) ending on `run_date`."""
    age_days = F.datediff(F.lit(run_date.isoformat()).cast("date"), "enquiry_date")
    recent_counts_df = (
        enquiries_df.filter(age_days.between(0, max(windows) - 1))
        .groupBy("uid")
        .agg(*(F.count_if(age_days < days).alias(f"last_{days}") for days in windows))
    )
    window_structs = [
        F.struct(
            F.lit(days).alias("window_days"),
            F.expr(
                f"int(least(coalesce(last_{days}, 0), {TOP_ENQUIRY_COUNT})) AS n_enquiries"
            ),
        )
        for days in windows
    ]
    applicants_df = filter_labelled(flags_df).join(recent_counts_df, "uid", "left")
    per_window_df = applicants_df.select("target", F.inline(F.array(*window_structs)))
    return compute_default_rates(per_window_df, "window_days", "n_enquiries")


def _include_missing_features(
    stats_df: DataFrame, features: Sequence[str], *count_cols: str
) -> DataFrame:
    """Add feature names to `stats_df`, plus a row per missing feature with `count_cols` set to 0."""
    index_rows = [(index,) for index in range(len(features))]
    all_features_df = create_small_table(
        stats_df.sparkSession, index_rows, "feature_no int"
    )
    return with_feature_names(
        all_features_df.join(stats_df, "feature_no", "left").fillna(0, count_cols),
        features,
    )


def rates_by_decile(
    applicants_df: DataFrame, features: Sequence[str] = DECILE_FEATURES
) -> DataFrame:
    """Compute default rates per feature decile. Ties share a decile; nulls go in decile 0."""
    values_df = explode_features(filter_labelled(applicants_df), "target")
    ranked_df = rank_distinct_values(
        values_df, ["feature_no"], F.sum("target").alias("defaults")
    )
    non_null_df = ranked_df.withColumn(
        "decile", F.expr("int(1 + 10 * n_below DIV n_total)")
    )
    null_df = values_df.filter("value IS NULL").selectExpr(
        "feature_no", "0 AS decile", "1 AS n", "target AS defaults"
    )
    deciles_df = (
        union_by_name([non_null_df, null_df])
        .groupBy("feature_no", "decile")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("n").alias("n_applicants"),
            F.sum("defaults").alias("n_defaults"),
        )
    )
    return with_feature_names(_with_default_rate(deciles_df), features)


def summarise_distributions(
    applicants_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric feature."""
    stats_df = describe(explode_features(applicants_df), ["feature_no"]).select(
        "feature_no",
        "n_values",
        "mean",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )
    return _include_missing_features(stats_df, features, "n_values")


def separation(
    applicants_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature as a predictor of default.

    Values are rounded to six decimals so that sums differing only by floating-point error tie.
    """
    values_df = explode_features(filter_labelled(applicants_df), "target")
    auc_df = exact_auc(
        values_df.withColumn("score", round_to(F.col("value"), 6)), ["feature_no"]
    )
    return _include_missing_features(auc_df, features, "n_positive", "n_negative")


def compute_delay_curves(accounts_df: DataFrame) -> DataFrame:
    """Compute payment delay statistics by credit type and month of account history."""
    delay = F.col("delay_days")
    monthly_df = explode_monthly_delays(accounts_df.filter("credit_type IS NOT NULL"))
    return monthly_df.groupBy("credit_type", "month_no").agg(
        F.count("*").alias("n_accounts"),
        F.count_if(delay > 0).alias("n_late"),
        F.count_if(delay >= 90).alias("n_late_90"),
        F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
    )


def summarise_yearly_activity(histories: Mapping[HistoryKind, DataFrame]) -> DataFrame:
    """Compute record counts and approximate distinct applicant counts per kind, type and year."""
    records_df = union_by_name(
        df.dropna(subset=["uid", kind.type_column, kind.event_date]).select(
            F.lit(kind.name).alias("kind"),
            F.col(kind.type_column).alias("type_name"),
            F.year(kind.event_date).alias("year"),
            # Hash the uid because the HLL sketch ignores empty strings.
            F.xxhash64("uid").alias("applicant"),
        )
        for kind, df in histories.items()
    )
    approx_distinct = F.hll_sketch_estimate(
        F.hll_sketch_agg("applicant", _DISTINCT_SKETCH_BITS)
    )
    return records_df.groupBy("kind", "type_name", "year").agg(
        F.count("*").alias("n_records"),
        F.least(approx_distinct, F.count("*")).alias("n_applicants"),
    )

"""Feature engineering jobs: per record, per applicant and source, and per applicant overall."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.dates import QUARTER_BOUNDARY_PARTS
from creditloom.functions.numbers import round_to
from creditloom.kinds import ACCOUNTS, ENQUIRIES, HistoryKind
from creditloom.operators.applicants import (
    APPLICANT_KEY,
    explode_features,
    explode_imputed_features,
    assemble_features,
    join_sources,
    with_feature_names,
    features_to_columns,
    build_source_profiles,
    expand_features,
    with_missing_flags,
    with_packed_calendars,
    with_type_lists,
)
from creditloom.operators.cleaning import (
    clean_accounts,
    clean_sources,
    clean_enquiries,
    is_rejected,
)
from creditloom.operators.drift import compute_drift
from creditloom.operators.encoding import TypeCensus, describe_vocabulary
from creditloom.operators.exploration import amounts
from creditloom.operators.preparation import Preparation
from creditloom.operators.profiles import RecordAggregator
from creditloom.operators.quantiles import QUARTILES, describe
from creditloom.operators.row_features import (
    account_measures,
    date_features,
    with_revolving_flag,
)
from creditloom.operators.timelines import running_enquiry_means, value_lists
from creditloom.operators.type_sets import (
    fit_encoders,
    choose_type_set,
    with_indicator_text,
)
from creditloom.plans.inputs import (
    build_applicant_table,
    cleaned_accounts,
    load_cleaned_data,
    load_cleaned_enquiries,
    read_raw_data,
    load_scaled_applicants,
)
from creditloom.settings import RUN_DATE, SPLITS, TEST, TRAIN
from creditloom.sources.filesystem import SharedPath
from creditloom.sources.scratch import resolve_output_folder
from creditloom.sources.tables import CreditData, read_splits, union_by_name, table_path
from creditloom.sources.versions import new_version, publish

_RECORD_KEYS = ["split", "row_id", "uid"]


def account_row_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Derive date parts, duration, payment delays and the active flag for every valid account."""
    features = date_features(ACCOUNTS) | account_measures()
    accounts = cleaned_accounts(spark, data_dir, SPLITS, run_date)
    return accounts.withColumns(features).select(*_RECORD_KEYS, *features)


def enquiry_row_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive date parts for each enquiry, quarantining rows with an unparseable date."""
    raw = read_splits(spark, data_dir, "enquiries")
    rejected = raw.filter(is_rejected(ENQUIRIES))
    publish(rejected, resolve_output_folder(spark, output_dir) / "rejected_enquiries")
    accepted = clean_enquiries(raw).select(
        *_RECORD_KEYS, "enquiry_type", "enquiry_amt", "enquiry_date"
    )
    return accepted.withColumns(date_features(ENQUIRIES))


def extra_calendar_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Flag whether each account opened or closed on the first or last day of a quarter."""
    features = date_features(ACCOUNTS, QUARTER_BOUNDARY_PARTS)
    accounts = cleaned_accounts(spark, data_dir, SPLITS, run_date)
    return accounts.withColumns(features).select(*_RECORD_KEYS, *features)


def contract_type_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 0/1 feature indicating whether each application is for a revolving contract."""
    return with_revolving_flag(read_splits(spark, data_dir, "flags").drop("target"))


def type_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the train split's credit and enquiry types and the indicator each maps to."""
    return describe_vocabulary(
        load_cleaned_data(spark, data_dir, [TRAIN], RUN_DATE).histories
    )


def one_hot_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the type of every valid record in both splits with the train vocabulary."""
    type_stats = TypeCensus.of_readable(
        read_raw_data(spark, data_dir, [TRAIN]).histories
    )
    histories = load_cleaned_data(spark, data_dir, SPLITS, RUN_DATE).histories
    return union_by_name(
        with_indicator_text(histories[kind], encoder).select(
            "split",
            F.lit(kind.name).alias("kind"),
            "row_id",
            "uid",
            F.col(kind.type_column).alias("type_name"),
            "indicators",
        )
        for kind, encoder in fit_encoders(histories, type_stats).items()
    )


def account_stats(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate account amounts, dates, payment delays and durations per applicant."""
    raw = read_splits(spark, data_dir, "accounts")
    # No vocabulary is needed, so the type scan can skip cleaning and read only the type column.
    aggregator = RecordAggregator(
        ACCOUNTS,
        APPLICANT_KEY,
        choose_type_set(TypeCensus.take({ACCOUNTS: raw}), ACCOUNTS),
    )
    return aggregator.statistics(aggregator.totals(clean_accounts(raw, run_date)))


def _build_profile(kind: HistoryKind, raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    encoders = fit_encoders({kind: cleaned}, TypeCensus.of_readable({kind: raw}))
    return with_type_lists(
        build_source_profiles({kind: cleaned}, encoders)[kind], [kind]
    )


def account_profile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each applicant's account statistics, first and last date parts, and credit types."""
    raw = read_splits(spark, data_dir, "accounts")
    return _build_profile(ACCOUNTS, raw, clean_accounts(raw, run_date))


def enquiry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's enquiry statistics, first and last date parts, and enquiry types."""
    raw = read_splits(spark, data_dir, "enquiries")
    return _build_profile(ENQUIRIES, raw, clean_enquiries(raw))


def _build_profiles(raw: CreditData, run_date: date) -> dict[HistoryKind, DataFrame]:
    histories = clean_sources(raw, run_date).histories
    encoders = fit_encoders(histories, TypeCensus.of_readable(raw.histories))
    return build_source_profiles(histories, encoders)


def joined_applicants(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Full outer join both profiles and the flags by applicant, without imputing missing values."""
    raw = read_raw_data(spark, data_dir, SPLITS)
    return with_type_lists(join_sources(_build_profiles(raw, run_date), raw.flags))


def merged_applicants(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return `joined_applicants` with each profile's date parts packed into a single string."""
    raw = read_raw_data(spark, data_dir, SPLITS)
    profiles = _build_profiles(raw, run_date)
    packed = {
        kind: with_packed_calendars(profile, kind) for kind, profile in profiles.items()
    }
    return with_type_lists(join_sources(packed, raw.flags))


def applicant_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all applicant features, imputing each split with its own statistics.

    Credit and enquiry types are returned as two lists to keep the schema fixed.
    """
    table = build_applicant_table(spark, data_dir, SPLITS, run_date)
    return expand_features(table.filled, table.vocabulary)


def wide_applicant_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return `applicant_features` with a 0/1 column per type instead of the lists."""
    table = build_applicant_table(spark, data_dir, SPLITS, run_date)
    return features_to_columns(table.filled, table.feature_names)


def build_applicant_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write a wide, model-ready feature table per split and return the values in long format.

    `train_applicants` and `test_applicants` are written under `applicant_features` and replaced
    together. Their `gaps` column records which feature values were imputed.
    """
    table = build_applicant_table(spark, data_dir, SPLITS, run_date)
    wide = features_to_columns(
        table.fill(with_missing_flags(table.unfilled)), table.feature_names
    )
    with new_version(
        resolve_output_folder(spark, output_dir) / "applicant_features"
    ) as version:
        paths = {
            split: table_path(str(version), f"{split}_applicants") for split in SPLITS
        }
        wide.filter(F.col("split") == TRAIN).write.parquet(paths[TRAIN])
        wide.filter(F.col("split") == TEST).drop("target").write.parquet(paths[TEST])
    stored, feature_names = assemble_features(
        spark.read.schema(wide.schema).parquet(*paths.values())
    )
    values = explode_imputed_features(stored, feature_names, *APPLICANT_KEY, "target")
    return values.select(*APPLICANT_KEY, "feature", "value", "was_missing", "target")


def applicant_features_train_fills(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return both splits' features imputed with train statistics, matching a saved model's input."""
    table = build_applicant_table(spark, data_dir, SPLITS, run_date)
    return expand_features(Preparation.of(table).fill(table.unfilled), table.vocabulary)


def apply_saved_fills(
    spark: SparkSession, data_dir: str, output_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply the preprocessing saved in `output_dir` to test applicants. Reads no train tables."""
    preprocessor = Preparation.load(SharedPath(spark, output_dir) / "preparation")
    data = load_cleaned_data(spark, data_dir, [TEST], run_date)
    unimputed = with_missing_flags(
        preprocessor.unfilled(preprocessor.profiles(data.histories), data.flags)
    )
    return explode_imputed_features(
        preprocessor.fill(unimputed), preprocessor.vocabulary.feature_names, "uid"
    )


def features_with_saved_fills(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Save the train vocabulary and fill values, then reload and apply them to the test split."""
    folder = resolve_output_folder(spark, output_dir)
    Preparation.of(build_applicant_table(spark, data_dir, [TRAIN], run_date)).save(
        folder / "preparation"
    )
    return apply_saved_fills(spark, data_dir, str(folder), run_date)


def feature_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure each feature's drift between the train and test splits."""
    table = build_applicant_table(spark, data_dir, SPLITS, run_date)
    return compute_drift(table.unfilled, table.feature_names)


def fill_values(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the missing value count and fill value for each feature and split."""
    return build_applicant_table(spark, data_dir, SPLITS, run_date).gap_report()


def standardize_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Scale all features of the labelled applicants to mean 0 and standard deviation 1."""
    scaled, feature_names = load_scaled_applicants(spark, data_dir, run_date)
    values = with_feature_names(explode_features(scaled, "uid"), feature_names)
    return values.select("uid", "feature", round_to(F.col("value"), 6).alias("scaled"))


def applicant_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect distinct types and dates into lists, with one row per train applicant."""
    return value_lists(load_cleaned_data(spark, data_dir, [TRAIN], RUN_DATE))


def applicant_amount_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance, stddev and exact quartiles of each train applicant's amounts."""
    data = load_cleaned_data(spark, data_dir, [TRAIN], RUN_DATE)
    values = union_by_name(
        [
            amounts(data.accounts, ["loan_amount", "amount_overdue"], "uid"),
            amounts(data.enquiries, ["enquiry_amt"], "uid"),
        ]
    )
    return describe(values.filter("uid IS NOT NULL"), ["uid", "measure"]).selectExpr(
        "uid",
        "measure",
        "n_values",
        "variance",
        "std_dev",
        *QUARTILES,
        "q3 - q1 AS iqr",
    )


def running_enquiry_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean enquiry amount for each train applicant."""
    return running_enquiry_means(load_cleaned_enquiries(spark, data_dir, [TRAIN]))

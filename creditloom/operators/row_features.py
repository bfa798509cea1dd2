"""Row-level features for cleaned records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import CALENDAR_PARTS, duration_in_months
from creditloom.functions.history import (
    avg_delay,
    history_from_text,
    history_to_text,
    max_delay,
)
from creditloom.functions.numbers import flag
from creditloom.kinds import HistoryKind

# A contract type must match this value exactly to count as revolving.
REVOLVING_CONTRACT_TYPE = "Revolving loans"


def date_features(
    kind: HistoryKind, parts: Mapping[str, str] = CALENDAR_PARTS
) -> dict[str, Column]:
    """Return the given calendar parts of each date column, keyed by feature name."""
    return {
        f"{prefix}_{name}": F.expr(template.format(date_col))
        for prefix, date_col in kind.dates.items()
        for name, template in parts.items()
    }


def account_measures() -> dict[str, Column]:
    """Return duration, delay and active flag columns. Active means overdue, even if closed."""
    return {
        "loan_duration_m": duration_in_months(F.col("open_date"), F.col("closed_date")),
        "max_delay": max_delay(F.col("payment_hist")),
        "avg_delay": avg_delay(F.col("payment_hist")),
        "is_loan_active": flag(F.col("amount_overdue") > 0),
    }


def with_revolving_flag(flags_df: DataFrame) -> DataFrame:
    return flags_df.withColumn(
        "is_revolving", flag(F.col("name_contract_type") == REVOLVING_CONTRACT_TYPE)
    )


def serialize_payment_history(accounts_df: DataFrame) -> DataFrame:
    """Serialize `payment_hist` in cleaned accounts to a list-formatted string."""
    return accounts_df.withColumn(
        "payment_hist", history_to_text(F.col("payment_hist"))
    )


def deserialize_payment_history(staged_df: DataFrame) -> DataFrame:
    """Parse `payment_hist` in staged accounts back into an array."""
    return staged_df.withColumn(
        "payment_hist", history_from_text(F.col("payment_hist"))
    )


def explode_monthly_delays(accounts_df: DataFrame) -> DataFrame:
    """Explode histories to one row per account and month, with 1-based `month_no` and `delay_days`."""
    # Use posexplode_outer so Spark does not infer a non-empty filter, which would decode every
    # history two more times.
    monthly_df = accounts_df.select(
        "*", F.posexplode_outer("payment_hist").alias("month_no", "delay_days")
    ).drop("payment_hist")
    return monthly_df.filter(F.col("month_no").isNotNull()).withColumn(
        "month_no", F.col("month_no") + 1
    )

"""Parse raw account and enquiry records into typed columns and identify malformed records."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.functions.dates import is_unreadable_date
from creditloom.functions.history import (
    decode_history,
    history_months,
    is_unreadable_history,
)
from creditloom.functions.numbers import finite_or_null
from creditloom.kinds import ACCOUNTS, ENQUIRIES, HistoryKind
from creditloom.sources.tables import CreditData

# The columns to validate, each with a predicate that flags malformed values.
_VALIDATION_CHECKS = {
    ACCOUNTS: {
        "open_date": is_unreadable_date,
        "closed_date": is_unreadable_date,
        "payment_hist_string": is_unreadable_history,
    },
    ENQUIRIES: {"enquiry_date": is_unreadable_date},
}


def is_rejected(kind: HistoryKind) -> Column:
    """Return whether a raw record has a malformed value. The result is never null."""
    return reduce(
        operator.or_,
        (
            is_invalid(F.col(name))
            for name, is_invalid in _VALIDATION_CHECKS[kind].items()
        ),
    )


def find_invalid_values(raw: DataFrame, kind: HistoryKind) -> DataFrame:
    """Return one row per malformed value: the source record plus `column_name` and `bad_value`."""
    errors = [
        F.when(
            is_invalid(F.col(name)),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("bad_value")),
        )
        for name, is_invalid in _VALIDATION_CHECKS[kind].items()
    ]
    return raw.filter(is_rejected(kind)).select(
        "*", F.inline(F.array_compact(F.array(*errors)))
    )


def parse_accounts(raw: DataFrame, run_date: date) -> DataFrame:
    """Replace raw account fields with parsed ones. Results are meaningless for rejected records.

    A missing close date defaults to the end of the payment history if the overdue amount is zero.
    Otherwise, including when that amount is negative or unknown, it defaults to `run_date`.
    """
    opened = F.col("open_date").try_cast("date")
    closed = F.col("closed_date").try_cast("date")
    history = F.col("payment_hist_string")
    overdue = finite_or_null(F.col("amount_overdue"))
    inferred_end = F.when(
        overdue == 0, F.add_months(opened, history_months(history))
    ).otherwise(F.lit(run_date.isoformat()).cast("date"))
    return raw.select(
        *(name for name in raw.columns if name not in schemas.ACCOUNT.names),
        "uid",
        "credit_type",
        finite_or_null(F.col("loan_amount")).alias("loan_amount"),
        overdue.alias("amount_overdue"),
        opened.alias("open_date"),
        F.coalesce(closed, inferred_end).alias("closed_date"),
        decode_history(history).alias("payment_hist"),
    )


def clean_accounts(raw: DataFrame, run_date: date) -> DataFrame:
    """Drop malformed accounts and parse the rest."""
    return parse_accounts(raw.filter(~is_rejected(ACCOUNTS)), run_date)


def clean_enquiries(raw: DataFrame) -> DataFrame:
    """Drop malformed enquiries and parse `enquiry_date`."""
    valid_df = raw.filter(~is_rejected(ENQUIRIES))
    return valid_df.withColumn("enquiry_date", F.col("enquiry_date").try_cast("date"))


def clean_sources(raw: CreditData, run_date: date) -> CreditData:
    """Parse accounts and enquiries, dropping malformed records. Flags pass through unchanged."""
    accounts = clean_accounts(raw.accounts, run_date)
    enquiries = clean_enquiries(raw.enquiries)
    return CreditData(accounts, enquiries, raw.flags)

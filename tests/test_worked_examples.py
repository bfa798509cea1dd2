"""Tests that check jobs against hand-calculated results for a few synthetic applicants."""

from datetime import date

import pytest

from creditloom.plans import exploration, features, quality
from tests.odd_rows import account
from tests.support import write_tables


def enquiry(
    row_id: int,
    uid: str,
    enquiry_date: str | None,
    enquiry_type: str = "Home",
    amount: int = 10,
) -> dict:
    return {
        "row_id": row_id,
        "uid": uid,
        "enquiry_date": enquiry_date,
        "enquiry_type": enquiry_type,
        "enquiry_amt": amount,
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the example tables and return their directory.

    After cleaning, A has accounts and enquiries, B only accounts, and C only enquiries.
    D appears only in the flags table, and E has no flag row.
    """
    overdue_fields = {"amount_overdue": 50.0, "payment_hist_string": "000095"}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        train_accounts=[
            account(30, "A", open_date=None, credit_type="Card"),
            account(
                20,
                "A",
                open_date="2018-03-04",
                credit_type="Card",
                closed_date="2019-12-31",
            ),
            account(10, "A", open_date="2020-11-02", **overdue_fields),
            account(40, "B", loan_amount=300.0, amount_overdue=50.0),
            account(50, "C", open_date="2019-02-30", **overdue_fields),
            account(60, "E", amount_overdue=70.0),
        ],
        train_enquiries=[
            enquiry(2, "A", "2019-06-01"),
            enquiry(1, "A", "2020-12-20", "Study", 30),
            enquiry(3, "C", "2020-11-01"),
            enquiry(4, "B", "n/a"),
        ],
        train_flags=[
            {"uid": "A", "name_contract_type": "Term loans", "target": 1},
            {"uid": "B", "name_contract_type": "Term loans", "target": 0},
            {"uid": "C", "name_contract_type": "Revolving loans", "target": 0},
            {"uid": "D", "name_contract_type": None, "target": None},
        ],
        test_accounts=[account(1, "T", credit_type="Boat"), account(2, "T")],
        test_flags=[{"uid": "T", "name_contract_type": "Term loans"}],
    )


def collect_tuples(df, *columns: str) -> set[tuple]:
    return set(map(tuple, (df.select(*columns) if columns else df).collect()))


def test_first_and_last_use_source_order_and_ignore_nulls_per_column(spark, data_dir):
    row = features.joined_applicants(spark, data_dir).filter("uid = 'A'").first()
    # By row_id, the first account has the latest open date, a Monday. The last has a null date,
    # so its date parts come from the previous account, a Sunday. The weekday flag does not fall
    # back, because a null date yields 0 rather than null.
    assert (row.o_year_first, row.o_day_first, row.o_is_weekday_first) == (2020, 1, 1)
    assert (row.o_year_last, row.o_day_last, row.o_quarter_last) == (2018, 7, 1)
    assert (row.c_year_first, row.c_date_last, row.c_day_last) == (2021, 31, 2)
    assert (row.o_is_weekday_last, row.c_is_weekday_last) == (0, 0)
    assert (row.e_month_first, row.e_month_last) == (12, 6)
    assert (row.open_date_min, row.credit_types, row.enquiry_types) == (
        date(2018, 3, 4),
        "Card",
        "Study",
    )


def test_merged_applicants_concatenates_calendar_features(spark, data_dir):
    rows_by_uid = {
        row.uid: row for row in features.merged_applicants(spark, data_dir).collect()
    }
    assert rows_by_uid["A"].enquiry_calendar == "20|1|7|6|12|6|2020|2019|4|2|0|0"
    assert (
        rows_by_uid["C"].account_calendar,
        rows_by_uid["C"].credit_types,
        rows_by_uid["C"].enquiry_types,
    ) == (None, None, "")
    assert rows_by_uid.keys() == set("ABCDET")


def test_unmatched_applicants_and_coverage(spark, data_dir):
    unmatched_uids = {
        row.uid for row in quality.unmatched_applicants(spark, data_dir).collect()
    }
    assert unmatched_uids == set("BCET")
    # Coverage includes malformed records, so A, B and C appear in all three sources.
    coverage_df = quality.applicant_coverage(spark, data_dir).filter("split = 'train'")
    assert {row[1:5] for row in coverage_df.collect()} == {
        (True, True, True, 3),
        (False, False, True, 1),
        (True, False, False, 1),
    }


def test_default_rates(spark, data_dir):
    by_category_df = exploration.default_rate_by_category(spark, data_dir)
    assert collect_tuples(by_category_df, "category", "n_applicants", "n_defaults") == {
        *(("Term loans", 2, 1), ("Revolving loans", 1, 0)),
        *(("Car", 3, 1), ("Card", 1, 1), ("Home", 3, 1), ("Study", 1, 1)),
    }
    by_pattern_df = exploration.default_rate_by_overdue_pattern(spark, data_dir)
    assert sorted(
        (row.n_applicants, row.n_defaults) for row in by_pattern_df.collect()
    ) == [(1, 0), (1, 0), (1, 1)]
    by_activity_df = exploration.default_rate_by_enquiry_activity(spark, data_dir)
    assert collect_tuples(
        by_activity_df, "window_days", "n_enquiries", "n_applicants", "n_defaults"
    ) == {
        *((30, 0, 2, 0), (30, 1, 1, 1), (90, 0, 1, 0), (90, 1, 2, 1)),
        *((365, 0, 1, 0), (365, 1, 2, 1)),
    }
    by_decile_df = exploration.default_rate_by_decile(spark, data_dir).filter(
        "feature = 'loan_amount_max'"
    )
    assert collect_tuples(by_decile_df, "decile", "min_value", "default_rate") == {
        (0, None, 0),
        (1, 100, 1),
        (6, 300, 0),
    }


def test_top_overdue_applicants_break_ties_by_uid(spark, data_dir):
    top_df = exploration.top_overdue_applicants(spark, data_dir)
    assert collect_tuples(top_df, "place", "uid", "target") == {
        (1, "E", None),
        (2, "A", 1),
        (3, "B", 0),
    }


def test_schema_diff_reports_category_dropped_from_only_one_split(spark, data_dir):
    assert collect_tuples(quality.schema_diff(spark, data_dir)) == {
        *(("c_Card_max", "train_only"), ("e_Study_max", "train_only")),
        *(("target", "train_only"), ("c_Car_max", "test_only")),
    }


def test_null_profile_and_table_summary(spark, data_dir):
    null_profile_df = quality.null_profile(spark, data_dir).filter("split = 'train'")
    filtered_df = null_profile_df.filter(
        "column_name IN ('loan_amount_max', 'amount_overdue_mean', 'target')"
    )
    # loan_amount_max (100, 300, 100) has two distinct values, while amount_overdue_mean has three.
    assert collect_tuples(filtered_df, "column_name", "stage", "n_null") == {
        ("loan_amount_max", "merged", 2),
        *(("amount_overdue_mean", stage, 2) for stage in ("merged", "zero_filled")),
        *(("target", stage, 2) for stage in ("merged", "zero_filled", "mean_filled")),
    }
    summary_df = quality.table_summary(spark, data_dir).filter(
        "table_name = 'train_flags'"
    )
    assert collect_tuples(summary_df, "column_name", "n_rows", "n_distinct") == {
        ("uid", 4, 4),
        ("name_contract_type", 4, 2),
        ("target", 4, 2),
    }


def test_correlations_and_drift(spark, data_dir):
    correlations = {
        row[:2]: row[2]
        for row in exploration.feature_correlations(spark, data_dir).collect()
    }
    # After imputation, loan_amount_max is 100, 300 and 0 for A, B and C respectively.
    assert correlations["loan_amount_max", "target"] == pytest.approx(
        -(28**-0.5), abs=1e-6
    )
    assert (
        correlations["c_Card_max", "target"],
        correlations["is_loan_active_max", "target"],
    ) == (1, None)

    drift = {
        row.feature: row[1:]
        for row in features.feature_drift(spark, data_dir).collect()
    }
    assert drift["loan_amount_count"] == pytest.approx((3, 1, 2, 0, 5 / 3, 2, 2 / 3))
    assert drift["enquiry_amt_sum"] == (2, 0, 3, 1, 25, None, None)

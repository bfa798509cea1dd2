"""Tests that jobs expressible in SQL match their DuckDB reference queries."""

import pytest
from creditloom.plans import exploration, features
from creditloom.sources.versions import read_published
from creditloom.statements import load_statement
from tests.support import run_sql

ROUNDED_TO_SIX_DECIMALS = {
    features.standardize_features,
    exploration.feature_correlations,
}


def test_exploratory_report_matches_reference_queries(spark, odd_dir, folder):
    report_rows = exploration.exploratory_report(spark, odd_dir, str(folder)).collect()
    values_by_key = {row[:4]: row.value for row in report_rows}
    assert (
        len(values_by_key)
        == len(report_rows)
        == read_published(folder / "exploratory_report").count()
    )
    analyses = [
        (
            "by_category",
            "default_rate_by_category",
            "dimension",
            "category",
            "default_rate",
        ),
        ("by_decile", "default_rate_by_decile", "feature", "decile", "n_defaults"),
        (
            "delay_curve",
            "delay_by_history_month",
            "credit_type",
            "month_no",
            "mean_delay",
        ),
        ("distribution", "feature_distributions", "feature", None, "median"),
        ("separation", "single_feature_auc", "feature", None, "auc"),
    ]
    for section, statement_name, subject_col, segment_col, statistic in analyses:
        for row in run_sql(load_statement(statement_name), odd_dir).to_pylist():
            key = (
                section,
                row[subject_col],
                segment_col and str(row[segment_col]),
                statistic,
            )
            assert values_by_key[key] == pytest.approx(row[statistic])

"""Test running totals, quantiles, ROC AUC and sketches against brute-force results."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditloom.operators import ordering, roc, thresholds
from creditloom.operators.ordering import SLICE_COLUMN, GroupSlicer, with_running_totals
from creditloom.operators.quantiles import describe
from creditloom.plans import exploration
from creditloom.sources.small import create_small_table
from creditloom.statements import inline_dependencies
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    collect_rows,
    run_sql,
    read_stored_rows,
)

SCORE_SCHEMA = "model string, target int, score double"


@pytest.fixture
def skewed(spark):
    """Skewed data where half the rows share one key, and many of those share one day."""
    return spark.range(4000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 301) END AS key",
        "DATE '2020-01-01' + int(IF(id % 3 = 0, id % 50, 20)) AS day",
        "id",
    )


@pytest.mark.parametrize("rows_per_slice", [1, 40, 10**9])
def test_running_totals_are_independent_of_slice_size(skewed, rows_per_slice):
    window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "a_so_far": F.sum("id").over(window.orderBy("day", "id")),
            "a_total": F.sum("id").over(window),
        }
    )
    actual_df = with_running_totals(
        skewed, ["key"], ["day", "id"], {"a": F.col("id")}, rows_per_slice
    )
    assert_same_rows(actual_df, expected_df)


def test_hot_key_is_split_into_small_slices(skewed):
    sliced_df = GroupSlicer(skewed, ["key"], ["day", "id"], rows_per_slice=40).assign(
        skewed
    )
    sizes = [
        row["count"]
        for row in sliced_df.filter("key = 'hot'")
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    ]
    assert sum(sizes) == 2000 and max(sizes) < 300


def test_splitter_count_is_bounded(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_SPLITTERS", 25)
    assert (
        GroupSlicer(skewed, ["key"], ["day", "id"], rows_per_slice=2).n_splitters == 25
    )


def test_slice_lookup_steps_are_independent_of_group_count(spark):
    df = spark.range(1500).selectExpr(
        "id % 100 AS key", "nullif(double(id DIV 100), 3) AS value"
    )
    assert GroupSlicer(df, ["key"], ["value"], rows_per_slice=1).n_steps == 4
    actual_df = with_running_totals(
        df, ["key"], ["value"], {"n": F.lit(1)}, rows_per_slice=1
    )
    running_count = F.count("*").over(Window.partitionBy("key").orderBy("value"))
    assert_same_rows(
        actual_df.drop("n_total"), df.withColumn("n_so_far", running_count)
    )


def test_constant_values_have_exactly_zero_variance_and_iqr(spark):
    df = create_small_table(
        spark, [("same", 0.1)] * 7 + [("one", 3.0)], "key string, value double"
    )
    singleton, constant = collect_rows(describe(df, ["key"]), "key")
    assert (
        constant["variance"],
        constant["std_dev"],
        constant["q3"] - constant["q1"],
    ) == (0, 0, 0)
    assert (singleton["variance"], singleton["median"]) == (None, 3.0)


def test_classification_metrics_match_known_values(spark):
    pairs = [(0, 0.1), (0, 0.2), (1, 0.35), (0, 0.35), (0, 0.4), (1, 0.8)]
    scores_df = create_small_table(
        spark, [("m", *pair) for pair in pairs], SCORE_SCHEMA
    )
    best = thresholds.evaluate(scores_df, ["model"]).first()
    assert (best.auc, best.step, best.hard_label_auc) == (0.8125, 201, 0.75)
    assert (best.tn, best.fp, best.fn, best.tp, best.f1) == (2, 2, 0, 2, 2 / 3)
    metrics = thresholds.compute_confusion_metrics(scores_df, ["model"], 0.5).first()
    assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp, metrics.accuracy) == (
        4,
        0,
        1,
        1,
        5 / 6,
    )


def test_threshold_sweep_is_exact_for_boundary_and_out_of_range_scores(spark):
    candidates = np.arange(1000) * 0.001
    values = [
        *candidates,
        *np.nextafter(candidates, -1),
        *np.arange(1001) / 1000,
        -7.0,
        1e300,
    ]
    scores_df = create_small_table(
        spark, [("m", 1, float(value)) for value in values], SCORE_SCHEMA
    )
    sweep_df = thresholds.sweep_thresholds(
        thresholds.score_histogram(scores_df, ["model"]), ["model"]
    )
    expected = [(np.array(values) >= candidate).sum() for candidate in candidates]
    assert [row["tp"] for row in collect_rows(sweep_df, "step")] == expected


def test_roc_auc_handles_clustered_and_tied_scores(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 500)
    rng = random.Random(3)
    targets = [int(rng.random() < 0.2) for _ in range(15_000)]
    signal = np.array([rng.gauss(target, 1) for target in targets])
    models = {
        "narrow": 0.5 + signal * 1e-12,
        "tied": signal.round() / 10,
        "tiny": 1e-9**-signal,
    }
    rows = [
        (name, *pair) for name in models for pair in zip(targets, models[name].tolist())
    ]
    scores_df = create_small_table(spark, rows, SCORE_SCHEMA)
    for compute_auc, tolerance in ((roc.exact_auc, 1e-12), (roc.approx_auc, 0.0015)):
        for row in compute_auc(scores_df, ["model"]).collect():
            assert (row.n_positive, row.n_negative) == (sum(targets), targets.count(0))
            assert row.auc == pytest.approx(
                pairwise_auc(targets, models[row.model]), abs=tolerance
            )


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approximate_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    sources = [
        ("accounts", "loan_amount", "credit_type"),
        ("enquiries", "enquiry_amt", "enquiry_type"),
    ]
    for kind, measure, group_col in sources:
        for row in read_stored_rows(data_dir, f"train_{kind}"):
            if (
                row[group_col] is not None
                and row[measure] is not None
                and np.isfinite(row[measure])
            ):
                groups[measure, row[group_col]].append(row[measure])

    actual = exploration.approx_amount_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups) * len(exploration.PERCENTS)
    for row in actual:
        amounts = np.sort(groups[row.measure, row.type_name])
        ranks = np.flatnonzero(amounts == row.amount) + 1
        assert row.n_values == len(amounts)
        assert (
            np.abs(ranks - len(amounts) * row.percent / 100).min()
            <= 0.001 * len(amounts) + 1
        )


def test_approximate_applicant_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
-- uses: cleaned_accounts, enquiry_row_features
SELECT kind, type_name, year(day) AS year, count(*), count(DISTINCT uid)
FROM (
    SELECT split, 'accounts' AS kind, credit_type AS type_name, open_date AS day, uid
    FROM cleaned_accounts
    UNION ALL SELECT split, 'enquiries', enquiry_type, enquiry_date, uid FROM enquiry_row_features
)
WHERE split = 'train' AND COLUMNS(*) IS NOT NULL
GROUP BY ALL
"""
    exact_counts = run_sql(inline_dependencies(exact_sql), data_dir).to_pylist()
    expected = sorted(tuple(row.values()) for row in exact_counts)
    actual = sorted(exploration.approx_applicants_by_type(spark, data_dir).collect())
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for row, (*_, true_count) in zip(actual, expected):
        assert row.n_applicants >= 1
        assert abs(row.n_applicants - true_count) <= max(2, 0.05 * true_count)

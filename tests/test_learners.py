"""Test the learners against single-node reference implementations and MLlib."""

import math
from dataclasses import replace

import numpy as np
import pytest

from creditloom.learning import passes
from creditloom.learning.cuts import Cuts
from creditloom.learning.training_set import TrainingSet
from creditloom.sources.scratch import materialize
from creditloom.sources.small import create_small_table
from tests.support import collect_rows

FEATURE_NAMES = ["smooth", "count", "flag", "noise", "constant"]


def prepare(spark, matrix, targets) -> TrainingSet:
    rows = [
        (f"U{i:05d}", int(y), list(x)) for i, (y, x) in enumerate(zip(targets, matrix))
    ]
    df = materialize(
        create_small_table(
            spark, rows, "uid string, target int, features array<double>"
        )
    )
    return TrainingSet.prepare(df, FEATURE_NAMES)


def collect_features_and_targets(df) -> tuple[np.ndarray, np.ndarray]:
    rows = collect_rows(df, "uid")
    return np.array([r["features"] for r in rows]), np.array(
        [r["target"] for r in rows]
    )


def predict_scores(model, df) -> np.ndarray:
    return np.array(
        [
            row["p"]
            for row in collect_rows(df.withColumn("p", model.probability()), "uid")
        ]
    )


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    rng, n = np.random.default_rng(5), 3000
    continuous = rng.normal(size=n)
    count = rng.poisson(3, n)
    flag = rng.random(n) < 0.3
    log_odds = 2 * continuous + 3 * flag * (count > 2) - 2
    matrix = np.column_stack([continuous, count, flag, rng.random(n), np.ones(n)])
    return prepare(spark, matrix.tolist(), rng.random(n) < 1 / (1 + np.exp(-log_odds)))


@pytest.fixture
def in_several_tasks(monkeypatch):
    """Partition the small test dataset across multiple tasks, like a real training set."""
    monkeypatch.setattr(passes, "_MIN_ROWS_PER_TASK", 1000)


def test_cuts_form_equal_frequency_bins_and_avoid_observed_values(training):
    matrix, _ = collect_features_and_targets(training.fit_part)
    cuts = Cuts.fit(training.fit_part)
    features = np.array(cuts.features[1:])
    values = np.array(cuts.values[1:])
    assert [
        (features == FEATURE_NAMES.index(name)).sum() for name in ("flag", "constant")
    ] == [1, 0]
    bin_sizes = np.bincount(np.searchsorted(values[features == 0], matrix[:, 0]))
    assert len(bin_sizes) == 256 and np.ptp(bin_sizes) <= 2
    assert not (matrix[:, features] == values).any()


def test_frequent_value_uses_one_bin_and_rare_values_keep_separate_bins(spark):
    df = spark.range(2000).selectExpr(
        "array(double(greatest(id, 1899)), double(least(id, 9))) AS features"
    )
    assert np.bincount(Cuts.fit(df, max_bins=10).features[1:]).tolist() == [9, 9]

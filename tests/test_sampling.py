"""Tests for exact sizes, randomness and determinism of splits, folds and resampling."""

from collections import Counter

import numpy as np
import pytest

from creditloom.operators.sampling import (
    ShuffledOrder,
    with_folds,
    with_validation_split,
)
from creditloom.plans import sampling
from creditloom.sources.small import create_small_table
from tests.support import assert_same_rows, collect_rows, write_tables


def flags(n_negative: int, n_positive: int, n_unlabelled: int = 0) -> list[dict]:
    targets = [0] * n_negative + [1] * n_positive + [None] * n_unlabelled
    return [
        {"uid": f"U{i:05d}", "name_contract_type": f"T{i % 3}", "target": target}
        for i, target in enumerate(targets)
    ]


def make_applicants(spark, n_negative: int, n_positive: int):
    rows = [(flag["uid"], flag["target"]) for flag in flags(n_negative, n_positive)]
    return create_small_table(spark, rows, "uid string, target int")


@pytest.mark.parametrize(
    ("classes", "held"),
    [
        ((910, 90), (136, 14)),
        ((90, 10), (13, 2)),
        ((17, 3), (3, 0)),
        ((7, 0), (2, 0)),
        ((0, 7), (0, 2)),
        ((1, 1), (0, 1)),
        ((0, 0), (0, 0)),
    ],
)
def test_validation_split_has_exact_stratified_counts(spark, classes, held):
    rows = collect_rows(with_validation_split(make_applicants(spark, *classes)))
    counts = Counter(row["target"] for row in rows if row["part"] == "validation")
    assert len(rows) == sum(classes) and (counts[0], counts[1]) == held


@pytest.mark.parametrize(
    ("n", "sizes"), [(1003, [201, 201, 201, 200, 200]), (3, [1, 1, 1, 0, 0])]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, n, sizes):
    counts = Counter(
        row["fold"]
        for row in collect_rows(with_folds(make_applicants(spark, n - 1, 1)))
    )
    assert [counts[fold] for fold in range(5)] == sizes


def test_folds_are_uncorrelated_with_uid_order_and_validation_split(spark):
    rows = collect_rows(
        with_folds(with_validation_split(make_applicants(spark, 2500, 2500))), "uid"
    )
    columns = [
        range(5000),
        [r["fold"] for r in rows],
        [r["part"] == "fit" for r in rows],
    ]
    assert np.abs(np.corrcoef(columns) - np.eye(3)).max() < 0.05


def test_segments_are_consistent_with_row_numbers(spark):
    order = ShuffledOrder(
        make_applicants(spark, 150, 50), "test", seed=1, by_class=True
    )
    boundaries = [0, 1, 77, 77, 150, 199, 200]
    rows = collect_rows(
        order.numbered("place").withColumn("segment", order.segment(boundaries)),
        "place",
    )
    assert [row["place"] for row in rows] == list(range(200))
    assert [row["target"] for row in rows] == [0] * 150 + [1] * 50
    assert all(
        row["segment"] == sum(boundary <= row["place"] for boundary in boundaries)
        for row in rows
    )


def run_sampling_job(spark, tmp_path, job, input_rows: list[dict]) -> list[dict]:
    rows = collect_rows(
        job(spark, write_tables(tmp_path, train_flags=input_rows)), "row_no"
    )
    assert [row.pop("row_no") for row in rows] == list(range(len(rows)))
    input_by_uid = {flag["uid"]: flag for flag in input_rows}
    assert all(row == input_by_uid[row["uid"]] for row in rows)
    return rows


def test_oversampling_keeps_negatives_and_samples_positives_independently(
    spark, tmp_path
):
    rows = run_sampling_job(
        spark, tmp_path, sampling.oversample_minority, flags(3000, 300, 9)
    )
    negatives, positives = (
        Counter(r["uid"] for r in rows if r["target"] == t) for t in (0, 1)
    )
    assert len(rows) == 6000 and len(negatives) == negatives.total() == 3000
    # With independent sampling, the variance of the per-uid counts is close to their mean of 10.
    assert 7 < np.var(list(positives.values())) < 13
    assert np.mean([row["target"] for row in rows[:1000]]) == pytest.approx(
        0.5, abs=0.06
    )


def test_resampling_sizes_each_class_to_a_quarter_of_negative_count(spark, tmp_path):
    rows = run_sampling_job(
        spark, tmp_path, sampling.resample_both_classes, flags(2003, 40, 9)
    )
    assert Counter(row["target"] for row in rows) == {0: 500, 1: 500}
    assert 400 < len({row["uid"] for row in rows if row["target"] == 0}) < 480


@pytest.mark.parametrize(
    ("job", "classes", "n_rows"),
    [
        (sampling.oversample_minority, (9, 0), 9),
        (sampling.oversample_minority, (0, 9), 0),
        (sampling.resample_both_classes, (9, 0), 2),
    ],
)
def test_missing_class_yields_no_samples(spark, tmp_path, job, classes, n_rows):
    assert len(run_sampling_job(spark, tmp_path, job, flags(*classes))) == n_rows


@pytest.mark.parametrize(
    "job",
    [
        sampling.stratified_split,
        sampling.kfold_assign,
        sampling.oversample_minority,
        sampling.resample_both_classes,
    ],
)
def test_output_depends_on_seed_but_not_row_order_or_partitioning(spark, tmp_path, job):
    input_rows = flags(200, 30)
    expected_df = job(spark, write_tables(tmp_path / "a", train_flags=input_rows))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    reversed_dir = write_tables(tmp_path / "b", train_flags=input_rows[::-1])
    assert_same_rows(job(other_session, reversed_dir), expected_df)
    assert set(job(spark, reversed_dir, seed=1).collect()) != set(expected_df.collect())

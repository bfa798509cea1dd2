"""Test model training, comparison and scoring jobs on held-out sample applicants."""

import csv
import logging
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from creditloom.learning import presets
from creditloom.learning.training_set import TrainingSet
from creditloom.plans import sampling
from creditloom.plans.inputs import build_applicant_table
from creditloom.settings import RUN_DATE
from tests.support import (
    collect_rows,
)

# For tests of the surrounding pipeline rather than the model itself.
FAST_PRESET = replace(presets.MAIN, n_trees=10)
SHALLOW_FOREST = replace(presets.FOREST, max_depth=12)


@pytest.fixture(scope="module")
def parts(spark, medium_dir):
    split_pdf = sampling.stratified_split(spark, medium_dir).toArrow().to_pandas()
    return split_pdf.set_index("uid").sort_index()


def check_report(report, split_pdf):
    validation_pdf = split_pdf[split_pdf["part"] == "validation"]
    assert (report.n_fit, report.n_validation) == (
        len(split_pdf) - len(validation_pdf),
        len(validation_pdf),
    )
    assert report.tp + report.fn == report.n_positive == validation_pdf["target"].sum()
    assert report.tn + report.fp + report.fn + report.tp == len(validation_pdf)
    assert report.f1 == pytest.approx(
        2 * report.tp / (2 * report.tp + report.fp + report.fn)
    )
    assert report.hard_label_auc > 0.6 and report.roc_auc > 0.7


def test_training_set_supports_feature_subset(spark, small_dir):
    table = build_applicant_table(spark, small_dir, ["train"], RUN_DATE)
    selected = ["e_day_last", "max_delay_max"]
    full_matrix = np.array(
        [row["features"] for row in collect_rows(TrainingSet.of(table).rows, "uid")]
    )
    actual = [
        row["features"]
        for row in collect_rows(TrainingSet.of(table, selected).rows, "uid")
    ]
    indices = [table.feature_names.index(name) for name in selected]
    assert np.array(actual) == pytest.approx(full_matrix[:, indices])

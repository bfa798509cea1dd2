"""Test vectors built in batches against those built with element-wise Spark expressions."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from creditloom.learning import training_set
from creditloom.learning.training_set import TrainingSet
from creditloom.operators.applicant_table import ApplicantTable
from creditloom.operators.applicants import explode_features
from creditloom.operators.imputation import compute_missing_stats
from creditloom.operators.scaling import Scaler
from creditloom.plans.inputs import build_applicant_table, load_scaled_applicants
from creditloom.settings import RUN_DATE, SPLITS
from tests import odd_rows
from tests.support import get_physical_plan, collect_rows, write_tables


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> ApplicantTable:
    """Edge-case applicants. The test split has no enquiries, so some nulls cannot be imputed."""
    tables = odd_rows.generate_tables() | {"test_enquiries": []}
    data_dir = write_tables(tmp_path_factory.mktemp("gaps"), **tables)
    return build_applicant_table(spark, data_dir, SPLITS, RUN_DATE)


def test_compact_scaling_matches_dense_scaling_including_nulls(table):
    n_features = len(table.feature_names)
    scaler = Scaler([0.1 * i for i in range(n_features)], [3.0] * n_features)
    actual_df = scaler.transform_compact(table.compact.coalesce(1), table.unpacker)
    expected_df = scaler.transform(table.filled).select(actual_df.columns)
    assert collect_rows(actual_df, "split", "uid") == collect_rows(
        expected_df, "split", "uid"
    )
    assert not actual_df.filter("exists(features, x -> x IS NULL)").isEmpty()


def test_training_vectors_avoid_higher_order_functions(table, monkeypatch):
    monkeypatch.setattr(training_set, "materialize", lambda df: df)
    assert "lambdafunction" not in get_physical_plan(TrainingSet.of(table).rows)


def test_missing_stats_are_computed_without_expanding_indicators(table, monkeypatch):
    expected = compute_missing_stats(table.unfilled, SPLITS, len(table.feature_names))
    monkeypatch.delattr(ApplicantTable, "unfilled")
    assert replace(table).gaps == expected


def test_scaler_fits_on_compact_vectors(table):
    scaler = Scaler.fit(
        table.compact.repartition(3), len(table.feature_names), table.unpacker
    )
    by_feature = explode_features(table.filled).groupBy("feature_no")
    for i, mean, stddev in by_feature.agg(
        F.avg("value"), F.stddev_pop("value")
    ).collect():
        expected = pytest.approx((mean, stddev or 1), rel=1e-12)
        assert (scaler.means[i], scaler.deviations[i]) == expected


def test_target_filter_is_pushed_down_before_unpacking(spark, odd_dir):
    scaled_df, _ = load_scaled_applicants(spark, odd_dir, RUN_DATE)
    after_udf, before_udf = get_physical_plan(scaled_df.filter("target = 1")).split(
        "ArrowEvalPython"
    )
    assert (
        "EqualTo(target,1)" in before_udf
        and "lambdafunction" not in before_udf + after_udf
    )


def test_score_arrays_are_materialized_before_exploding(spark):
    df = spark.range(5).selectExpr("id", "id % 2 AS target")
    scores_df = training_set.explode_scores(df, F.expr("sequence(id, id + 99)"), "id")
    assert scores_df.filter("score = id + score_no").count() == 500
    plan = get_physical_plan(scores_df)
    assert "Generate" in plan and "sequence" not in plan

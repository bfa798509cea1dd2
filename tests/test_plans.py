"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from creditloom.operators.applicants import build_numeric_applicants
from creditloom.operators.exploration import DECILE_FEATURES
from creditloom.plans import evaluation, features, quality
from creditloom.plans.inputs import load_cleaned_data
from creditloom.settings import RUN_DATE
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def test_account_profile_uses_partial_hash_aggregation_without_joins(
    as_if_large, small_dir
):
    plan = get_physical_plan(features.account_profile(as_if_large, small_dir))
    assert "partial_" in plan and not re.search(
        "Join|SortAggregate|ObjectHashAggregate", plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(as_if_large, small_dir):
    threshold_plan = get_physical_plan(
        evaluation.best_threshold(as_if_large, small_dir)
    )
    assert (
        "ReadSchema: struct<model_name:string,target:int,score:double>"
        in threshold_plan
    )
    assert re.search(r"PushedFilters: \[.*In\(target, \[0,1\]\)", threshold_plan)
    coverage_plan = get_physical_plan(
        quality.applicant_coverage(as_if_large, small_dir)
    )
    assert coverage_plan.count("ReadSchema: struct<uid:string>") == 5


def test_decile_analysis_aggregates_only_requested_features(as_if_large, small_dir):
    data = load_cleaned_data(as_if_large, small_dir, ["train"], RUN_DATE)
    plan = get_physical_plan(
        build_numeric_applicants(data.histories, data.flags, DECILE_FEATURES)
    )
    assert plan.count("partial_") == len(DECILE_FEATURES)
    assert not re.search("credit_type|enquiry_type", plan)


def test_distinct_counts_use_single_column_scans_without_expand(as_if_large, small_dir):
    plan = get_physical_plan(quality.table_summary(as_if_large, small_dir))
    read_schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    assert (
        read_schemas
        and not any("," in columns for columns in read_schemas)
        and "Expand" not in plan
    )

"""Test vocabularies, profiles, imputation and scaling on cases that can be verified by hand."""

import re

import pytest
from pyspark.sql import functions as F

from creditloom.kinds import ACCOUNTS
from creditloom.operators.applicants import select_features
from creditloom.operators.encoding import TypeCensus
from creditloom.operators.imputation import compute_missing_stats
from creditloom.operators.scaling import Scaler
from creditloom.operators.type_sets import NameSet, fit_encoders, choose_type_set
from creditloom.plans import features, quality
from creditloom.plans.inputs import build_applicant_table
from creditloom.settings import RUN_DATE, SPLITS
from creditloom.sources.small import create_small_table
from creditloom.sources.tables import read_splits
from creditloom.sources.versions import require_current_version, publish
from creditloom.statements import load_statement
from tests import odd_rows
from tests.odd_rows import account
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    write_tables,
)


def make_feature_vectors(spark, *columns):
    rows = [("train", list(values)) for values in zip(*columns, strict=True)]
    return create_small_table(spark, rows, "split string, features array<double>")


def test_type_is_counted_if_any_record_is_valid(spark, tmp_path):
    invalid_fields = {"open_date": "n/a"}
    accounts = [
        account(1, credit_type="hidden", **invalid_fields),
        account(2, credit_type="hidden"),
        account(3, credit_type="hidden", **invalid_fields),
        account(4, credit_type="never", **invalid_fields),
        account(5, credit_type="Zero"),
    ]
    raw_df = read_splits(
        spark, write_tables(tmp_path, train_accounts=accounts), "accounts"
    )
    type_stats = TypeCensus.of_readable({ACCOUNTS: raw_df})
    assert type_stats.types(ACCOUNTS) == ["Zero", "hidden"]
    assert fit_encoders({ACCOUNTS: raw_df}, type_stats)[ACCOUNTS].kept == ["hidden"]


def test_falls_back_to_array_type_set_above_max_types(spark, odd_dir):
    type_stats = TypeCensus.take(
        {ACCOUNTS: read_splits(spark, odd_dir, "accounts")}, max_types=3
    )
    assert isinstance(choose_type_set(type_stats, ACCOUNTS), NameSet)


@pytest.fixture(scope="module")
def many_types_dir(tmp_path_factory) -> str:
    tables = odd_rows.generate_tables()
    for split, type_ids in {
        "train": range(10_050),
        "test": range(9_990, 10_100),
    }.items():
        extra_accounts = [
            account(10**6 + i, f"M{i % 7}", credit_type=f"T{i}") for i in type_ids
        ]
        tables[f"{split}_accounts"] += extra_accounts
    return write_tables(tmp_path_factory.mktemp("many_types"), **tables)


@pytest.mark.parametrize(
    "job",
    [
        features.account_profile,
        features.enquiry_profile,
        features.one_hot_types,
        quality.incomplete_profiles,
        quality.schema_diff,
    ],
)
def test_job_matches_sql_with_high_cardinality_types(spark, many_types_dir, job):
    assert_same_rows(
        job(spark, many_types_dir),
        run_sql(load_statement(job.__name__), many_types_dir),
    )


def test_indicators_support_high_cardinality_types(spark, many_types_dir):
    applicant_df = features.applicant_features(spark, many_types_dir).filter(
        "uid = 'M3'"
    )
    types_by_split = {
        row.split: row.credit_types.split("|") for row in applicant_df.collect()
    }
    assert types_by_split["train"] == sorted(f"T{i}" for i in range(3, 10_050, 7))
    assert types_by_split["test"] == sorted(f"T{i}" for i in range(9_992, 10_050, 7))

    imputed_df = features.features_with_saved_fills(spark, many_types_dir)
    active_indicators = imputed_df.filter(
        "uid = 'M3' AND feature LIKE 'c_T%' AND value = 1"
    ).collect()
    assert sorted(row.feature for row in active_indicators) == sorted(
        f"c_{name}_max" for name in types_by_split["test"]
    )


def test_applicant_table_reads_prune_partitions_and_columns(spark, odd_dir):
    table = build_applicant_table(spark, odd_dir, SPLITS, RUN_DATE)
    plan = get_physical_plan(
        table.filled.filter("split = 'test'").select("uid", "target")
    )
    assert "ReadSchema: struct<uid:string,target:int>" in plan
    assert re.search(r"PartitionFilters: \[.*split#\d+ = test", plan)


def test_stored_splits_share_schema_and_preserve_feature_names(spark, odd_dir, folder):
    features.build_applicant_features(spark, odd_dir, str(folder))
    version = require_current_version(folder / "applicant_features")
    train_df, test_df = (
        spark.read.parquet(f"{version}/{split}_applicants.parquet") for split in SPLITS
    )
    assert train_df.drop("target").dtypes == test_df.dtypes != train_df.dtypes
    names = {field.name: field.metadata.get("feature") for field in test_df.schema}
    assert (names["c_Car_max"], names["c_car_max_2"]) == ("c_Car_max", "c_car_max")


@pytest.mark.parametrize("n_types", [1, 64, 65])
def test_profiles_match_sql_around_bitset_limit(spark, tmp_path, n_types):
    accounts = [
        account(i, "all" if i < n_types else f"U{i % 3}", credit_type=f"T{i % n_types}")
        for i in range(2 * n_types)
    ]
    data_dir = write_tables(
        tmp_path, train_accounts=accounts, test_accounts=accounts[-2:]
    )
    expected = run_sql(load_statement("account_profile"), data_dir)
    assert_same_rows(features.account_profile(spark, data_dir), expected)


def test_fill_value_depends_on_distinct_count(spark):
    cases = {
        (0, 1, 1, None): 0.0,
        (2019, 2020, 2020, None): 0.0,
        (0.25, 7.5, 7.5, None): 0.0,
        (0.1, 0.1, 0.1, None): 0.1,
        (0.0, -0.0, 3.0, None): 0.0,
        (1, 2, 4, None): 7 / 3,
        (0, 0.5, 1, None): 0.5,
        (None, None, None, None): None,
    }
    missing_stats = compute_missing_stats(
        make_feature_vectors(spark, *cases), ["train", "test"], len(cases)
    )
    assert [stats.fill_value for stats in missing_stats["train"]] == list(
        cases.values()
    )
    assert {stats.fill_value for stats in missing_stats["test"]} == {None}


def test_three_values_with_colliding_hashes_are_not_treated_as_binary(spark):
    values_df = spark.range(2000).select(F.col("id").cast("double").alias("value"))
    colliding = [row.value for row in values_df.filter("hash(value) & 63 = 0").take(3)]
    (stats,) = compute_missing_stats(
        make_feature_vectors(spark, colliding), ["train"], 1
    )["train"]
    assert stats.n_known == 3 and not stats.two_valued


def test_scaler_uses_population_stddev(spark):
    df = make_feature_vectors(spark, (1, 2), (0.1, 0.1), (None, None))
    scaler = Scaler.fit(df, 3)
    scaled = [row["features"] for row in collect_rows(scaler.transform(df), "features")]
    assert scaled == [[-1, 0, None], [1, 0, None]]
    assert scaler.unscale(0, 1.0) == 2


def test_indicator_columns_with_edge_case_names_are_distinct_and_writable(
    spark, odd_dir, folder
):
    wide_df = publish(features.wide_applicant_features(spark, odd_dir), folder)
    applicants = collect_rows(
        features.applicant_features(spark, odd_dir), "split", "uid"
    )
    columns = {
        "Car": "c_Car_max",
        "car": "c_car_max_2",
        "Prêt, (a.b)": "c_Prêt, (a.b)_max",
    }
    for row, applicant in zip(
        collect_rows(wide_df, "split", "uid"), applicants, strict=True
    ):
        for type_name, column in columns.items():
            assert row[column] == (type_name in applicant["credit_types"].split("|"))


def test_select_features_evaluates_vector_once_per_row(spark):
    df = spark.range(1).selectExpr(
        "transform(sequence(id, id + 2), x -> double(x)) AS features"
    )
    selected_df = select_features(df, ["a", "b", "c"], ["c", "a"])
    assert selected_df.first().features == [2.0, 0.0]
    per_row_plan, per_element_plan = get_physical_plan(selected_df).split(
        "transform([2,0]"
    )
    assert "sequence" in per_row_plan and "sequence" not in per_element_plan

"""Data quality checks: completeness, column profiling and cross-table consistency."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
)

from creditloom.functions.numbers import finite_or_null
from creditloom.operators.ordering import with_row_number
from creditloom.sources.scratch import materialize
from creditloom.sources.tables import CreditData, union_by_name


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def cast_booleans_to_int(df: DataFrame) -> DataFrame:
    """Cast every boolean column to 0/1."""
    boolean_cols = [
        field.name for field in df.schema if isinstance(field.dataType, BooleanType)
    ]
    return df.withColumns({name: F.col(name).cast("int") for name in boolean_cols})


def _normalize_nan_and_zero(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null and -0.0 by 0.0."""
    column = F.col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.nanvl(column, F.lit(None)) + 0.0
    return column


def drop_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Drop rows containing any null or NaN."""
    not_null_checks = (
        F.isnotnull(field.name) & F.isnotnull(_normalize_nan_and_zero(field))
        for field in df.schema
    )
    return df.filter(reduce(operator.and_, not_null_checks))


def find_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Return rows containing at least one null, with their null count as `n_null`."""
    n_null = F.expr(" + ".join(f"int(isnull(`{name}`))" for name in df.columns))
    return df.withColumn("n_null", n_null).filter("n_null > 0")


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and exact non-null and distinct counts.

    Each column is scanned and aggregated separately, so a task holds only one column's values.
    """
    numeric_cols = numeric_columns(df)
    summary_df = union_by_name(
        df.groupBy(_normalize_nan_and_zero(field).alias("value"))
        .count()
        .select(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.name in numeric_cols).alias("is_numeric"),
            F.expr("coalesce(sum(count), 0) AS n_rows"),
            F.expr("coalesce(sum(IF(value IS NULL, 0, count)), 0) AS n_filled"),
            F.count("value").alias("n_distinct"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return summary_df.withColumn("two_valued", F.col("n_distinct") == 2)


def compute_control_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per given column: the row count and the count, sum and mean of finite values."""
    amounts = {name: finite_or_null(F.col(name).cast("double")) for name in columns}
    totals = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count(amount).alias("n_values"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("total"),
            F.avg(amount).alias("mean"),
        )
        for name, amount in amounts.items()
    ]
    return df.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def rank_frequencies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each non-null `value` per group and rank it by descending frequency in `place`."""
    by_value = df.filter("value IS NOT NULL").groupBy(*keys, "value")
    counts_df = materialize(by_value.agg(F.count("*").alias("n_rows")))
    sortable_df = counts_df.withColumn("rarity", -F.col("n_rows"))
    return with_row_number(sortable_df, keys, ["rarity", "value"]).drop("rarity")


def count_records_per_source(
    sources: Mapping[str, DataFrame], *extra_aggs: Column
) -> DataFrame:
    """Count the rows in each source per split and applicant, as `n_<source>`.

    A single aggregation over the union finds applicants missing from a source without pairwise joins.
    """
    tagged_df = union_by_name(
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    )
    count_aggs = [
        F.count_if(F.col("source") == name).alias(f"n_{name}") for name in sources
    ]
    return (
        tagged_df.filter("uid IS NOT NULL")
        .groupBy("split", "uid")
        .agg(*count_aggs, *extra_aggs)
    )


def find_unmatched_applicants(
    accounts_df: DataFrame, enquiries_df: DataFrame
) -> DataFrame:
    """Return applicants with accounts but no enquiries, or vice versa."""
    counts_df = count_records_per_source(
        {"accounts": accounts_df, "enquiries": enquiries_df}
    )
    return counts_df.filter("n_accounts = 0 OR n_enquiries = 0").selectExpr(
        "split",
        "uid",
        "IF(n_accounts > 0, 'accounts_only', 'enquiries_only') AS side",
        "n_accounts + n_enquiries AS n_records",
    )


def compute_source_coverage(data: CreditData) -> DataFrame:
    """Count applicants and their labels by the combination of sources they appear in."""
    sources = {
        "accounts": data.accounts,
        "enquiries": data.enquiries,
        "flag": data.flags,
    }
    applicants_df = count_records_per_source(sources, F.max("target").alias("target"))
    presence_flags = [(F.col(f"n_{name}") > 0).alias(f"has_{name}") for name in sources]
    return applicants_df.groupBy("split", *presence_flags).agg(
        F.count("*").alias("n_applicants"),
        F.count_if(F.col("target").isin(0, 1)).alias("n_labelled"),
        F.count_if(F.col("target") == 1).alias("n_defaults"),
    )


def count_null_features_by_split(df: DataFrame) -> dict[str, int]:
    """Count the null entries in `features` for each non-empty split."""
    null_count = F.size(F.filter("features", F.isnull))
    return dict(df.groupBy("split").agg(F.sum(null_count)).collect())


def diff_column_names(
    columns: Iterable[str], other_columns: Iterable[str]
) -> list[str]:
    """Return the names in `columns` but not in `other_columns`, in code-point order."""
    return sorted(set(columns).difference(other_columns))


@dataclass(frozen=True)
class FeatureValidator:
    """Checks that the train and test applicant tables are valid for training and scoring."""

    n_features: int
    train_only: list[str]
    test_only: list[str]
    train_nulls: int
    test_nulls: int

    @property
    def passed(self) -> bool:
        only_label_differs = self.train_only == ["target"] and not self.test_only
        return only_label_differs and self.train_nulls == self.test_nulls == 0

    def require(self) -> None:
        if not self.passed:
            raise ValueError(f"the applicant tables are not fit for training: {self}")

"""Readers for the input tables, each a `<name>.parquet` file or folder in the data folder."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.kinds import ACCOUNTS, ENQUIRIES, HistoryKind
from creditloom.settings import SPLITS


@dataclass(frozen=True)
class CreditData:
    """The source tables for a set of applicants. Every table has `split` and `uid` columns."""

    accounts: DataFrame
    enquiries: DataFrame
    flags: DataFrame

    @property
    def histories(self) -> dict[HistoryKind, DataFrame]:
        return {ACCOUNTS: self.accounts, ENQUIRIES: self.enquiries}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from `schemas.TABLES`."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_splits(
    spark: SparkSession, data_dir: str, kind: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read and union the accounts, enquiries or flags of `splits`, prepending a `split` column."""
    return union_by_name(
        read_table(spark, data_dir, f"{split}_{kind}").select(
            F.lit(split).alias("split"), "*"
        )
        for split in splits
    )


def read_flag_columns(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Return the actual columns of each split's flag table, ignoring the declared schema."""
    return {
        split: spark.read.parquet(table_path(data_dir, f"{split}_flags")).columns
        for split in SPLITS
    }

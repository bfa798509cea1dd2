"""Streaming aggregations over enquiries.

There is no watermark, since late-arriving enquiries must always be counted. State holds one row
per result row, and each batch upserts only the rows that changed. Enquiries with an unparseable
date are quarantined in the `rejected` table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.kinds import ENQUIRIES
from creditloom.operators.cleaning import clean_enquiries
from creditloom.operators.profiles import RecordAggregator
from creditloom.operators.type_sets import NameSet
from creditloom.sources.filesystem import SharedPath
from creditloom.sources.scratch import resolve_output_folder
from creditloom.streaming.keyed_table import KeyedTable
from creditloom.streaming.runner import (
    catch_up_by_batch,
    read_stream,
    setting_rejects_aside,
)

_MONTHLY_KEYS = ["month_start", "enquiry_type"]


def _run_streaming_aggregation(
    raw_stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    folder: SharedPath,
) -> DataFrame:
    aggregated_stream = aggregate(clean_enquiries(raw_stream))
    table = KeyedTable(folder / "table", keys, aggregated_stream.schema)
    with setting_rejects_aside(raw_stream, ENQUIRIES, folder):
        catch_up_by_batch(aggregated_stream, "update", table.upsert, folder)
    return table.read()


def _aggregate_by_month(enquiries: DataFrame) -> DataFrame:
    return (
        enquiries.withColumn("month_start", F.trunc("enquiry_date", "month"))
        .dropna(subset=_MONTHLY_KEYS)
        .groupBy(*_MONTHLY_KEYS)
        .agg(
            F.count("*").alias("n_enquiries"),
            F.coalesce(F.sum("enquiry_amt"), F.lit(0)).alias("amount_sum"),
            F.max("enquiry_amt").alias("amount_max"),
        )
    )


def stream_enquiry_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each train applicant's enquiry statistics and first/last date parts."""
    raw_stream = read_stream(spark, data_dir, "train_enquiries", files_per_batch)
    build_profile = RecordAggregator(ENQUIRIES, ["uid"], NameSet(ENQUIRIES)).profile
    return _run_streaming_aggregation(
        raw_stream,
        build_profile,
        ["uid"],
        resolve_output_folder(spark, output_dir) / "enquiry_profile",
    )


def stream_monthly_enquiries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the train enquiry count, total and maximum amount by month and type."""
    raw_stream = read_stream(spark, data_dir, "train_enquiries", files_per_batch)
    folder = resolve_output_folder(spark, output_dir) / "monthly_enquiries"
    return _run_streaming_aggregation(
        raw_stream, _aggregate_by_month, _MONTHLY_KEYS, folder
    )

"""Per-applicant account statistics, updated incrementally from batches of new accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.kinds import ACCOUNTS
from creditloom.operators.cleaning import clean_accounts
from creditloom.operators.profiles import RecordAggregator
from creditloom.operators.type_sets import NameSet
from creditloom.settings import RUN_DATE
from creditloom.sources.filesystem import SharedPath
from creditloom.sources.scratch import materialize, resolve_output_folder
from creditloom.sources.small import create_small_table
from creditloom.streaming.keyed_table import KeyedTable
from creditloom.streaming.runner import (
    catch_up_by_batch,
    read_stream,
    setting_rejects_aside,
)

_ACCOUNT_AGGREGATOR = RecordAggregator(ACCOUNTS, ["uid"], NameSet(ACCOUNTS))


def _aggregate_batch(accounts: DataFrame, batch_id: int) -> DataFrame:
    return _ACCOUNT_AGGREGATOR.totals(accounts).withColumn(
        "last_batch", F.lit(batch_id).cast("int")
    )


class AccountStatsStore:
    """Stores counts, sums, min/max values and type sets, so earlier batches are never reread."""

    def __init__(self, folder: SharedPath):
        empty_df = create_small_table(folder.spark, [], schemas.CLEAN_ACCOUNT)
        self._table = KeyedTable(
            folder, _ACCOUNT_AGGREGATOR.keys, _aggregate_batch(empty_df, 0).schema
        )

    def merge(self, accounts: DataFrame, batch_id: int) -> None:
        """Merge a batch of cleaned accounts, skipping batch IDs that are already committed.

        The signature is compatible with `foreachBatch`. A failed merge leaves the table unchanged.
        """
        if self._table.has_batch(batch_id):
            return
        batch_totals_df = materialize(_aggregate_batch(accounts, batch_id))
        combined_df = batch_totals_df.unionByName(
            self._table.read(only=batch_totals_df)
        )
        last_batch = F.max("last_batch").alias("last_batch")
        self._table.upsert(
            _ACCOUNT_AGGREGATOR.merge_totals(combined_df, last_batch), batch_id
        )

    def statistics(self) -> DataFrame:
        """Return each applicant's cumulative statistics and the `last_batch` that updated them."""
        return _ACCOUNT_AGGREGATOR.statistics(self._table.read(), "last_batch")


def stream_account_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each train applicant's account statistics as accounts arrive.

    Malformed account records are quarantined in the `rejected` table.
    """
    folder = resolve_output_folder(spark, output_dir) / "account_stats"
    store = AccountStatsStore(folder / "table")
    accounts_stream = read_stream(spark, data_dir, "train_accounts", files_per_batch)
    with setting_rejects_aside(accounts_stream, ACCOUNTS, folder):
        catch_up_by_batch(
            clean_accounts(accounts_stream, run_date), "append", store.merge, folder
        )
    return store.statistics().drop("last_batch")

"""Tests that streaming matches batch output regardless of micro-batch boundaries or restarts."""

import json
import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.plans import features
from creditloom.plans.inputs import cleaned_accounts
from creditloom.settings import RUN_DATE
from creditloom.sources.small import create_small_table
from creditloom.statements import load_statement
from creditloom.streaming import deliveries, enquiries
from creditloom.streaming.account_stats import AccountStatsStore, stream_account_stats
from creditloom.streaming.batch_log import BatchLog
from tests.support import make_arrow_table, assert_same_rows, run_sql, read_stored_rows


class FileArrivalSimulator:
    """Mirror a data directory, delivering one table as three files of randomly ordered rows."""

    def __init__(self, source_dir: str, name: str, target_dir: Path):
        self.data_dir, self._name = str(target_dir), name
        self._rows = read_stored_rows(source_dir, name)
        random.Random(1).shuffle(self._rows)
        self._inbox = target_dir / f"{name}.parquet"
        self._inbox.mkdir(parents=True)
        for other_table in schemas.TABLES.keys() - {name}:
            (target_dir / f"{other_table}.parquet").symlink_to(
                Path(source_dir, f"{other_table}.parquet")
            )

    def deliver(self, *file_indices: int) -> None:
        for file_index in file_indices:
            arrow_table = make_arrow_table(self._name, self._rows[file_index::3])
            pq.write_table(arrow_table, self._inbox / f"{file_index}.parquet")


def test_file_staging_is_idempotent_on_batch_replay(spark, odd_dir, folder):
    expected = deliveries.stream_account_files(spark, odd_dir, str(folder)).toArrow()
    # Simulate a crash after the sink write but before the batch is committed to the checkpoint.
    for commit_file in Path(
        str(folder), "account_stream", "progress", "commits"
    ).iterdir():
        commit_file.unlink()
    assert expected.num_rows > 0
    assert_same_rows(
        deliveries.stream_account_files(spark, odd_dir, str(folder)), expected
    )


def test_batch_log_appends_new_batches_without_duplicating_replays(spark, folder):
    batch_log = BatchLog(folder, schemas.schema(uid=schemas.TEXT, pred=schemas.INT))
    for batch_id, pred in [(0, 0), (1, 1), (1, 1)]:
        batch_log.append(
            create_small_table(spark, [("A", pred)], batch_log.schema), batch_id
        )
    assert sorted(batch_log.read().collect()) == [("A", 0), ("A", 1)]


def test_incremental_account_stats_match_batch_result(spark, odd_dir, folder):
    accounts_df = cleaned_accounts(spark, odd_dir, ["train"], RUN_DATE)
    batches = [
        accounts_df.filter(F.pmod("row_id", F.lit(3)) == batch_id)
        for batch_id in range(3)
    ]
    store = AccountStatsStore(folder)
    store.merge(batches[0], 0)
    stats_before_failure = store.statistics().toArrow()

    failing_df = batches[1].withColumn(
        "loan_amount", F.raise_error("made to fail").cast("double")
    )
    with pytest.raises(Exception, match="made to fail"):
        store.merge(failing_df, 1)
    assert_same_rows(store.statistics(), stats_before_failure)

    for batch_id in (2, 1, 1, 0):
        AccountStatsStore(folder).merge(batches[batch_id], batch_id)
    expected = run_sql(load_statement("train_account_stats"), odd_dir)
    assert_same_rows(store.statistics().drop("last_batch"), expected)

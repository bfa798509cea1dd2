"""Stage account files as they are delivered."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom import schemas
from creditloom.operators.routing import clean_routed_accounts, route_files
from creditloom.settings import RUN_DATE
from creditloom.sources.scratch import resolve_output_folder
from creditloom.sources.staging import TABLE_NAME, StagedTables
from creditloom.streaming.runner import catch_up, read_stream


def stream_account_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean newly delivered account files and append their records to the staging tables.

    Valid records, rejected records and unreadable files share one file sink, whose metadata log
    commits all three atomically and exactly once.
    """
    folder = resolve_output_folder(spark, output_dir) / "account_stream"
    staging = StagedTables(folder / "staged")
    files_stream = read_stream(spark, data_dir, "input_files", files_per_batch)
    routed_stream = clean_routed_accounts(
        route_files(files_stream, "accounts"), run_date
    )
    writer = routed_stream.writeStream.format("parquet").option(
        "path", str(staging.path)
    )
    catch_up(writer.partitionBy(TABLE_NAME), folder)
    return staging.records(
        "accounts", schemas.schema(schemas.FILE_ORIGIN, schemas.STAGED_ACCOUNT)
    )

"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is written there outlives any executor, so a lost executor costs only its running tasks.
"""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.filesystem import SharedPath


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint and scratch folder, setting Spark's checkpoint directory if unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="creditloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Create an empty folder that is deleted on application exit."""
    folder = SharedPath(
        spark, f"{ensure_checkpoint_folder(spark)}/creditloom-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> SharedPath:
    """Return `output_dir` as a path, or a new scratch folder if it is None."""
    return (
        create_scratch_folder(spark)
        if output_dir is None
        else SharedPath(spark, output_dir)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating lineage."""
    ensure_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning and predicate pushdown.
    The `partition_by` columns come last in the result.
    """
    path = str(create_scratch_folder(rows.sparkSession) / "rows")
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

"""An append-only table stored as one folder of Parquet files per batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from creditloom.sources.filesystem import SharedPath
from creditloom.sources.small import create_small_table
from creditloom.sources.versions import find_current_version, publish


@dataclass(frozen=True)
class BatchLog:
    """A table with atomic, idempotent batch appends. Existing rows are never modified."""

    folder: SharedPath
    schema: StructType

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_folder = self.folder / f"batch-{batch_id}"
        if find_current_version(batch_folder) is None:
            publish(batch_df, batch_folder)

    def read(self) -> DataFrame:
        versions = (
            find_current_version(self.folder / name)
            for name in self.folder.child_names()
        )
        if paths := [str(version) for version in versions if version]:
            return self.folder.spark.read.schema(self.schema).parquet(*paths)
        return create_small_table(self.folder.spark, [], self.schema)

"""List and read delivered files that are stored in folders rather than in a table.

Spark's file sources skip names that start with `_` or `.`, and fail on a missing path. Every file
must be reported here, so tasks list and read files directly through PyArrow's file systems: a
local or mounted disk, HDFS, or an object store. Only paths are shuffled; file contents are read
by the task that parses them.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.operators.ordering import with_running_totals
from creditloom.settings import SPLITS
from creditloom.sources.filesystem import SharedPath
from creditloom.sources.scratch import materialize
from creditloom.sources.small import create_small_table
from creditloom.sources.tables import union_by_name

MANIFEST_SCHEMA = "file_id long, split string, kind string, path string"

# Keywords that identify a file's split and kind, matched as whole words in its path.
_PATH_KEYWORDS = {
    "split": {split: [split] for split in SPLITS},
    "kind": {
        "accounts": ["account", "accounts"],
        "enquiries": ["enquiry", "enquiries"],
        "flags": ["flag", "flags"],
    },
}
_URI_PATTERN = re.compile(r"(?:(\w+):(?://([^/]*))?)?(.*)", re.DOTALL)
_FILES_PER_TASK, _BYTES_PER_BATCH = 500, 8 << 20


class FileSystemResolver:
    """Resolves a path to its file system, caching connections. Paths are not URL-decoded."""

    def __init__(self):
        self._systems = {}

    def __call__(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, host, uri_path = _URI_PATTERN.fullmatch(path).groups()
        if scheme in (None, "file"):
            return fs.LocalFileSystem(), uri_path
        root_uri = f"{'s3' if scheme == 's3a' else scheme}://{host}/"
        if root_uri not in self._systems:
            self._systems[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, base_path = self._systems[root_uri]
        return filesystem, base_path.rstrip("/") + uri_path


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolver = FileSystemResolver()
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, fs_path = resolver(folder)
        if entries := filesystem.get_file_info(fs.FileSelector(fs_path)):
            paths = [f"{folder}/{entry.base_name}" for entry in entries]
            is_folder = [entry.type == fs.FileType.Directory for entry in entries]
            yield pa.record_batch({"path": paths, "is_folder": is_folder})


def _read_file_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    result_type = pa.struct({"content": pa.binary(), "problem": pa.string()})
    resolver = FileSystemResolver()

    def read_file(path: str) -> tuple[bytes | None, str | None]:
        filesystem, fs_path = resolver(path)
        try:
            with filesystem.open_input_stream(fs_path, compression=None) as stream:
                return stream.read() or None, None
        except (FileNotFoundError, NotADirectoryError):
            return None, "missing"
        except PermissionError:
            return None, "forbidden"
        except OSError:
            # Other errors on an existing file may be transient, so fail and let Spark retry.
            if filesystem.get_file_info(fs_path).is_file:
                raise
            return None, "missing"

    for paths in batches:
        buffer, buffered_bytes = [], 0
        for position, path in enumerate(paths.to_pylist(), start=1):
            buffer.append(read_file(path) if path else (None, "missing"))
            buffered_bytes += len(buffer[-1][0] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or position == len(paths):
                yield pa.array(buffer, result_type)
                buffer, buffered_bytes = [], 0


def build_manifest(
    spark: SparkSession, paths: Mapping[tuple[str, str], str | Sequence[str]]
) -> DataFrame:
    """Build a manifest for `read_manifest_files` from one or more paths per (split, kind)."""
    entries = [
        (*key, path)
        for key, path_or_paths in paths.items()
        for path in (
            [path_or_paths] if isinstance(path_or_paths, str) else path_or_paths
        )
    ]
    return create_small_table(
        spark, [(file_id, *row) for file_id, row in enumerate(entries)], MANIFEST_SCHEMA
    )


def read_manifest_files(manifest_df: DataFrame) -> DataFrame:
    """Read the files listed in a manifest of (file_id, split, kind, path) rows.

    Split and kind come only from the manifest. `problem` records why a file has no body: it is
    'missing', 'forbidden', or 'unassigned' to a known split and kind. The manifest may include
    its own `problem` column, which takes precedence.
    """
    is_assigned = F.col("split").isin(*SPLITS) & F.col("kind").isin(*schemas.RECORDS)
    manifest_problem = (
        F.col("problem") if "problem" in manifest_df.columns else F.lit(None)
    )
    problem = F.coalesce(
        manifest_problem, F.when(is_assigned, None).otherwise("unassigned")
    )
    n_partitions = (
        manifest_df.sparkSession.sparkContext.defaultParallelism
        + manifest_df.count() // _FILES_PER_TASK
    )
    files_df = materialize(
        manifest_df.withColumn("problem", problem).repartition(n_partitions, "file_id")
    )

    read_udf = F.arrow_udf(_read_file_contents, "content binary, problem string")
    return files_df.withColumn(
        "found", read_udf(F.when(F.isnull("problem"), F.col("path")))
    ).selectExpr(
        *("file_id", "split", "kind"),
        "substring_index(path, '/', -1) AS file_name",
        "string(found.content) AS body",
        "coalesce(problem, found.problem) AS problem",
    )


def _match_path_keywords(
    path_parts: Column, keywords: Mapping[str, list[str]]
) -> Column:
    """Return values whose keywords match a folder name, falling back to words in the path."""

    def match_tokens(tokens: Column) -> Column:
        matches = (
            F.when(F.arrays_overlap(tokens, F.lit(aliases)), value)
            for value, aliases in keywords.items()
        )
        return F.array_compact(F.array(*matches))

    folder_matches = match_tokens(F.slice(path_parts, 1, F.size(path_parts) - 1))
    word_matches = match_tokens(F.split(F.array_join(path_parts, "/"), r"\P{L}+"))
    return F.when(F.size(folder_matches) > 0, folder_matches).otherwise(word_matches)


def list_delivery_folder(folder: SharedPath) -> DataFrame:
    """Build a manifest by recursively listing `folder`, assigning `file_id` in path order.

    Split and kind are inferred from folder names such as `train` or `accounts`, falling back to
    whole words in the relative path, as in `test_flag.csv`. A path that matches more than one
    split or kind is marked 'ambiguous'.
    """
    root_rows = [(folder.qualified, True)]
    levels = [
        create_small_table(folder.spark, root_rows, "path string, is_folder boolean")
    ]
    while not (folders_df := levels[-1].filter("is_folder")).isEmpty():
        partitioned_df = folders_df.repartition(
            folder.spark.sparkContext.defaultParallelism, "path"
        )
        levels.append(
            materialize(partitioned_df.mapInArrow(_list_folders, folders_df.schema))
        )
    files_df = (
        union_by_name(levels).filter("NOT is_folder").withColumn("folder_no", F.lit(0))
    )
    if files_df.isEmpty():
        raise FileNotFoundError(f"no delivered files in {folder}")

    path_parts = F.split(
        F.lower(F.substr("path", F.lit(len(folder.qualified) + 2))), "/"
    )
    numbered_df = with_running_totals(
        files_df, ["folder_no"], ["path"], {"files": F.lit(1)}
    )
    matches = {
        name: _match_path_keywords(path_parts, keywords)
        for name, keywords in _PATH_KEYWORDS.items()
    }
    return numbered_df.withColumns(matches).selectExpr(
        "files_so_far - 1 AS file_id",
        *(
            f"IF(size({name}) = 1, {name}[0], NULL) AS {name}"
            for name in _PATH_KEYWORDS
        ),
        "path",
        "IF(size(split) > 1 OR size(kind) > 1, 'ambiguous', NULL) AS problem",
    )

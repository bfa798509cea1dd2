"""Replace outputs atomically without deleting earlier versions.

Each run writes a new numbered subfolder and commits it by writing a completion marker last. The
latest committed version is the current output. A run that fails midway leaves the previous version
current, and readers of that version are unaffected. Cleanup of superseded versions is left to the
storage's retention policy.
"""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame

from creditloom.sources.filesystem import SharedPath

_COMPLETE = "_COMPLETE"


class VersionedOutput:
    """Manages the versions of one output, listing its folder only once at construction."""

    def __init__(self, folder: SharedPath):
        names = (
            name for name in folder.child_names() if re.fullmatch(r"v[0-9]{6,}", name)
        )
        self._folder = folder
        self._last_seen = max((int(name[1:]) for name in names), default=0)

    @contextmanager
    def new(self) -> Iterator[SharedPath]:
        version = self._path(self._last() + 1)
        yield version
        (version / _COMPLETE).write_text("")

    def current(self) -> SharedPath | None:
        versions_desc = map(self._path, range(self._last(), 0, -1))
        return next(
            (version for version in versions_desc if (version / _COMPLETE).exists()),
            None,
        )

    def _path(self, version_number: int) -> SharedPath:
        return self._folder / f"v{version_number:06d}"

    def _last(self) -> int:
        while self._path(self._last_seen + 1).exists():
            self._last_seen += 1
        return self._last_seen


def new_version(folder: SharedPath) -> AbstractContextManager[SharedPath]:
    """Yield the path for a new version and commit it if the block succeeds."""
    return VersionedOutput(folder).new()


def find_current_version(folder: SharedPath) -> SharedPath | None:
    """Return the latest committed version of an output, or None if there is none."""
    return VersionedOutput(folder).current()


def require_current_version(folder: SharedPath) -> SharedPath:
    """Return the latest committed version of an output, or raise `FileNotFoundError`."""
    version = find_current_version(folder)
    if version is None:
        raise FileNotFoundError(f"no complete output in {folder}")
    return version


def publish(df: DataFrame, folder: SharedPath) -> DataFrame:
    """Write `df` as a new version of the Parquet table in `folder` and read it back."""
    with new_version(folder) as version:
        df.write.parquet(str(version))
    return folder.spark.read.schema(df.schema).parquet(str(version))


def read_published(folder: SharedPath) -> DataFrame:
    """Read the latest table version that `publish` committed in `folder`."""
    return folder.spark.read.parquet(str(require_current_version(folder)))

"""Versioned tables stored as numbered directories, so writes are atomic and never delete data.

A version is visible only once it has a commit marker, and is immutable afterwards. A crash therefore loses no data, and
reruns do not affect concurrent readers. Assumes a single writer per table.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from fraudlens.sources.files import Folder

SNAPSHOT = "snapshot"
CHANGES = "changes"

_COMMITTED = "_COMMITTED"


class TableVersions:
    """A table's version directories. A snapshot supersedes all earlier versions; changes apply on top of it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._folder = Folder(spark, path)

    def add(
        self, write_fn: Callable[[str], None], kind: str = SNAPSHOT, label: str = ""
    ) -> str:
        """Write the next version with ``write_fn``, commit it and return its path, which includes any ``label``."""
        version = (
            max((int(name.partition("-")[0]) for name in self._names()), default=0) + 1
        )
        name = "-".join(filter(None, (f"{version:010d}", label, kind)))
        write_fn(f"{self._path}/{name}")
        self._folder.mark(f"{name}/{_COMMITTED}")
        return f"{self._path}/{name}"

    def current(self, exclude_label: str | None = None) -> list[str]:
        """Return the paths of the latest committed snapshot and the changes committed since, in order."""
        paths = []
        for name in reversed(self._names()):
            if exclude_label not in name.split("-") and self._folder.contains(
                f"{name}/{_COMMITTED}"
            ):
                paths.insert(0, f"{self._path}/{name}")
                if name.endswith(SNAPSHOT):
                    break
        return paths

    def superseded(self) -> list[str]:
        """Return the paths older than the latest snapshot, which a storage lifecycle rule may remove."""
        snapshot = min(self.current(), default="")
        return [
            path
            for name in self._names()
            if (path := f"{self._path}/{name}") < snapshot
        ]

    def _names(self) -> list[str]:
        return [
            name for name in self._folder.names() if name.endswith((SNAPSHOT, CHANGES))
        ]

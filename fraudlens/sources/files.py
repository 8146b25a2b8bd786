"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

from fraudlens.session import resolve_output_dir, register_module_by_value

register_module_by_value(__name__)

# Options for Parquet files that hold every event of a stream. The default codec compresses random IDs poorly.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(
            self._path, self._hadoop.GlobFilter(f"{prefix}*")
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._child(name))

    def remember(self, key: str, value: int) -> int:
        """Return the value stored for ``key`` in a marker file name, storing ``value`` first if there is none."""
        for marker in self.names(f"{key}-"):
            return int(marker.removeprefix(f"{key}-"))
        self.mark(f"{key}-{value}")
        return value

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move an entry to ``new_name`` in ``target``. The destination must not already exist."""
        if target.contains(new_name) or not self._files.rename(
            self._child(name), target._child(new_name)
        ):
            raise OSError(f"Cannot move {name} to {new_name} in {target.uri()}")

    def set_modified_at(self, name: str, mtime_ms: int) -> None:
        self._files.setTimes(self._child(name), mtime_ms, -1)

    def _child(self, name: str):
        return self._hadoop.Path(self._path, name)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory in the shared scratch space. It is deleted when the application exits."""
    path = resolve_output_dir(spark)
    scratch_dir = Folder(spark, path)
    scratch_dir.create()
    scratch_dir._files.deleteOnExit(scratch_dir._path)
    return path

"""Start streaming queries with shared default settings."""

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fraudlens.session import (
    DATA_PATH_SETTINGS,
    session_settings,
    get_shuffle_partitions,
)
from fraudlens.sources.files import Folder

CHECKPOINT_INTERVAL = "60 seconds"

_QUERY_SETTINGS = DATA_PATH_SETTINGS | {
    # A micro-batch is only cached for seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # With isolation enabled, every query starts its own Python workers and compiles its own classes.
    "spark.sql.artifact.isolation.enabled": "false",
}
# The local file system already has atomic renames and checksums, and the defaults spawn a process per operation.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_query_start_lock = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes all available input and stops if none is given.

    Settings already configured on the session override the defaults. The session configuration is restored
    afterwards, since a query retains the settings it was started with.
    """
    is_local_disk = Folder(spark, checkpoint_path).uri().startswith("file:")
    defaults = _QUERY_SETTINGS | (_LOCAL_DISK_SETTINGS if is_local_disk else {})
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _query_start_lock:
        settings = {
            name: spark.conf.get(name, default) for name, default in defaults.items()
        }
        with session_settings(
            spark,
            settings
            | {"spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))},
        ):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )

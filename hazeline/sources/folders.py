"""Helpers for Hadoop-compatible file systems, and scratch space on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def list_names(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> set[str]:
    """List the names directly inside a folder, optionally filtered by a glob; empty if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return set()
    filters = [_get_hadoop_class(spark, "GlobFilter")(pattern)] if pattern else []
    return {
        status.getPath().getName() for status in file_system.listStatus(path, *filters)
    }


def get_folder_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a folder and their total size in bytes."""
    file_system, path = _resolve_path(spark, folder)
    summary = file_system.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def read_file(spark: SparkSession, location: str) -> bytes:
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def move_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder unless ``target`` exists, and return whether it was moved."""
    file_system, path = _resolve_path(spark, target)
    return not file_system.exists(path) and file_system.rename(
        _resolve_path(spark, source)[1], path
    )


def remove_temp_path(spark: SparkSession, location: str) -> None:
    """Recursively delete a path. Use only for randomly named paths that the caller created in this run."""
    file_system, path = _resolve_path(spark, location)
    file_system.delete(path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors share and that survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local sessions fall back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="hazeline-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/hazeline-{label}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving its partitions and the row order within them."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class ScratchSpace:
    """Storage for a job's intermediate tables. Unlike cached blocks, they survive executor loss."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_temp_path(spark, "scratch")

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back, enabling column pruning and size statistics."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a new scratch space and delete its folder on exit."""
    scratch = ScratchSpace(spark)
    try:
        yield scratch
    finally:
        remove_temp_path(spark, scratch.folder)


def _resolve_path(spark: SparkSession, location: str):
    path = _get_hadoop_class(spark, "Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")

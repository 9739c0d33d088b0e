"""Binary file I/O for Spark tasks, on storage shared by all executors."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from hazeline.sources.folders import list_names


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the folder is not empty."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    file_system, path = _resolve_filesystem(location)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if "://" not in location or location.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))

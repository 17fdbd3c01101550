"""Direct file I/O from Spark tasks, on any file system that Arrow supports.

This covers shared mounts, HDFS, S3, Google Cloud Storage and Azure storage.
"""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from starmart.sources.folders import resolve_path

_BUFFER_BYTES = 1 << 20


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that executors can use to access ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its URI. An existing directory must be empty."""
    file_system, hadoop_path = resolve_path(spark, path)
    if (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    ):
        raise FileExistsError(f"{path} is not empty")
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``address`` on success.

    A retried task overwrites its earlier output. A failed task leaves at most a hidden temporary
    file, which readers ignore.
    """
    file_system, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(address: str) -> io.BufferedReader:
    """Open a file as a buffered stream, inferring compression from its extension."""
    file_system, path = _resolve_filesystem(address)
    return io.BufferedReader(file_system.open_input_stream(path), _BUFFER_BYTES)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI.

    Hadoop URIs are not percent-encoded, and use their own schemes for S3 (s3a, s3n).
    """
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", address), safe="/:@")
    )

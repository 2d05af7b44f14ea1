"""Small-file I/O, directory listings and multi-folder scans on Hadoop-compatible storage."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hexdemand.session import create_local_dataframe, parallelism

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def largest_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of the largest file in a folder."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return max((status.getLen() for status in fs.listStatus(hadoop_path)), default=0)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_head(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read the first `n_bytes` of a file, or of a folder's first non-empty, non-hidden file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    listing = fs.listFiles(hadoop_path, False)
    while listing.hasNext():
        status = listing.next()
        if status.getLen() and not status.getPath().getName().startswith(("_", ".")):
            stream = fs.open(status.getPath())
            try:
                return bytes(stream.readNBytes(n_bytes))
            finally:
                stream.close()
    return b""


def overwrite_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to `path`, overwriting any existing file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def filter_existing(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    return [path for path in paths if exists(spark, path)]


def scan(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    file_format: str,
    **options: str,
) -> DataFrame:
    """Read files with an explicit schema, returning an empty DataFrame if `paths` is empty.

    By default Spark runs one listing task per folder, which for thousands of small folders takes
    longer than reading them. Listing uses `parallelism` tasks unless the session overrides it.
    """
    if not paths:
        return create_local_dataframe(spark, [], schema)
    reader = spark.read.schema(schema).format(file_format).options(**options)
    with _listing_lock:
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
            return reader.load(list(paths))
        spark.conf.set(_LISTING_PARALLELISM_KEY, parallelism(spark))
        try:
            return reader.load(list(paths))
        finally:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)

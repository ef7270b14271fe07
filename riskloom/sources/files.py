"""File utilities built on the Hadoop FileSystem API, for any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield names matching a glob pattern in descending order. Hadoop sorts them; each name is fetched lazily."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file or directory matching ``path`` is rewritten or has files added."""
    fs, hadoop_path = _resolve_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    metadata = [
        (
            status.getModificationTime(),
            fs.getContentSummary(status.getPath()).getLength(),
        )
        for status in statuses
    ]
    return f"{path} {metadata}"


def file_starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether the file's raw bytes start with ``prefix``."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return all(stream.read() == byte for byte in prefix)
    finally:
        stream.close()


def raw_read_options(spark: SparkSession, extension: str) -> dict[str, str]:
    """Return reader options that disable decompression and input splitting for files with ``extension``."""
    codec = spark._jvm.org.apache.hadoop.io.compress.PassthroughCodec
    # Read the option key from the codec because Hadoop's shaded client renames it.
    return {"io.compression.codecs": codec.CLASSNAME, codec.OPT_EXTENSION: extension}


def make_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a unique subdirectory of ``parent``. Only that subdirectory is deleted when Spark exits."""
    path = f"{parent}/riskloom-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Create or overwrite a file with ``content`` and return its fully qualified URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()

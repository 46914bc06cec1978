"""Small-file I/O and folder listings on any Hadoop file system available to the session."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def from_url(url: str) -> str:
    """Convert a percent-encoded file URL from Spark to the format returned by ``qualify_path``."""
    parts = urlsplit(url)
    host = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{host}{unquote(parts.path)}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def has_partition_folders(spark: SparkSession, path: str) -> bool:
    """Check for Hive-style ``column=value`` folders, whose files omit the partition column."""
    fs, pattern = _resolve_hadoop_path(spark, f"{path}/*=*")
    return bool(fs.globStatus(pattern))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's files and subfolders."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders created by the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, failing if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a text file. Return ``False`` if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    create_bytes(spark, temp_path.toString(), text.encode())
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return True
    fs.delete(temp_path, False)
    return False

"""Hadoop FileSystem helpers that work on any storage Spark can read."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that readers match it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def pattern_for_uri(uri: str) -> str:
    """Convert a percent-encoded URI reported by Spark to a glob matching only that file."""
    return literal_pattern(unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, f"{literal_pattern(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` unless one already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def delete_directory(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only ``workspace`` calls this, on directories it created."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)

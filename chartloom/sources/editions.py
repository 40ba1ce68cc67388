"""Versioned directories for tables that must be published atomically, such as an export.

Each run writes a new version (an *edition*) alongside earlier ones. It becomes visible only once
fully written and verified, so readers never see a mix of two runs and interrupted runs can be
retried.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from chartloom import filesystem
from chartloom.sources.commits import SUCCESS_MARKER, CommitDirectories


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty directory under ``path`` and commit it as the latest version on success."""
    version_dir = CommitDirectories(spark, path).next_commit("full", "").path
    filesystem.create_directory(spark, version_dir)
    yield version_dir
    filesystem.create_empty_file(spark, version_dir + SUCCESS_MARKER)


def latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the latest completed version's directory, or ``path`` itself if it is unversioned."""
    versions = CommitDirectories(spark, path)
    if latest_commit := next(versions.finished(), None):
        return latest_commit.path
    if any(versions.started()):
        raise FileNotFoundError(
            f"No run has finished writing {path}. Run the job again."
        )
    return path

"""Numbered commit directories of a stored table, with fast lookup of the latest commit."""

import math
import re
import time
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from chartloom import filesystem

COMMIT = "commit"
SUCCESS_MARKER = "/_SUCCESS"
# Commits per directory at each nesting level, so finding the latest takes three small listings.
COMMIT_GROUP_SIZES = {"commit_era": 10_000, "commit_span": 100}

_COMMIT_DIR_PATTERN = re.compile(
    rf"(.*/{COMMIT}=(\d+)-(full|append|upsert)(?:\.(\d+))?-?([^/]*))"
)
_TIMEOUT_SECONDS = 300


class Commit(NamedTuple):
    """A single write to a table: a ``full`` snapshot, an ``append`` or an ``upsert``.

    It covers all commits from ``since`` through its own ``number``.
    """

    number: int
    kind: str
    since: int
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        """Parse a commit from the path of its directory or of a file under it."""
        commit_dir, number, kind, since, label = _COMMIT_DIR_PATTERN.match(
            path
        ).groups()
        return cls(
            int(number),
            kind,
            0 if kind == "full" else int(since or number),
            label,
            commit_dir,
        )


class CommitDirectories:
    """The commits under a table path. A commit is complete once Spark writes its success marker."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def started(self) -> Iterator[Commit]:
        """Iterate over all commits, including incomplete ones, newest first."""
        return self._newest_first(self._path, list(COMMIT_GROUP_SIZES), "", math.inf)

    def finished(self, before: float = math.inf) -> Iterator[Commit]:
        """Iterate over completed commits, newest first, listing directories lazily."""
        return self._newest_first(
            self._path, list(COMMIT_GROUP_SIZES), SUCCESS_MARKER, before
        )

    def current(self) -> list[Commit]:
        """Return the completed commits that have not been superseded, oldest first."""
        active_commits, commits = [], self.finished()
        while commit := next(commits, None):
            active_commits.append(commit)
            if commit.kind == "full":
                break
            if commit.since < commit.number:
                commits = self.finished(before=commit.since)
        return active_commits[::-1]

    def next_commit(self, kind: str, label: str, since: int | None = None) -> Commit:
        """Return the next commit, with its number and target path."""
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(f"The label {label!r} cannot be part of a folder name.")
        number = 1 + next((commit.number for commit in self.started()), 0)
        group_dirs = [
            f"{name}={number - number % size:09d}"
            for name, size in COMMIT_GROUP_SIZES.items()
        ]
        name = f"{COMMIT}={number:09d}-{kind}" + (f".{since}" if since else "")
        return Commit.at(
            "/".join([self._path, *group_dirs, f"{name}-{label}" if label else name])
        )

    def will_finish(self, commit: Commit) -> bool:
        """Return whether a commit with visible files completes, polling while it is the latest."""
        deadline = time.monotonic() + _TIMEOUT_SECONDS
        while time.monotonic() < deadline:
            is_latest = next(self.started()).number == commit.number
            is_complete = filesystem.exists(self._spark, commit.path + SUCCESS_MARKER)
            if is_complete or not is_latest:
                return is_complete
            time.sleep(0.2)
        raise TimeoutError(
            f"{commit.path} is unfinished. Run the job that writes it again."
        )

    def _newest_first(
        self, parent_dir: str, group_levels: list[str], marker: str, before: float
    ) -> Iterator[Commit]:
        if group_levels:
            for group_dir in reversed(
                filesystem.find(self._spark, parent_dir, f"{group_levels[0]}=*")
            ):
                if int(group_dir.rpartition("=")[2]) < before:
                    yield from self._newest_first(
                        group_dir, group_levels[1:], marker, before
                    )
        else:
            paths = reversed(
                filesystem.find(self._spark, parent_dir, f"{COMMIT}=*{marker}")
            )
            yield from (
                commit for commit in map(Commit.at, paths) if commit.number < before
            )

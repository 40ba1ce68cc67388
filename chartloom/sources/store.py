"""Output tables with atomic commits, so jobs can safely replace, append and resume.

A table is a directory of numbered Parquet directories, one per commit. A commit becomes visible
once Spark writes its ``_SUCCESS`` marker, so readers never see a partial write and an interrupted
job loses no data. Nothing is overwritten or deleted; ``superseded`` lists what retention may remove.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartloom import filesystem
from chartloom.functions.columns import column
from chartloom.operators.aggregates import top_k_per_group
from chartloom.operators.narrowing import (
    pushdown_predicate,
    build_join_prefilter,
    anti_join_keys,
)
from chartloom.sources.commits import (
    COMMIT,
    COMMIT_GROUP_SIZES,
    Commit,
    CommitDirectories,
)
from chartloom.workspace import new_run_path, materialized_briefly, run_concurrently

# Maximum number of commits that can accumulate before the latest ones are compacted.
MAX_PENDING_WRITES = 16
# Compaction includes the preceding commit unless it exceeds this multiple of the bytes selected.
_COMPACTION_RATIO = 2
# A job only ever retries its last step, so label lookups check just this many recent commits.
_RECENT_WRITES = 8


class StoredTable:
    """A single-writer table backed by Parquet or other files.

    Args:
        keys: The non-null primary key columns, required for upserts.
        sorted_by: The column used for sorting and lookups. Defaults to the first key.
        schema: The table schema, if known; otherwise inferred from the first write or the files.
        partition_by: The columns that each commit is partitioned by.
        replacing: A predicate that holds for every upserted row whose key already exists. Keys of
            other rows do not need to be looked up in the base commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        keys: Sequence[str] = (),
        sorted_by: str | None = None,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        replacing: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.commits = CommitDirectories(spark, path)
        self._order = list(dict.fromkeys(filter(None, [sorted_by, *keys])))
        self._schema = schema
        self._partition_by = list(partition_by)
        self._format = file_format
        self._replacing = replacing

    def current_commits(self) -> list[Commit]:
        """Return the completed commits that make up the table, oldest first."""
        return self.commits.current()

    def superseded(self) -> list[str]:
        """Return the paths of obsolete or abandoned commits, which no new reader will open."""
        current_numbers = {commit.number for commit in self.current_commits()}
        latest_number = max(current_numbers, default=0)
        started = sorted(self.commits.started())
        return [
            commit.path
            for commit in started
            if commit.number < latest_number and commit.number not in current_numbers
        ]

    def exists(self) -> bool:
        """Return whether the table has any completed commit."""
        return any(self.commits.finished())

    def has(self, label: str) -> bool:
        """Return whether a recently completed commit has this label."""
        return bool(self._labelled(label))

    def is_at(self, label: str) -> bool:
        """Return whether the table was last replaced with this label."""
        return any(commit.label == label for commit in self.current_commits()[:1])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._merge(self.current_commits())

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Read a superset of the current rows that match ``df`` on the sort column and keys.

        Only the first of those columns is required in ``df``.
        """
        predicate = pushdown_predicate(df.select(self._order[0]))
        keys_df = df.select(*(name for name in self._order if name in df.columns))
        prefilter = (
            build_join_prefilter(keys_df) if self.keys else lambda stored_df: stored_df
        )
        return self._merge(
            self.current_commits(),
            lambda stored_df: prefilter(stored_df.filter(predicate)),
        )

    def read_commit(self, commit: Commit) -> DataFrame:
        """Read the rows of a single commit."""
        return self._scan([commit]).drop(COMMIT)

    def written_as(self, label: str) -> DataFrame:
        """Read the rows that were recently committed with this label."""
        return self.read_commit(self._labelled(label)[-1])

    def replace(
        self, df: DataFrame, label: str = "", in_place: bool = False, **writer_options
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and read them back.

        With ``in_place``, a sorted table is only sorted within each file, which avoids a shuffle.
        File skipping then relies on Bloom filters rather than min/max ranges.
        """
        commit = self._write(df, "full", label, in_place=in_place, **writer_options)
        return self.read_commit(commit)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows, unless a recent commit already has this label."""
        if not (label and self.has(label)):
            self._write(df, "append", label)

    def append_any(self, df: DataFrame, label: str = "") -> None:
        """Like ``append``, but skip the write if ``df`` is empty."""
        self._write_any(df, "append", label)

    def upsert(self, df: DataFrame, label: str = "", surely_any: bool = False) -> None:
        """Insert or update rows by key, writing only ``df`` and skipping the write if it is empty.

        The emptiness check materializes ``df``. Set ``surely_any`` to skip it for non-empty input.
        """
        if not self.keys:
            raise ValueError(
                f"{self.path} was opened without keys, so it takes no upserts."
            )
        if not surely_any:
            self._write_any(df, "upsert", label)
        elif not (label and self.has(label)):
            self._write(df, "upsert", label)
        self.fold_if_fragmented()

    def fold_if_fragmented(self) -> None:
        """Compact the latest commits into one when too many accumulate, to keep reads cheap.

        An earlier commit is included only when later ones total a significant fraction of its size.
        Each row is thus rewritten O(log n) times, and small batches don't rewrite a large table.
        """
        remaining = self.current_commits()
        if len(remaining) <= MAX_PENDING_WRITES:
            return
        to_compact, total_bytes = [], 0
        while remaining:
            commit_bytes = filesystem.get_size_bytes(self.spark, remaining[-1].path)
            if len(to_compact) > 1 and commit_bytes > _COMPACTION_RATIO * total_bytes:
                break
            to_compact.insert(0, remaining.pop())
            total_bytes += commit_bytes
        merged_df = self._merge(to_compact)
        label = to_compact[-1].label
        if remaining:
            kind = (
                "upsert"
                if any(commit.kind == "upsert" for commit in to_compact)
                else "append"
            )
            self._write(merged_df, kind, label, since=to_compact[0].since)
        else:
            self._write(merged_df, "full", label)

    def _labelled(self, label: str) -> list[Commit]:
        recent_commits = islice(self.commits.finished(), _RECENT_WRITES)
        return [commit for commit in recent_commits if commit.label == label]

    def _merge(
        self,
        commits: Sequence[Commit],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        def scan(subset: Sequence[Commit]) -> DataFrame:
            return prefilter(self._scan(subset)) if prefilter else self._scan(subset)

        if not commits:
            raise FileNotFoundError(f"No finished write in {self.path}.")
        base_commit, *delta_commits = commits
        if all(commit.kind != "upsert" for commit in delta_commits):
            return scan(commits).drop(COMMIT)
        if not self.keys:
            raise ValueError(
                f"{self.path} has taken upserts, so it must be opened with its keys."
            )

        base_df = scan([base_commit])
        changes_df = scan(delta_commits)
        updates_df = (
            changes_df
            if self._replacing is None
            else changes_df.filter(self._replacing)
        )
        updated_keys_df = updates_df.select(*self.keys)
        unchanged_df = (
            base_df.join(updated_keys_df, self.keys, "anti")
            if prefilter
            else anti_join_keys(base_df, updated_keys_df)
        )
        if len(delta_commits) > 1:
            changes_df = top_k_per_group(changes_df, self.keys, [F.desc(COMMIT)]).drop(
                "rank_no"
            )
        return changes_df.unionByName(unchanged_df).drop(COMMIT)

    def _write_any(self, df: DataFrame, kind: str, label: str) -> None:
        if not (label and self.has(label)):
            with materialized_briefly(df, "changes") as changes_df:
                if not changes_df.isEmpty():
                    self._write(changes_df, kind, label)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        since: int | None = None,
        in_place: bool = False,
        **options,
    ) -> Commit:
        commit = self.commits.next_commit(kind, label, since)
        if self._order and commit.since < commit.number:
            sort_fn = df.sortWithinPartitions if in_place else df.orderBy
            df = sort_fn(*self._partition_by, *self._order)
            options["parquet.bloom.filter.adaptive.enabled"] = True
            options[f"parquet.bloom.filter.enabled#{self._order[0]}"] = True
        elif self._order:
            df = df.sortWithinPartitions(*self._partition_by, *self._order)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            commit.path, self._format, partitionBy=self._partition_by, **options
        )
        self._schema = df.schema
        return commit

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.format(self._format).option("basePath", self.path)
        paths = [filesystem.literal_pattern(commit.path) for commit in commits]
        if self._schema is None:
            return reader.load(paths).drop(*COMMIT_GROUP_SIZES)
        schema = StructType([*self._schema, StructField(COMMIT, StringType())])
        return reader.schema(schema).load(paths).select(*map(column, schema.names))


class JobOutputs:
    """The output directory for a job's tables. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_run_path(spark, "output")

    def table(self, name: str, **options) -> StoredTable:
        """Open the named table, passing ``options`` to ``StoredTable``."""
        return StoredTable(self.spark, f"{self.path}/{name}", **options)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the named table with ``df`` and read it back."""
        return self.table(name).replace(df)

    def publish_together(self, **tables: DataFrame) -> list[DataFrame]:
        """Publish several tables concurrently and return them in the order given."""
        write_tasks = (partial(self.publish, name, df) for name, df in tables.items())
        return run_concurrently(self.spark, *write_tasks)

    def read(self, name: str, keys: Sequence[str] = ()) -> DataFrame:
        """Read a table's current snapshot. ``keys`` is required for tables with upserts."""
        return self.table(name, keys=keys).read()

"""Read text files into a DataFrame of lines with file IDs and line numbers."""

import math
from collections.abc import Sequence
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from chartloom import filesystem
from chartloom.functions.columns import any_of, zero_if_null, present, total
from chartloom.operators.frames import constant_rows, bind_to_session
from chartloom.operators.lookup import lookup
from chartloom.session import clone_session
from chartloom.workspace import materialize, run_concurrently

# Maximum file count for which per-file operations are worthwhile.
FEW_FILES = 64

MIN_SPLIT_BYTES = 4 * 1024**2
MAX_SPLIT_BYTES = 128 * 1024**2
_SPLITS_PER_CORE = 3
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_MASK = 2**33 - 1
_SPLIT_KEY = ["file_id", "piece_start"]

# Unsplittable files must be read by a single task. bzip2 is compressed but splittable.
UNSPLITTABLE_SUFFIXES = (".deflate", ".gz", ".gzip", ".lz4", ".snappy", ".zst", ".zstd")
COMPRESSED_SUFFIXES = (*UNSPLITTABLE_SUFFIXES, ".bz2")
TYPICAL_COMPRESSION_RATIO = 8
# Unsplittable files larger than _MAX_SHARES times the input size per core are repartitioned in
# chunks of 2 ** _RUN_BITS lines.
_RUN_BITS = 8
_MAX_SHARES = 2


class TextFiles:
    """Line reader for files, directories or glob patterns, listed at construction time.

    Each line is a row of ``file_id`` (the path), ``line_no`` and ``line_text``. Large files are
    split across tasks; results do not depend on split boundaries. An unsplittable file is read by
    one task. If that task would be a straggler, it only numbers the lines, which are then
    repartitioned so that the much slower parsing runs in parallel.

    Args:
        line_end: The only line separator to recognize. By default LF, CR and CRLF all end a line.
        first_bytes: For a single uncompressed file, read only splits starting before this offset.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        line_end: str | None = None,
        first_bytes: int | None = None,
    ):
        self._spark = spark
        self._paths = paths
        self._first_bytes = first_bytes
        self._line_end = line_end
        scan_session = clone_session(spark)
        self._text = scan_session.read.text(
            paths, lineSep=line_end, recursiveFileLookup=True
        )
        self.uris = self._text.inputFiles()
        # Setting both sizes equal gives fixed split offsets and one split per task.
        scan_session.conf.set("spark.sql.files.maxPartitionBytes", self._split_bytes)
        scan_session.conf.set("spark.sql.files.openCostInBytes", self._split_bytes)
        scan_session.conf.unset("spark.sql.files.maxPartitionNum")

    def ordered_lines(self) -> DataFrame:
        """Return all lines in a single scan. ``line_no`` increases from 1 but may have gaps."""
        return _to_line_schema(
            self._shared_out(), F.col("piece_start") + F.col("row_no")
        )

    def numbered_lines(self) -> DataFrame:
        """Return all lines with exact line numbers, using an extra pass to count each split."""
        counts = self._survey.groupBy(*_SPLIT_KEY).agg(F.sum("count").alias("n_lines"))
        running_total = F.sum("n_lines").over(
            Window.partitionBy("file_id").orderBy("piece_start")
        )
        offsets = counts.select(
            *_SPLIT_KEY, (running_total - F.col("n_lines")).alias("n_before")
        )
        nonzero_offsets = offsets.filter(F.col("n_before") > 0)
        lines = self._shared_out()
        joined = lookup(
            lines, nonzero_offsets, _SPLIT_KEY, fact_keys=counts, counted_in="n_lines"
        )
        return _to_line_schema(joined, zero_if_null("n_before") + F.col("row_no"))

    def first_lines(self) -> DataFrame:
        """Return each file's first line. More than ``FEW_FILES`` files require a separate scan."""
        if len(self.uris) <= FEW_FILES:
            read_tasks = (partial(self._first_line, uri) for uri in self.uris)
            first_rows = [
                row.asDict()
                for row in run_concurrently(self._spark, *read_tasks)
                if row
            ]
            if first_rows:
                return constant_rows(self._spark, first_rows)
        return _to_line_schema(self._survey.filter(present("value")), F.lit(1))

    def _scan(self, file_filter: Column | None = None) -> DataFrame:
        df = (
            self._text if file_filter is None else self._text.filter(file_filter)
        ).select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("piece_start"),
            (F.monotonically_increasing_id().bitwiseAND(_ROW_MASK) + 1).alias("row_no"),
            "value",
        )
        if self._first_bytes:
            df = _scan_leading_splits(df, self._split_bytes, self._first_bytes)
        # The scan keeps the file settings of the session that created it.
        return bind_to_session(self._spark, df)

    def _shared_out(self) -> DataFrame:
        """Return ``_scan`` with oversized unsplittable files repartitioned to reduce skew."""
        if not any(uri.endswith(UNSPLITTABLE_SUFFIXES) for uri in self.uris):
            return self._scan()
        is_unsplittable = _is_unsplittable()
        n_bytes = F.col("_metadata.file_size") * F.when(
            is_unsplittable, TYPICAL_COMPRESSION_RATIO
        ).otherwise(1)
        listing = self._spark.read.load(
            self._paths, "binaryFile", recursiveFileLookup=True
        )
        total_bytes, max_bytes = listing.agg(
            total(n_bytes), F.max(F.when(is_unsplittable, n_bytes))
        ).first()
        n_cores = self._spark.sparkContext.defaultParallelism
        skew_threshold = _MAX_SHARES * max(total_bytes // n_cores, MIN_SPLIT_BYTES)
        if (max_bytes or 0) <= skew_threshold:
            return self._scan()
        is_oversized = is_unsplittable & (n_bytes > skew_threshold)
        n_tasks = max(n_cores * _SPLITS_PER_CORE, total_bytes // MAX_SPLIT_BYTES)
        chunk_key = "file_id", F.shiftright("row_no", _RUN_BITS)
        return self._scan(~is_oversized).union(
            self._scan(is_oversized).repartition(n_tasks, *chunk_key)
        )

    @cached_property
    def _survey(self) -> DataFrame:
        """Line counts per split, with each file's first line grouped separately by ``value``.

        Unsplittable files need no counts. They are scanned only for their first lines, when there
        are more than ``FEW_FILES`` files.
        """
        lines = self._scan(~_is_unsplittable() if len(self.uris) <= FEW_FILES else None)
        is_first = (F.col("piece_start") == 0) & (F.col("row_no") == 1)
        value = F.when(is_first, F.col("value")).alias("value")
        return materialize(lines.groupBy(*_SPLIT_KEY, value).count(), "line-counts")

    def _first_line(self, uri: str) -> Row | None:
        return read_first_lines(self._spark, uri, 1, self._line_end).first()

    @cached_property
    def _split_bytes(self) -> int:
        if len(self.uris) > FEW_FILES:
            return MAX_SPLIT_BYTES
        sizes = (
            filesystem.get_size_bytes(self._spark, unquote(uri)) for uri in self.uris
        )
        n_bytes = self._first_bytes or sum(sizes)
        n_splits = self._spark.sparkContext.defaultParallelism * _SPLITS_PER_CORE
        return min(max(n_bytes // n_splits + 1, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)


def _is_unsplittable() -> Column:
    return any_of(
        F.col("_metadata.file_name").endswith(suffix)
        for suffix in UNSPLITTABLE_SUFFIXES
    )


def _scan_leading_splits(
    df: DataFrame, split_bytes: int, first_bytes: int
) -> DataFrame:
    """Prune a single-file scan to the splits that start within ``first_bytes``.

    Spark filters prune files but not splits: every split would be read and its rows discarded.
    ``PartitionPruningRDD`` removes the later partitions instead. No rows leave the JVM.
    """
    spark, value = df.sparkSession, F.col("value")
    is_ordered = (
        F.col("piece_start") == F.spark_partition_id().cast("long") * split_bytes
    )
    content = F.when(is_ordered, value).otherwise(
        F.raise_error("A file's pieces are out of order.")
    )
    jdf = df.withColumn("value", content.cast("binary"))._jdf
    partition_ids = spark._jvm.PythonUtils.toSeq(
        list(range(math.ceil(first_bytes / split_bytes)))
    ).toSet()
    pruned_rdd = spark._jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
        jdf.rdd(), partition_ids
    )
    pruned_df = DataFrame(
        spark._jsparkSession.createDataFrame(pruned_rdd, jdf.schema()), spark
    )
    return pruned_df.withColumn("value", value.cast("string"))


def read_first_lines(
    spark: SparkSession, uri: str, n_lines: int, line_end: str | None = None
) -> DataFrame:
    """Read only the first ``n_lines`` of a file in a single task, with exact line numbers."""
    text = spark.read.text(filesystem.pattern_for_uri(uri), lineSep=line_end)
    head = text.select(F.col("_metadata.file_path").alias("file_id"), "value").coalesce(
        1
    )
    return _to_line_schema(head.limit(n_lines), F.monotonically_increasing_id() + 1)


def _to_line_schema(text: DataFrame, line_no: Column) -> DataFrame:
    return text.select(
        "file_id",
        line_no.cast("long").alias("line_no"),
        F.col("value").alias("line_text"),
    )

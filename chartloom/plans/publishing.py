"""Publish the record tables as a CSV export or as bucketed tables optimized for joins."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom import filesystem
from chartloom.functions.columns import zero_if_null, total
from chartloom.operators.frames import union_with_label
from chartloom.operators.lookup import BUCKET_SALT, with_salts
from chartloom.operators.reconcile import fingerprint, unmatched_rows
from chartloom.plans.linkage import require_unique_ids
from chartloom.schemas import (
    ANALYTE_LIMITS,
    ENCOUNTERS,
    OBSERVATIONS,
    PATIENTS,
    RECORD_TABLES,
    Table,
)
from chartloom.sources.buckets import (
    bucket_id,
    find_bucket_path,
    read_buckets,
    write_buckets,
)
from chartloom.sources.editions import new_edition
from chartloom.sources.export import CsvExport
from chartloom.sources.folder import has_table, read_records, read_table, write_typed
from chartloom.sources.records import parse_typed_records
from chartloom.sources.store import JobOutputs
from chartloom.sources.writers import normalize_for_export, write_export
from chartloom.workspace import run_concurrently

# Uncompressed CSV takes over ten times the space of the same table in Parquet.
MAX_PLAIN_ROWS = 1_000_000
OBSERVATIONS_PER_BUCKET = 1_000_000
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


class RoundTripError(RuntimeError):
    """Raised when a reloaded export does not match its source table."""


def _publish_table(
    rows: DataFrame, folder: str, table: Table, compression: str | None
) -> DataFrame:
    """Write and verify one table's CSV files, and return the raw records as ``record_text``."""
    path = f"{folder}/{table.name}"
    compression = compression or ("gzip" if rows.count() > MAX_PLAIN_ROWS else "none")
    write_export(rows, path, table, compression)
    base_export = CsvExport.from_files(
        rows.sparkSession, filesystem.literal_pattern(path), line_end="\n"
    )
    export = base_export.with_multiline_records().with_lenient_times()

    reloaded = parse_typed_records(export, table).select(*table.columns, "reason")
    expected = normalize_for_export(rows).withColumn(
        "reason", F.lit(None).cast("string")
    )
    fingerprints = run_concurrently(
        rows.sparkSession, *(partial(fingerprint, df) for df in (expected, reloaded))
    )
    if len(set(fingerprints)) > 1:
        mismatch = unmatched_rows(expected, reloaded).first()
        raise RoundTripError(
            f"The exported {table.name} don't load back, for example: {mismatch}"
        )
    return export.record_lines().select(F.col("line_text").alias("record_text"))


def publish_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Export the three record tables as CSV, verify the round trip, and return the raw records.

    The files form an edition of ``csv_export``, which is committed only after every row has been
    read back. CSV cannot distinguish empty strings or non-finite numbers from null, so they are
    read back as null. Downstream jobs need ``multilineCsv`` to read line breaks inside fields, and
    ``lenientTimes`` to read fractional seconds.

    By default, tables with over a million rows are written as ``.csv.gz`` files, which jobs read
    transparently. An explicit ``compression``, such as ``none`` or ``gzip``, applies to all tables.
    """
    tables = read_records(spark, data_dir).by_name()
    with new_edition(
        spark, f"{JobOutputs(spark, output_dir).path}/csv_export"
    ) as folder:
        publish = partial(_publish_table, compression=compression)
        tasks = (
            partial(publish, tables[table.name], folder, table)
            for table in RECORD_TABLES
        )
        records = run_concurrently(spark, *tasks)
    return union_with_label("table_name", dict(zip(tables, records)))


def _bucket_report(
    spark: SparkSession, folder: str, table: Table, n_buckets: int
) -> DataFrame:
    stored = read_buckets(spark, find_bucket_path(spark, folder, table), table)
    bucket_counts = stored.groupBy(bucket_id(table, n_buckets)).agg(
        F.count("*").alias("n"), F.count_if(F.col(BUCKET_SALT) > 0).alias("n_spread")
    )
    return bucket_counts.agg(
        F.lit(n_buckets).alias("n_buckets"),
        total("n").alias("n_stored"),
        total("n_spread").alias("n_spread"),
        zero_if_null(F.max("n")).alias("largest_bucket"),
    )


def bucket_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Bucket observations and encounters by encounter id so they can be joined without a shuffle.

    Both are written to an edition of ``bucketed_records``, along with the patients and any
    ``analyte_limits``. Any job on those tables can use it as its data folder, so the shuffle runs
    only once. For each table, the report gives the stored row count, the rows salted into other
    buckets because their encounter key is skewed or null (``n_spread``), and the row count of the
    largest bucket. Fails on duplicate ids or if a row count changes.
    """
    patients, encounters, observations = records = read_records(spark, data_dir)
    require_unique_ids(records)
    if not n_buckets:
        n_required = math.ceil(observations.count() / OBSERVATIONS_PER_BUCKET)
        n_buckets = min(
            max(n_required, spark.sparkContext.defaultParallelism), MAX_BUCKETS
        )
    tables = OBSERVATIONS, ENCOUNTERS
    salted = with_salts(observations, encounters, {"encounter": "id"})
    with new_edition(
        spark, f"{JobOutputs(spark, output_dir).path}/bucketed_records"
    ) as folder:
        write_tasks = (
            partial(write_buckets, df, folder, t, n_buckets)
            for df, t in zip(salted, tables)
        )
        run_concurrently(
            spark, partial(write_typed, patients, folder, PATIENTS.name), *write_tasks
        )
        if has_table(spark, data_dir, ANALYTE_LIMITS):
            write_typed(
                read_table(spark, data_dir, ANALYTE_LIMITS), folder, ANALYTE_LIMITS.name
            )
        for table in tables:
            if (
                read_table(spark, folder, table).count()
                != records.by_name()[table.name].count()
            ):
                raise RuntimeError(f"Bucketing changed the number of {table.name}.")
    reports = {
        table.name: _bucket_report(spark, folder, table, n_buckets) for table in tables
    }
    return union_with_label("table_name", reports)

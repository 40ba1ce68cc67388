"""Incremental updates to stored tables from numbered batches of observations.

A job's first run loads the history. Every run then applies all new batches in a single write.
Applied batch numbers are stored in the rows themselves, so they stay consistent with the data
and jobs are idempotent across reruns and restarts after a failure.
A batch must be complete when it is first applied.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import present
from chartloom.functions.numbers import to_number
from chartloom.operators.aggregates import merge_stats, partial_stats
from chartloom.operators.lookup import lookup
from chartloom.plans.daily_table import DailyVitalsTable
from chartloom.schemas import OBSERVATION_FEED, OBSERVATIONS
from chartloom.sources.folder import read_table
from chartloom.sources.store import JobOutputs, StoredTable


def _null_batch_no() -> Column:
    return F.lit(None).cast("int").alias("batch_no")


def filter_new_batches(feed: DataFrame, table: StoredTable) -> DataFrame:
    """Return the feed rows whose ``batch_no`` is not yet in the table."""
    applied_batches = (
        table.read().filter(present("batch_no")).select("batch_no").distinct()
    )
    return lookup(feed, applied_batches, ["batch_no"], "left_anti")


def _stats_per_batch(feed: DataFrame) -> DataFrame:
    return partial_stats(feed, ["batch_no", "code"], to_number("value_text"))


def append_observation_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new batches to the history, keeping every row and its ``batch_no``."""
    table = JobOutputs(spark, output_dir).table("all_observations")
    if not table.exists():
        table.replace(
            read_table(spark, data_dir, OBSERVATIONS).select("*", _null_batch_no())
        )
    feed = read_table(spark, data_dir, OBSERVATION_FEED).select(
        *OBSERVATIONS.columns, "batch_no"
    )
    table.append(filter_new_batches(feed, table))
    return table.read()


def batch_partial_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sum per batch and code, mergeable into a mean over any batches."""
    return _stats_per_batch(read_table(spark, data_dir, OBSERVATION_FEED))


def merge_code_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each batch's counts and sums into stored per-code statistics.

    The history is scanned only on the first run; later runs read its partial aggregates.
    """
    outputs = JobOutputs(spark, output_dir)
    partials = outputs.table("code_stat_partials")
    if not partials.exists():
        history = read_table(spark, data_dir, OBSERVATIONS)
        stats = partial_stats(history, ["code"], to_number("value_text"))
        partials.replace(stats.select(_null_batch_no(), "*"))
    feed = read_table(spark, data_dir, OBSERVATION_FEED)
    partials.append(_stats_per_batch(filter_new_batches(feed, partials)))
    return outputs.publish("merged_code_stats", merge_stats(partials.read(), ["code"]))


def upsert_daily_vitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the daily vitals table, updating past days with late-arriving rows.

    ``row_status`` marks each day as ``kept`` (unchanged), ``updated`` or ``inserted`` by the feed.
    """
    table = DailyVitalsTable(JobOutputs(spark, output_dir), "current_daily_vitals")
    if not table.exists():
        table.start_from(read_table(spark, data_dir, OBSERVATIONS))
    table.add(read_table(spark, data_dir, OBSERVATION_FEED), delivery=F.col("batch_no"))
    return table.means().drop("n_numeric")

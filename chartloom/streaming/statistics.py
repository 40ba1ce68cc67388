"""Streaming aggregations over incoming observations."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.times import to_utc_date
from chartloom.operators.aggregates import add_up, merge_stats
from chartloom.operators.narrowing import build_join_prefilter
from chartloom.plans.analytes import code_stats
from chartloom.plans.audits import quality_by_period
from chartloom.plans.daily_table import DailyVitalsTable
from chartloom.schemas import ENCOUNTERS, OBSERVATION_FEED, OBSERVATIONS, PATIENTS
from chartloom.sources.folder import read_keyed
from chartloom.sources.store import JobOutputs, StoredTable
from chartloom.streaming.arrivals import MicroBatchStream, batch_label, empty_batch

_MICROS_PER_HOUR = 3_600_000_000
_MONITORED_METRICS = (
    "n_rows",
    "n_no_value",
    "n_text",
    "n_no_encounter",
    "n_no_patient",
    "n_late",
)


def _merge_batch_totals(
    totals: StoredTable,
    totals_df: DataFrame,
    batch_id: int,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a micro-batch's totals into a small table, skipping batches already applied."""
    if not totals.has(label := batch_label(batch_id)):
        if totals.exists():
            totals_df = merge(totals_df.unionByName(totals.read()))
        totals.replace(totals_df, label)


def stream_code_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running count, sum and mean per code. The state is one count and sum per code."""
    name = "live_code_stats"
    outputs = JobOutputs(spark, output_dir)
    table = outputs.table(name)
    columns = ["code", "value_text"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_batch_totals(
            table, code_stats(batch_df), batch_id, partial(merge_stats, keys=["code"])
        )

    MicroBatchStream(outputs, name).for_new_rows(
        data_dir, OBSERVATIONS, columns, process_batch
    )
    return (
        table.read()
        if table.exists()
        else code_stats(empty_batch(spark, OBSERVATIONS, columns))
    )


def stream_daily_vitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily vital signs from the feed, accepting arbitrarily late readings.

    A day can never be finalized, so the sums are kept in the stored table instead of in streaming
    state. Each micro-batch rewrites only the affected patient-days.
    """
    name = "live_daily_vitals"
    outputs = JobOutputs(spark, output_dir)
    columns = ["patient", "observed_at", "code", "value_text"]
    table = DailyVitalsTable(outputs, name)
    if not table.exists():
        table.start_from(empty_batch(spark, OBSERVATION_FEED, columns))
    MicroBatchStream(outputs, name).for_new_rows(
        data_dir,
        OBSERVATION_FEED,
        columns,
        lambda df, batch_id: table.add(df, F.lit(batch_id)),
    )
    return table.means().drop("row_status")


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_hours: int = 24,
) -> DataFrame:
    """Count missing values, text values, unmatched foreign keys and late rows per received day."""
    name = "live_quality"
    outputs = JobOutputs(spark, output_dir)
    columns = ["received_at", "observed_at", "patient", "encounter", "value_text"]
    encounters, patients = (
        read_keyed(spark, data_dir, table) for table in (ENCOUNTERS, PATIENTS)
    )
    report = outputs.table(name)
    delay = F.unix_micros("received_at") - F.unix_micros("observed_at")
    is_late = delay > late_hours * _MICROS_PER_HOUR

    def compute_daily_counts(batch_df: DataFrame) -> DataFrame:
        received_df = batch_df.withColumn("received_day", to_utc_date("received_at"))
        lookup_dfs = [
            table.transform(
                build_join_prefilter(batch_df.select(F.col(key).alias("id")).distinct())
            )
            for table, key in [(encounters, "encounter"), (patients, "patient")]
        ]
        counts = quality_by_period(
            received_df, "received_day", *lookup_dfs, n_late=is_late
        )
        return counts.select("received_day", *_MONITORED_METRICS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_batch_totals(
            report,
            compute_daily_counts(batch_df),
            batch_id,
            partial(add_up, keys=["received_day"]),
        )

    MicroBatchStream(outputs, name).for_new_rows(
        data_dir, OBSERVATION_FEED, columns, process_batch
    )
    if report.exists():
        return report.read()
    return compute_daily_counts(empty_batch(spark, OBSERVATION_FEED, columns))

"""Streaming alerts for implausible readings and newly qualified cohort patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.clinical import COHORT_MIN_ROWS, SYSTOLIC
from chartloom.functions.columns import zero_if_null, present
from chartloom.functions.times import to_utc_date
from chartloom.operators.aggregates import top_k_per_group, count_by_keys
from chartloom.plans.readings import with_limit_violation, filter_vital_signs
from chartloom.schemas import ANALYTE_LIMITS, OBSERVATION_FEED, OBSERVATIONS
from chartloom.sources.folder import read_table
from chartloom.sources.store import JobOutputs, StoredTable
from chartloom.streaming.arrivals import MicroBatchStream, batch_label, empty_batch
from chartloom.workspace import materialize


def stream_implausible_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one review alert for each incoming reading outside the limits for its code.

    Alerts are deduplicated against the review table itself, however late a duplicate arrives. The
    table is sorted by day, and each micro-batch reads only the days for which it has alerts.
    """
    name = "live_alerts"
    outputs = JobOutputs(spark, output_dir)
    reading_key = ["patient", "observed_at", "code"]
    columns = [*reading_key, "value_text"]
    limits = read_table(spark, data_dir, ANALYTE_LIMITS)
    alert_table = outputs.table(name, sorted_by="obs_day")

    def build_alerts(df: DataFrame) -> DataFrame:
        implausible = with_limit_violation(df, limits).filter(present("side"))
        alerts = implausible.select(*reading_key, "value_num", "side").distinct()
        return alerts.withColumn("obs_day", to_utc_date("observed_at"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts = materialize(build_alerts(batch_df), "alerts")
        alert_table.append_any(
            alerts.subtract(alert_table.read_matching(alerts)), batch_label(batch_id)
        )
        alert_table.fold_if_fragmented()

    if not alert_table.exists():
        alert_table.replace(build_alerts(empty_batch(spark, OBSERVATION_FEED, columns)))
    MicroBatchStream(outputs, name).for_new_rows(
        data_dir, OBSERVATION_FEED, columns, process_batch
    )
    return alert_table.read().drop("obs_day")


def _history_counts(observations: DataFrame) -> DataFrame:
    counts = count_by_keys(
        filter_vital_signs(observations, [SYSTOLIC]), ["patient"], "n_history"
    )
    return counts.withColumns(
        {
            "n_feed": F.lit(0).cast("long"),
            "earliest": F.array().cast("array<timestamp>"),
        }
    )


def _aggregate_arrivals(batch_df: DataFrame) -> DataFrame:
    """Return the row count and earliest arrival times for each patient in a micro-batch."""
    earliest_rows = top_k_per_group(
        batch_df, ["patient"], ["received_at"], COHORT_MIN_ROWS
    )
    times = earliest_rows.groupBy("patient").agg(
        F.collect_list("received_at").alias("arrived")
    )
    return count_by_keys(batch_df, ["patient"], "n_arrived").join(times, "patient")


def _update_progress(progress: StoredTable, arrivals: DataFrame) -> DataFrame:
    all_times = F.concat(F.coalesce("earliest", F.array()), "arrived")
    return arrivals.join(progress.read_matching(arrivals), "patient", "left").select(
        "patient",
        zero_if_null("n_history").alias("n_history"),
        (zero_if_null("n_feed") + F.col("n_arrived")).alias("n_feed"),
        F.slice(F.sort_array(all_times), 1, COHORT_MIN_ROWS).alias("earliest"),
    )


def _newly_qualified_patients(progress: DataFrame) -> DataFrame:
    n_needed = (COHORT_MIN_ROWS - F.col("n_history")).cast("int")
    return progress.filter(n_needed.between(1, F.col("n_feed"))).select(
        "patient",
        "n_history",
        "n_feed",
        F.get("earliest", n_needed - 1).alias("qualified_at"),
    )


def stream_systolic_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of patients who reach three systolic measurements through the feed.

    Counts are initialized from historical observations. Each patient's three earliest arrival
    times are stored, so ``qualified_at`` is correct even when data arrives out of order.
    """
    name = "live_cohort_members"
    outputs = JobOutputs(spark, output_dir)
    progress = outputs.table("live_cohort_progress", keys=["patient"])
    members = outputs.table(name, keys=["patient"])
    if not members.exists():
        initial_state = progress.replace(
            _history_counts(read_table(spark, data_dir, OBSERVATIONS))
        )
        members.replace(_newly_qualified_patients(initial_state.limit(0)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        readings = filter_vital_signs(batch_df, [SYSTOLIC])
        arrivals = materialize(
            _aggregate_arrivals(readings.filter(present("patient"))), "arrivals"
        )
        progress.upsert(_update_progress(progress, arrivals), label)
        if progress.has(label):
            members.upsert(_newly_qualified_patients(progress.written_as(label)), label)

    columns = ["patient", "code", "received_at"]
    MicroBatchStream(outputs, name).for_new_rows(
        data_dir, OBSERVATION_FEED, columns, process_batch
    )
    return members.read()

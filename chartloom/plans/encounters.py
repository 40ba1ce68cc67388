"""Healthcare utilization metrics. Patients without encounters are omitted, not counted as zero."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import present, total
from chartloom.functions.times import to_utc_date
from chartloom.operators.aggregates import count_distinct_per_group, median_count
from chartloom.operators.episodes import merge_intervals
from chartloom.schemas import ENCOUNTERS, MONEY_TOTAL
from chartloom.sources.folder import is_curated, read_table

# The approximate median has a relative rank error of at most 1 / _MEDIAN_ACCURACY.
_MEDIAN_ACCURACY = 20_000


def money_total(amount_col: str) -> Column:
    """Return the exact sum of a monetary column, treating nulls as 0."""
    return total(amount_col).cast(MONEY_TOTAL)


def count_encounters(encounters: DataFrame, ids_may_repeat: bool = False) -> DataFrame:
    """Count distinct encounter ids per non-null patient. Known-unique ids skip a dedup shuffle."""
    if ids_may_repeat:
        return count_distinct_per_group(encounters, ["patient"], "id", "n_encounters")
    with_patient = encounters.filter(present("patient"))
    return with_patient.groupBy("patient").agg(F.count("id").alias("n_encounters"))


def encounter_count_stats(counts: DataFrame) -> DataFrame:
    """Return the mean and exact median encounter count. A few high utilizers skew the mean up."""
    return counts.agg(
        F.avg("n_encounters").alias("mean_encounters"),
        median_count("n_encounters").alias("median_encounters"),
    )


def encounters_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct encounters per patient, including patients not in the patients table."""
    encounters = read_table(spark, data_dir, ENCOUNTERS)
    return count_encounters(encounters, not is_curated(spark, data_dir, ENCOUNTERS))


def approx_encounter_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and approximate median number of encounters per patient."""
    return encounters_per_patient(spark, data_dir).agg(
        F.count("*").alias("n_patients"),
        F.avg("n_encounters").alias("mean_encounters"),
        F.percentile_approx("n_encounters", 0.5, _MEDIAN_ACCURACY).alias(
            "median_encounters"
        ),
    )


def encounter_use_and_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down encounters per patient, cost and payer coverage by year and class."""
    group_cols = ["start_year", "encounterclass"]
    per_patient = (
        read_table(spark, data_dir, ENCOUNTERS)
        .filter(present("start_at", "encounterclass", "patient"))
        .withColumn("start_year", F.year(to_utc_date("start_at")))
        .groupBy(*group_cols, "patient")
        .agg(
            F.count("*").alias("n_visits"),
            F.sum("total_claim_cost").alias("cost"),
            F.sum("payer_coverage").alias("coverage"),
        )
    )
    return per_patient.groupBy(*group_cols).agg(
        F.sum("n_visits").alias("n_encounters"),
        F.count("*").alias("n_patients"),
        F.avg("n_visits").alias("mean_encounters"),
        median_count("n_visits").alias("median_encounters"),
        money_total("cost").alias("total_cost"),
        money_total("coverage").alias("total_coverage"),
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping encounters into episodes, with cost and days to the next.

    Merging prevents encounters within a stay from counting as return visits. An encounter whose
    stop time is null or before its start is treated as having zero duration.
    """
    encounters = read_table(spark, data_dir, ENCOUNTERS).filter(
        present("patient", "start_at")
    )
    intervals = encounters.withColumn("stop_at", F.greatest("start_at", "stop_at"))
    return merge_intervals(
        intervals, "patient", "start_at", "stop_at", "total_claim_cost"
    ).select(
        "patient",
        "episode_no",
        "episode_start",
        "episode_end",
        F.col("n_intervals").alias("n_encounters"),
        F.col("total_amount").cast(MONEY_TOTAL).alias("total_cost"),
        F.datediff(to_utc_date("next_start"), to_utc_date("episode_end")).alias(
            "days_to_next"
        ),
    )

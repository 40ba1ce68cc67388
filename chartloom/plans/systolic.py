"""Systolic blood pressure by demographic group and over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.clinical import COHORT_MIN_ROWS, SYSTOLIC
from chartloom.functions.columns import present
from chartloom.functions.times import DAYS_PER_YEAR, age_in_years
from chartloom.operators.lookup import lookup
from chartloom.operators.quantiles import MEDIAN, describe_counts, value_counts
from chartloom.plans.readings import (
    daily_means,
    with_observation_day,
    numeric,
    filter_vital_signs,
)
from chartloom.schemas import OBSERVATIONS, PATIENTS
from chartloom.sources.folder import read_keyed, read_table

_AGE_BAND_YEARS = 10


def systolic_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize systolic pressure by ethnicity, sex and ten-year age band at observation time.

    ``pooled_mean`` weights readings equally, while ``mean_of_means`` weights patients equally.
    They diverge when a few patients have far more readings than the rest.
    """
    demographic_cols = ["ethnicity", "gender", "birthdate"]
    patients = (
        read_keyed(spark, data_dir, PATIENTS)
        .filter(present(*demographic_cols))
        .select("id", *demographic_cols)
    )
    readings = numeric(
        with_observation_day(
            filter_vital_signs(read_table(spark, data_dir, OBSERVATIONS), [SYSTOLIC])
        )
    )
    age = age_in_years("birthdate", "obs_day")
    age_banded_df = (
        lookup(readings, patients, {"patient": "id"}, "inner")
        .filter(F.col("obs_day") >= F.col("birthdate"))
        .withColumn("age_band", age - age % _AGE_BAND_YEARS)
    )

    group_cols = ["ethnicity", "gender", "age_band"]
    counts = value_counts(age_banded_df, [*group_cols, "patient"], "value_num")
    patient_stats = (
        counts.groupBy(*group_cols, "patient")
        .agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("mean"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_patients"), F.avg("mean").alias("mean_of_means"))
    )
    pooled_counts = counts.groupBy(*group_cols, "value").agg(
        F.sum("weight").alias("weight")
    )
    return patient_stats.join(
        describe_counts(pooled_counts, group_cols, MEDIAN), group_cols
    ).select(
        *group_cols,
        "n_patients",
        "n_numeric",
        F.col("value_mean").alias("pooled_mean"),
        "median_value",
        "mean_of_means",
    )


def systolic_trend(
    spark: SparkSession, data_dir: str, min_days: int = COHORT_MIN_ROWS
) -> DataFrame:
    """Estimate each patient's annual change in systolic pressure from plausible daily means."""
    daily_df = daily_means(read_table(spark, data_dir, OBSERVATIONS), [SYSTOLIC])
    years_since_epoch = F.unix_date("obs_day") / DAYS_PER_YEAR
    trends = (
        daily_df.filter(F.col(SYSTOLIC.column).between(*SYSTOLIC.limits))
        .groupBy("patient")
        .agg(
            F.count("*").alias("n_days"),
            F.min("obs_day").alias("first_day"),
            F.max("obs_day").alias("last_day"),
            F.regr_slope(SYSTOLIC.column, years_since_epoch).alias("slope_per_year"),
        )
    )
    return trends.filter(F.col("n_days") >= min_days)

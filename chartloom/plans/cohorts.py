"""Cohorts of patients with enough measurements for longitudinal analysis.

The cohort rule counts rows: duplicates, same-day readings and null or text values all qualify.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.clinical import COHORT_MIN_ROWS, SYSTOLIC
from chartloom.functions.columns import all_of, present
from chartloom.functions.numbers import to_number
from chartloom.functions.times import to_utc_date
from chartloom.operators.aggregates import frequent_groups
from chartloom.operators.frames import aggregate_to_rows
from chartloom.operators.sketches import approx_running_distinct
from chartloom.plans.lifespan import is_outside_lifespan
from chartloom.plans.readings import filter_vital_signs
from chartloom.schemas import OBSERVATIONS
from chartloom.sources.folder import read_records, read_table


def cohort(
    observations: DataFrame,
    *aggs: Column,
    code: str = SYSTOLIC.code,
    min_rows: int = COHORT_MIN_ROWS,
) -> DataFrame:
    """Return ``n_rows`` and any ``aggs`` for patients with at least ``min_rows`` rows of a code."""
    readings = observations.filter(F.col("code") == code)
    return frequent_groups(readings, ["patient"], min_rows, *aggs)


def cohort_size(
    observations: DataFrame, code: str = SYSTOLIC.code, min_rows: int = COHORT_MIN_ROWS
) -> DataFrame:
    """Return a single row with the number of patients in the cohort."""
    return cohort(observations, code=code, min_rows=min_rows).agg(
        F.count("*").alias("cohort_size")
    )


def systolic_cohort_members(
    spark: SparkSession,
    data_dir: str,
    min_rows: int = COHORT_MIN_ROWS,
    code: str = SYSTOLIC.code,
) -> DataFrame:
    """List the patients with repeated systolic measurements and their first and last timestamps.

    Pass a different ``code`` to get the cohort for another analyte.
    """
    return cohort(
        read_table(spark, data_dir, OBSERVATIONS),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
        code=code,
        min_rows=min_rows,
    )


def cohort_size_by_code(
    spark: SparkSession, data_dir: str, min_rows: int = COHORT_MIN_ROWS
) -> DataFrame:
    """Compute the cohort size per code, by row count and by the stricter distinct-day count."""
    per_patient = (
        read_table(spark, data_dir, OBSERVATIONS)
        .filter(present("code", "patient"))
        .groupBy("code", "patient")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct(to_utc_date("observed_at")).alias("n_days"),
        )
    )
    return per_patient.groupBy("code").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_patients"),
        F.count_if(F.col("n") >= min_rows).alias("cohort_size"),
        F.count_if(F.col("n_days") >= min_rows).alias("cohort_size_by_days"),
    )


def approx_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct patient counts for each code."""
    readings = (
        read_table(spark, data_dir, OBSERVATIONS)
        .filter(present("code", "patient", "observed_at"))
        .select("code", F.year(to_utc_date("observed_at")).alias("obs_year"), "patient")
    )
    return approx_running_distinct(
        readings, ["code"], "obs_year", "patient"
    ).withColumnsRenamed(
        {
            "approx_in_period": "approx_patients",
            "approx_so_far": "approx_patients_so_far",
        }
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients remaining after each successive cohort criterion and quality check.

    Stages: 1 registered, 2 has an encounter, 3 has three systolic rows, 4 has three days with
    a plausible systolic mean, 5 has no encounter dated outside their lifespan.
    """
    patients, encounters, observations = read_records(spark, data_dir, keyed=True)
    encounter_stats = encounters.groupBy("patient").agg(
        F.count("*").alias("n_encounters"),
        to_utc_date(F.min("start_at")).alias("first_day"),
        to_utc_date(F.max("start_at")).alias("last_day"),
    )
    is_valid_day = present("obs_day") & F.col("mean").between(*SYSTOLIC.limits)
    systolic_stats = (
        filter_vital_signs(observations, [SYSTOLIC])
        .groupBy("patient", to_utc_date("observed_at").alias("obs_day"))
        .agg(F.count("*").alias("n"), F.avg(to_number("value_text")).alias("mean"))
        .groupBy("patient")
        .agg(F.sum("n").alias("n_rows"), F.count_if(is_valid_day).alias("n_days"))
    )
    patient_stats = (
        patients.withColumnRenamed("id", "patient")
        .join(encounter_stats, "patient", "left")
        .join(systolic_stats, "patient", "left")
    )
    rules = [
        present("n_encounters"),
        F.col("n_rows") >= COHORT_MIN_ROWS,
        F.col("n_days") >= COHORT_MIN_ROWS,
        ~is_outside_lifespan("first_day") & ~is_outside_lifespan("last_day"),
    ]
    stage_counts = [
        F.count_if(all_of(rules[:n_rules])) for n_rules in range(len(rules) + 1)
    ]
    stages = enumerate(zip([stage_counts[0], *stage_counts], stage_counts), start=1)
    return aggregate_to_rows(
        patient_stats,
        (
            {
                "stage_no": stage_no,
                "n_patients": n_after,
                "n_dropped": n_before - n_after,
            }
            for stage_no, (n_before, n_after) in stages
        ),
    )

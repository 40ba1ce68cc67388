"""Data quality audits to run before any analysis. They report issues without modifying rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import present, total
from chartloom.functions.numbers import is_number, is_non_numeric, percent
from chartloom.functions.times import to_utc_date
from chartloom.operators.frames import union_with_label, union_all
from chartloom.operators.lookup import bucket_salt_columns
from chartloom.operators.quality import column_checks, key_uniqueness, text_examples
from chartloom.plans.lifespan import is_outside_lifespan
from chartloom.schemas import ENCOUNTER_REVISIONS, OBSERVATIONS, PATIENTS
from chartloom.sources.folder import (
    HealthRecords,
    read_keyed,
    read_records,
    read_table,
    read_join_inputs,
)
from chartloom.sources.store import JobOutputs

_N_EXAMPLES = 10


def quality_findings(records: HealthRecords) -> DataFrame:
    """Count missing values per column, duplicate patient ids and non-numeric observation values."""
    duplicate_ids = key_uniqueness(records.patients, ["id"]).select(
        F.lit("duplicate_id").alias("check_name"),
        F.lit("id").alias("column_name"),
        "n_rows",
        F.col("surplus_rows").alias("n_found"),
    )
    findings = {
        "patients": union_all([column_checks(records.patients), duplicate_ids]),
        "encounters": column_checks(records.encounters),
        "observations": column_checks(
            records.observations, mixed_columns=["value_text"]
        ),
    }
    return union_with_label("table_name", findings).select(
        "check_name",
        "table_name",
        "column_name",
        "n_rows",
        "n_found",
        percent("n_found", "n_rows", digits=2).alias("found_pct"),
    )


def some_text_values(observations: DataFrame) -> DataFrame:
    """Return a few examples of non-numeric values. Most are valid text responses."""
    projected = observations.select("code", "description", "value_text")
    return text_examples(projected, "value_text", _N_EXAMPLES)


def quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the three tables for missing values, duplicate patient ids and non-numeric values.

    Writes the report along with examples of the non-numeric values.
    """
    records = read_records(spark, data_dir)
    report, _ = JobOutputs(spark, output_dir).publish_together(
        quality_audit=quality_findings(records),
        non_numeric_examples=some_text_values(records.observations),
    )
    return report


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate counts for each candidate key and for full observation rows."""
    patients, encounters, observations = read_records(spark, data_dir)
    revisions = read_table(spark, data_dir, ENCOUNTER_REVISIONS)
    return union_with_label(
        "key_name",
        {
            "patient_id": key_uniqueness(patients, ["id"]),
            "encounter_id": key_uniqueness(encounters, ["id"]),
            "revised_encounter_id": key_uniqueness(revisions, ["id"]),
            "reading": key_uniqueness(observations, ["patient", "observed_at", "code"]),
            "whole_observation": key_uniqueness(observations, OBSERVATIONS.columns),
        },
    )


def non_numeric_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per code that a numeric cast would lose.

    A ``text_pct`` near 100 indicates a text-valued code; a low one, a numeric code with some text.
    """
    counts = (
        read_table(spark, data_dir, OBSERVATIONS)
        .filter(present("code"))
        .groupBy("code")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("value_text").isNull()).alias("n_null"),
            F.count_if(is_number("value_text")).alias("n_numeric"),
        )
        .withColumn("n_text", F.col("n_rows") - F.col("n_null") - F.col("n_numeric"))
    )
    return counts.withColumn("text_pct", percent("n_text", "n_rows"))


def quality_by_period(
    df: DataFrame,
    period_col: str,
    encounters: DataFrame,
    patients: DataFrame,
    **checks: Column
) -> DataFrame:
    """Count observations and the failures of each check, grouped by ``period_col``.

    Values, foreign keys and lifespans are always checked; ``checks`` adds named conditions.
    Rows are pre-aggregated by id and period or day to limit join skew: any one id, including null,
    contributes at most one row per period or day. Bucketed rows join to encounters without a
    shuffle.
    """
    unmatched_counts = (
        df.groupBy(period_col, F.col("encounter").alias("id"), *bucket_salt_columns(df))
        .agg(F.count("*").alias("n_no_encounter"))
        .join(encounters, ["id", *bucket_salt_columns(df)], "left_anti")
    )

    checks = {
        "n_no_value": F.col("value_text").isNull(),
        "n_text": is_non_numeric("value_text"),
        **checks,
    }
    by_day = df.groupBy(
        period_col,
        F.col("patient").alias("id"),
        to_utc_date("observed_at").alias("day"),
    )
    daily_counts = by_day.agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(cond).alias(name) for name, cond in checks.items()),
    )
    lifespans = patients.select(
        "id", "birthdate", "deathdate", F.lit(True).alias("is_known")
    )
    daily_checks = daily_counts.join(lifespans, "id", "left").select(
        period_col,
        "n_rows",
        *checks,
        F.when(F.col("is_known").isNull(), F.col("n_rows")).alias("n_no_patient"),
        F.when(is_outside_lifespan("day"), F.col("n_rows")).alias("n_outside_life"),
    )
    count_cols = ["n_rows", *checks, "n_no_encounter", "n_no_patient", "n_outside_life"]
    totals = (total(name).alias(name) for name in count_cols)
    return union_all([daily_checks, unmatched_counts]).groupBy(period_col).agg(*totals)


def monthly_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observation quality checks by month to show when a problem first appeared."""
    patients = read_keyed(spark, data_dir, PATIENTS)
    encounters, observations = read_join_inputs(spark, data_dir, keyed=True)
    month = F.trunc(to_utc_date("observed_at"), "month")
    with_month = observations.filter(present("observed_at")).withColumn(
        "obs_month", month
    )
    return quality_by_period(
        with_month,
        "obs_month",
        encounters,
        patients,
        n_no_units=F.col("units").isNull(),
    )

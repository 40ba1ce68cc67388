"""Daily vital sign means per patient, with data quality reports on the aggregation.

Implausible values are flagged for review and never removed, since they may be errors, values in
other units, or true extremes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.clinical import (
    VITAL_SIGNS_WITH_LIMITS,
    VITAL_COLUMNS,
    VITAL_SIGNS,
    VitalSign,
)
from chartloom.functions.columns import any_of, zero_if_null, present
from chartloom.functions.numbers import is_out_of_range, to_number
from chartloom.functions.times import to_utc_date
from chartloom.operators.aggregates import frequent_groups
from chartloom.operators.correlation import pairwise_correlation
from chartloom.operators.quality import outside_limits_summary
from chartloom.operators.reshape import forward_fill, pivot_aggregates, pivot_all_means
from chartloom.plans.readings import (
    PATIENT_DAY_KEYS,
    is_outside_sign_limits,
    daily_means,
    with_observation_day,
    numeric,
    filter_vital_signs,
    sign_columns,
)
from chartloom.schemas import OBSERVATIONS
from chartloom.sources.folder import read_table
from chartloom.sources.store import JobOutputs
from chartloom.workspace import leaves_no_scratch, materialize

_ROW_COUNT_COLUMNS = sign_columns(suffix="_rows")


def _vital_rows(observations: DataFrame) -> DataFrame:
    return with_observation_day(filter_vital_signs(observations)).withColumn(
        "value_num", to_number("value_text")
    )


def measured_days(observations: DataFrame) -> DataFrame:
    """Compute each sign's mean and row count (including non-numeric rows) per patient and day."""
    return (
        _vital_rows(observations)
        .groupBy(*PATIENT_DAY_KEYS)
        .agg(
            *pivot_aggregates(F.avg, "code", "value_num", sign_columns()),
            *pivot_aggregates(F.count, "code", "code", _ROW_COUNT_COLUMNS),
        )
    )


def flag_daily_vitals(daily_df: DataFrame) -> DataFrame:
    """Keep days with at least one mean and add an out-of-range flag for each sign with limits."""
    flags = [
        is_out_of_range(sign.column, sign.limits).alias(sign.flag)
        for sign in VITAL_SIGNS_WITH_LIMITS
    ]
    measured_df = daily_df.filter(any_of(map(present, VITAL_COLUMNS)))
    return measured_df.select(*PATIENT_DAY_KEYS, *VITAL_COLUMNS, *flags)


def _duplicate_group_stats(group_counts: DataFrame) -> DataFrame:
    return group_counts.agg(
        F.count_if(F.col("n_rows") > 1).alias("repeated_groups"),
        zero_if_null(F.max("n_rows")).alias("largest_group"),
    )


def repeat_report(daily_df: DataFrame) -> DataFrame:
    """Report the number of multi-row groups in ``measured_days`` and the largest group size."""
    return _duplicate_group_stats(
        daily_df.select(F.explode(F.array(*_ROW_COUNT_COLUMNS)).alias("n_rows"))
    )


def plausibility_report(
    daily_df: DataFrame, signs: Sequence[VitalSign] = VITAL_SIGNS_WITH_LIMITS
) -> DataFrame:
    """Count the non-null and implausible daily means for each code with limits."""
    summary = outside_limits_summary(
        daily_df, {sign.column: sign.limits for sign in signs}
    )
    summary = summary.replace(
        {sign.column: sign.code for sign in signs}, subset=["column_name"]
    )
    return summary.toDF("code", "n_days", "n_implausible", "implausible_pct")


def vital_sign_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all readings of the six vital signs with their date, raw text and numeric value."""
    return filter_vital_signs(read_table(spark, data_dir, OBSERVATIONS)).select(
        "patient",
        "observed_at",
        to_utc_date("observed_at").alias("obs_day"),
        "code",
        "value_text",
        to_number("value_text").alias("value_num"),
    )


@leaves_no_scratch
def daily_vitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily means of the six vital signs per patient, flagging implausible values.

    Also writes a repeated measurement report and a plausibility report.
    """
    daily_df = materialize(
        measured_days(read_table(spark, data_dir, OBSERVATIONS)), "measured-days"
    )
    vitals_df, *_ = JobOutputs(spark, output_dir).publish_together(
        daily_vitals=flag_daily_vitals(daily_df),
        repeat_report=repeat_report(daily_df),
        plausibility_report=plausibility_report(daily_df),
    )
    return vitals_df


def plausibility_summary(
    spark: SparkSession,
    data_dir: str,
    limits: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Report the count and percentage of daily means outside broad physiological limits.

    ``limits`` maps codes to their (min, max) plausible values and replaces the built-in limits.
    """
    signs = VITAL_SIGNS_WITH_LIMITS
    if limits:
        signs = [
            VitalSign(code, f"mean_{i}", tuple(limits[code]))
            for i, code in enumerate(limits)
        ]
    return plausibility_report(
        daily_means(read_table(spark, data_dir, OBSERVATIONS), signs), signs
    )


def repeated_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List repeated same-day measurements of a vital sign with their minimum and maximum values.

    Writes the list and a summary with the number of repeated groups and the largest size across
    all groups, which is 1 if no measurement is repeated.
    """
    readings = _vital_rows(read_table(spark, data_dir, OBSERVATIONS))
    repeated_groups = frequent_groups(
        readings,
        [*PATIENT_DAY_KEYS, "code"],
        2,
        F.min("value_num").alias("min_value"),
        F.max("value_num").alias("max_value"),
    )
    outputs = JobOutputs(spark, output_dir)
    repeats_df = outputs.publish("repeated_measurements", repeated_groups)
    min_group_size_df = readings.select(F.lit(1).alias("n_rows")).limit(1)
    outputs.publish(
        "repeat_totals",
        _duplicate_group_stats(repeats_df.select("n_rows").union(min_group_size_df)),
    )
    return repeats_df


def outliers_hidden_by_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with an implausible reading but a plausible daily mean."""
    readings = numeric(
        with_observation_day(
            filter_vital_signs(
                read_table(spark, data_dir, OBSERVATIONS), VITAL_SIGNS_WITH_LIMITS
            )
        )
    )
    daily_df = readings.groupBy(*PATIENT_DAY_KEYS, "code").agg(
        F.count("*").alias("n_numeric"),
        F.count_if(is_outside_sign_limits("value_num", VITAL_SIGNS_WITH_LIMITS)).alias(
            "n_outside"
        ),
        F.avg("value_num").alias("daily_mean"),
    )
    return daily_df.filter(
        (F.col("n_outside") > 0)
        & ~is_outside_sign_limits("daily_mean", VITAL_SIGNS_WITH_LIMITS)
    )


def vitals_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing daily vitals with each patient's last known values, however old."""
    daily_df = daily_means(read_table(spark, data_dir, OBSERVATIONS))
    return forward_fill(daily_df, ["patient"], "obs_day", VITAL_COLUMNS)


def _mean_if_plausible(sign: VitalSign) -> Column:
    mean = F.col(sign.column)
    return F.when(mean.between(*sign.limits), mean) if sign.limits else mean


def vitals_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of vital signs over the days on which both have a plausible mean."""
    daily_df = daily_means(read_table(spark, data_dir, OBSERVATIONS))
    plausible_df = daily_df.select(
        *(_mean_if_plausible(sign).alias(sign.code) for sign in VITAL_SIGNS)
    )
    return pairwise_correlation(plausible_df).toDF(
        "code_a", "code_b", "n_days", "correlation"
    )


def daily_wide_all_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot numeric observations to one row per patient and day, with a mean column per code."""
    readings = numeric(with_observation_day(read_table(spark, data_dir, OBSERVATIONS)))
    return pivot_all_means(readings, PATIENT_DAY_KEYS, "code", "value_num")

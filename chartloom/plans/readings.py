"""Observation filters and transformations shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.clinical import VITAL_SIGNS, VitalSign
from chartloom.functions.columns import any_of, prevent_filter_pushdown, present
from chartloom.functions.numbers import (
    classify_limit_breach,
    is_number,
    is_out_of_range,
    to_number,
)
from chartloom.functions.times import to_utc_date
from chartloom.operators.lookup import lookup
from chartloom.operators.reshape import pivot_means

PATIENT_DAY_KEYS = ["patient", "obs_day"]


def filter_vital_signs(
    observations: DataFrame, signs: Sequence[VitalSign] = VITAL_SIGNS
) -> DataFrame:
    """Keep observations of the given vital signs, regardless of value."""
    return observations.filter(F.col("code").isin([sign.code for sign in signs]))


def numeric(observations: DataFrame) -> DataFrame:
    """Keep rows with a numeric value and add the parsed number as ``value_num``."""
    numeric_rows = observations.filter(is_number("value_text"))
    return numeric_rows.withColumn("value_num", F.col("value_text").try_cast("double"))


def with_observation_day(observations: DataFrame) -> DataFrame:
    """Keep rows with a patient and a timestamp, and add the UTC date as ``obs_day``."""
    valid_rows = observations.filter(present("patient", "observed_at"))
    return valid_rows.withColumn("obs_day", to_utc_date("observed_at"))


def filter_plausible(readings: DataFrame, signs: Sequence[VitalSign]) -> DataFrame:
    """Drop numeric readings that fall outside the limits of the given vital signs."""
    return readings.filter(~is_outside_sign_limits("value_num", signs))


def is_outside_sign_limits(value_column: str, signs: Sequence[VitalSign]) -> Column:
    """Check whether ``value_column`` is outside the vital sign limits for the row's ``code``."""
    return any_of(
        (F.col("code") == sign.code) & is_out_of_range(value_column, sign.limits)
        for sign in signs
        if sign.limits
    )


def sign_columns(
    signs: Sequence[VitalSign] = VITAL_SIGNS, suffix: str = ""
) -> dict[str, str]:
    """Map each vital sign's column name, with ``suffix`` appended, to its code."""
    return {sign.column + suffix: sign.code for sign in signs}


def daily_means(
    observations: DataFrame,
    signs: Sequence[VitalSign] = VITAL_SIGNS,
    plausible_only: bool = False,
) -> DataFrame:
    """Pivot numeric readings to one row per patient and day, with the mean of each vital sign."""
    readings = numeric(with_observation_day(filter_vital_signs(observations, signs)))
    if plausible_only:
        readings = filter_plausible(readings, signs)
    return pivot_means(
        readings, PATIENT_DAY_KEYS, "code", "value_num", sign_columns(signs)
    )


def with_limit_violation(observations: DataFrame, limits: DataFrame) -> DataFrame:
    """Keep numeric rows whose code has limits, and set ``side`` to the violated limit, if any."""
    with_limits = lookup(observations, limits, ["code"], "inner")
    # Keep the filter above the join. Pushing it down would also parse values for all other codes.
    parsed = with_limits.withColumn(
        "value_num", prevent_filter_pushdown(to_number("value_text"))
    )
    side = classify_limit_breach("value_num", "low_limit", "high_limit")
    return parsed.filter(present("value_num")).withColumn("side", side)

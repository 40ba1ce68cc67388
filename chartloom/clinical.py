"""Clinical codes and default thresholds.

The limits are deliberately wide: they flag implausible values for review rather than abnormal
ones, and are not clinical guidance.
"""

from typing import NamedTuple


class VitalSign(NamedTuple):
    """An observation code, its column in wide tables, and its inclusive plausibility limits."""

    code: str
    column: str
    limits: tuple[float, float] | None = None
    flag: str | None = None


# LOINC codes of the six vital signs, with their plausibility limits.
SYSTOLIC = VitalSign("8480-6", "systolic_bp", (40, 300), "systolic_flag")
DIASTOLIC = VitalSign("8462-4", "diastolic_bp", (20, 200), "diastolic_flag")
HEART_RATE = VitalSign("8867-4", "heart_rate", (20, 250), "heart_rate_flag")
RESPIRATORY_RATE = VitalSign("9279-1", "respiratory_rate", (5, 80), "respiratory_flag")
BMI = VitalSign("39156-5", "bmi")
BODY_WEIGHT = VitalSign("29463-7", "body_weight")

VITAL_SIGNS = (SYSTOLIC, DIASTOLIC, HEART_RATE, RESPIRATORY_RATE, BMI, BODY_WEIGHT)
VITAL_SIGNS_WITH_LIMITS = tuple(sign for sign in VITAL_SIGNS if sign.limits)
VITAL_COLUMNS = tuple(sign.column for sign in VITAL_SIGNS)

# Minimum measurements of a single code for a patient to be eligible for a longitudinal study.
COHORT_MIN_ROWS = 3

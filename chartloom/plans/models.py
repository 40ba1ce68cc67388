"""Imputation, clustering and risk models trained on vital signs."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.clinical import BMI, DIASTOLIC, HEART_RATE, SYSTOLIC
from chartloom.functions.columns import zero_if_null, present
from chartloom.functions.times import DAYS_PER_YEAR
from chartloom.operators.clustering import with_cluster
from chartloom.operators.frames import combine_summaries
from chartloom.operators.quantiles import group_medians
from chartloom.operators.regression import (
    LinearModel,
    fit_least_squares,
    fit_logistic,
    roc_auc,
)
from chartloom.operators.reshape import pivot_aggregates
from chartloom.plans.readings import (
    PATIENT_DAY_KEYS,
    daily_means,
    numeric,
    filter_vital_signs,
    sign_columns,
)
from chartloom.schemas import OBSERVATIONS, PATIENTS
from chartloom.sources.folder import read_keyed, read_table
from chartloom.sources.store import JobOutputs
from chartloom.workspace import materialize

PROFILE_SIGNS = (SYSTOLIC, DIASTOLIC, HEART_RATE, BMI)
HIGH_SYSTOLIC = 140
RISK_FEATURES = (
    "previous",
    "usual",
    "sure_usual",
    "sureness",
    "age",
    "age_unknown",
    "is_male",
)


def _with_patient_attributes(
    patient_days: DataFrame, patients: DataFrame, *attributes: str
) -> DataFrame:
    # A patient has at most one row per calendar day, so this join cannot have hot keys.
    return patient_days.join(
        patients.select(F.col("id").alias("patient"), *attributes), "patient", "left"
    )


def impute_diastolic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily diastolic pressure by linear regression on systolic pressure and age.

    The model is fitted on days that have both pressures, using only plausible readings. If the fit
    has no unique solution, missing values stay null rather than take an arbitrary value.
    """
    observations = read_table(spark, data_dir, OBSERVATIONS)
    pressures = daily_means(observations, [SYSTOLIC, DIASTOLIC], plausible_only=True)
    with_age = (
        _with_patient_attributes(
            pressures, read_keyed(spark, data_dir, PATIENTS), "birthdate"
        )
        .filter(present(SYSTOLIC.column, "birthdate"))
        .withColumn("age_days", F.datediff("obs_day", "birthdate"))
    )
    patient_days = materialize(with_age.drop("birthdate"), "pressure-days")
    model = fit_least_squares(
        patient_days, [SYSTOLIC.column, "age_days"], DIASTOLIC.column
    )
    prediction = model.prediction() if model else F.lit(None)
    return patient_days.select(
        *PATIENT_DAY_KEYS,
        SYSTOLIC.column,
        F.coalesce(DIASTOLIC.column, prediction).alias(DIASTOLIC.column),
        F.col(DIASTOLIC.column).isNull().alias("imputed"),
    )


def vital_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster patients by their median blood pressure, heart rate and body mass index.

    Medians are used because they are robust to outliers.
    """
    observations = read_table(spark, data_dir, OBSERVATIONS).filter(present("patient"))
    readings = numeric(filter_vital_signs(observations, PROFILE_SIGNS))
    features = sign_columns(PROFILE_SIGNS)
    profiles = (
        group_medians(readings, ["patient", "code"], "value_num")
        .groupBy("patient")
        .agg(*pivot_aggregates(F.max, "code", "median_value", features))
        .filter(present(*features))
    )
    return with_cluster(
        profiles, list(features), k, start_order=[SYSTOLIC.column, "patient"]
    )


def risk_examples(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """Build ``RISK_FEATURES`` and the ``is_high`` label for each measured day after a patient's first.

    The features use only readings from earlier days. ``usual`` is their mean relative to
    ``HIGH_SYSTOLIC``, and ``sureness`` grows with the number of those days, so the model can weight
    a long history more heavily than a short one.
    """
    patient_window = Window.partitionBy("patient").orderBy("obs_day")
    history_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    systolic_excess = F.col(SYSTOLIC.column) - HIGH_SYSTOLIC
    patient_days = daily_means(
        observations, [SYSTOLIC], plausible_only=True
    ).withColumns(
        {
            "is_high": systolic_excess >= 0,
            "previous": F.lag(systolic_excess).over(patient_window),
            "usual": F.avg(systolic_excess).over(history_window),
            "sureness": 1 - 1 / F.row_number().over(patient_window),
        }
    )
    examples = _with_patient_attributes(
        patient_days.filter(present("previous")), patients, "birthdate", "gender"
    )
    return examples.withColumns(
        {
            "sure_usual": F.col("usual") * F.col("sureness"),
            "age": zero_if_null(F.datediff("obs_day", "birthdate") / DAYS_PER_YEAR),
            "age_unknown": F.col("birthdate").isNull().cast("double"),
            "is_male": F.upper(F.trim("gender")).eqNullSafe("M").cast("double"),
        }
    ).select(*PATIENT_DAY_KEYS, "is_high", *RISK_FEATURES)


def score_risk(examples: DataFrame, model_terms: DataFrame) -> DataFrame:
    """Add ``risk`` to rows of ``risk_examples``, using a model saved by ``high_systolic_risk``."""
    return examples.withColumn(
        "risk", LinearModel.from_frame(model_terms).probability()
    )


def _evaluate_risk_model(scored: DataFrame) -> DataFrame:
    label = F.col("is_high").cast("double")
    calibration = scored.agg(
        F.count("*").alias("n_examples"),
        F.avg(label).alias("high_share"),
        F.avg("risk").alias("mean_risk"),
        F.avg(F.pow(F.col("risk") - label, 2)).alias("brier_score"),
    )
    score_columns = {"roc_auc": "risk", "previous_value_roc_auc": "previous"}
    aucs = roc_auc(scored, list(score_columns.values()), "is_high")
    return combine_summaries(
        calibration,
        aucs.agg(*pivot_aggregates(F.max, "score", "roc_auc", score_columns)),
    )


def high_systolic_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: str = "2023-01-01",
) -> DataFrame:
    """Fit a logistic regression for high daily systolic pressure, and score the held-out days.

    The model is trained on the days before ``held_out_from`` and saved as a table of weights.
    Its holdout metrics are written alongside a baseline that uses only the previous value.
    """
    observations = read_table(spark, data_dir, OBSERVATIONS)
    patients = read_keyed(spark, data_dir, PATIENTS)
    examples = materialize(risk_examples(observations, patients), "risk-examples")
    is_held_out = F.col("obs_day") >= datetime.date.fromisoformat(held_out_from)
    model = fit_logistic(examples.filter(~is_held_out), RISK_FEATURES, "is_high")
    scored = examples.filter(is_held_out).withColumn("risk", model.probability())
    JobOutputs(spark, output_dir).publish_together(
        risk_model=model.to_frame(spark), risk_quality=_evaluate_risk_model(scored)
    )
    return scored.select(*PATIENT_DAY_KEYS, "is_high", "risk")

"""Plausibility and consistency checks for observations. Rows are flagged, never removed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.clinical import COHORT_MIN_ROWS
from chartloom.functions.columns import zero_if_null, present, total
from chartloom.functions.numbers import classify_limit_breach, percent, to_number
from chartloom.functions.times import to_utc_date
from chartloom.operators.aggregates import top_k_per_group, count_by_keys
from chartloom.operators.frames import constant_rows, repeat_rows, union_all
from chartloom.operators.joins import UNMATCHED
from chartloom.operators.lanes import lane_session
from chartloom.operators.lookup import bucket_salt_columns, lookup
from chartloom.plans.lifespan import is_outside_lifespan
from chartloom.plans.linkage import (
    copartition_by_patient,
    join_records,
    needs_copartitioning,
    require_unique_ids,
)
from chartloom.schemas import ANALYTE_LIMITS, OBSERVATIONS
from chartloom.sources.buckets import split_for_grouping
from chartloom.sources.folder import HealthRecords, read_records_for_join, read_table
from chartloom.sources.measured import write_with_metrics
from chartloom.sources.store import JobOutputs
from chartloom.workspace import leaves_no_scratch, materialize

# Means this close to a limit count as in range, so floating-point summation order can't flip a flag.
_TOLERANCE = 1e-9


def _review_checks() -> dict[str, Column]:
    """Build the review flags that depend on the joined encounter, patient, limits and units."""
    checks = {
        "no_encounter": F.col("merge_obs_enc") == UNMATCHED,
        "no_patient": F.col("merge_patient") == UNMATCHED,
        "other_patient": F.col("patient") != F.col("visitor"),
        "outside_life": is_outside_lifespan(to_utc_date("observed_at")),
        "implausible": classify_limit_breach(
            "value_num", "low_limit", "high_limit"
        ).isNotNull(),
        "unusual_units": F.col("units") != F.col("usual_units"),
    }
    return {name: F.coalesce(check, F.lit(False)) for name, check in checks.items()}


def _most_common_units(observations: DataFrame) -> DataFrame:
    counts = count_by_keys(observations, ["code", "units"])
    top_units = top_k_per_group(counts, ["code"], [F.desc("n_rows"), "units"])
    return materialize(
        top_units.select("code", F.col("units").alias("usual_units")), "usual-units"
    )


def _deduplicate_and_join(records: HealthRecords) -> DataFrame:
    """Deduplicate observations and join the encounter's patient (``visitor``) and the lifespan.

    ``n_copies`` is the number of duplicates removed for each row.
    """
    patients, encounters, observations = records
    encounter_keys = encounters.select(
        "id", "patient", *bucket_salt_columns(encounters)
    )
    lifespans = patients.select("id", "birthdate", "deathdate")
    projected = HealthRecords(lifespans, encounter_keys, observations)
    if needs_copartitioning(projected):
        deduplicated = copartition_by_patient(projected, counted_in="count")
    else:
        grouped = observations.groupBy(
            *OBSERVATIONS.columns, *bucket_salt_columns(observations)
        )
        deduplicated = HealthRecords(lifespans, encounter_keys, grouped.count())
    joined = join_records(deduplicated, observations).withColumn(
        "n_copies", F.col("count") - 1
    )
    return joined.withColumnsRenamed(
        {"patient_obs": "patient", "patient_enc": "visitor"}
    )


def flagged(records: HealthRecords, limits: DataFrame) -> DataFrame:
    """Return every observation with ``value_num`` and a flag for each check.

    Patient and encounter ids must be unique. Rows are deduplicated so each is checked only once,
    and the duplicates are then restored with ``is_copy`` set.
    """
    patients, encounters, observations = records
    df = union_all(
        _deduplicate_and_join(HealthRecords(patients, *split))
        for split in split_for_grouping(encounters, observations)
    )
    for lookup_df in (limits, _most_common_units(observations)):
        df = lookup(df, lookup_df, ["code"], fact_keys=observations.select("code"))
    checks = _review_checks()
    df = df.withColumn("value_num", to_number("value_text")).withColumns(checks)
    columns = [*OBSERVATIONS.columns, "n_copies", "value_num", *checks]
    checked = materialize(df.select(*columns), "checked-rows")

    def select_output(checked_df: DataFrame, is_copy: bool) -> DataFrame:
        flags = F.lit(is_copy).alias("is_copy"), *checks
        return checked_df.select(*OBSERVATIONS.columns, "value_num", *flags)

    return select_output(checked, False).union(
        select_output(repeat_rows(checked, "n_copies"), True)
    )


@leaves_no_scratch
def flag_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every observation with its numeric value and a review flag for each failed check.

    Also writes the percentage of rows with each flag. Fails on duplicate patient or encounter ids,
    or if the output and input row counts differ. When the input comes from ``bucket_records``,
    most rows are deduplicated and checked without a shuffle.
    """
    records = read_records_for_join(lane_session(spark), data_dir)
    outputs = JobOutputs(spark, output_dir)
    require_unique_ids(records)
    flagged_df = flagged(records, read_table(spark, data_dir, ANALYTE_LIMITS))
    flag_metrics = {flag: F.count_if(flag) for flag in ("is_copy", *_review_checks())}
    write = partial(outputs.publish, "flagged_observations")
    stored, counts = write_with_metrics(
        write, flagged_df, {"n_stored": F.count("*"), **flag_metrics}
    )
    n_stored = counts.pop("n_stored")
    n_input = records.observations.count()
    if n_stored != n_input:
        raise RuntimeError(f"Flagging turned {n_input} observations into {n_stored}.")

    report = constant_rows(
        spark,
        ({"flag": flag, "n_rows": F.lit(n).cast("long")} for flag, n in counts.items()),
    )
    outputs.publish(
        "flag_report", report.withColumn("rows_pct", percent("n_rows", F.lit(n_input)))
    )
    return stored


def _daily_limit_stats(observations: DataFrame, limits: DataFrame) -> DataFrame:
    """Aggregate observations that have limits by code, patient and day, including null days.

    ``side`` names the limit that the daily mean violates, if any.
    """
    with_limits = lookup(
        observations.filter(present("patient")), limits, ["code"], "inner"
    )
    numeric_value = F.when(present("observed_at"), to_number("value_text"))
    daily_stats = (
        with_limits.withColumns(
            {"obs_day": to_utc_date("observed_at"), "number": numeric_value}
        )
        .groupBy("code", "patient", "obs_day", "low_limit", "high_limit")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("number").alias("n_numeric"),
            F.sum("number").alias("value_sum"),
        )
        .withColumn("daily_mean", F.try_divide("value_sum", "n_numeric"))
    )
    low = F.col("low_limit") - _TOLERANCE
    high = F.col("high_limit") + _TOLERANCE
    return daily_stats.withColumn(
        "side", classify_limit_breach("daily_mean", low, high)
    )


def _pooled_mean(condition: Column | None = None) -> Column:
    return F.try_divide(total("value_sum", condition), total("n_numeric", condition))


def analyte_rule_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_dir: str | None = None,
    min_rows: int = COHORT_MIN_ROWS,
) -> DataFrame:
    """Report cohort size, implausible days and their effect on the mean for each code with limits.

    Rules are read from ``analyte_limits`` in ``rules_dir``, which defaults to ``data_dir``. Cohort
    members and implausible daily values are written for review.
    """
    limits = read_table(spark, rules_dir or data_dir, ANALYTE_LIMITS)
    observations = read_table(spark, data_dir, OBSERVATIONS)
    daily_stats = materialize(_daily_limit_stats(observations, limits), "judged-days")
    per_patient = daily_stats.groupBy("code", "patient").agg(
        F.sum("n_rows").alias("n_rows")
    )
    cohort_members, _ = JobOutputs(spark, output_dir).publish_together(
        rule_cohort_members=per_patient.filter(F.col("n_rows") >= min_rows),
        implausible_days=daily_stats.filter(present("side")).drop(
            "n_rows", "value_sum"
        ),
    )

    per_code = daily_stats.groupBy("code").agg(
        F.count("daily_mean").alias("n_days"),
        F.count_if(F.col("side") == "low").alias("n_low"),
        F.count_if(F.col("side") == "high").alias("n_high"),
        _pooled_mean().alias("mean_all"),
        _pooled_mean(F.col("side").isNull()).alias("mean_plausible"),
    )
    cohort_sizes = count_by_keys(cohort_members, ["code"], "cohort_size")
    counts = (
        zero_if_null(name).alias(name)
        for name in ("cohort_size", "n_days", "n_low", "n_high")
    )
    implausible_pct = percent(F.col("n_low") + F.col("n_high"), "n_days").alias(
        "implausible_pct"
    )
    report = limits.join(cohort_sizes, "code", "left").join(per_code, "code", "left")
    return report.select("code", *counts, implausible_pct, "mean_all", "mean_plausible")

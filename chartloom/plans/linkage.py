"""Joins and referential integrity checks for observations, encounters and patients."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import present
from chartloom.functions.times import age_in_years, to_utc_date
from chartloom.operators.frames import constant_rows, union_with_label
from chartloom.operators.intervals import with_covering_interval
from chartloom.operators.joins import (
    DuplicateKeyError,
    audit_left_join,
    left_join,
    match_counts,
    fanout_keys,
    require_unique,
    right_broadcast_bytes,
)
from chartloom.operators.lanes import JoinKeys, copartition_by_lane, lane_session
from chartloom.operators.lookup import (
    BUCKET_SALT,
    LANE,
    apply_preserving_buckets,
    bucket_salt_columns,
    fits_broadcast,
    lookup,
)
from chartloom.schemas import ENCOUNTER_REVISIONS, ENCOUNTERS, OBSERVATIONS, PATIENTS
from chartloom.sources.buckets import remove_salt
from chartloom.sources.folder import (
    HealthRecords,
    read_records_for_join,
    read_table,
    read_join_inputs,
)
from chartloom.sources.measured import write_with_metrics
from chartloom.sources.store import JobOutputs
from chartloom.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

# Maps each join in ``join_records`` to its match indicator column.
INDICATORS = {
    "observations_encounters": "merge_obs_enc",
    "observations_patients": "merge_patient",
}
_MATCH_COUNT_COLUMNS = ("n_matched", "n_unmatched")
_JOIN_KEYS = JoinKeys(
    "encounter", "patient", parent_id="id", parent_owner="patient", owner_id="id"
)
# Columns that describe the type of measurement, as opposed to its patient, time or value.
_LABEL_COLUMNS = {"category", "code", "description", "units", "value_type"}


def require_unique_ids(records: HealthRecords) -> None:
    """Raise ``DuplicateKeyError`` on duplicate patient or encounter ids, even unreferenced ones."""
    run_concurrently(
        records.patients.sparkSession,
        partial(require_unique, records.patients, ["id"], PATIENTS.name),
        partial(require_unique, records.encounters, ["id"], ENCOUNTERS.name),
    )


def _join_encounters(
    observations: DataFrame, encounters: DataFrame, keys: DataFrame
) -> DataFrame:
    return left_join(
        observations,
        encounters,
        "encounter",
        "id",
        suffixes=("_obs", "_enc"),
        indicator="merge_obs_enc",
        validate=False,
        left_keys=keys.select("encounter"),
    )


def _join_patients(
    rows: DataFrame, on: str, patients: DataFrame, keys: DataFrame
) -> DataFrame:
    return left_join(
        rows,
        patients,
        on,
        "id",
        suffixes=("", "_patient"),
        indicator="merge_patient",
        validate=False,
        left_keys=keys.select("patient"),
    )


def needs_copartitioning(records: HealthRecords) -> bool:
    """Return whether observations must be shuffled to join them to encounters or patients."""
    patients, encounters, observations = records
    if (
        bucket_salt_columns(observations)
        or bucket_salt_columns(encounters)
        or LANE in observations.columns
    ):
        return False
    sizes = (right_broadcast_bytes(table, "id") for table in (encounters, patients))
    return not all(fits_broadcast(patients.sparkSession, size) for size in sizes)


def copartition_by_patient(
    records: HealthRecords, counted_in: str | None = None
) -> HealthRecords:
    """Apply ``copartition_by_lane`` to the records so ``join_records`` needs no further shuffle."""
    label_columns = [
        name for name in records.observations.columns if name in _LABEL_COLUMNS
    ]
    return HealthRecords(
        *copartition_by_lane(*records, _JOIN_KEYS, label_columns, counted_in)
    )


def join_records(
    records: HealthRecords, keys_from: DataFrame | None = None
) -> DataFrame:
    """Left join each observation to all columns of its encounter and its patient.

    The patient join uses the observation's own patient id, so rows without an encounter still get
    demographics. The ids must have passed ``require_unique_ids``.

    Unless both encounters and patients can be broadcast, all three tables are shuffled once, by
    patient, and the wide joined rows are never shuffled.

    Bucketed observations avoid the shuffle even if patients is too large to broadcast. In that case
    patient columns are joined through the much smaller encounters table. Only observations with no
    matching encounter, or whose patient differs from the encounter's, are shuffled.

    Args:
        keys_from: A cheaper source of the observations' join keys, used to detect hot keys.
    """
    if needs_copartitioning(records):
        records = copartition_by_patient(records)
    patients, encounters, observations = records
    spark = patients.sparkSession
    keys = observations if keys_from is None else keys_from
    with_encounters = _join_encounters(observations, encounters, keys)
    if not bucket_salt_columns(observations) or fits_broadcast(
        spark, right_broadcast_bytes(patients, "id")
    ):
        return _join_patients(with_encounters, "patient_obs", patients, keys).drop(LANE)

    join_patients = partial(
        _join_patients, on="patient", patients=patients, keys=encounters
    )
    encounter_patients = apply_preserving_buckets(
        encounters.select("id", "patient", BUCKET_SALT), "id", join_patients
    )
    # A bare equality would become an extra join key, which the bucketing would not satisfy.
    is_same_patient = F.coalesce(
        F.col("patient_obs") == F.col("patient_enc"), F.lit(False)
    )
    salted = _join_encounters(
        observations.withColumn("_own", F.col(BUCKET_SALT)), encounters, keys
    )
    matched = salted.filter(is_same_patient).withColumnRenamed("_own", BUCKET_SALT)
    enriched = lookup(matched, encounter_patients.drop("patient"), {"encounter": "id"})
    unmatched = materialize(
        with_encounters.filter(~is_same_patient), "stray-observations"
    )
    return _join_patients(unmatched, "patient_obs", patients, keys).unionByName(
        enriched
    )


def join_metric_aggregates() -> dict[str, Column]:
    """Return the aggregates over the ``join_records`` output that ``join_report`` needs."""
    counts = {
        f"{join_name}_{name}": count
        for join_name, indicator in INDICATORS.items()
        for name, count in match_counts(indicator).items()
    }
    return {"rows_after": F.count("*"), **counts}


def join_report(
    spark: SparkSession, rows_before: int, metrics: Mapping[str, int]
) -> DataFrame:
    """Report input, output, matched and unmatched row counts for both joins in ``join_records``."""

    def build_row(join_name: str) -> dict:
        counts = {"rows_before": rows_before, "rows_after": metrics["rows_after"]}
        counts |= {
            name: metrics[f"{join_name}_{name}"] for name in _MATCH_COUNT_COLUMNS
        }
        return {
            "join_name": join_name,
            **{name: F.lit(n).cast("long") for name, n in counts.items()},
        }

    return constant_rows(spark, map(build_row, INDICATORS))


def join_metrics_from_report(report: Sequence[Row]) -> dict[str, int]:
    """Recover the ``join_metric_aggregates`` values from the rows of a ``join_report``."""
    counts = {
        f"{row.join_name}_{name}": row[name]
        for row in report
        for name in _MATCH_COUNT_COLUMNS
    }
    return {"rows_after": report[0].rows_after, **counts}


def denormalize_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a wide table of observations with their encounters and patients, plus a join report.

    Fails on duplicate ids, which would cause join fan-out. Report metrics are collected during the
    write. Observations written by ``bucket_records`` use a bucketed join.
    """
    records = read_records_for_join(lane_session(spark), data_dir)
    outputs = JobOutputs(spark, output_dir)
    _, rows_before = run_concurrently(
        spark, partial(require_unique_ids, records), records.observations.count
    )
    write = partial(outputs.publish, "joined_observations")
    joined, metrics = write_with_metrics(
        write, join_records(records), join_metric_aggregates()
    )
    outputs.publish("join_report", join_report(spark, rows_before, metrics))
    return joined


def encounters_with_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach demographics and age to every encounter. Fails on duplicate patient ids."""
    encounters = read_table(spark, data_dir, ENCOUNTERS)
    patients = read_table(spark, data_dir, PATIENTS)
    joined = left_join(
        encounters.select("id", "patient", "start_at", "encounterclass"),
        patients.select("id", "birthdate", "deathdate", "ethnicity", "gender"),
        "patient",
        "id",
        right_name=PATIENTS.name,
        suffixes=("", "_patient"),
        indicator="merge_patient",
    )
    return joined.withColumn(
        "age_years", age_in_years("birthdate", to_utc_date("start_at"))
    )


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each join between the three tables for row count changes and unmatched rows.

    Fails on duplicate patient or encounter ids.
    """
    patients, encounters, observations = records = read_records_for_join(
        spark, data_dir
    )
    require_unique_ids(records)
    audit_patient_join = partial(
        audit_left_join, right=patients, left_on="patient", right_on="id"
    )
    return union_with_label(
        "join_name",
        {
            "observations_encounters": audit_left_join(
                observations, encounters, "encounter", "id"
            ),
            "observations_patients": audit_patient_join(
                remove_salt(observations, OBSERVATIONS)
            ),
            "encounters_patients": audit_patient_join(
                remove_salt(encounters, ENCOUNTERS)
            ),
        },
    )


def join_key_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List the duplicate ids that would fan out a join of observations to re-exported encounters.

    An empty result means the join is many-to-one. Duplicate ids fail join validation: the error is
    logged as a warning, or raised if ``strict``.
    """
    observations = read_table(spark, data_dir, OBSERVATIONS)
    revisions = read_table(spark, data_dir, ENCOUNTER_REVISIONS)
    try:
        require_unique(revisions, ["id"], ENCOUNTER_REVISIONS.name)
    except DuplicateKeyError as error:
        if strict:
            raise
        logger.warning("The many-to-one join is refused: %s", error)
    return fanout_keys(observations, revisions, "encounter", "id")


def observation_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each observation's encounter exists, matches its patient and covers its timestamp.

    Each row is classified by the first check it fails.
    """
    encounters, observations = read_join_inputs(spark, data_dir, keyed=True)
    encounter_intervals = encounters.select(
        "id",
        F.col("patient").alias("visitor"),
        "start_at",
        "stop_at",
        *bucket_salt_columns(encounters),
    )
    joined = lookup(
        observations,
        encounter_intervals.withColumn("found", F.lit(True)),
        {"encounter": "id"},
    )
    link_status = (
        F.when(F.col("encounter").isNull(), "null_encounter")
        .when(F.col("found").isNull(), "unknown_encounter")
        .when(F.col("patient") != F.col("visitor"), "other_patient")
        .when(F.col("observed_at") < F.col("start_at"), "before_start")
        .when(F.col("observed_at") > F.col("stop_at"), "after_stop")
        .when(
            ~present("patient", "visitor", "observed_at", "start_at", "stop_at"),
            "incomplete",
        )
        .otherwise("ok")
    )
    return joined.groupBy(link_status.alias("verdict")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("patient").alias("n_patients")
    )


def relink_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an encounter for each observation with a null or unknown encounter id.

    Candidates are the patient's encounters that cover its timestamp; the latest to start is chosen.
    """
    encounters, observations = read_join_inputs(spark, data_dir)
    encounter_ids = encounters.select("id", *bucket_salt_columns(encounters))
    unlinked = lookup(observations, encounter_ids, {"encounter": "id"}, "left_anti")
    proposals = with_covering_interval(
        materialize(
            unlinked.select("patient", "observed_at", "encounter", "code"), "unlinked"
        ),
        (
            read_table(spark, data_dir, ENCOUNTERS)
            if bucket_salt_columns(encounters)
            else encounters
        ),
        keys=["patient"],
        time="observed_at",
        bounds=("start_at", "stop_at"),
        label="id",
    )
    return proposals.withColumnsRenamed(
        {"n_covering": "n_candidates", "latest_covering": "proposed_encounter"}
    )

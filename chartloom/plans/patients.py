"""Patient-level summaries, duplicate detection and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.clinical import COHORT_MIN_ROWS, SYSTOLIC
from chartloom.functions.columns import zero_if_null, total
from chartloom.functions.numbers import to_number
from chartloom.operators.aggregates import count_by_keys
from chartloom.operators.components import assign_group_ids
from chartloom.operators.lookup import lookup
from chartloom.schemas import MONEY_TOTAL, PATIENTS
from chartloom.sources.folder import read_keyed, read_records
from chartloom.sources.store import JobOutputs

DOCUMENT_COLUMNS = ("ssn", "drivers", "passport")

_SAMPLING_RESOLUTION = 1_000_000


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one analysis row per patient: demographics, utilization, cost and systolic pressure.

    Encounters and observations are each aggregated to one row per patient before the join
    to avoid fan-out.
    """
    patients, encounters, observations = read_records(spark, data_dir, keyed=True)
    encounter_stats = encounters.groupBy(F.col("patient").alias("id")).agg(
        F.count("*").alias("n_encounters"),
        F.min("start_at").alias("first_start"),
        F.max("start_at").alias("last_start"),
        F.sum("total_claim_cost").alias("total_cost"),
    )
    is_systolic = F.col("code") == SYSTOLIC.code
    observation_stats = (
        observations.groupBy("patient", "code")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.when(is_systolic, to_number("value_text"))).alias("systolic"),
        )
        .groupBy(F.col("patient").alias("id"))
        .agg(
            F.sum("n").alias("n_observations"),
            F.count("code").alias("n_codes"),
            total("n", is_systolic).alias("n_systolic"),
            F.max("systolic").alias("mean_systolic"),
        )
    )
    return (
        patients.select("id", "ethnicity", "gender")
        .join(encounter_stats, "id", "left")
        .join(observation_stats, "id", "left")
        .fillna(0, ["n_encounters", "n_observations", "n_codes", "n_systolic"])
        .withColumn("total_cost", zero_if_null("total_cost").cast(MONEY_TOTAL))
        .withColumn("in_cohort", F.col("n_systolic") >= COHORT_MIN_ROWS)
    )


def duplicate_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate patients by transitively linking ids that share a document number."""
    return assign_group_ids(
        read_keyed(spark, data_dir, PATIENTS), "id", DOCUMENT_COLUMNS
    )


def _is_sampled(id_column: str, share: float, seed: int) -> Column:
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), id_column), F.lit(_SAMPLING_RESOLUTION)
    )
    return hash_bucket < share * _SAMPLING_RESOLUTION


def sample_patient_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of patients with all their records, for use as test data.

    Unlike a row limit, this keeps complete patient histories. Sampling hashes only the id, so it is
    stable when the data is reordered or grows, and each table is filtered before any join.
    """
    patients, encounters, observations = read_records(spark, data_dir, keyed=True)
    outputs = JobOutputs(spark, output_dir)
    sampled_patients = patients.filter(_is_sampled("id", share, seed))
    sampled_ids = outputs.publish("sampled_patients", sampled_patients).select("id")

    def filter_to_sample(records: DataFrame) -> DataFrame:
        candidates = records.filter(_is_sampled("patient", share, seed))
        return lookup(candidates, sampled_ids, {"patient": "id"}, "left_semi")

    def count_per_patient(records: DataFrame, count_column: str) -> DataFrame:
        return count_by_keys(records, ["patient"], count_column).withColumnRenamed(
            "patient", "id"
        )

    sampled_encounters, sampled_observations = outputs.publish_together(
        sampled_encounters=filter_to_sample(encounters),
        sampled_observations=filter_to_sample(observations),
    )
    return (
        sampled_ids.join(
            count_per_patient(sampled_encounters, "n_encounters"), "id", "left"
        )
        .join(count_per_patient(sampled_observations, "n_observations"), "id", "left")
        .fillna(0)
    )

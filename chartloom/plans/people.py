"""Patient deduplication: merge the ids that belong to the same person."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import any_of, present
from chartloom.operators.aggregates import count_by_keys
from chartloom.operators.components import assign_group_ids
from chartloom.operators.joins import require_unique
from chartloom.operators.lookup import lookup
from chartloom.operators.reconcile import checksum_aggregates
from chartloom.plans.patients import DOCUMENT_COLUMNS
from chartloom.schemas import ENCOUNTERS, OBSERVATIONS, PATIENTS, Table
from chartloom.sources.editions import new_edition
from chartloom.sources.folder import read_records, write_typed
from chartloom.sources.measured import compute_metrics, write_with_metrics
from chartloom.sources.store import JobOutputs
from chartloom.workspace import leaves_no_scratch, run_concurrently

# Columns that should match across duplicate records of the same patient.
REVIEWED_COLUMNS = ("birthdate", "deathdate", "ethnicity", "gender")


def merge_patient_rows(patients: DataFrame, id_map: DataFrame) -> DataFrame:
    """Return one row per ``merged_id``, taking each column's first non-null value by ``old_id``.

    ``n_ids`` counts the merged ids, and ``needs_review`` flags conflicting values in any of
    ``REVIEWED_COLUMNS``. Partial aggregation reduces each group within each task, whatever its size.
    """
    mapped_patients = patients.join(id_map, F.col("id") == F.col("old_id"))
    attributes = [name for name in PATIENTS.columns if name != "id"]
    first_values = (
        F.min_by(name, F.when(present(name), F.col("id"))).alias(name)
        for name in attributes
    )
    has_conflict = any_of(F.min(name) != F.max(name) for name in REVIEWED_COLUMNS)
    return mapped_patients.groupBy(F.col("merged_id").alias("id")).agg(
        *first_values,
        F.count("*").alias("n_ids"),
        F.coalesce(has_conflict, F.lit(False)).alias("needs_review"),
    )


def reassigned(records: DataFrame, id_map: DataFrame) -> DataFrame:
    """Remap ``patient`` to its merged id. The lookup includes only the ids that change."""
    changed_ids = id_map.filter(F.col("old_id") != F.col("merged_id"))
    joined = lookup(records, changed_ids, {"patient": "old_id"})
    return joined.withColumn("patient", F.coalesce("merged_id", "patient")).drop(
        "merged_id"
    )


def _write_reassigned_records(
    records: DataFrame, id_map: DataFrame, folder: str, table: Table
) -> DataFrame:
    """Write the remapped records, verify the other columns by checksum, and count rows per ``id``."""
    checksums = checksum_aggregates(
        [name for name in table.columns if name != "patient"]
    )
    write = partial(write_typed, data_dir=folder, name=table.name)
    stored, actual = write_with_metrics(write, reassigned(records, id_map), checksums)
    if actual != (expected := compute_metrics(records, checksums)):
        raise RuntimeError(
            f"Merging patients changed the {table.name} from {expected} to {actual}."
        )
    return count_by_keys(stored, ["patient"], f"n_{table.name}").withColumnRenamed(
        "patient", "id"
    )


@leaves_no_scratch
def merge_duplicate_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate patients and remap their records to the merged id.

    Each group from ``duplicate_patient_groups`` is merged under its smallest id. Records with a
    null or unknown patient are left unchanged. The three tables and ``patient_id_map`` are written
    as a new version of ``merged_records``, which any job can use as its data directory. It is only
    committed if no record was added, lost or otherwise changed, and patient ids are unique.
    """
    patients, encounters, observations = read_records(spark, data_dir)
    require_unique(patients, ["id"], PATIENTS.name)
    groups = assign_group_ids(patients, "id", DOCUMENT_COLUMNS).select("id", "group_id")
    with new_edition(
        spark, f"{JobOutputs(spark, output_dir).path}/merged_records"
    ) as folder:
        id_map = write_typed(
            groups.toDF("old_id", "merged_id"), folder, "patient_id_map"
        )
        merged_patients, encounter_counts, observation_counts = run_concurrently(
            spark,
            partial(
                write_typed, merge_patient_rows(patients, id_map), folder, PATIENTS.name
            ),
            partial(_write_reassigned_records, encounters, id_map, folder, ENCOUNTERS),
            partial(
                _write_reassigned_records, observations, id_map, folder, OBSERVATIONS
            ),
        )
        require_unique(merged_patients, ["id"], "the merged patients")
    with_counts = merged_patients.join(encounter_counts, "id", "left").join(
        observation_counts, "id", "left"
    )
    return with_counts.fillna(0, ["n_encounters", "n_observations"])

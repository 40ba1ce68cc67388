"""Queries that run directly on a CSV export, without ingesting it first.

Parsing is permissive: no record is rejected, missing fields are null and extra fields are ignored.
The job fails if a required column is missing or duplicated in a file's header.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.clinical import COHORT_MIN_ROWS, SYSTOLIC
from chartloom.functions.columns import present, total
from chartloom.operators.frames import combine_summaries
from chartloom.operators.quality import text_examples
from chartloom.plans.analytes import code_stats
from chartloom.plans.cohorts import cohort_size
from chartloom.plans.encounters import count_encounters, encounter_count_stats
from chartloom.plans.summary import preaggregate_observations, summary_report
from chartloom.schemas import ENCOUNTERS, OBSERVATIONS, PATIENTS, RECORD_TABLES
from chartloom.sources.beginnings import first_records
from chartloom.sources.folder import iter_export_prefixes, open_export, open_exports
from chartloom.sources.store import JobOutputs
from chartloom.workspace import IterationCheckpoint

# Initial estimates of how many lines to read. They allow for headers and blank lines, and
# assume that non-numeric values are common.
_EXTRA_LINES = 100
_LINES_PER_RECORD = 1.05
_LINES_PER_EXAMPLE = 50


def headline_metrics(
    spark: SparkSession,
    data_dir: str,
    code: str = SYSTOLIC.code,
    min_rows: int = COHORT_MIN_ROWS,
) -> DataFrame:
    """Return the mean and median encounters per patient, and the size of the systolic cohort.

    The cohort consists of patients with at least ``min_rows`` records of ``code``. Only the
    observation lines that contain that code are parsed.
    """
    encounters, observations = open_exports(spark, data_dir, ENCOUNTERS, OBSERVATIONS)
    encounters_df = encounters.records(ENCOUNTERS.headers("id", "patient"))
    readings = observations.mentioning(code).records(
        OBSERVATIONS.headers("patient", "code")
    )
    return combine_summaries(
        encounter_count_stats(count_encounters(encounters_df, ids_may_repeat=True)),
        cohort_size(readings, code, min_rows),
    )


def export_clinical_summary(
    spark: SparkSession, data_dir: str, code: str = SYSTOLIC.code
) -> DataFrame:
    """Build the ``clinical_summary`` report directly from a raw export."""
    patients, encounters, observations = open_exports(spark, data_dir, *RECORD_TABLES)
    encounters_df = encounters.records(ENCOUNTERS.headers("id", "patient"))
    required_cols = OBSERVATIONS.headers("patient", "code", "description", "value_text")
    return summary_report(
        patients.records(PATIENTS.headers("id", "ethnicity", "gender")),
        count_encounters(encounters_df, ids_may_repeat=True),
        preaggregate_observations(observations.records(required_cols), code),
        code,
    )


def prefix_cohort(
    spark: SparkSession,
    data_dir: str,
    n_records: int = 1_000_000,
    code: str = SYSTOLIC.code,
    min_rows: int = COHORT_MIN_ROWS,
) -> DataFrame:
    """Compute the cohort size over the first ``n_records`` of an export, in file and line order.

    The limit is applied before the filter on code, and little data beyond it is read.
    """
    n_lines = int(n_records * _LINES_PER_RECORD) + _EXTRA_LINES
    prefixes = iter_export_prefixes(spark, data_dir, OBSERVATIONS, n_lines)
    records = first_records(
        prefixes, OBSERVATIONS.headers("patient", "code"), n_records
    )
    per_patient = records.groupBy("patient").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("code") == code).alias("n_readings"),
    )
    is_member = present("patient") & (F.col("n_readings") >= min_rows)
    return per_patient.agg(
        total("n_records").alias("n_records"),
        F.count_if(is_member).alias("cohort_size"),
    )


def chunked_code_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the count, sum and mean of the numeric values for each code in an export.

    Each task aggregates its partition to a count and a sum per code, so memory use doesn't
    grow with the export. The mean is computed after these partial aggregates are merged.
    """
    export = open_export(spark, data_dir, OBSERVATIONS)
    records = export.records(OBSERVATIONS.headers("code", "value_text"))
    return JobOutputs(spark, output_dir).publish("code_stats", code_stats(records))


def non_numeric_examples(
    spark: SparkSession, data_dir: str, n_examples: int = 10
) -> DataFrame:
    """Preview the first records of an export that have a non-null, non-numeric value.

    The scan stops soon after finding enough examples, and reaches the end only if there are too few.
    """
    columns = OBSERVATIONS.headers("description", "value_text")
    order_cols = ["file_id", "line_no"]
    n_lines = n_examples * _LINES_PER_EXAMPLE + _EXTRA_LINES
    checkpoint = IterationCheckpoint()
    for export in iter_export_prefixes(
        spark, data_dir, OBSERVATIONS, n_lines, numbered=True
    ):
        matches = text_examples(
            export.records(columns), "value_text", n_examples, order_cols
        )
        examples = checkpoint.replace(matches, "examples")
        if examples.count() == n_examples:
            break
    return examples.orderBy(*order_cols)

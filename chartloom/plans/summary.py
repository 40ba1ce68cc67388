"""Standard clinical summary metrics, each computed at its table's grain rather than on a join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.clinical import COHORT_MIN_ROWS, SYSTOLIC
from chartloom.functions.columns import present, total
from chartloom.operators.aggregates import count_distinct_per_group, most_frequent
from chartloom.operators.frames import aggregate_to_rows, union_with_label, union_all
from chartloom.operators.quantiles import describe_counts
from chartloom.plans.analytes import CODE_DESCRIPTION_KEYS
from chartloom.plans.encounters import encounters_per_patient, encounter_count_stats
from chartloom.plans.readings import numeric
from chartloom.schemas import OBSERVATIONS, PATIENTS
from chartloom.sources.folder import is_curated, read_table
from chartloom.sources.store import JobOutputs
from chartloom.workspace import leaves_no_scratch, materialize

TOP_CODES = 10

# Maps each report item to its source column in the distribution statistics.
_DISTRIBUTION_ITEMS = {
    "mean": "value_mean",
    "stddev": "value_stddev",
    "min": "min_value",
    "q1": "q1",
    "median": "median_value",
    "q3": "q3",
    "max": "max_value",
}


def _demographics(patients: DataFrame) -> DataFrame:
    return count_distinct_per_group(
        patients, ["ethnicity", "gender"], "id", "n_patients"
    )


def _counts_to_items(counts: DataFrame) -> DataFrame:
    items = counts.toDF("item", "detail", "amount")
    return items.withColumn("amount", F.col("amount").cast("double"))


def _aggregate_to_items(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    return aggregate_to_rows(
        df,
        (
            {"item": item, "detail": "", "amount": expr.cast("double")}
            for item, expr in aggregates.items()
        ),
    )


def preaggregate_observations(
    observations: DataFrame, code: str = SYSTOLIC.code
) -> DataFrame:
    """Materialize the observation counts for the report, to avoid rescanning an expensive source.

    Rows are grouped by code and description. Only rows matching ``code`` are also grouped by
    patient and value.
    """
    is_target_code = F.col("code") == code
    detail_keys = [
        F.when(is_target_code, F.col(name)).alias(name)
        for name in ("patient", "value_text")
    ]
    counts = observations.groupBy(*CODE_DESCRIPTION_KEYS, *detail_keys).agg(
        F.count("*").alias("weight")
    )
    return materialize(counts, "summary-counts")


def _weighted_counts(observations: DataFrame, *keys: str) -> DataFrame:
    """Group by non-null keys and sum ``weight``, or count rows if that column is absent."""
    weight = F.sum("weight") if "weight" in observations.columns else F.count("*")
    return (
        observations.filter(present(*keys)).groupBy(*keys).agg(weight.alias("weight"))
    )


def summary_report(
    patients: DataFrame,
    encounter_counts: DataFrame,
    observations: DataFrame,
    code: str = SYSTOLIC.code,
) -> DataFrame:
    """Return the summary metrics as rows of ``topic``, ``item``, ``detail`` and ``amount``.

    ``observations`` is scanned three times, and may be the output of ``preaggregate_observations``.
    For a non-systolic code X, the ``systolic`` topic is labeled ``code X`` instead.
    """
    readings = observations.filter(F.col("code") == code)
    topic = "systolic" if code == SYSTOLIC.code else f"code {code}"
    encounter_stats = {item: F.max(f"{item}_encounters") for item in ("mean", "median")}
    value_counts = _weighted_counts(
        numeric(readings).withColumnRenamed("value_num", "value"), "code", "value"
    )
    distribution = describe_counts(value_counts, ["code"])
    value_stats = {item: F.max(name) for item, name in _DISTRIBUTION_ITEMS.items()}
    cohort_members = _weighted_counts(readings, "patient").filter(
        F.col("weight") >= COHORT_MIN_ROWS
    )
    code_items = [
        _aggregate_to_items(distribution, {"count": total("n_numeric"), **value_stats}),
        _aggregate_to_items(cohort_members, {"cohort": F.count("*")}),
    ]
    by_frequency = _weighted_counts(observations, *CODE_DESCRIPTION_KEYS).orderBy(
        F.desc("weight"), *CODE_DESCRIPTION_KEYS
    )
    return union_with_label(
        "topic",
        {
            "demographics": _counts_to_items(_demographics(patients)),
            "encounters": _aggregate_to_items(
                encounter_count_stats(encounter_counts), encounter_stats
            ),
            "top_codes": _counts_to_items(by_frequency.limit(TOP_CODES)),
            topic: union_all(code_items),
        },
    )


@leaves_no_scratch
def clinical_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    code: str = SYSTOLIC.code,
) -> DataFrame:
    """Write one report of demographics, encounters per patient, top codes and systolic pressure.

    Pass a different ``code`` to report its distribution and cohort instead of systolic pressure.
    """
    observations = read_table(spark, data_dir, OBSERVATIONS)
    if not is_curated(spark, data_dir, OBSERVATIONS):
        observations = preaggregate_observations(observations, code)
    patients = read_table(spark, data_dir, PATIENTS)
    report = summary_report(
        patients, encounters_per_patient(spark, data_dir), observations, code
    )
    return JobOutputs(spark, output_dir).publish("clinical_summary", report)


def patients_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients by ethnicity and sex as recorded, largest group first."""
    counts = _demographics(read_table(spark, data_dir, PATIENTS))
    return counts.orderBy(F.desc("n_patients"), "ethnicity", "gender")


def top_codes(spark: SparkSession, data_dir: str, k: int = TOP_CODES) -> DataFrame:
    """Return the ``k`` most frequent observation code and description pairs without a full sort."""
    return most_frequent(
        read_table(spark, data_dir, OBSERVATIONS), CODE_DESCRIPTION_KEYS, k
    )

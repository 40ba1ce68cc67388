"""Data quality checks for encounters dated outside the patient's lifespan.

Birth and death have only day precision. A timestamp comparison flags every encounter after midnight
on the date of death, so those are reported separately from encounters on later dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, column
from chartloom.functions.times import to_utc_date, utc_midnight
from chartloom.operators.joins import UNMATCHED, left_join
from chartloom.schemas import ENCOUNTERS, PATIENTS
from chartloom.sources.folder import read_table
from chartloom.sources.store import JobOutputs


def is_outside_lifespan(day: ColumnOrName) -> Column:
    """Flag dates before ``birthdate`` or after ``deathdate``. Null comparisons count as false."""
    day = column(day)
    return F.coalesce(
        (day < F.col("birthdate")) | (day > F.col("deathdate")), F.lit(False)
    )


def with_lifespan(
    encounters: DataFrame, patients: DataFrame, validate: bool = True
) -> DataFrame:
    """Join each encounter's start time to its patient's birth and death dates.

    Fails on duplicate patient ids if ``validate`` is set.
    """
    return left_join(
        encounters.select("id", "patient", "start_at"),
        patients.select("id", "birthdate", "deathdate"),
        "patient",
        "id",
        right_name=PATIENTS.name,
        suffixes=("", "_patient"),
        indicator="merge_patient",
        validate=validate,
    )


def _is_before_birth() -> Column:
    return F.col("start_at") < utc_midnight("birthdate")


def _is_after_death() -> Column:
    return F.col("start_at") > utc_midnight("deathdate")


def _days_after_death() -> Column:
    return F.datediff(to_utc_date("start_at"), "deathdate")


def _select_for_review(
    encounters: DataFrame, condition: Column, day_offset: Column
) -> DataFrame:
    review_columns = ["id", "patient", "start_at", "birthdate", "deathdate"]
    return encounters.filter(condition).select(*review_columns, day_offset)


def lifespan_counts(encounters: DataFrame) -> DataFrame:
    """Aggregate the output of ``with_lifespan`` into one row with a count for each check."""
    return encounters.agg(
        F.count("*").alias("n_encounters"),
        F.count_if(F.col("merge_patient") == UNMATCHED).alias("no_patient"),
        F.count_if(_is_before_birth()).alias("before_birth"),
        F.count_if(_is_after_death()).alias("after_death"),
        F.count_if(_days_after_death() > 0).alias("after_death_day"),
        F.count_if(_is_after_death() & (_days_after_death() == 0)).alias("same_day"),
    )


def after_death(encounters: DataFrame) -> DataFrame:
    """Return the ``with_lifespan`` rows that start after 00:00 UTC on the date of death."""
    return _select_for_review(
        encounters, _is_after_death(), _days_after_death().alias("days_after")
    )


def _read_encounters_with_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_lifespan(
        *(read_table(spark, data_dir, table) for table in (ENCOUNTERS, PATIENTS))
    )


def lifespan_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count encounters before birth and after death, and write the latter out for review.

    ``same_day`` is the subset of ``after_death`` that falls on the date of death itself.
    """
    encounters = _read_encounters_with_lifespan(spark, data_dir)
    counts, _ = JobOutputs(spark, output_dir).publish_together(
        lifespan_audit=lifespan_counts(encounters),
        encounters_after_death=after_death(encounters),
    )
    return counts


def encounters_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encounters after a patient's death. A ``days_after`` of 0 is not a true violation."""
    return after_death(_read_encounters_with_lifespan(spark, data_dir))


def encounters_before_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encounters that start before the patient's date of birth, and by how many days."""
    days_before = F.datediff("birthdate", to_utc_date("start_at")).alias("days_before")
    return _select_for_review(
        _read_encounters_with_lifespan(spark, data_dir), _is_before_birth(), days_before
    )

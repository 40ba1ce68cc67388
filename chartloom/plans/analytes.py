"""Profiles of observation codes: frequencies, numeric statistics, units and text answers.

Statistics are computed over individual readings, not per-patient means. Units are not converted.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import present
from chartloom.functions.numbers import is_non_numeric, percent, to_number
from chartloom.operators.aggregates import (
    top_k_per_group,
    count_by_keys,
    partial_stats,
    with_mean,
)
from chartloom.operators.as_of import with_previous_value
from chartloom.operators.clipping import sigma_clipped_limits
from chartloom.operators.lookup import bucket_salt_columns, lookup
from chartloom.operators.numbering import with_position
from chartloom.operators.quantiles import MEDIAN, QUARTILES, describe
from chartloom.operators.sketches import approx_quantiles
from chartloom.plans.readings import with_limit_violation, numeric
from chartloom.schemas import ANALYTE_LIMITS, OBSERVATIONS
from chartloom.sources.folder import read_table, read_join_inputs
from chartloom.sources.store import JobOutputs
from chartloom.workspace import leaves_no_scratch, materialize

# A code with two descriptions is ranked as two separate entries.
CODE_DESCRIPTION_KEYS = ["code", "description"]


def _read_coded_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATIONS).filter(present("code"))


def code_stats(observations: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of numeric values per code, for batch or streaming input.

    Codes with only text values are kept, with a count of 0, a sum of 0 and a null mean.
    """
    return with_mean(partial_stats(observations, ["code"], to_number("value_text")))


def code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (code, description) pairs by frequency, without gaps or ties."""
    counts = count_by_keys(
        read_table(spark, data_dir, OBSERVATIONS), CODE_DESCRIPTION_KEYS
    )
    ranked = with_position(
        counts, [F.desc("n_rows"), *CODE_DESCRIPTION_KEYS], "rank_no"
    )
    return ranked.withColumn("rank_no", F.col("rank_no") + 1)


def top_codes_by_encounter_class(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent (code, description) pairs in each encounter class."""
    encounters, observations = read_join_inputs(spark, data_dir, keyed=True)
    encounter_classes = encounters.select(
        "id", "encounterclass", *bucket_salt_columns(encounters)
    )
    linked_observations = observations.filter(present("encounter"))
    joined = lookup(
        linked_observations, encounter_classes, {"encounter": "id"}, "inner"
    )
    counts = count_by_keys(joined, ["encounterclass", *CODE_DESCRIPTION_KEYS])
    top_codes = top_k_per_group(
        counts, ["encounterclass"], [F.desc("n_rows"), *CODE_DESCRIPTION_KEYS], k
    )
    return top_codes.select(
        "encounterclass", "rank_no", *CODE_DESCRIPTION_KEYS, "n_rows"
    )


def describe_analytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric code's count, mean, standard deviation, min, max and exact quartiles."""
    return describe(
        numeric(_read_coded_observations(spark, data_dir)), ["code"], "value_num"
    )


def approx_analyte_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric code's quartiles, p01 and p99 using bounded-size sketches."""
    quantiles = {"p01": 0.01, **QUARTILES, "p99": 0.99}
    return approx_quantiles(
        numeric(_read_coded_observations(spark, data_dir)),
        ["code"],
        "value_num",
        quantiles,
    )


def code_unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-unit medians for codes recorded in multiple units, a source of outliers.

    ``is_usual`` flags the unit with the most numeric readings.
    """
    readings = numeric(
        _read_coded_observations(spark, data_dir).filter(present("units"))
    )
    unit_stats = describe(readings, ["code", "units"], "value_num", MEDIAN)
    frequency_window = Window.partitionBy("code").orderBy(F.desc("n_numeric"), "units")
    is_usual = F.row_number().over(frequency_window) == 1
    is_only_unit = is_usual & F.lead("units").over(frequency_window).isNull()
    conflicts = unit_stats.withColumns(
        {"is_usual": is_usual, "mixed": ~is_only_unit}
    ).filter("mixed")
    return conflicts.select("code", "units", "n_numeric", "median_value", "is_usual")


def answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's distribution of raw text answers, which numeric analysis excludes."""
    counts = (
        _read_coded_observations(spark, data_dir)
        .filter(is_non_numeric("value_text"))
        .groupBy("code", "value_text")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("patient").alias("n_patients"),
        )
    )
    # Free-text codes have too many distinct answers for a window partitioned by code.
    answers = materialize(counts, "answers")
    totals = answers.groupBy("code").agg(F.sum("n_rows").alias("n_code"))
    with_totals = lookup(answers, totals, ["code"], "inner")
    return with_totals.withColumn("share_pct", percent("n_rows", "n_code")).drop(
        "n_code"
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous numeric readings for each patient and code.

    Readings with the same timestamp are averaged.
    """
    series_keys = ["patient", "code"]
    mean_readings = (
        numeric(
            _read_coded_observations(spark, data_dir).filter(
                present("patient", "observed_at")
            )
        )
        .groupBy(*series_keys, "observed_at")
        .agg(F.avg("value_num").alias("reading"))
    )
    last_two = top_k_per_group(mean_readings, series_keys, [F.desc("observed_at")], 2)
    return last_two.groupBy(*series_keys).agg(
        *(
            F.max(F.when(F.col("rank_no") == rank_no, F.col(source_col))).alias(
                f"{prefix}_{name}"
            )
            for rank_no, prefix in enumerate(["last", "previous"], start=1)
            for source_col, name in [("observed_at", "at"), ("reading", "reading")]
        )
    )


@leaves_no_scratch
def implausible_reading_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each reading outside its code's limits, along with the previous plausible reading.

    The previous value helps distinguish a data entry error from a real change.
    """
    observations = read_table(spark, data_dir, OBSERVATIONS)
    readings = with_limit_violation(
        observations, read_table(spark, data_dir, ANALYTE_LIMITS)
    ).select("patient", "observed_at", "code", "value_num", "side")
    review = with_previous_value(
        probes=materialize(readings.filter(present("side")), "implausible"),
        history=readings.filter(F.col("side").isNull()),
        keys=["patient", "code"],
        time="observed_at",
        value="value_num",
    )
    return JobOutputs(spark, output_dir).publish("implausible_readings", review)


def clipped_analyte_limits(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Propose review limits for each numeric code, using sigma clipping to exclude outliers."""
    readings = numeric(_read_coded_observations(spark, data_dir))
    return sigma_clipped_limits(readings, ["code"], "value_num", sigmas, max_passes)

"""Dictionary-encode records and measure the storage savings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom import filesystem
from chartloom.operators.aggregates import add_up
from chartloom.operators.dictionary import (
    build_dictionaries,
    decode,
    distinct_entries,
    encode,
    encoded_sizes,
    new_entries,
)
from chartloom.operators.frames import constant_rows, union_with_label
from chartloom.operators.profiling import savings_report
from chartloom.operators.reconcile import fingerprint
from chartloom.schemas import OBSERVATION_FEED, OBSERVATIONS
from chartloom.sources.folder import read_records, read_table
from chartloom.sources.store import JobOutputs
from chartloom.sources.writers import (
    PARQUET_WRITE_OPTIONS,
    CSV_WRITE_OPTIONS,
    format_timestamps,
)
from chartloom.workspace import leaves_no_scratch, run_concurrently

# Observation columns with repeated strings. value_text mixes numeric and categorical values, so it
# is not encoded.
ENCODED_COLUMNS = (
    "patient",
    "encounter",
    "category",
    "code",
    "description",
    "units",
    "value_type",
)
# Columns suited to dictionary encoding in each of the three record tables.
CATEGORICAL_COLUMNS = {
    "patients": (
        "name_prefix",
        "name_suffix",
        "marital",
        "race",
        "ethnicity",
        "gender",
        "city",
        "state_name",
        "county",
    ),
    "encounters": ("encounterclass", "description", "reasondescription"),
    "observations": ENCODED_COLUMNS,
}
REDUCTION_TARGET_PCT = 70


def _write_dictionaries(observations: DataFrame, outputs: JobOutputs) -> DataFrame:
    return outputs.publish(
        "dictionaries", build_dictionaries(observations, ENCODED_COLUMNS)
    )


@leaves_no_scratch
def column_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dictionaries that map categorical observation strings to dense codes."""
    observations = read_table(spark, data_dir, OBSERVATIONS)
    return _write_dictionaries(observations, JobOutputs(spark, output_dir))


def dictionary_encode_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dictionaries and return the dictionary-encoded observations."""
    observations = read_table(spark, data_dir, OBSERVATIONS)
    dictionaries = _write_dictionaries(observations, JobOutputs(spark, output_dir))
    return encode(observations, dictionaries, ENCODED_COLUMNS)


@leaves_no_scratch
def compact_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_pct: float = REDUCTION_TARGET_PCT,
) -> DataFrame:
    """Write encoded observations and their dictionaries, and report logical savings per column.

    The report is written only after the stored table is decoded and verified against the input.
    """
    observations = read_table(spark, data_dir, OBSERVATIONS)
    outputs = JobOutputs(spark, output_dir)
    dictionaries = _write_dictionaries(observations, outputs)

    def write_and_fingerprint() -> tuple[int, int]:
        encoded = encode(observations, dictionaries, ENCODED_COLUMNS)
        stored = outputs.publish("encoded_observations", encoded)
        return fingerprint(decode(stored, dictionaries, ENCODED_COLUMNS))

    actual, expected = run_concurrently(
        spark, write_and_fingerprint, partial(fingerprint, observations)
    )
    if actual != expected:
        raise RuntimeError(
            "Decoding the stored observations does not restore the input rows."
        )
    sizes = encoded_sizes(observations, dictionaries, ENCODED_COLUMNS)
    return outputs.publish(
        "size_report", savings_report(sizes, "column_name", target_pct)
    )


def typed_size_savings(
    spark: SparkSession, data_dir: str, target_pct: float = REDUCTION_TARGET_PCT
) -> DataFrame:
    """Estimate per-table savings from typed timestamps and dictionary encoding, without writing."""
    sizes = {}
    for name, df in read_records(spark, data_dir).by_name().items():
        columns = CATEGORICAL_COLUMNS[name]
        sizes[name] = encoded_sizes(df, distinct_entries(df, columns), columns)
    column_sizes = union_with_label("table_name", sizes).drop("column_name", "storage")
    return savings_report(
        add_up(column_sizes, ["table_name"]), "table_name", target_pct
    )


@leaves_no_scratch
def extend_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new strings from the feed to the stored dictionaries, preserving existing codes.

    The first run builds the dictionaries from historical observations, with a null ``first_batch``.
    """
    table = JobOutputs(spark, output_dir).table("growing_dictionaries")
    if not table.exists():
        initial_entries = build_dictionaries(
            read_table(spark, data_dir, OBSERVATIONS), ENCODED_COLUMNS
        )
        table.replace(
            initial_entries.drop("n_rows").withColumn(
                "first_batch", F.lit(None).cast("int")
            )
        )
    feed = read_table(spark, data_dir, OBSERVATION_FEED)
    added_entries = new_entries(table.read(), feed, ENCODED_COLUMNS, arrival="batch_no")
    table.append(added_entries.withColumnRenamed("first_arrival", "first_batch"))
    return table.read()


def stored_size_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_pct: float = REDUCTION_TARGET_PCT,
) -> DataFrame:
    """Write each table as plain CSV and as typed, encoded Parquet, and compare sizes on disk."""
    outputs = JobOutputs(spark, output_dir)

    def write_and_measure(
        name: str, df: DataFrame, file_format: str, options: dict
    ) -> int:
        table = outputs.table(name, file_format=file_format)
        table.replace(df, **options)
        return filesystem.get_size_bytes(spark, table.current_commits()[0].path)

    def compare_formats(name: str, df: DataFrame) -> dict:
        return {
            "table_name": name,
            "bytes_before": write_and_measure(
                f"plain_{name}", format_timestamps(df), "csv", CSV_WRITE_OPTIONS
            ),
            "bytes_after": write_and_measure(
                f"typed_{name}", df, "parquet", PARQUET_WRITE_OPTIONS
            ),
        }

    tables = read_records(spark, data_dir).by_name()
    sizes = run_concurrently(
        spark, *(partial(compare_formats, *table) for table in tables.items())
    )
    return savings_report(constant_rows(spark, sizes), "table_name", target_pct)

"""Ingestion of CSV exports into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.frames import union_with_label
from chartloom.schemas import ENCOUNTERS, OBSERVATIONS, PATIENTS, RECORD_TABLES, Table
from chartloom.sources.folder import export_version, open_export, open_exports
from chartloom.sources.inference import infer_column_types, read_with_inferred_schema
from chartloom.sources.loaded import LoadedTable
from chartloom.sources.records import parse_typed_records
from chartloom.sources.store import JobOutputs
from chartloom.workspace import leaves_no_scratch


def infer_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: record count, non-empty count and narrowest inferred type.

    The type is integer, number, date, timestamp or text, and is valid for all values in all files.
    """
    exports = zip(RECORD_TABLES, open_exports(spark, data_dir, *RECORD_TABLES))
    return union_with_label(
        "table_name",
        {f"{table.name}_csv": infer_column_types(export) for table, export in exports},
    )


def patients_as_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the patient files with a schema inferred from the data.

    This keeps columns that aren't in the declared schema, but infers postal codes as integers.
    """
    return read_with_inferred_schema(open_export(spark, data_dir, PATIENTS))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a load would quarantine, by file and reason, without writing anything."""
    exports = zip(
        RECORD_TABLES, open_exports(spark, data_dir, *RECORD_TABLES, numbered=True)
    )
    parse_results = {
        table.name: parse_typed_records(export, table).select(
            "file_id", "line_no", "reason"
        )
        for table, export in exports
    }
    return (
        union_with_label("table_name", parse_results)
        .filter(F.col("reason").isNotNull())
        .groupBy("table_name", "file_id", "reason")
        .agg(F.count("*").alias("n_records"), F.min("line_no").alias("first_line_no"))
    )


@leaves_no_scratch
def ingest(
    spark: SparkSession, data_dir: str, table: Table, output_dir: str | None
) -> DataFrame:
    """Load a table's export by column name, quarantine invalid records and return the valid ones.

    If a file lacks a column, all its records are quarantined. A rerun overwrites the previous load.
    """
    loaded = LoadedTable(JobOutputs(spark, output_dir), table)
    loaded.replace(open_export(spark, data_dir, table, numbered=True))
    return loaded.accepted()


def ingest_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the patient files into a typed table, keeping leading zeros in postal codes."""
    return ingest(spark, data_dir, PATIENTS, output_dir)


def ingest_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the encounter files into a typed table with UTC timestamps and exact codes and costs."""
    return ingest(spark, data_dir, ENCOUNTERS, output_dir)


def ingest_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the observation files into a typed table, keeping mixed-type values as strings."""
    return ingest(spark, data_dir, OBSERVATIONS, output_dir)


def replay_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reparse quarantined observation records with lenient rules and load those that pass.

    Records with too few fields and other common ISO timestamp formats are accepted. The export is
    loaded first unless this version already is, and replaying is idempotent. Each quarantined
    record gets an ``outcome`` of recovered, missing_column, repeated_column,
    too_many_fields or bad_time.
    """
    loaded = LoadedTable(JobOutputs(spark, output_dir), OBSERVATIONS)
    version = export_version(spark, data_dir, OBSERVATIONS)
    is_loaded = loaded.stored.is_at(version)
    export = open_export(spark, data_dir, OBSERVATIONS, numbered=not is_loaded)
    if not is_loaded:
        loaded.replace(export, version)

    is_valid = F.col("reason").isNull()
    outcome = (
        F.when(is_valid, "recovered")
        .when(F.col("lacking").isNotNull(), "missing_column")
        .when(F.col("repeated").isNotNull(), "repeated_column")
        .when(F.col("n_fields") > F.col("n_names"), "too_many_fields")
        .otherwise("bad_time")
    )
    value_cols = (
        F.when(is_valid, F.col(name)).alias(name) for name in OBSERVATIONS.columns
    )
    return loaded.replay(export).select(
        "file_id", "line_no", outcome.alias("outcome"), *value_cols
    )

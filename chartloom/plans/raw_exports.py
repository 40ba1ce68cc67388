"""Audit and profile raw exports before a declared schema is applied or any record is rejected."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.functions.columns import column
from chartloom.functions.numbers import is_non_numeric, percent
from chartloom.functions.times import to_date, parse_timestamp, utc_midnight
from chartloom.operators.frames import (
    aggregate_to_rows,
    empty_frame,
    union_with_label,
    union_all,
)
from chartloom.operators.profiling import column_profile
from chartloom.operators.quality import key_uniqueness, text_examples
from chartloom.plans.lifespan import after_death, lifespan_counts, with_lifespan
from chartloom.schemas import ENCOUNTERS, OBSERVATIONS, PATIENTS, RECORD_TABLES, Table
from chartloom.sources.export import CsvExport
from chartloom.sources.folder import open_export, open_exports
from chartloom.sources.inference import (
    InferredColumn,
    infer_column_types,
    inferred_columns,
    read_with_inferred_schema,
)
from chartloom.sources.store import JobOutputs
from chartloom.workspace import leaves_no_scratch, materialize, run_concurrently

_N_EXAMPLES = 10
_LIFESPAN_CHECKS = ["before_birth", "after_death", "after_death_day"]
_LOAD_REPORT = (
    "column_name string, inferred_type string, n_rows long, n_null long, n_distinct long, "
    "min_number double, max_number double, min_at timestamp, max_at timestamp"
)


def _union_by_export(dfs_by_table: dict[Table, DataFrame]) -> DataFrame:
    return union_with_label(
        "table_name", {f"{table.name}_csv": df for table, df in dfs_by_table.items()}
    )


def _check_headers(export: CsvExport, table: Table) -> DataFrame:
    expected_names = F.lit(list(table.headers().values()))
    name = F.col("column_name")

    def count_in_header(target: Column) -> Column:
        return F.size(F.filter("names", lambda x: x == target))

    status = (
        F.when(~F.array_contains(expected_names, name), "unexpected")
        .when(count_in_header(name) == 0, "missing")
        .when(count_in_header(name) > 1, "repeated")
        .otherwise("ok")
    )
    return (
        export.column_names()
        .withColumn(
            "file_usable", F.forall(expected_names, lambda x: count_in_header(x) == 1)
        )
        .withColumn(
            "column_name",
            F.explode(F.array_union(expected_names, F.array_compact("names"))),
        )
        .select(
            "file_id",
            name,
            F.nullif(F.array_position("names", name), F.lit(0))
            .cast("int")
            .alias("field_no"),
            status.alias("verdict"),
            "file_usable",
        )
    )


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against the declared column names.

    Each column is reported as ok, missing, unexpected or repeated. A file is usable if every
    declared column appears exactly once, in any order.
    """
    exports = zip(RECORD_TABLES, open_exports(spark, data_dir, *RECORD_TABLES))
    return _union_by_export(
        {table: _check_headers(export, table) for table, export in exports}
    )


def _finding_columns(
    check: str | Column, name: Column, n_records: Column, n_found: Column
) -> list[Column]:
    fields = {
        "check_name": check,
        "column_name": name,
        "n_records": n_records,
        "n_found": n_found,
    }
    return [F.lit(value).alias(field) for field, value in fields.items()]


def _missing_fields(export: CsvExport) -> DataFrame:
    n_records = F.col("n_records")
    columns = _finding_columns(
        "missing", F.col("column_name"), n_records, n_records - F.col("n_filled")
    )
    return infer_column_types(export).select(*columns)


def _raw_lifespans(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Parse raw dates and apply ``with_lifespan``, treating duplicate patient ids as unknown."""
    dates = [F.max(to_date(name)).alias(name) for name in ("birthdate", "deathdate")]
    unique_patients = (
        patients.groupBy("id")
        .agg(F.count("*").alias("n"), *dates)
        .filter(F.col("n") == 1)
    )
    parsed_encounters = encounters.withColumn("start_at", parse_timestamp("start_at"))
    return with_lifespan(parsed_encounters, unique_patients, validate=False)


def _table_specific_findings(
    patients: DataFrame, encounter_lifespans: DataFrame, observations: DataFrame
) -> dict[Table, DataFrame]:
    """Return the results of the data quality checks specific to each table."""

    def header_literal(table: Table, name: str) -> Column:
        return F.lit(table.headers()[name])

    duplicate_counts = F.col("n_rows"), F.col("surplus_rows")
    outside_lifespan_counts = F.col("n_encounters"), F.col("n_found")
    non_numeric_counts = F.count("*"), F.count_if(is_non_numeric("value_text"))
    by_check = lifespan_counts(encounter_lifespans).unpivot(
        "n_encounters", _LIFESPAN_CHECKS, "check", "n_found"
    )
    return {
        PATIENTS: key_uniqueness(patients, ["id"]).select(
            *_finding_columns(
                "duplicate_id", header_literal(PATIENTS, "id"), *duplicate_counts
            )
        ),
        ENCOUNTERS: by_check.select(
            *_finding_columns(
                F.col("check"),
                header_literal(ENCOUNTERS, "start_at"),
                *outside_lifespan_counts,
            )
        ),
        OBSERVATIONS: observations.agg(
            *_finding_columns(
                "non_numeric",
                header_literal(OBSERVATIONS, "value_text"),
                *non_numeric_counts,
            )
        ),
    }


@leaves_no_scratch
def raw_export_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the exports for missing values, duplicate ids, non-numeric values and impossible dates.

    No records are rejected beforehand, and unparseable dates and timestamps are treated as unknown.
    Also writes examples of non-numeric values, and the encounters dated after the patient's death.
    """
    exports = dict(zip(RECORD_TABLES, open_exports(spark, data_dir, *RECORD_TABLES)))

    def read_columns(table: Table, *names: str) -> DataFrame:
        return (
            exports[table].records(table.headers(*names), required=False).select(*names)
        )

    patients = materialize(
        read_columns(PATIENTS, "id", "birthdate", "deathdate"), "raw-patients"
    )
    encounters = materialize(
        read_columns(ENCOUNTERS, "id", "patient", "start_at"), "raw-encounters"
    )
    observations = read_columns(OBSERVATIONS, "code", "description", "value_text")
    encounter_lifespans = _raw_lifespans(patients, encounters)

    table_findings = _table_specific_findings(
        patients, encounter_lifespans, observations
    )
    findings = _union_by_export(
        {
            table: union_all([_missing_fields(exports[table]), table_findings[table]])
            for table in exports
        }
    )
    found_pct = percent("n_found", "n_records", digits=2).alias("found_pct")
    report, *_ = JobOutputs(spark, output_dir).publish_together(
        raw_export_audit=findings.select(
            "check_name", "table_name", "column_name", "n_records", "n_found", found_pct
        ),
        raw_non_numeric_examples=text_examples(observations, "value_text", _N_EXAMPLES),
        raw_encounters_after_death=after_death(encounter_lifespans),
    )
    return report


def _min_max_aggregates(inferred: InferredColumn) -> dict:
    """Build a column's min and max aggregates, as doubles or timestamps depending on its type."""
    value = column(inferred.name)
    inferred_type = inferred.inferred_type
    number = value if inferred_type in ("integer", "number") else F.lit(None)
    timestamp = {"date": utc_midnight(value), "timestamp": value}.get(
        inferred_type, F.lit(None)
    )
    number = number.cast("double")
    timestamp = timestamp.cast("timestamp")
    return {
        "column_name": inferred.name,
        "inferred_type": inferred_type,
        "min_number": F.min(number),
        "max_number": F.max(number),
        "min_at": F.min(timestamp),
        "max_at": F.max(timestamp),
    }


def _load_inferred(data_dir: str, table: Table, outputs: JobOutputs) -> DataFrame:
    export = open_export(outputs.spark, data_dir, table)
    report_schema = StructType.fromDDL(_LOAD_REPORT)
    columns = inferred_columns(export)
    if not columns:
        return empty_frame(outputs.spark, report_schema)
    df = outputs.publish(
        f"inferred_{table.name}", read_with_inferred_schema(export, columns)
    )
    return (
        column_profile(df)
        .join(aggregate_to_rows(df, map(_min_max_aggregates, columns)), "column_name")
        .withColumn("n_null", F.col("n_rows") - F.col("n_filled"))
        .select(*report_schema.names)
    )


def load_exports_inferred(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load exports with inferred schemas and report null count, distinct count and range by column.

    No records are dropped. If ``table`` is given, only that export is loaded.
    """
    tables = [t for t in RECORD_TABLES if table in (None, t.name)]
    if not tables:
        raise ValueError(f"{table!r} is not one of {[t.name for t in RECORD_TABLES]}.")
    outputs = JobOutputs(spark, output_dir)
    load_tasks = (partial(_load_inferred, data_dir, t, outputs) for t in tables)
    return _union_by_export(dict(zip(tables, run_concurrently(spark, *load_tasks))))

"""End-to-end analysis pipeline, from CSV exports to output tables and reports."""

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import all_of
from chartloom.operators.frames import combine_summaries, union_all
from chartloom.plans.analytes import code_stats
from chartloom.plans.audits import quality_findings, some_text_values
from chartloom.plans.encounters import count_encounters
from chartloom.plans.lifespan import after_death, lifespan_counts, with_lifespan
from chartloom.plans.linkage import (
    join_metric_aggregates,
    join_records,
    join_report,
    require_unique_ids,
)
from chartloom.plans.summary import summary_report
from chartloom.plans.vitals import (
    flag_daily_vitals,
    measured_days,
    plausibility_report,
    repeat_report,
)
from chartloom.schemas import RECORD_TABLES, Table
from chartloom.sources.folder import HealthRecords, export_version, open_export
from chartloom.sources.loaded import LoadedTable
from chartloom.sources.measured import compute_metrics, write_with_metrics
from chartloom.sources.store import JobOutputs
from chartloom.workspace import leaves_no_scratch, run_concurrently


class _AnalysisRun:
    """A pipeline run over one version of the exports. Steps return metrics for the summary."""

    def __init__(self, spark: SparkSession, data_dir: str, outputs: JobOutputs):
        self._spark = spark
        self._data_dir = data_dir
        self._outputs = outputs
        self._version = export_version(spark, data_dir, *RECORD_TABLES)

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, building and writing it unless it is already at this version."""
        table = self._outputs.table(name)
        return (
            table.read()
            if table.is_at(self._version)
            else table.replace(build(), self._version)
        )

    def load(self, table: Table) -> LoadedTable:
        """Write a typed table and its quarantined records."""
        loaded = LoadedTable(self._outputs, table)
        if not loaded.stored.is_at(self._version):
            export = open_export(self._spark, self._data_dir, table, numbered=True)
            loaded.replace(export, self._version)
        return loaded

    def audit_values(self, records: HealthRecords) -> None:
        """Write the data quality report and examples of non-numeric values."""
        self.once("quality_audit", lambda: quality_findings(records))
        self.once(
            "non_numeric_examples", lambda: some_text_values(records.observations)
        )

    def total_codes(self, records: HealthRecords) -> None:
        """Write the count, sum and mean per code."""
        self.once("code_stats", lambda: code_stats(records.observations))

    def audit_lifespans(self, records: HealthRecords) -> DataFrame:
        """Write the lifespan audit counts and the after-death encounters to review."""
        enriched = with_lifespan(records.encounters, records.patients, validate=False)
        self.once("encounters_after_death", lambda: after_death(enriched))
        return self.once("lifespan_audit", lambda: lifespan_counts(enriched)).select(
            "after_death_day"
        )

    def join(self, records: HealthRecords) -> DataFrame:
        """Write the joined table and its report."""
        return self.once("join_report", lambda: self._write_joined(records)).agg(
            _report_metric("n_unmatched", join_name="observations_encounters").alias(
                "no_encounter"
            ),
            _report_metric("n_unmatched", join_name="observations_patients").alias(
                "no_patient"
            ),
        )

    def summarize(self, records: HealthRecords) -> DataFrame:
        """Write the clinical summary."""
        patients, encounters, observations = records
        report = self.once(
            "clinical_summary",
            lambda: summary_report(
                patients, count_encounters(encounters), observations
            ),
        )
        return report.agg(
            _report_metric("amount", topic="encounters", item="mean").alias(
                "mean_encounters"
            ),
            _report_metric("amount", topic="encounters", item="median").alias(
                "median_encounters"
            ),
            _report_metric("amount", topic="systolic", item="cohort")
            .cast("long")
            .alias("cohort_size"),
        )

    def pivot_vitals(self, records: HealthRecords) -> DataFrame:
        """Write the daily vital signs and the repeat and plausibility reports."""
        daily_df = self.once(
            "measured_days", lambda: measured_days(records.observations)
        )
        self.once("repeat_report", lambda: repeat_report(daily_df))
        self.once("plausibility_report", lambda: plausibility_report(daily_df))
        return _count_rows(
            self.once("daily_vitals", lambda: flag_daily_vitals(daily_df)), "wide_rows"
        )

    def _write_joined(self, records: HealthRecords) -> DataFrame:
        """Write the joined table and return its report. The table is reread only when resuming."""
        table = self._outputs.table("joined_observations")
        if table.is_at(self._version):
            metrics = compute_metrics(table.read(), join_metric_aggregates())
        else:
            write = partial(table.replace, label=self._version)
            _, metrics = write_with_metrics(
                write, join_records(records), join_metric_aggregates()
            )
        return join_report(self._spark, records.observations.count(), metrics)


def _report_metric(value: str, **filters: str) -> Column:
    """Return an aggregate extracting ``value`` from the single report row matching ``filters``."""
    return F.max(
        F.when(
            all_of(F.col(name) == label for name, label in filters.items()),
            F.col(value),
        )
    )


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count("*").alias(name))


@leaves_no_scratch
def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, audit, join, summarize and pivot the three exports, and return the key metrics.

    Every table is labeled with a version derived from the export's files. A rerun with the same
    ``output_dir`` skips completed tables, or rebuilds everything if the files have changed.
    The run fails and reports the id if accepted records have a duplicate patient or encounter id.
    """
    analysis = _AnalysisRun(spark, data_dir, JobOutputs(spark, output_dir))
    loaded = run_concurrently(
        spark, *(partial(analysis.load, table) for table in RECORD_TABLES)
    )
    records = HealthRecords(*(table.accepted() for table in loaded))

    def run_steps(*steps: Callable[[HealthRecords], Any]) -> list[Any]:
        return run_concurrently(spark, *(partial(step, records) for step in steps))

    # These two reports don't need unique ids, and are written even if the uniqueness check fails.
    run_steps(require_unique_ids, analysis.audit_values, analysis.total_codes)
    metrics = run_steps(
        analysis.audit_lifespans,
        analysis.join,
        analysis.summarize,
        analysis.pivot_vitals,
    )

    row_counts = [
        _count_rows(df, f"n_{name}") for name, df in records.by_name().items()
    ]
    rejected_count = _count_rows(
        union_all(table.quarantined() for table in loaded), "n_rejected"
    )
    return analysis.once(
        "run_summary", lambda: combine_summaries(*row_counts, rejected_count, *metrics)
    )

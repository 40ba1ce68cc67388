"""Test that every job handles empty tables and fixed-size reports still return all their rows."""

import pytest

from chartloom.catalog import jobs
from chartloom.schemas import (
    ANALYTE_LIMITS,
    ENCOUNTER_REVISIONS,
    OBSERVATION_FEED,
    RECORD_TABLES,
)
from tests.support import rows, prefetch_job_results, write_archive, write_table

# Reports that return rows for empty input, as (row count, trailing values of each row).
FIXED_SIZE_REPORTS = {
    "approx_cardinality_profile": (52, (0, 0, 0)),
    "approx_encounter_median": (1, (0, None, None)),
    "bucket_records": (2, (0, 0, 0)),
    "cardinality_profile": (9, ()),
    "clinical_summary": (11, ()),
    "cohort_attrition": (5, (0, 0)),
    "column_footprint": (52, (0, 0)),
    "compact_observations": (10, (0, 0, None, None)),
    "duplicate_key_audit": (5, (0, 0, 0, 0, 0)),
    "export_clinical_summary": (11, ()),
    "export_header_check": (52, ("ok", True)),
    "full_analysis_run": (1, (0, 0, 0, 0, 0, 0, 0, None, None, 0, 0)),
    "headline_metrics": (1, (None, None, 0)),
    "infer_export_schemas": (52, (0, 0, "text")),
    "join_audit": (3, (0, 0, 0, 0, 0, None)),
    "lifespan_audit": (1, (0, 0, 0, 0, 0, 0)),
    "load_exports_inferred": (52, ("text", 0, 0, 0, None, None, None, None)),
    "plausibility_summary": (4, (0, 0, None)),
    "prefix_cohort": (1, (0, 0)),
    "quality_audit": (54, (0, 0, None)),
    "raw_export_audit": (57, (0, 0, None)),
    "recommend_column_types": (52, ()),
    "stored_size_comparison": (4, (False,)),
    "typed_size_savings": (4, (0, 0, None, None)),
    "vitals_correlation": (15, (0, None)),
}


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in (
        *RECORD_TABLES,
        OBSERVATION_FEED,
        ENCOUNTER_REVISIONS,
        ANALYTE_LIMITS,
    ):
        write_table(data_dir, table, [])
    for table in RECORD_TABLES:
        write_archive(data_dir, table, {1: [",".join(table.headers().values())]})
    yield from prefetch_job_results(request, spark, str(data_dir))


@pytest.mark.parametrize("name", jobs())
def test_job_on_empty_tables(empty_results, name):
    n_rows, expected_suffix = FIXED_SIZE_REPORTS.get(name, (0, ()))
    actual = rows(empty_results[name].result())
    assert [row[len(row) - len(expected_suffix) :] for row in actual] == [
        expected_suffix
    ] * n_rows

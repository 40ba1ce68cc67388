"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from chartloom.catalog import jobs
from chartloom.plans.revisions import latest_revisions
from chartloom.schemas import ENCOUNTER_REVISIONS
from chartloom.sources.folder import read_table
from tests.support import executed_plan


def scanned_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


@pytest.mark.parametrize(
    ("name", "columns", "n_shuffles"),
    [
        ("vital_sign_readings", "patient observed_at code value_text", 0),
        ("non_numeric_by_code", "code value_text", 1),
        ("encounters_per_patient", "id patient", 1),
        ("systolic_cohort_members", "patient observed_at code", 1),
        ("top_codes", "code description", 1),
        ("vitals_carried_forward", "patient observed_at code value_text", 2),
        ("latest_readings", "patient observed_at code value_text", 2),
        ("describe_analytes", "code value_text", 5),
    ],
)
def test_plan_has_one_column_pruned_scan_and_expected_shuffles(
    spark, small_tables, name, columns, n_shuffles
):
    plan = executed_plan(jobs()[name](spark, small_tables))
    assert scanned_columns(plan) == [set(columns.split())]
    assert len(re.findall(r"- Exchange ", plan)) == n_shuffles


@pytest.mark.parametrize(
    ("name", "n_tables"),
    [
        ("systolic_by_demographics", 2),
        ("patient_summary", 3),
        ("cohort_attrition", 3),
        ("column_footprint", 3),
        ("code_unit_conflicts", 1),
    ],
)
def test_each_table_is_scanned_once(spark, small_tables, name, n_tables):
    assert (
        len(scanned_columns(executed_plan(jobs()[name](spark, small_tables))))
        == n_tables
    )


def test_code_filter_is_pushed_down_to_scan(spark, small_tables):
    plan = executed_plan(jobs()["systolic_cohort_members"](spark, small_tables))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(code,8480-6\)", plan)


def test_window_group_limit_is_applied_before_shuffle(spark, small_tables):
    revisions = read_table(spark, small_tables, ENCOUNTER_REVISIONS)
    for ranked_df in (
        jobs()["latest_readings"](spark, small_tables),
        latest_revisions(revisions),
    ):
        assert re.search(r"WindowGroupLimit .*Partial", executed_plan(ranked_df))


@pytest.mark.parametrize(
    "name", ["headline_metrics", "export_clinical_summary", "join_audit"]
)
def test_reports_need_no_python_worker_and_no_cross_join(spark, small_tables, name):
    plan = executed_plan(jobs()[name](spark, small_tables))
    assert not re.search("Python|Cartesian|NestedLoop", plan)

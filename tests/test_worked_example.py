"""End-to-end tests on a small synthetic export with hand-calculated expected results."""

import logging
from pathlib import Path

import pytest

from chartloom import cli
from chartloom.catalog import jobs
from chartloom.operators.joins import DuplicateKeyError
from chartloom.plans import full_run
from chartloom.plans.exports import (
    headline_metrics,
    non_numeric_examples,
    prefix_cohort,
)
from chartloom.plans.linkage import join_key_violations
from chartloom.schemas import RECORD_TABLES
from chartloom.session import overridden
from chartloom.sources.records import SKIP_REJECTED, RejectedRecordsError
from chartloom.sources.store import JobOutputs
from tests.support import assert_rows, at, day, write_csv_file

PATIENTS_CSV = """\
Id,BIRTHDATE,DEATHDATE,ETHNICITY,GENDER
p1,1980-05-01,,nonhispanic,F
p2,1950-01-01,2020-03-10,nonhispanic,M
p3,2019-06-15,,hispanic,F
p4,1990-01-01,,,M
p5,2000-01-01,,nonhispanic,F
p6,2000-02-30,,nonhispanic,F
"""
ENCOUNTERS_CSV = """\
Id,START,PATIENT
e1,2020-01-01T08:00:00Z,p1
e2,2020-01-02T01:00:00Z,p1
e3,2020-03-10T00:00:00Z,p2
e4,2020-03-10T15:00:00Z,p2
e5,2020-03-11T02:00:00Z,p2
e6,2019-06-14T23:59:59Z,p3
e7,2021-01-01T12:00:00Z,p4
"""
OBSERVATIONS_CSV = """\
DATE,PATIENT,ENCOUNTER,CODE,DESCRIPTION,VALUE
2020-01-01T08:00:00Z,p1,e1,8480-6,Systolic,30
2020-01-01T08:30:00Z,p1,e1,8480-6,Systolic,130
2020-01-02T01:00:00Z,p1,e2,8480-6,Systolic,40
2020-01-02T01:00:00Z,p1,e2,8462-4,Diastolic,19
2020-03-10T00:00:00Z,p2,e3,8480-6,Systolic,301
2020-03-10T15:00:00Z,p2,e4,8480-6,Systolic,Refused
2020-03-11T02:00:00Z,p2,e5,8480-6,Systolic,
2019-06-14T23:59:59Z,p3,e6,8867-4,Heart rate,250
2021-01-01T12:00:00Z,p4,,ASKED,"Item ""A"", free text",1d
2021-01-01T12:00:00Z,p4,e99,ASKED,"Item ""A"", free text",None
"""
EXPECTED_SUMMARY = (5, 7, 10, 1, 1, 2, 0, 1.75, 1.5, 2, 4)


def write_export(directory: Path, extra_patient_rows: str = "") -> str:
    csv_texts = PATIENTS_CSV + extra_patient_rows, ENCOUNTERS_CSV, OBSERVATIONS_CSV
    for table, csv_text in zip(RECORD_TABLES, csv_texts):
        write_csv_file(directory / f"{table.name}.csv", table, csv_text.splitlines())
    return str(directory)


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("export"))


@pytest.fixture(scope="module")
def reports(spark, export_dir, tmp_path_factory) -> JobOutputs:
    """Return the outputs of a full run that failed partway through and was then resumed."""
    output_dir = str(tmp_path_factory.mktemp("reports"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(full_run, "plausibility_report", lambda daily_vitals_df: 1 / 0)
        full_run.full_analysis_run(spark, export_dir, output_dir)
    full_run.full_analysis_run(spark, export_dir, output_dir)
    return JobOutputs(spark, output_dir)


def test_headline_metrics(spark, export_dir):
    assert_rows(headline_metrics(spark, export_dir), [(1.75, 1.5, 2)])


def test_prefix_cohort_applies_row_limit_before_code_filter(spark, export_dir):
    assert_rows(prefix_cohort(spark, export_dir, n_records=6), [(6, 1)])


def test_cohort_criteria_accept_custom_code(spark, export_dir):
    criteria = {"code": "ASKED", "min_rows": 2}
    assert_rows(headline_metrics(spark, export_dir, **criteria), [(1.75, 1.5, 1)])
    assert_rows(prefix_cohort(spark, export_dir, n_records=9, **criteria), [(9, 0)])
    members_df = jobs()["systolic_cohort_members"](spark, export_dir, **criteria)
    assert_rows(members_df.select("patient", "n_rows"), [("p4", 2)])


def test_cli_accepts_plausibility_limits(spark, export_dir, tmp_path):
    limits = '{"8480-6": [41, 301], "absent.code": [0, 1]}'
    argv = [
        "plausibility_summary",
        export_dir,
        "--limits",
        limits,
        "--save",
        str(tmp_path),
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    summary_df = JobOutputs(spark, str(tmp_path)).read("plausibility_summary")
    assert_rows(summary_df, [("8480-6", 3, 1, 100 / 3), ("absent.code", 0, 0, None)])


def test_malformed_record_fails_typed_audit_but_is_counted_in_raw_audit(
    spark, tmp_path
):
    export_path = write_export(tmp_path / "export", "p3,1900-01-01,,,\n")
    with pytest.raises(
        RejectedRecordsError, match="1 records of patients .* BIRTHDATE is not"
    ):
        jobs()["quality_audit"](spark, export_path)

    report_df = jobs()["raw_export_audit"](spark, export_path, str(tmp_path)).drop(
        "table_name"
    )
    assert_rows(
        report_df.filter(
            "check_name <> 'missing' OR column_name IN ('ETHNICITY', 'BIRTHDATE')"
        ),
        [
            ("missing", "ETHNICITY", 7, 2, 28.57),
            ("missing", "BIRTHDATE", 7, 0, 0.0),
            ("duplicate_id", "Id", 7, 1, 14.29),
            ("non_numeric", "VALUE", 10, 3, 30.0),
            ("before_birth", "START", 7, 0, 0.0),
            ("after_death", "START", 7, 2, 28.57),
            ("after_death_day", "START", 7, 1, 14.29),
        ],
    )
    outputs = JobOutputs(spark, str(tmp_path))
    assert_rows(
        outputs.read("raw_encounters_after_death").select("id"), [("e4",), ("e5",)]
    )
    assert outputs.read("raw_non_numeric_examples").count() == 3


def test_loads_single_table_with_inferred_schema(spark, export_dir, tmp_path):
    report_df = jobs()["load_exports_inferred"](
        spark, export_dir, str(tmp_path), table="encounters"
    )
    assert_rows(
        report_df.filter("column_name = 'START'").drop(
            "table_name", "min_number", "max_number"
        ),
        [
            (
                "START",
                "timestamp",
                7,
                0,
                7,
                at("2019-06-14T23:59:59"),
                at("2021-01-01T12:00"),
            )
        ],
    )
    assert [path.name for path in tmp_path.iterdir()] == ["inferred_encounters"]
    loaded_df = JobOutputs(spark, str(tmp_path)).read("inferred_encounters")
    assert ("START", "timestamp") in loaded_df.dtypes


def test_non_numeric_examples_preserve_file_order(spark, export_dir):
    examples_df = non_numeric_examples(spark, export_dir, n_examples=2)
    assert examples_df.select("line_no", "value_text").collect() == [
        (7, "Refused"),
        (10, "1d"),
    ]


def test_resumed_run_writes_every_table_exactly_once(reports):
    assert_rows(reports.read("run_summary"), [EXPECTED_SUMMARY])
    write_counts = [
        len(list(path.rglob("_SUCCESS"))) for path in Path(reports.path).iterdir()
    ]
    assert write_counts == [1] * 16


def test_quality_report(reports):
    audit_df = reports.read("quality_audit").filter(
        "column_name IN ('value_text', 'encounter')"
    )
    assert_rows(
        audit_df.select("check_name", "found_pct"),
        [("missing", 10.0), ("missing", 10.0), ("non_numeric", 30.0)],
    )
    examples_df = reports.read("non_numeric_examples").select("value_text")
    assert_rows(examples_df, [("Refused",), ("1d",), ("None",)])


def test_lifespan_reports_distinguish_death_date_from_later_dates(reports):
    assert_rows(reports.read("lifespan_audit"), [(7, 0, 1, 2, 1, 1)])
    after_death_df = reports.read("encounters_after_death").select("id", "days_after")
    assert_rows(after_death_df, [("e4", 0), ("e5", 1)])


def test_join_report(reports):
    assert_rows(
        reports.read("join_report"),
        [
            ("observations_encounters", 10, 10, 8, 2),
            ("observations_patients", 10, 10, 10, 0),
        ],
    )


def test_systolic_distribution(reports):
    stat_names = [
        "count",
        "mean",
        "stddev",
        "min",
        "q1",
        "median",
        "q3",
        "max",
        "cohort",
    ]
    expected_values = [4.0, 125.25, 125.5, 30.0, 37.5, 85.0, 172.75, 301.0, 2.0]
    systolic_df = reports.read("clinical_summary").filter("topic = 'systolic'")
    assert_rows(systolic_df.select("item", "amount"), zip(stat_names, expected_values))


def test_daily_vitals_and_derived_reports(reports):
    assert_rows(
        reports.read("daily_vitals").select(
            "patient", "obs_day", "systolic_bp", "systolic_flag"
        ),
        [
            ("p1", day("2020-01-01"), 80.0, False),
            ("p1", day("2020-01-02"), 40.0, False),
            ("p2", day("2020-03-10"), 301.0, True),
            ("p3", day("2019-06-14"), None, False),
        ],
    )
    assert_rows(reports.read("repeat_report"), [(2, 2)])
    assert_rows(
        reports.read("plausibility_report"),
        [
            ("8480-6", 3, 1, 100 / 3),
            ("8462-4", 1, 1, 100.0),
            ("8867-4", 1, 0, 0.0),
            ("9279-1", 0, 0, None),
        ],
    )


def test_code_stats_include_codes_without_numeric_values(reports):
    stats_df = reports.read("code_stats").filter("code IN ('8480-6', 'ASKED')")
    assert_rows(stats_df, [("8480-6", 4, 501.0, 125.25), ("ASKED", 0, 0.0, None)])


def test_duplicate_id_fails_run_until_export_is_corrected(spark, tmp_path):
    export = tmp_path / "export"
    output = str(tmp_path / "reports")
    with pytest.raises(DuplicateKeyError, match="'p5'"):
        full_run.full_analysis_run(spark, write_export(export, "p5,,,,\n"), output)
    assert_rows(
        full_run.full_analysis_run(spark, write_export(export), output),
        [EXPECTED_SUMMARY],
    )


@pytest.mark.parametrize(
    "name",
    [
        "denormalize_observations",
        "encounters_after_death",
        "encounters_with_patients",
        "flag_observations",
        "join_audit",
        "lifespan_audit",
        "patient_summary",
        "systolic_by_demographics",
    ],
)
def test_joins_reject_unreferenced_duplicate_patient_id(spark, tmp_path, name):
    raises_ctx = pytest.raises(
        DuplicateKeyError, match="id repeats in patients, for example: 'p5'"
    )
    with overridden(spark, {SKIP_REJECTED: True}), raises_ctx:
        jobs()[name](spark, write_export(tmp_path, "p5,,,,\n"))


def test_revisions_join_logs_duplicate_key_and_raises_in_strict_mode(
    spark, odd_tables, caplog
):
    with caplog.at_level(logging.WARNING):
        join_key_violations(spark, odd_tables)
    assert (
        "refused: id repeats in encounter_revisions, for example: 'e0'" in caplog.text
    )
    with pytest.raises(DuplicateKeyError):
        join_key_violations(spark, odd_tables, strict=True)


def test_cli_passes_options_and_saves_result(spark, export_dir, tmp_path, capsys):
    argv = ["top_codes", export_dir, "--k", "1", "--save", str(tmp_path)]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert "8480-6" in capsys.readouterr().out
    assert_rows(
        JobOutputs(spark, str(tmp_path)).read("top_codes"), [("8480-6", "Systolic", 6)]
    )

"""Test tie-breaking, null handling and boundaries on synthetic rows with hand-computed results."""

import math
from decimal import Decimal

import pytest

from chartloom.catalog import jobs
from chartloom.schemas import ANALYTE_LIMITS, ENCOUNTER_REVISIONS, RECORD_TABLES
from chartloom.sources.store import JobOutputs
from tests.support import (
    assert_rows,
    at,
    day,
    pad_missing_columns,
    write_archive,
    write_table,
)

BP, PULSE = "8480-6", "8867-4"
OBSERVATION_COLUMNS = "patient observed_at code value_text"
JAN_1, JAN_2, JAN_3, JAN_4 = (at(f"2020-01-0{n}") for n in range(1, 5))
LATE_JAN_1 = at("2020-01-01T23:59:59.999999")


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture
def run(spark, tmp_path, far_from_utc):
    def write_and_run(job_name: str, **tables: list[dict]):
        for schema in (*RECORD_TABLES, ENCOUNTER_REVISIONS, ANALYTE_LIMITS):
            write_table(tmp_path, schema, tables.pop(schema.name, []))
        return jobs()[job_name](spark, str(tmp_path), **tables)

    return write_and_run


def test_top_codes_by_encounter_class(run):
    pairs = [("z", "b"), ("z", "b"), ("z", "a"), ("z", None), (None, "a")]
    pairs += [(code, "x") for code in "Babcdefgh"]
    other_rows = [
        ("e2", "z", "b"),
        ("e2", "z", "a"),
        ("e3", "z", "a"),
        ("gone", "z", "a"),
    ]
    result = run(
        "top_codes_by_encounter_class",
        encounters=table(
            "id encounterclass", ("e1", "ward"), ("e2", "Ward"), ("e3", None)
        ),
        observations=table(
            "encounter code description", *[("e1", *p) for p in pairs], *other_rows
        ),
    )
    ward_rows = [
        ("ward", rank, code, "x", 1) for rank, code in enumerate("Babcdefgh", start=2)
    ]
    capitalized_ward_rows = [("Ward", 1, "z", "a", 1), ("Ward", 2, "z", "b", 1)]
    assert_rows(result, [("ward", 1, "z", "b", 2), *ward_rows, *capitalized_ward_rows])


def test_code_unit_conflicts(run):
    weights = [
        ("kg", "1"),
        ("kg", "2"),
        ("KG", "5"),
        ("KG", "5"),
        ("lb", "NA"),
        (None, "9"),
    ]
    non_conflicting = [
        ("h", "cm", "1"),
        ("h", "m", "tall"),
        (None, "a", "1"),
        (None, "b", "1"),
    ]
    rows = table(
        "code units value_text",
        *[("w", *weight) for weight in weights],
        *non_conflicting,
    )
    result = run("code_unit_conflicts", observations=rows)
    assert_rows(result, [("w", "KG", 2, 5.0, True), ("w", "kg", 2, 1.5, False)])


def test_answer_distribution(run):
    answers = [
        ("p", "No"),
        ("p", "No"),
        (None, "no"),
        ("q", ""),
        ("q", " 1 "),
        ("q", None),
    ]
    rows = table(
        "code patient value_text", *[("c", *a) for a in answers], (None, "p", "No")
    )
    assert_rows(
        run("answer_distribution", observations=rows),
        [("c", "No", 2, 1, 50.0), ("c", "no", 1, 0, 25.0), ("c", "", 1, 1, 25.0)],
    )


def test_latest_readings(run):
    values = [
        (JAN_1, "9"),
        (JAN_2, "7"),
        (JAN_3, "1"),
        (JAN_3, "1"),
        (JAN_3, "4"),
        (JAN_4, "NA"),
    ]
    other_rows = [
        ("q", JAN_1, "c", "5"),
        ("q", None, "c", "6"),
        (None, JAN_1, "c", "5"),
    ]
    rows = table(
        OBSERVATION_COLUMNS,
        *[("p", ts, "c", value) for ts, value in values],
        *other_rows,
    )
    assert_rows(
        run("latest_readings", observations=rows),
        [("p", "c", JAN_3, 2.0, JAN_2, 7.0), ("q", "c", JAN_1, 5.0, None, None)],
    )


def test_duplicate_key_audit(run):
    null_keys = [
        (None, None, None, "1"),
        (None, None, None, "1"),
        (None, None, None, "1.0"),
    ]
    result = run(
        "duplicate_key_audit",
        patients=table("id", ("p",), ("P",)),
        encounter_revisions=table("id", ("e",), ("e",), ("e",), ("f",)),
        observations=table(
            OBSERVATION_COLUMNS,
            *null_keys,
            ("x", None, None, "1"),
            (None, None, "x", "1"),
        ),
    )
    assert_rows(
        result,
        [
            ("patient_id", 2, 2, 0, 0, 1),
            ("encounter_id", 0, 0, 0, 0, 0),
            ("revised_encounter_id", 4, 2, 1, 2, 3),
            ("reading", 5, 3, 1, 2, 3),
            ("whole_observation", 5, 4, 1, 1, 2),
        ],
    )


def test_non_numeric_by_code(run):
    values = [" +1. ", ".5e1", "", "NaN", "1e999", "1d", "\t1", None]
    rows = table(
        "code value_text", *[("c", value) for value in values], ("d", None), (None, "x")
    )
    result = run("non_numeric_by_code", observations=rows)
    assert_rows(result, [("c", 8, 1, 2, 5, 62.5), ("d", 1, 1, 0, 0, 0.0)])


def test_monthly_quality_trend(run):
    result = run(
        "monthly_quality_trend",
        patients=table(
            "id birthdate deathdate", ("p", day("2020-01-02"), day("2020-01-31"))
        ),
        encounters=table("id", ("e",)),
        observations=table(
            "patient encounter observed_at value_text units",
            ("p", "e", LATE_JAN_1, "1", "kg"),
            ("p", None, JAN_2, None, "kg"),
            ("p", "gone", at("2020-01-31T23:59:59"), "NA", None),
            ("p", "e", at("2020-02-01"), "1", "kg"),
            ("gone", "e", at("2020-02-01"), "", "kg"),
            (None, "e", at("2020-02-01"), "1", ""),
            (None, None, None, None, None),
        ),
    )
    assert_rows(
        result,
        [
            (day("2020-01-01"), 3, 1, 1, 1, 2, 0, 1),
            (day("2020-02-01"), 3, 0, 1, 0, 0, 2, 1),
        ],
    )


def test_cohort_size_by_code(run):
    timestamps = {
        "p": [JAN_1, JAN_2, JAN_3],
        "q": [JAN_1, LATE_JAN_1, JAN_2, None],
        "r": [JAN_1, JAN_2],
    }
    rows = [
        (patient, ts, "c", None) for patient in timestamps for ts in timestamps[patient]
    ]
    rows += [(None, ts, "c", "1") for ts in timestamps["p"]] + [("p", None, "d", "1")]
    result = run("cohort_size_by_code", observations=table(OBSERVATION_COLUMNS, *rows))
    assert_rows(result, [("c", 9, 3, 2, 1), ("d", 1, 1, 0, 0)])


def test_cohort_attrition(run):
    boundary_readings = [
        (JAN_1, "30"),
        (LATE_JAN_1, "50"),
        (JAN_2, "300"),
        (JAN_3, "120"),
    ]
    readings = {
        "no_visit": boundary_readings,
        "two_rows": boundary_readings[:2],
        "two_days": [(JAN_1, "120"), (JAN_2, "120"), (JAN_3, "301"), (None, "120")],
        "posthumous": boundary_readings,
        "kept": boundary_readings,
    }
    encounters = [
        ("two_rows", JAN_1),
        ("two_days", None),
        ("posthumous", JAN_2),
        ("kept", LATE_JAN_1),
    ]
    result = run(
        "cohort_attrition",
        patients=table(
            "id deathdate", *[(patient, day("2020-01-01")) for patient in readings]
        ),
        encounters=table(
            "id patient start_at",
            *[(encounter[0], *encounter) for encounter in encounters],
        ),
        observations=table(
            OBSERVATION_COLUMNS,
            *[(p, t, BP, v) for p in readings for t, v in readings[p]],
        ),
    )
    assert_rows(result, [(1, 5, 0), (2, 4, 1), (3, 3, 1), (4, 2, 1), (5, 1, 1)])


def test_encounter_use_and_cost(run):
    costs = [("p", Decimal("0.10")), ("p", Decimal("0.20")), ("q", Decimal("-0.05"))]
    rows = [
        (patient, JAN_1, "ward", cost) for patient, cost in [*costs, (None, Decimal(9))]
    ]
    rows += [("p", at("2019-12-31T23:59:59"), "ward", None), ("p", None, "ward", None)]
    rows += [("p", JAN_1, None, None)]
    columns = "id patient start_at encounterclass total_claim_cost"
    encounters = table(columns, *[(str(i), *row) for i, row in enumerate(rows)])
    assert_rows(
        run("encounter_use_and_cost", encounters=encounters),
        [
            (2019, "ward", 1, 1, 1.0, 1.0, 0, 0),
            (2020, "ward", 3, 2, 1.5, 1.5, Decimal("0.25"), 0),
        ],
    )


def test_observation_link_audit(run):
    result = run(
        "observation_link_audit",
        encounters=table(
            "id patient start_at stop_at",
            ("e", "p", JAN_2, JAN_3),
            ("open", None, JAN_2, None),
        ),
        observations=table(
            "encounter patient observed_at",
            *[("e", "p", ts) for ts in (LATE_JAN_1, JAN_2, JAN_3, JAN_4, None)],
            *[
                ("e", "q", JAN_1),
                ("e", None, JAN_2),
                ("open", "q", JAN_1),
                ("open", "q", JAN_4),
            ],
            *[("E", "p", JAN_2), (None, None, None)],
        ),
    )
    assert_rows(
        result,
        [
            ("null_encounter", 1, 0),
            ("unknown_encounter", 1, 1),
            ("other_patient", 1, 1),
            ("before_start", 2, 2),
            ("after_stop", 1, 1),
            ("incomplete", 3, 2),
            ("ok", 2, 1),
        ],
    )


def test_patient_summary(run):
    encounters = [
        ("1", "p", JAN_2, Decimal("1.50")),
        ("2", "p", None, None),
        ("3", "p", JAN_1, None),
    ]
    values = [(BP, "100"), (BP, "130"), (BP, "NA"), (PULSE, "60"), (None, "1")]
    other_rows = [("q", BP, None), ("q", BP, None), ("gone", BP, "1"), (None, BP, "1")]
    result = run(
        "patient_summary",
        patients=table(
            "id ethnicity gender", ("p", " x", "F"), ("q", None, None), ("r", "y", "M")
        ),
        encounters=table(
            "id patient start_at total_claim_cost", *encounters, ("4", None, None, None)
        ),
        observations=table(
            "patient code value_text", *[("p", *pair) for pair in values], *other_rows
        ),
    )
    assert_rows(
        result,
        [
            ("p", " x", "F", 3, JAN_1, JAN_2, Decimal("1.50"), 5, 2, 3, 115.0, True),
            ("q", None, None, 0, None, None, 0, 2, 1, 2, None, False),
            ("r", "y", "M", 0, None, None, 0, 0, 0, 0, None, False),
        ],
    )


def test_systolic_by_demographics(run):
    eve = at("2010-02-28T23:59:59")
    birthday = at("2010-03-01")
    patients = [("leap", day("2000-02-29"), "F"), ("q", day("1995-01-01"), "F")]
    values = [
        ("leap", eve, "90"),
        ("leap", birthday, "100"),
        ("leap", at("2000-02-28"), "1"),
    ]
    values += [("q", birthday, value) for value in ("110", "120", "400", "NA")]
    result = run(
        "systolic_by_demographics",
        patients=table(
            "id birthdate gender ethnicity",
            *[
                (*patient, "x")
                for patient in [*patients, ("r", day("1995-01-01"), None)]
            ],
        ),
        observations=table(
            OBSERVATION_COLUMNS,
            *[(p, t, BP, v) for p, t, v in [*values, ("r", eve, "1")]],
        ),
    )
    assert_rows(
        result,
        [
            ("x", "F", 0, 1, 1, 90.0, 90.0, 90.0),
            ("x", "F", 10, 2, 4, 182.5, 115.0, 155.0),
        ],
    )


def test_systolic_trend(run):
    readings = [
        (JAN_1, "30"),
        (LATE_JAN_1, "50"),
        (JAN_2, "42"),
        (JAN_3, "44"),
        (JAN_4, "301"),
    ]
    rows = [("p", ts, BP, value) for ts, value in readings]
    rows += [("q", ts, BP, value) for ts, value in [*readings[2:], (None, "99")]]
    result = run("systolic_trend", observations=table(OBSERVATION_COLUMNS, *rows))
    assert_rows(result, [("p", 3, day("2020-01-01"), day("2020-01-03"), 730.5)])


def test_outliers_hidden_by_daily_mean(run):
    values_by_day = {
        JAN_1: ["39", "41", "NA"],
        JAN_2: ["40", "300"],
        JAN_3: ["38", "41"],
        None: ["1", "99"],
    }
    rows = [("p", ts, BP, value) for ts in values_by_day for value in values_by_day[ts]]
    rows += [("p", JAN_1, PULSE, value) for value in ("251", "251", "98")]
    assert_rows(
        run(
            "outliers_hidden_by_daily_mean",
            observations=table(OBSERVATION_COLUMNS, *rows),
        ),
        [
            ("p", day("2020-01-01"), BP, 2, 1, 40.0),
            ("p", day("2020-01-01"), PULSE, 3, 2, 200.0),
        ],
    )


def test_vitals_carried_forward(run):
    values = [
        (JAN_1, BP, "100"),
        (LATE_JAN_1, BP, "999"),
        (JAN_2, BP, "NA"),
        (JAN_3, PULSE, "60"),
    ]
    values += [(at("2024-01-01"), BP, "120")]
    rows = table(
        OBSERVATION_COLUMNS,
        *[("p", *value) for value in values],
        ("q", JAN_4, PULSE, "70"),
    )
    result = run("vitals_carried_forward", observations=rows)
    assert_rows(
        result.select(
            "patient", "obs_day", "systolic_bp", "heart_rate", "bmi", "n_carried"
        ),
        [
            ("p", day("2020-01-01"), 549.5, None, None, 0),
            ("p", day("2020-01-03"), 549.5, 60.0, None, 1),
            ("p", day("2024-01-01"), 120.0, 60.0, None, 1),
            ("q", day("2020-01-04"), None, 70.0, None, 0),
        ],
    )


@pytest.mark.parametrize(
    ("values", "repeats", "totals"),
    [
        ([], [], (0, 0)),
        ([(JAN_1, "1"), (JAN_2, "1"), (None, "1"), (None, "1")], [], (0, 1)),
        ([(JAN_1, "9"), (JAN_1, "10"), (LATE_JAN_1, None)], [(3, 9.0, 10.0)], (1, 3)),
        ([(JAN_1, "NA"), (JAN_1, "NA"), (JAN_2, "1")], [(2, None, None)], (1, 2)),
    ],
)
def test_repeated_measurements(spark, run, tmp_path, values, repeats, totals):
    rows = table(
        OBSERVATION_COLUMNS,
        *[("p", t, code, v) for t, v in values for code in (BP, "other")],
    )
    result = run("repeated_measurements", observations=rows, output_dir=str(tmp_path))
    assert_rows(result, [("p", day("2020-01-01"), BP, *repeat) for repeat in repeats])
    assert_rows(JobOutputs(spark, str(tmp_path)).read("repeat_totals"), [totals])


def test_column_footprint(run):
    rows = table(OBSERVATION_COLUMNS, ("é", JAN_1, "", None), ("é", None, None, None))
    result = run("column_footprint", patients=table("id", ("abc",)), observations=rows)
    assert_rows(
        result.filter(
            "column_name IN ('patient', 'observed_at', 'birthdate', 'lat', 'income')"
        ),
        [
            ("patients", "birthdate", "date", 1, 28, 4, 131),
            ("patients", "lat", "double", 1, 28, 8, 131),
            ("patients", "income", "int", 1, 28, 4, 131),
            ("encounters", "patient", "string", 0, 15, 0, 0),
            ("observations", "patient", "string", 2, 9, 12, 84),
            ("observations", "observed_at", "timestamp", 2, 9, 16, 84),
        ],
    )


def test_typed_size_savings(run):
    # As text, each row needs 9 offsets, a 20-byte timestamp and a 44-byte patient ID. Typed, it needs an
    # 8-byte timestamp, 1 offset and 7 dictionary codes. The single dictionary entry adds 48 bytes.
    rows = table("patient observed_at", *[("p" * 44, JAN_1)] * 10)
    assert_rows(
        run("typed_size_savings", observations=rows),
        [
            ("patients", 0, 0, None, None),
            ("encounters", 0, 0, None, None),
            ("observations", 1000, 238, 76.2, True),
            ("total", 1000, 238, 76.2, True),
        ],
    )


def test_care_episodes(run):
    intervals = [
        (JAN_1, JAN_2),
        (LATE_JAN_1, LATE_JAN_1),
        (JAN_2, JAN_3),
        (JAN_4, JAN_1),
    ]
    rows = [
        ("p", *interval, Decimal("1.25")) for interval in [*intervals, (None, JAN_4)]
    ]
    rows += [
        ("q", JAN_1, None, None),
        ("q", JAN_1, None, None),
        (None, JAN_1, JAN_4, None),
    ]
    columns = "id patient start_at stop_at total_claim_cost"
    encounters = table(columns, *[(str(i), *row) for i, row in enumerate(rows)])
    assert_rows(
        run("care_episodes", encounters=encounters),
        [
            ("p", 1, JAN_1, JAN_3, 3, Decimal("3.75"), 1),
            ("p", 2, JAN_4, JAN_4, 1, Decimal("1.25"), None),
            ("q", 1, JAN_1, JAN_1, 2, 0, None),
        ],
    )


def test_flag_observations(spark, run, tmp_path):
    result = run(
        "flag_observations",
        patients=table("id deathdate", ("p", day("2020-01-01"))),
        encounters=table("id patient", ("e", "p")),
        analyte_limits=table("code low_limit high_limit", ("c", 5, math.nan)),
        observations=table(
            f"{OBSERVATION_COLUMNS} encounter units",
            *[("p", LATE_JAN_1, "c", "5", "e", "kg")] * 2,
            *[("p", JAN_2, "c", "4", None, "lb"), ("q", None, "c", "NA", "e", "lb")],
            (None, None, None, None, "e", None),
        ),
        output_dir=str(tmp_path),
    )
    flags = result.columns[10:]
    assert_rows(
        [
            (row.value_num, *(flag for flag in flags if row[flag]))
            for row in result.collect()
        ],
        [
            (5.0,),
            (5.0, "is_copy"),
            (4.0, "no_encounter", "outside_life", "implausible", "unusual_units"),
            (None, "no_patient", "other_patient", "unusual_units"),
            (None, "no_patient"),
        ],
    )
    report_df = JobOutputs(spark, str(tmp_path)).read("flag_report")
    assert_rows(
        report_df,
        [(flag, n, 20.0 * n) for flag, n in zip(flags, [1, 1, 2, 1, 1, 1, 2])],
    )


def test_analyte_rule_study(spark, run, tmp_path):
    values = [
        (JAN_1, "0.1"),
        (JAN_1, "0.7"),
        (JAN_2, "0.3"),
        (JAN_3, "8.9"),
        (None, "5"),
    ]
    rows = [("p", ts, "c", value) for ts, value in values]
    result = run(
        "analyte_rule_study",
        analyte_limits=table(
            "code low_limit high_limit", ("c", 0.4, 8), ("unused", None, None)
        ),
        observations=table(
            OBSERVATION_COLUMNS, *rows, ("q", JAN_1, "c", "NA"), (None, JAN_1, "c", "1")
        ),
        output_dir=str(tmp_path),
    )
    assert_rows(
        result,
        [
            ("c", 1, 3, 1, 1, 200 / 3, 2.5, 0.4),
            ("unused", 0, 0, 0, 0, None, None, None),
        ],
    )
    outputs = JobOutputs(spark, str(tmp_path))
    assert_rows(outputs.read("rule_cohort_members"), [("c", "p", 5)])
    implausible_df = outputs.read("implausible_days").select("daily_mean", "side")
    assert_rows(implausible_df, [(0.3, "low"), (8.9, "high")])


def test_compare_site_export(spark, run, tmp_path):
    export_lines = [
        "CODE,VALUE",
        "c,2.0",
        "c,5",
        "c,yes",
        "new,1",
        "rejected,1,surplus",
    ]
    write_archive(
        tmp_path,
        RECORD_TABLES[2],
        {1: pad_missing_columns(RECORD_TABLES[2], export_lines)},
    )
    stored_rows = [
        ("c", value) for value in ("1", "2", "3", "4", "yes", "no", "no", "no", None)
    ]
    result = run(
        "compare_site_export",
        observations=table("code value_text", *stored_rows),
        output_dir=str(tmp_path),
    )
    assert_rows(
        result, [("c", 9, 3, 2.5, 3.5, 0.5, 0.75), ("new", 0, 1, None, 1.0, None, None)]
    )
    assert_rows(JobOutputs(spark, str(tmp_path)).read("site_export_records"), [(4, 1)])

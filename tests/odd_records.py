"""Generate a small version of every table, filled mostly with edge cases.

All names, document numbers and corrupted values are synthetic.
"""

import csv
import datetime
import io
import math
import random
from decimal import Decimal
from pathlib import Path

from chartloom.clinical import VITAL_SIGNS
from chartloom.schemas import (
    ANALYTE_LIMITS,
    DATE,
    ENCOUNTER_REVISIONS,
    ENCOUNTERS,
    TIMESTAMP,
    OBSERVATION_FEED,
    OBSERVATIONS,
    PATIENTS,
    TEXT,
    Table,
)
from tests.support import at, day, write_archive, write_table

HOT_PATIENT_ID = "p0"
# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
PATIENT_IDS = [*(f"p{n}" for n in range(16)), "P1", "p1 ", "", "～", "\U0001f600"]
ENCOUNTER_IDS = [f"e{n}" for n in range(150)]

DAYS = [
    "1969-12-31",
    "2016-02-28",
    "2016-02-29",
    "2017-02-28",
    "2017-03-01",
    "2019-12-31",
]
DAYS += ["2020-01-01", "2020-01-02", "2022-12-31", "2023-01-01", "2024-06-30"]
TIMES_OF_DAY = [
    "00:00:00",
    "00:00:00.000001",
    "08:00:00",
    "08:30:00",
    "13:00:00",
    "23:59:59.999999",
]
DURATIONS = [
    datetime.timedelta(seconds=s) for s in (-60, 0, 1e-6, 1800, 18000, 86400, 4e7, 3e9)
]

CODES = [sign.code for sign in VITAL_SIGNS]
CODES += ["8480-6"] * 3 + ["8480-6 ", "EASE", "ease", "a.b`c", "patient", "", None]
NUMERIC_STRINGS = [
    "120.0",
    " 120.0 ",
    "+120.0",
    "1200e-1",
    "120.",
    ".5",
    "-0.0",
    "0",
    "-7.25",
    "1E3",
]
NUMERIC_STRINGS += [
    "40",
    "300",
    "39.5",
    "300.5",
    "20",
    "200",
    "5",
    "80",
    "250",
    "140",
    "64",
    "96.5",
]
NON_NUMERIC_STRINGS = [
    "None",
    "NA",
    "NaN",
    "inf",
    "1d",
    "1_000",
    "12,5",
    "1e999",
    "１２",
    "",
    " ",
    ".",
]
NON_NUMERIC_STRINGS += [
    "+",
    "0x10",
    "12\n",
    "\t12",
    "No",
    "no",
    'say "no"',
    "back\\",
    "long " * 5000,
    None,
]
LABELS = ["alpha", "Alpha", "alpha ", "café", "café", 'a, "b"', "", None]
DOCUMENT_IDS = [*(f"d{n}" for n in range(40)), "", "  ", None, None]

INVALID_VALUES = {
    DATE: ["2021-02-30", "2021-13-01", "unknown", "21-01-01", "2021-01-01T00:00:00Z"],
    TIMESTAMP: [
        "2021-02-30T10:00:00Z",
        "2021-01-01T24:00:00Z",
        "2021-01-01T10:00:60",
        "2021-01-01",
    ],
}
INVALID_NUMBERS = ["n/a", "$1.00", "1,000", "-", ".", "NaN", "9" * 400]


class EdgeCaseGenerator:
    """Samples rows from small value pools so ties, duplicates and boundary values are common."""

    def __init__(self, seed: int = 0):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def write(self, data_dir: Path) -> None:
        patients = [self._patient(id_) for id_ in PATIENT_IDS]
        encounters = [self._encounter(id_) for id_ in ENCOUNTER_IDS]
        observations = self._with_copies([self._observation() for _ in range(1500)])
        rows_by_table = {
            PATIENTS: patients,
            ENCOUNTERS: encounters,
            OBSERVATIONS: observations,
        }
        for table, rows in rows_by_table.items():
            write_table(data_dir, table, rows)
            write_archive(data_dir, table, self._csv_files(table, rows))
        feed = self._with_copies([self._delivered() for _ in range(500)])
        write_table(data_dir, OBSERVATION_FEED, feed)
        write_table(
            data_dir,
            ENCOUNTER_REVISIONS,
            self._with_copies(self._revisions(encounters)),
        )
        write_table(data_dir, ANALYTE_LIMITS, self._limits())

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 8)
        return self._random.sample(rows, len(rows))

    def _or_null(self, value):
        return None if self._random.random() < 0.08 else value

    def _instant(self) -> datetime.datetime:
        return at(f"{self._pick(DAYS)}T{self._pick(TIMES_OF_DAY)}")

    def _money(self) -> Decimal | None:
        return self._or_null(
            Decimal(self._pick(["0.00", "10.00", "10.01", "-3.50", "999999.99"]))
        )

    def _some_patient(self) -> str | None:
        if self._random.random() < 0.35:
            return HOT_PATIENT_ID
        ids_by_frequency = [*PATIENT_IDS[2:], "stranger", None]
        return self._random.choices(ids_by_frequency, range(len(ids_by_frequency)))[0]

    def _patient(self, id_: str) -> dict:
        birthdates = [
            "1930-05-05",
            "1950-01-01",
            "1956-02-29",
            "1969-12-31",
            "2016-02-29",
        ]
        return {
            "id": id_,
            "birthdate": self._or_null(day(self._pick(birthdates))),
            "deathdate": day(self._pick(DAYS)) if self._random.random() < 0.4 else None,
            **{
                name: self._pick(DOCUMENT_IDS)
                for name in ("ssn", "drivers", "passport")
            },
            "ethnicity": self._or_null(
                self._pick(["hispanic", "nonhispanic", "Hispanic"])
            ),
            "gender": self._or_null(self._pick(["F", "M"])),
            "birthplace": self._pick(["2020-01-01", "2020-01-01T00:00:00+05:30"]),
            "address": self._pick(LABELS),
            "fips": self._or_null(self._pick([0, -1, 2**31 - 1])),
            "zip": self._pick(["00142", "98003", None]),
            "lat": self._pick([36.5, math.nan, None]),
            "healthcare_expenses": self._money(),
        }

    def _encounter(self, id_: str) -> dict:
        start = self._instant()
        return {
            "id": id_,
            "start_at": self._or_null(start),
            "stop_at": self._or_null(start + self._pick(DURATIONS)),
            "patient": self._some_patient(),
            "encounterclass": self._or_null(self._pick(["wellness", "inpatient"])),
            "code": self._or_null(self._pick([444814009, 2**63 - 1])),
            "description": self._pick(LABELS),
            "total_claim_cost": self._money(),
            "payer_coverage": self._money(),
        }

    def _observation(self) -> dict:
        return {
            "observed_at": self._or_null(self._instant()),
            "patient": self._some_patient(),
            "encounter": self._pick(
                [None, "e0", "gone", *self._random.sample(ENCOUNTER_IDS, 3)]
            ),
            "code": self._pick(CODES),
            "description": self._pick(LABELS),
            "value_text": self._pick(
                NUMERIC_STRINGS if self._random.random() < 0.75 else NON_NUMERIC_STRINGS
            ),
            "units": self._pick(["kg", "KG", None]),
            "value_type": self._pick(["numeric", "text", None]),
        }

    def _delivered(self) -> dict:
        row = self._observation()
        if self._random.random() < 0.3:
            row["patient"] = f"new{self._random.randrange(12)}"
        return {
            "batch_no": self._pick([1, 2, 5, 12]),
            "received_at": self._instant(),
            **row,
        }

    def _revisions(self, encounters: list[dict]) -> list[dict]:
        versions = [
            self._encounter(self._pick(["e0", "e1", "e2", "n1", "n2"]))
            for _ in range(30)
        ]
        versions += [
            {**self._encounter("n3"), "patient": "newcomer"},
            *encounters[10:20],
        ]
        versions += [
            {**row, "total_claim_cost": self._money()} for row in encounters[20:30]
        ]
        revision_ids = self._random.sample(range(1000), len(versions))
        return [
            {
                "revision_id": revision_id,
                "exported_at": at(self._pick(DAYS[-2:])),
                **version,
            }
            for revision_id, version in zip(revision_ids, versions)
        ]

    def _limits(self) -> list[dict]:
        bounds = [
            (40, 300),
            (None, 200),
            (20, None),
            (math.nan, 80),
            (None, None),
            (100, math.nan),
        ]
        rules = {**dict(zip(CODES, bounds)), "EASE": (200, 100), "unused": (1, 2)}
        return [
            dict(zip(ANALYTE_LIMITS.columns, (code, *rule)))
            for code, rule in rules.items()
        ]

    def _field(self, value, data_type) -> str:
        if data_type != TEXT and self._random.random() < 0.02:
            return self._pick(INVALID_VALUES.get(data_type, INVALID_NUMBERS))
        if isinstance(value, datetime.datetime):
            tz = datetime.timezone(
                datetime.timedelta(minutes=self._pick([0, 0, 330, -480]))
            )
            formatted = value.astimezone(tz).isoformat(timespec="seconds")
            return formatted.replace("+00:00", self._pick(["Z", "", "+00:00"]))
        is_missing = value is None or (isinstance(value, float) and math.isnan(value))
        return "" if is_missing else str(value).replace("\n", " ")

    def _csv_files(self, table: Table, rows: list[dict]) -> dict[int, list[str]]:
        files = {}
        for file_index, file_id in enumerate([-4, 7, 30]):
            fields = self._random.sample(table.fields, len(table.fields))
            quoting = csv.QUOTE_ALL if file_index == 1 else csv.QUOTE_MINIMAL
            lines = [csv_line([field.header for field in fields], quoting)]
            for row in rows[file_index::3]:
                cells = [
                    self._field(row.get(field.name), field.data_type)
                    for field in fields
                ]
                variants = [cells, cells[:5], [*cells, "surplus"], [], [" "]]
                lines.append(
                    csv_line(
                        self._random.choices(variants, [60, 1, 1, 1, 1])[0], quoting
                    )
                )
            files[file_id] = lines
        return {**files, 31: files[7][:1]}


def csv_line(cells: list[str], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(cells)
    return buffer.getvalue()

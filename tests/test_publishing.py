"""Tests for merging and exporting records for downstream use. All records are synthetic."""

import gzip
import math
import random
import struct
from decimal import Decimal
from pathlib import Path

import pytest

from chartloom import cli
from chartloom.functions.numbers import format_plain_decimal
from chartloom.plans import people, publishing
from chartloom.plans.patients import duplicate_patient_groups
from chartloom.plans.summary import clinical_summary
from chartloom.schemas import ENCOUNTERS, OBSERVATIONS, RECORD_TABLES
from chartloom.session import overridden
from chartloom.sources import writers
from chartloom.sources.editions import latest_version_path
from chartloom.sources.export import MULTILINE_CSV
from chartloom.sources.folder import read_table
from chartloom.sources.writers import CSV_WRITE_OPTIONS
from tests.support import assert_rows, make_df, write_table

# Maps each input string to its expected CSV-encoded field.
FIELDS = {
    "": "",
    " ": " ",
    "\t padded \\": "\t padded \\",
    "#1": "#1",
    "\x00\ufeff": "\x00\ufeff",
    '"': '""""',
    'a,\\"b': '"a,\\""b"',
    "\r": '"\r"',
    "\n\n": '"\n\n"',
    'one\r\n"two"\rthree\n': '"one\r\n""two""\rthree\n"',
}


def write_records(data_dir: Path, patients=(), encounters=(), observations=()) -> str:
    for table, rows in zip(RECORD_TABLES, (patients, encounters, observations)):
        write_table(data_dir, table, rows)
    return str(data_dir)


def test_csv_export_is_quoted_correctly_and_survives_failed_rerun(
    spark, tmp_path, monkeypatch
):
    rows = [{"id": text, "value_type": text} for text in FIELDS]
    data_dir = write_records(tmp_path, rows, [], rows * 2)
    expected = [("patients", field + "," * 27) for field in FIELDS.values()]
    expected += [("observations", "," * 8 + field) for field in FIELDS.values()] * 2
    assert_rows(publishing.publish_csv_export(spark, data_dir, data_dir), expected)

    monkeypatch.setitem(CSV_WRITE_OPTIONS, "ignoreLeadingWhiteSpace", True)
    with pytest.raises(publishing.RoundTripError, match="patients don't load back"):
        publishing.publish_csv_export(spark, data_dir, data_dir)
    export_dir = latest_version_path(spark, f"{data_dir}/csv_export")
    with overridden(spark, {MULTILINE_CSV: True}):
        loaded_df = read_table(spark, export_dir, OBSERVATIONS).select("value_type")
    assert_rows(loaded_df, [(text or None,) for text in FIELDS] * 2)
    (header_only_file,) = Path(export_dir.removeprefix("file:")).glob(
        "encounters/*.csv"
    )
    assert (
        header_only_file.read_text() == ",".join(ENCOUNTERS.headers().values()) + "\n"
    )


def test_large_table_export_is_split_into_compressed_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "MAX_PLAIN_ROWS", 1000)
    monkeypatch.setattr(writers, "RECORDS_PER_COMPRESSED_FILE", 700)
    data_dir = write_records(
        tmp_path, observations=[{"value_type": text} for text in FIELDS] * 200
    )
    expected = [("observations", "," * 8 + field) for field in FIELDS.values()] * 200

    def publish(**options) -> Path:
        assert_rows(
            publishing.publish_csv_export(spark, data_dir, data_dir, **options),
            expected,
        )
        return Path(
            latest_version_path(spark, f"{data_dir}/csv_export").removeprefix("file:")
        )

    (uncompressed_file,) = publish(compression="none").glob("observations/*.csv")
    export_dir = publish()
    compressed_parts = [
        path.read_bytes() for path in export_dir.glob("observations/*.csv.gz")
    ]
    header = ",".join(OBSERVATIONS.headers().values()).encode()
    assert [gzip.decompress(part).partition(b"\n")[0] for part in compressed_parts] == [
        header
    ] * 3
    assert sum(map(len, compressed_parts)) < uncompressed_file.stat().st_size / 5
    with overridden(spark, {MULTILINE_CSV: True}):
        loaded_df = read_table(spark, str(export_dir), OBSERVATIONS).select(
            "value_type"
        )
    assert_rows(loaded_df, [(text or None,) for text in FIELDS] * 200)


def test_format_plain_decimal_uses_fewest_digits_that_round_trip(spark):
    rng = random.Random(0)
    numbers = [
        0.0,
        -0.0,
        1e-7,
        1e7,
        1e23,
        2e-3,
        2.0**-44,
        5e-324,
        0.1 + 0.2,
        math.inf,
        math.nan,
    ]
    numbers += [round(rng.uniform(-180, 180), rng.randrange(18)) for _ in range(300)]
    numbers += struct.unpack("<300d", rng.randbytes(2400))
    formatted_df = make_df(spark, "x double", zip(numbers)).select(
        "x", format_plain_decimal("x")
    )
    for number, formatted in formatted_df.collect():
        if math.isfinite(number):
            assert repr(float(formatted)) == repr(number)
            assert len(formatted.split(".")[1]) == max(
                -Decimal(repr(number)).as_tuple().exponent, 1
            )
        else:
            assert formatted is None


def test_merges_duplicate_patients_and_remaps_patient_ids(spark, tmp_path, capsys):
    patients = [
        {"id": "c", "passport": "P", "city": "Late", "zip": "3", "gender": "F"},
        {"id": "b", "ssn": "S", "passport": "P", "city": "", "gender": "M"},
        {"id": "a", "ssn": "S"},
        {"id": "d", "drivers": "S", "ssn": " ", "gender": "F"},
    ]
    patient_ids = ["a", "c", "c", "nobody", None]
    records = [
        {"id": f"e{n}", "patient": patient_id}
        for n, patient_id in enumerate(patient_ids)
    ]
    data_dir = write_records(tmp_path, patients, records, records[1:])
    merged_df = people.merge_duplicate_patients(spark, data_dir, data_dir)
    assert_rows(
        merged_df.select(
            "id", "passport", "city", "zip", "gender", *merged_df.columns[-4:]
        ),
        [
            ("a", "P", "", "3", "M", 3, True, 3, 2),
            ("d", None, None, None, "F", 1, False, 0, 0),
        ],
    )

    merged_dir = latest_version_path(spark, f"{data_dir}/merged_records")
    assert_rows(
        spark.read.parquet(f"{merged_dir}/patient_id_map.parquet"), zip("abcd", "aaad")
    )
    remapped_df = read_table(spark, merged_dir, OBSERVATIONS).select("patient")
    assert_rows(remapped_df, zip(["a", "a", "nobody", None]))
    assert_rows(
        duplicate_patient_groups(spark, merged_dir), [("a", "a", 1), ("d", "d", 1)]
    )
    cli_args = ["encounters_per_patient", f"{data_dir}/merged_records"]
    cli.run(spark, cli.build_parser().parse_args(cli_args))
    assert "|a|3|" in capsys.readouterr().out.replace(" ", "")


def test_merge_that_corrupts_records_is_not_published(spark, tmp_path, monkeypatch):
    data_dir = write_records(
        tmp_path, [{"id": "a"}], [], [{"patient": "a", "units": "kg"}]
    )
    monkeypatch.setattr(people, "reassigned", lambda df, _: df.replace("kg", "lb"))
    with pytest.raises(RuntimeError, match="changed the observations"):
        people.merge_duplicate_patients(spark, data_dir, data_dir)
    with pytest.raises(FileNotFoundError):
        latest_version_path(spark, f"{data_dir}/merged_records")


def test_clinical_summary_accepts_custom_code(spark, tmp_path):
    readings = [
        {"patient": "a", "code": "K", "value_text": text} for text in ("1", "3", "high")
    ]
    report = clinical_summary(
        spark, write_records(tmp_path, observations=readings), code="K"
    )
    code_stats = dict(
        report.filter("topic = 'code K'").select("item", "amount").collect()
    )
    assert (code_stats["count"], code_stats["mean"], code_stats["cohort"]) == (2, 2, 1)

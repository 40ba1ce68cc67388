"""Tests for reading CSV files and archives. The malformed records are synthetic."""

import gzip
import logging

import pytest
from pyspark.sql import functions as F

from chartloom.catalog import expected_sql
from chartloom.plans.exports import (
    chunked_code_stats,
    non_numeric_examples,
    prefix_cohort,
)
from chartloom.plans.ingestion import (
    ingest_observations,
    patients_as_inferred,
    rejection_summary,
    replay_quarantine,
)
from chartloom.plans.raw_exports import export_header_check
from chartloom.schemas import ENCOUNTERS, OBSERVATIONS, PATIENTS, RECORD_TABLES
from chartloom.session import overridden
from chartloom.sources import beginnings, text_files
from chartloom.sources.beginnings import (
    iter_archive_prefixes,
    iter_file_prefixes,
    first_records,
)
from chartloom.sources.export import LINE_SCHEMA, CsvExport
from chartloom.sources.folder import (
    LENIENT_TIMES,
    MULTILINE_CSV,
    NULL_TOKENS,
    open_export,
    read_table,
)
from chartloom.sources.inference import infer_column_types, read_with_inferred_schema
from chartloom.sources.loaded import LoadedTable
from chartloom.sources.records import SKIP_REJECTED, RejectedRecordsError
from chartloom.sources.store import JobOutputs
from chartloom.sources.writers import partition_csv_lines, write_csv
from tests.odd_records import csv_line
from tests.support import (
    assert_rows,
    at,
    day,
    executed_plan,
    make_df,
    query,
    track_records_read,
    pad_missing_columns,
    write_archive,
    write_csv_file,
)

COLUMN_HEADERS = {"a": "A", "b": "B"}


def archive(spark, *files: list[str], first_line: int = 1, step: int = 1) -> CsvExport:
    lines = [
        (file_id, first_line + step * index, text)
        for file_id, file_lines in enumerate(files)
        for index, text in enumerate(file_lines)
    ]
    return CsvExport.from_lines(make_df(spark, LINE_SCHEMA, lines))


@pytest.mark.parametrize("few_files", [64, 1])
def test_each_file_is_parsed_with_its_own_header(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr(text_files, "FEW_FILES", few_files)
    (tmp_path / "site 1 [50%]").mkdir()
    (tmp_path / "site 1 [50%]" / "a+b.csv").write_bytes(
        b"\xef\xbb\xbfA,B\r\n1,2\r\n\r\nA,B\r\n"
    )
    (tmp_path / "swapped.csv").write_text('"B","EXTRA","A"\n"4","x","3"\n6')
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"B\n8\n"))
    (tmp_path / "header_only.csv").write_text("A,B\n")
    (tmp_path / "empty.csv").write_text("")
    records = CsvExport.from_files(spark, str(tmp_path)).records(
        COLUMN_HEADERS, required=False
    )
    assert records.sparkSession is spark
    assert_rows(
        records.select("line_no", "a", "b"),
        [(2, "1", "2"), (4, "A", "B"), (2, "3", "4"), (3, None, "6"), (2, None, "8")],
    )


def test_split_file_preserves_line_order_and_has_one_first_line(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "MAX_SPLIT_BYTES", 100)
    texts = [str(number) for number in range(500)]
    for name in ("x", "y"):
        (tmp_path / name).write_text("\n".join(texts))
    files = text_files.TextFiles(spark, str(tmp_path))
    lines = files.ordered_lines()
    assert lines.rdd.getNumPartitions() > 30
    assert [
        row.line_text for row in lines.orderBy("file_id", "line_no").collect()
    ] == texts * 2
    assert_rows(lines.where("line_no = 1").select("line_text"), [("0",), ("0",)])
    assert_rows(
        files.numbered_lines().drop("file_id"), list(enumerate(texts, start=1)) * 2
    )
    assert (
        "line_no"
        not in CsvExport.from_files(spark, str(tmp_path), False).records({}).columns
    )


@pytest.mark.parametrize("n_files", [1, 65])
def test_reported_line_numbers_are_correct_across_splits(
    spark, tmp_path, monkeypatch, n_files
):
    monkeypatch.setattr(text_files, "MAX_SPLIT_BYTES", 4000)
    lines = ["DATE,VALUE", *[",1", ""] * 1500]
    lines[2344] = "yesterday,word"
    write_csv_file(tmp_path / "observations" / "z.csv", OBSERVATIONS, lines)
    for file_index in range(1, n_files):
        write_csv_file(
            tmp_path / "observations" / f"{file_index}.csv", OBSERVATIONS, lines[:1]
        )
    for table in (PATIENTS, ENCOUNTERS):
        write_csv_file(tmp_path / f"{table.name}.csv", table, ["Id"])

    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    assert_rows(non_numeric_examples(spark, data_dir).select("line_no"), [(2345,)])
    assert_rows(rejection_summary(spark, data_dir).select("first_line_no"), [(2345,)])
    ingest_observations(spark, data_dir, output_dir)
    quarantine = LoadedTable(JobOutputs(spark, output_dir), OBSERVATIONS).quarantined()
    assert_rows(quarantine.select("line_no"), [(2345,)])


def test_lowest_numbered_line_is_used_as_header(spark):
    export = archive(spark, ["B,A", "2,1"], first_line=7, step=5)
    assert_rows(export.records(COLUMN_HEADERS).select("a", "b"), [("1", "2")])


def test_only_empty_fields_are_null_unless_null_tokens_are_set(spark):
    export = archive(spark, ["A,B", 'None,""', '"NA", '])
    assert_rows(
        export.records(COLUMN_HEADERS).select("a", "b"), [("None", None), ("NA", " ")]
    )
    lenient = export.with_null_tokens("None", "NA")
    assert_rows(
        lenient.records(COLUMN_HEADERS).select("a", "b"), [(None, None), (None, " ")]
    )


def test_line_filter_keeps_matches_with_escaped_quotes(spark):
    export = archive(spark, ["A,B", '"5"" tall",1', "short,2"]).mentioning('5" tall')
    assert_rows(export.records(COLUMN_HEADERS).select("a"), [('5" tall',)])


@pytest.mark.parametrize("n", [0, 1, 4, 5, 7, 100])
def test_first_records_spans_blocks_and_files(spark, tmp_path, n):
    files = ["A", "1", "", "2", "3", "4"], ["A"], ["B,A", ",5", "", ",6", ",7"]
    archive(spark, *files, step=30_000).lines.write.parquet(str(tmp_path / "archive"))
    (tmp_path / "files").mkdir()
    for file_index, lines in enumerate(files):
        (tmp_path / "files" / f"{file_index}.csv").write_text(
            "\n".join(lines) + "\n" * 500
        )
    for prefixes in (
        iter_archive_prefixes(spark, str(tmp_path / "archive"), 2),
        iter_file_prefixes(
            spark, str(tmp_path / "files"), 1, whole_files=n % 2 == 0, numbered=False
        ),
    ):
        records = first_records(prefixes, {"a": "A"}, n)
        assert_rows(records, [(text,) for text in "1234567"[:n]])


def test_prefix_read_stops_mid_file_and_skips_later_files(spark, tmp_path):
    lines = ["PATIENT,CODE,VALUE", *(f"p{n // 3},8480-6,word" for n in range(100_000))]
    write_csv_file(tmp_path / "observations" / "1.csv", OBSERVATIONS, lines[:8])
    compressed = gzip.compress(
        "\n".join(pad_missing_columns(OBSERVATIONS, lines)).encode()
    )
    # Reading the end of the second file, or any of the third, would fail.
    (tmp_path / "observations" / "2.csv.gz").write_bytes(compressed[:-100])
    (tmp_path / "observations" / "3.csv.gz").write_bytes(b"not compressed")
    assert_rows(prefix_cohort(spark, str(tmp_path), n_records=100), [(100, 31)])
    examples = non_numeric_examples(spark, str(tmp_path)).collect()
    assert [row.line_no for row in examples] == [2, 3, 4, 5, 6, 7, 8, 2, 3, 4]


def test_archive_prefix_bounds_are_pushed_down_to_scan(spark, small_tables):
    first_prefix = next(
        iter_archive_prefixes(spark, f"{small_tables}/observations_csv.parquet", 10)
    )
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "LessThanOrEqual(file_id," in executed_plan(first_prefix.lines)


def test_finds_single_non_numeric_value_in_last_file(spark, tmp_path):
    for file_index in range(6):
        lines = ["VALUE", *["1" * 100] * 900, "word" if file_index == 5 else "2"]
        write_csv_file(
            tmp_path / "observations" / f"{file_index}.csv", OBSERVATIONS, lines
        )
    (example,) = non_numeric_examples(spark, str(tmp_path)).collect()
    assert (example.file_id[-5:], example.line_no, example.value_text) == (
        "5.csv",
        902,
        "word",
    )


def test_rejected_records_fail_typed_read_unless_skipped_or_lenient(
    spark, tmp_path, caplog
):
    times = [
        "2020-01-01T10:00:00Z",
        "2020-01-02 10:00:00",
        "2020-01-03T10:00:00.5Z",
        "2020-01-04",
    ]
    write_csv_file(tmp_path / "observations.csv", OBSERVATIONS, ["DATE", *times])
    with pytest.raises(
        RejectedRecordsError, match="3 records .* DATE .*observations.csv.* ingest"
    ):
        read_table(spark, str(tmp_path), OBSERVATIONS)
    with overridden(spark, {SKIP_REJECTED: True}), caplog.at_level(logging.WARNING):
        assert read_table(spark, str(tmp_path), OBSERVATIONS).count() == 1
    assert "Skipping 3 records" in caplog.text
    with overridden(
        spark, {LENIENT_TIMES: True, "spark.sql.session.timeZone": "Asia/Kolkata"}
    ):
        lenient_df = read_table(spark, str(tmp_path), OBSERVATIONS).select(
            "observed_at"
        )
        assert_rows(lenient_df, [(at(time.removesuffix("Z")),) for time in times])


def test_missing_column_is_reported_instead_of_read_as_null(spark, tmp_path):
    header = ",".join(OBSERVATIONS.headers().values())
    files = {1: [f"X,{header},X"], 2: [header.replace("VALUE", "value"), ",p,,,c,,1,,"]}
    write_archive(tmp_path, OBSERVATIONS, files | {3: [f'{header},"CODE"']})
    for table in (PATIENTS, ENCOUNTERS):
        write_archive(tmp_path, table, {})
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")

    header_report = export_header_check(spark, data_dir).drop("table_name")
    assert header_report.count() == 29
    assert_rows(
        header_report.where("verdict <> 'ok' OR column_name = 'DATE'"),
        [
            (1, "X", 1, "unexpected", True),
            (1, "DATE", 2, "ok", True),
            (2, "DATE", 1, "ok", False),
            (2, "VALUE", None, "missing", False),
            (2, "value", 7, "unexpected", False),
            (3, "DATE", 1, "ok", False),
            (3, "CODE", 5, "repeated", False),
        ],
    )
    with pytest.raises(Exception, match="The header of file 2 lacks VALUE"):
        chunked_code_stats(spark, data_dir)
    assert ingest_observations(spark, data_dir, output_dir).isEmpty()
    quarantine = LoadedTable(JobOutputs(spark, output_dir), OBSERVATIONS).quarantined()
    assert_rows(quarantine, [("2", 2, ",p,,,c,,1,,", "the header lacks VALUE")])


def test_quarantine_replay_recovers_records_idempotently(spark, tmp_path):
    times = ["2020-01-01T00:00:00", "2020-01-02 01:00:00.123456789+01:00", "2020-02-30"]
    lines = [
        "VALUE,DATE",
        *(f"{n},{time}" for n, time in enumerate(times)),
        "3",
        "3",
        "4,,surplus",
    ]
    write_archive(tmp_path, OBSERVATIONS, {9: pad_missing_columns(OBSERVATIONS, lines)})
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        replayed = replay_quarantine(spark, str(tmp_path), output_dir)
    assert_rows(
        replayed.select("file_id", "line_no", "outcome", "observed_at", "value_text"),
        [
            (9, 3, "recovered", at("2020-01-02T00:00:00.123456"), "1"),
            (9, 4, "bad_time", None, None),
            (9, 5, "recovered", None, "3"),
            (9, 6, "recovered", None, "3"),
            (9, 7, "too_many_fields", None, None),
        ],
    )
    loaded = LoadedTable(JobOutputs(spark, output_dir), OBSERVATIONS)
    assert_rows(loaded.accepted().select("value_text"), [(text,) for text in "0133"])
    assert_rows(loaded.quarantined().select("line_no"), [(4,), (7,)])
    assert len(loaded.stored.current_commits()) == 2


def test_one_incompatible_value_in_any_file_widens_inferred_type(spark):
    export = archive(
        spark,
        ["whole,real,day,time,word,huge,blank", "007,1,2020-01-01,2020-01-01,1,1,"],
        ["time,real,word,huge", f"2020-01-01T05:30:00+05:30,1e2,2020-02-30,{10**20}"],
    )
    types = ["integer", "number", "date", "timestamp", "text", "integer", "text"]
    names = ["whole", "real", "day", "time", "word", "huge", "blank"]
    assert_rows(
        infer_column_types(export), zip(names, [2] * 7, [1, 2, 1, 2, 2, 2, 0], types)
    )
    assert_rows(
        read_with_inferred_schema(export).select(*names),
        [
            (7, 1.0, day("2020-01-01"), at("2020-01-01"), "1", "1", None),
            (None, 100.0, None, at("2020-01-01"), "2020-02-30", str(10**20), None),
        ],
    )


def test_schema_inference_preserves_all_records_and_fields(spark, small_tables):
    patients = patients_as_inferred(spark, small_tables).toArrow()
    expected = query(small_tables, expected_sql("_inferred_types", "patients_csv"))
    non_null_counts = {
        name: len(patients[name].drop_null()) for name in patients.schema.names
    }
    actual = [(name, len(patients), count) for name, count in non_null_counts.items()]
    assert_rows(actual, expected.select(["column_name", "n_records", "n_filled"]))


def test_ingest_quarantines_raw_lines_and_is_idempotent(spark, tmp_path):
    lines = [
        "VALUE,DATE",
        "NA,2020-01-01T00:00:00",
        "1,yesterday",
        "",
        "2",
        "3,,surplus",
    ]
    write_archive(tmp_path, OBSERVATIONS, {9: pad_missing_columns(OBSERVATIONS, lines)})
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        accepted = ingest_observations(spark, str(tmp_path), output_dir)
    assert_rows(
        accepted.select("observed_at", "value_text"), [(at("2020-01-01"), "NA")]
    )
    assert_rows(read_table(spark, output_dir, OBSERVATIONS), accepted)
    with pytest.raises(FileNotFoundError, match="holds no export"):
        open_export(spark, output_dir, OBSERVATIONS)
    assert_rows(
        LoadedTable(JobOutputs(spark, output_dir), OBSERVATIONS).quarantined(),
        [
            ("9", 3, ",,,,,,,1,yesterday", "DATE is not a valid timestamp"),
            ("9", 5, ",,,,,,,2", "8 fields under a header of 9"),
            ("9", 6, ",,,,,,,3,,surplus", "10 fields under a header of 9"),
        ],
    )


def test_accepted_and_rejected_counts_sum_to_total(spark, odd_tables):
    summary = rejection_summary(spark, odd_tables).toPandas()
    for table in RECORD_TABLES:
        n_records = len(
            query(odd_tables, expected_sql("_csv_records", f"{table.name}_csv"))
        )
        n_accepted = len(query(odd_tables, expected_sql(f"ingest_{table.name}")))
        n_rejected = summary.n_records[summary.table_name == table.name].sum()
        assert 0 < n_rejected == n_records - n_accepted


def test_csv_round_trip_preserves_table(spark, small_tables, tmp_path, far_from_utc):
    encounters = read_table(spark, small_tables, ENCOUNTERS)
    exported = encounters.withColumnsRenamed(ENCOUNTERS.headers()).repartition(3)
    write_csv(exported, str(tmp_path / "encounters"))
    assert_rows(read_table(spark, str(tmp_path), ENCOUNTERS), encounters)


def test_write_csv_preserves_timestamp_microseconds(spark, tmp_path, far_from_utc):
    times = [at("1969-12-31T23:59:59.000001"), at("2020-01-01T10:00:00"), None]
    write_csv(
        make_df(spark, "n int, t timestamp", enumerate(times)), str(tmp_path / "times")
    )
    lines = spark.read.text(str(tmp_path / "times")).where("value <> 'n,t'")
    assert_rows(
        lines,
        [("0,1969-12-31T23:59:59.000001Z",), ("1,2020-01-01T10:00:00Z",), ("2,",)],
    )


def test_multiline_records_are_reassembled_across_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "MAX_SPLIT_BYTES", 400)
    values = [
        "plain",
        "two\nlines",
        '\n"quoted"\n\n,\n',
        "long\n" * 300,
        "a, b",
        "last\none",
    ]
    lines = ["VALUE,CODE", *(csv_line([value, "NA"]) for value in values)]
    write_csv_file(tmp_path / "observations.csv", OBSERVATIONS, lines)
    with overridden(spark, {MULTILINE_CSV: True, NULL_TOKENS: "None,NA"}):
        observations = read_table(spark, str(tmp_path), OBSERVATIONS)
    assert_rows(
        observations.select("value_text", "code"), [(value, None) for value in values]
    )


def test_unpacked_archive_has_header_in_every_part_file(spark, tmp_path):
    export = archive(
        spark, ["A,B", *(f"{n},x" for n in range(9))], ["B,A", "y,9"], ["A,B"]
    )
    folder = tmp_path / "files"
    partition_csv_lines(export, lines_per_part=4).write.partitionBy(
        "file_id", "part"
    ).text(str(folder))
    assert len(list(folder.glob("file_id=0/*/part-*"))) == 3
    unpacked = CsvExport.from_files(spark, str(folder))
    assert_rows(
        unpacked.records(COLUMN_HEADERS).select("a", "b"),
        export.records(COLUMN_HEADERS).select("a", "b"),
    )


def test_missing_export_error_includes_expected_filename(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="observations.csv"):
        open_export(spark, str(tmp_path), OBSERVATIONS)


def test_long_prefix_is_read_in_parallel_without_full_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(beginnings, "MAX_HEAD_LINES", 100)
    monkeypatch.setattr(text_files, "MIN_SPLIT_BYTES", 1000)
    (tmp_path / "all.csv").write_text(
        "\n".join(["A", *(f"{n:0200}" for n in range(2, 50_000))])
    )
    prefixes = iter_file_prefixes(spark, str(tmp_path), 1000)
    for n_requested, export in zip([1000, 8000], prefixes):
        records = export.records({"a": "A"}).withColumn("task", F.spark_partition_id())
        with track_records_read(spark) as n_read:
            actual = records.toPandas()
        assert n_requested < len(actual) < n_read() < 1.3 * n_requested
        assert sorted(actual.line_no) == list(range(2, len(actual) + 2))
        assert (actual.line_no == actual.a.astype(int)).all()
        assert actual.task.value_counts().max() < n_requested / 2
    prefixes = iter_file_prefixes(spark, str(tmp_path), 1000, numbered=False)
    assert_rows(
        first_records(prefixes, {"a": "A"}, 1500),
        [(f"{n:0200}",) for n in range(2, 1502)],
    )


def test_large_gzip_file_is_parsed_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "MIN_SPLIT_BYTES", 1000)
    for name, n_lines in {
        "large.csv.gz": 30_000,
        "small.csv.gz": 300,
        "plain.csv": 2000,
    }.items():
        content = "\n".join(["A", *map(str, range(2, n_lines + 1))]).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    records = CsvExport.from_files(spark, str(tmp_path)).records({"a": "A"})
    with track_records_read(spark) as n_read:
        actual = records.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(actual) == 32_297 and (actual.line_no == actual.a.astype(int)).all()
    assert n_read() < 33_000
    assert (
        actual[actual.file_id.str.endswith("large.csv.gz")].task.value_counts().max()
        < 15_000
    )
    assert actual[actual.file_id.str.endswith("small.csv.gz")].task.nunique() == 1


def test_duplicate_header_columns_are_not_silently_dropped(spark, tmp_path):
    lines = pad_missing_columns(OBSERVATIONS, ["VALUE,VALUE", "1,2"])
    write_archive(tmp_path, OBSERVATIONS, {3: lines})
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="The header of file 3 repeats VALUE"):
        chunked_code_stats(spark, data_dir)
    assert (
        replay_quarantine(spark, data_dir, output_dir).first().outcome
        == "repeated_column"
    )
    loaded = LoadedTable(JobOutputs(spark, output_dir), OBSERVATIONS)
    assert_rows(loaded.quarantined(), [("3", 2, lines[1], "the header repeats VALUE")])
    inferred = read_with_inferred_schema(archive(spark, ["A,B,A,A", "1,x,2.5,y"]))
    assert inferred.first().asDict() == {"A": 1, "A.1": 2.5, "A.2": "y", "B": "x"}


def test_quoted_line_breaks_are_preserved_in_multiline_mode_and_warn_otherwise(
    spark, tmp_path, caplog
):
    (tmp_path / "observations.csv").write_bytes(
        b'A,B\r\n"1\r\n2\r3","4\r"\r\n\r\n5,6\r\n'
    )
    with overridden(spark, {MULTILINE_CSV: True}):
        records = open_export(spark, str(tmp_path), OBSERVATIONS).records(
            COLUMN_HEADERS
        )
    assert_rows(records.select("a", "b"), [("1\r\n2\r3", "4\r"), ("5", "6")])
    assert MULTILINE_CSV not in caplog.text
    open_export(spark, str(tmp_path), OBSERVATIONS)
    assert MULTILINE_CSV in caplog.text

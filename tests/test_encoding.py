"""Tests for column profiling, dictionary encoding, storage sizes and the all-codes pivot."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartloom.operators.dictionary import build_dictionaries, decode, encode
from chartloom.operators.profiling import column_profile, recommend_storage
from chartloom.operators.reshape import pivot_all_means
from chartloom.plans import storage
from chartloom.plans.vitals import daily_wide_all_codes
from chartloom.schemas import OBSERVATIONS
from chartloom.session import overridden
from chartloom.sources.folder import read_table
from chartloom.sources.store import JobOutputs
from tests.support import assert_rows, at, make_df, reference_observations


def test_encode_decode_round_trip_preserves_rows_and_columns(spark):
    rows = [
        ("b", 1, None),
        ("", 2, None),
        (None, 3, None),
        ("B", 4, None),
        ("b", 1, None),
    ]
    df = make_df(spark, "word string, n int, blank string", rows)
    dictionaries = build_dictionaries(df, ["word", "blank"])
    encoded = encode(df, dictionaries, ["word", "blank"])
    assert_rows(encoded.select("word_no"), [(2,), (0,), (None,), (1,), (2,)])
    decoded = decode(encoded, dictionaries, ["word", "blank"])
    assert decoded.columns == df.columns
    assert_rows(decoded, rows)


def test_compact_storage_can_be_decoded_by_another_reader(spark, odd_tables, tmp_path):
    storage.compact_observations(spark, odd_tables, str(tmp_path))
    outputs = JobOutputs(spark, str(tmp_path))
    stored_tables = outputs.read("encoded_observations"), outputs.read("dictionaries")
    decoded = decode(*stored_tables, storage.ENCODED_COLUMNS)
    assert_rows(decoded, read_table(spark, odd_tables, OBSERVATIONS))


def test_lossy_encoding_raises_without_size_report(
    spark, small_tables, tmp_path, monkeypatch
):
    def lossy_encode(*args):
        return encode(*args).withColumn("units_no", F.lit(0).cast("long"))

    monkeypatch.setattr(storage, "encode", lossy_encode)
    with pytest.raises(RuntimeError, match="does not restore"):
        storage.compact_observations(spark, small_tables, str(tmp_path))
    assert not (tmp_path / "size_report").exists()


def test_distinct_count_handles_signed_zeros_and_dst(spark):
    # Both timestamps are 01:30 in New York because of the DST transition.
    rows = [(0.0, at("2024-11-03T05:30")), (-0.0, at("2024-11-03T06:30"))]
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        profile = column_profile(make_df(spark, "zero double, time timestamp", rows))
        assert_rows(
            profile.select("column_name", "n_distinct"), [("zero", 1), ("time", 2)]
        )


def test_storage_recommendations_at_thresholds(spark):
    cases = {
        "digits": (["007"] * 10, "numeric"),
        "days": (["2020-01-01"] * 9 + ["2020-01-01T00:00:00Z"], "temporal"),
        "tenth_numeric": (["1"] + ["no"] * 9, "text"),
        "half_distinct": (list("aabbccddee"), "categorical"),
        "over_half": (list("aabbccddef"), "text"),
        "empty": ([None] * 10, "text"),
    }
    ddl = ", ".join(f"{name} string" for name in cases)
    df = make_df(spark, ddl, zip(*(values for values, _ in cases.values())))
    recommendations = recommend_storage(df).select("column_name", "advice")
    assert_rows(
        recommendations, [(name, expected) for name, (_, expected) in cases.items()]
    )


def test_reported_sizes_match_files_on_disk(spark, small_tables, tmp_path):
    report = storage.stored_size_comparison(spark, small_tables, str(tmp_path))
    report = report.toPandas().set_index("table_name")
    typed_df = JobOutputs(spark, str(tmp_path)).read("typed_observations")
    assert_rows(typed_df, read_table(spark, small_tables, OBSERVATIONS))
    for size_col, prefix in [("bytes_before", "plain"), ("bytes_after", "typed")]:
        files = (tmp_path / f"{prefix}_observations").rglob("part-*")
        bytes_on_disk = sum(file.stat().st_size for file in files)
        assert report.loc["observations", size_col] == bytes_on_disk
        assert report.loc["total", size_col] == report[size_col].drop("total").sum()
    assert report.loc["observations", "meets_target"]


def test_pivot_of_all_codes_matches_pandas(spark, odd_tables):
    expected = reference_observations(odd_tables).pivot_table(
        "value_num", ["patient", "obs_day"], "code"
    )
    wide_df = daily_wide_all_codes(spark, odd_tables)
    column_renames = {"": "_2", "ease": "ease_2", "patient": "patient_2"}
    assert wide_df.columns[2:] == [
        column_renames.get(code, code) for code in expected.columns
    ]
    rows = expected.reset_index(allow_duplicates=True).itertuples(index=False)
    assert_rows(
        wide_df, [[None if pd.isna(cell) else cell for cell in row] for row in rows]
    )


def test_pivot_over_max_values_raises_instead_of_truncating(spark):
    df = make_df(
        spark, "k int, code string, v double", [(1, code, 1.0) for code in "abc"]
    )
    pivot_conf = {"spark.sql.pivotMaxValues": 2}
    with overridden(spark, pivot_conf), pytest.raises(ValueError, match="over 2"):
        pivot_all_means(df, ["k"], "code", "v")

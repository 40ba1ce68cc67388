"""Helpers for building test tables and comparing results."""

import datetime
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.catalog import expected_sql, jobs
from chartloom.operators.lookup import BROADCAST_BYTES, HOT_KEY_ROWS
from chartloom.schemas import Table

# Force small test data through the large-data code paths: shuffle joins and key salting.
NO_BROADCAST_CONF = {
    BROADCAST_BYTES: 0,
    HOT_KEY_ROWS: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
NON_UTC_CONF = {"spark.sql.session.timeZone": "Pacific/Chatham"}


def at(text: str) -> datetime.datetime:
    """Parse a timezone-naive ISO date or timestamp as a UTC datetime."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def make_df(spark: SparkSession, ddl: str, data: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(
    data_dir: Path, table: Table, records: Iterable[dict], part: str = ""
) -> None:
    """Write records to ``NAME.parquet``, or to a file in that directory if ``part`` is given."""
    path = data_dir / f"{table.name}.parquet" / part
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a dotfile, which streams ignore, then rename so they never read a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(table.schema)), temp_path
    )
    temp_path.replace(path)


def write_archive(data_dir: Path, table: Table, files: Mapping[int, list[str]]) -> None:
    """Write CSV files as a table of lines, in reverse so that row order can't be relied on."""
    records = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    schema = pa.schema(
        {"file_id": pa.int64(), "line_no": pa.int64(), "line_text": pa.string()}
    )
    pq.write_table(
        pa.Table.from_pylist(records[::-1], schema),
        data_dir / f"{table.name}_csv.parquet",
    )


def pad_missing_columns(table: Table, lines: Iterable[str]) -> list[str]:
    """Prepend any missing table columns to the CSV header and pad the rows with empty fields."""
    header, *records = lines
    missing = [
        name for name in table.headers().values() if name not in header.split(",")
    ]
    return [
        ",".join([*missing, header]),
        *(line and "," * len(missing) + line for line in records),
    ]


def write_csv_file(path: Path, table: Table, lines: Iterable[str]) -> None:
    """Write lines to a CSV file after applying ``pad_missing_columns``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(pad_missing_columns(table, lines)) + "\n")


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _plain(value: object) -> object:
    return (
        value.astimezone(datetime.UTC)
        if isinstance(value, datetime.datetime)
        else value
    )


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_plain, row)) for row in result), key=_sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str | Path, name: str
) -> None:
    """Assert that a job's column names, types and rows match its reference SQL."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = query(data_dir, expected_sql(name))
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    # Large results usually match exactly, which Arrow can check much faster than Python.
    if not _sort_table(actual.cast(expected.schema)).equals(_sort_table(expected)):
        assert_rows(actual, expected)


def prefetch_job_results(
    request, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Concurrently run the job ``name`` of each selected test that uses the calling fixture.

    On small tables a job mostly waits on one task, so sequential runs would leave cores idle.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in test_items]

    def run_job(name: str) -> pa.Table:
        return jobs()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def _track_stage_metric(
    spark: SparkSession, figure: str
) -> Iterator[Callable[[], int]]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def get_total() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()

        def get_stage_ids(name: str) -> set[int]:
            job_stages = (
                tracker.getJobInfo(job_id).stageIds
                for job_id in tracker.getJobIdsForGroup(name)
            )
            return set(filter(tracker.getStageInfo, set().union(*job_stages)))

        # Spark evicts skipped stages first, then the oldest. If the marker stage from before the
        # block is still retained, so is every stage that ran inside the block.
        assert get_stage_ids(
            f"before-{job_group}"
        ), "Spark has forgotten stages that were to be measured."
        return sum(
            getattr(status_store.lastStageAttempt(stage_id), figure)()
            for stage_id in get_stage_ids(job_group)
        )

    sc.setJobGroup(f"before-{job_group}", "marks the start of a measurement")
    spark.range(0, 1, numPartitions=1).collect()
    sc.setJobGroup(job_group, "measured by a test")
    try:
        yield get_total
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def track_records_read(spark: SparkSession):
    """Return a context manager yielding a callable that counts records read from files."""
    return _track_stage_metric(spark, "inputRecords")


def track_shuffle_records(spark: SparkSession):
    """Return a context manager yielding a callable that counts shuffle records written."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_shuffle_bytes(spark: SparkSession):
    """Return a context manager yielding a callable that counts shuffle bytes written."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


def sql_result(data_dir: str, name: str, argument: str | None = None) -> pd.DataFrame:
    return query(data_dir, expected_sql(name, argument)).to_pandas()


def reference_observations(data_dir: str) -> pd.DataFrame:
    """Return the observations with ``value_num`` and ``obs_day``, computed without Spark."""
    return sql_result(data_dir, "_readings", "observations")


def numeric_values_by_code(data_dir: str) -> dict[str, list[float]]:
    numeric_df = reference_observations(data_dir).dropna(subset=["code", "value_num"])
    return numeric_df.groupby("code")["value_num"].agg(list).to_dict()

"""Tests for table bucketing and partitioning in joins and lookups. All records are synthetic."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chartloom.catalog import jobs
from chartloom.operators.joins import DuplicateKeyError, audit_left_join
from chartloom.operators.lookup import BROADCAST_BYTES, HOT_KEY_ROWS, lookup
from chartloom.plans.linkage import denormalize_observations, join_records
from chartloom.plans.publishing import bucket_records
from chartloom.plans.revisions import upsert_encounters
from chartloom.schemas import (
    ANALYTE_LIMITS,
    ENCOUNTER_REVISIONS,
    ENCOUNTERS,
    OBSERVATION_FEED,
    OBSERVATIONS,
    PATIENTS,
    RECORD_TABLES,
)
from chartloom.session import overridden
from chartloom.sources import store
from chartloom.sources.editions import latest_version_path, new_edition
from chartloom.sources.folder import read_records_for_join, read_table, read_join_inputs
from chartloom.sources.hashed import HashedTable
from chartloom.sources.store import JobOutputs
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_rows,
    at,
    executed_plan,
    track_records_read,
    track_shuffle_records,
    write_table,
)


@pytest.fixture(scope="module")
def bucketed(spark, odd_tables, tmp_path_factory) -> str:
    """Write a bucketed copy of ``odd_tables``, treating many keys as hot keys."""
    data_dir = tmp_path_factory.mktemp("bucketed") / "it's here"
    for table in (*RECORD_TABLES, ANALYTE_LIMITS):
        df = read_table(spark, odd_tables, table).repartition(4)
        df.write.parquet(str(data_dir / f"{table.name}.parquet"))
    with overridden(spark, NO_BROADCAST_CONF):
        bucket_records(spark, str(data_dir), str(data_dir), n_buckets=5)
    version_path = latest_version_path(spark, str(data_dir / "bucketed_records"))
    for table in (OBSERVATION_FEED, ENCOUNTER_REVISIONS):
        shutil.copy(
            f"{odd_tables}/{table.name}.parquet", version_path.removeprefix("file:")
        )
    return version_path


def test_bucketed_tables_round_trip_and_leave_no_catalog_entry(
    spark, odd_tables, bucketed
):
    for table in RECORD_TABLES:
        assert_rows(
            read_table(spark, bucketed, table), read_table(spark, odd_tables, table)
        )
    assert not spark.catalog.listTables()


@pytest.mark.parametrize(
    "name",
    [
        "denormalize_observations",
        "observation_link_audit",
        "relink_observations",
        "top_codes_by_encounter_class",
        "stream_code_stats",
        "join_audit",
        "monthly_quality_trend",
        "flag_observations",
    ],
)
def test_bucketing_does_not_change_job_results(spark, odd_tables, bucketed, name):
    assert_matches_sql(jobs()[name](spark, bucketed), odd_tables, name)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", ["denormalize_observations", "refresh_joined_table"])
def test_patients_joined_via_encounters_match_reference_sql(
    spark, odd_tables, bucketed, name
):
    assert_matches_sql(jobs()[name](spark, bucketed), odd_tables, name)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> tuple[str, str]:
    """Return unbucketed and bucketed paths to 40,000 observations, some duplicated or mislinked."""
    data_dir = tmp_path_factory.mktemp("crowded")
    observations = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "IF(id % 20 = 0, NULL, string(id % 500)) AS encounter",
        "string(IF(id % 100 = 1, 2, id % 250)) AS patient",
        "string(IF(id % 40 < 2, id % 1000, id)) AS value_text",
    )
    observations.to(OBSERVATIONS.schema).write.parquet(
        str(data_dir / "observations.parquet")
    )
    write_table(
        data_dir,
        ENCOUNTERS,
        ({"id": str(n), "patient": str(n % 250)} for n in range(499)),
    )
    write_table(data_dir, PATIENTS, ({"id": str(n), "income": n} for n in range(240)))
    write_table(data_dir, ANALYTE_LIMITS, [])
    with overridden(spark, {HOT_KEY_ROWS: 800, "spark.sql.files.minPartitionNum": 8}):
        bucket_records(spark, str(data_dir), str(data_dir), n_buckets=4)
    return str(data_dir), latest_version_path(spark, str(data_dir / "bucketed_records"))


@pytest.mark.parametrize("name", ["denormalize_observations", "flag_observations"])
def test_few_observations_are_shuffled_without_patient_broadcast(spark, crowded, name):
    unbucketed_dir, bucketed_dir = crowded
    broadcast_rules_only_conf = {
        BROADCAST_BYTES: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden(spark, broadcast_rules_only_conf), track_shuffle_records(
        spark
    ) as n_shuffled:
        result = jobs()[name](spark, bucketed_dir)
    assert n_shuffled() < 40_000 / 5
    assert_matches_sql(result, unbucketed_dir, name)


@pytest.mark.usefixtures("nothing_is_small")
def test_bucketed_join_audit_shuffles_one_row_per_bucket(spark, crowded):
    encounters, observations = read_join_inputs(spark, crowded[1])
    with track_shuffle_records(spark) as n_shuffled:
        (audit,) = audit_left_join(
            observations, encounters, "encounter", "id"
        ).collect()
    assert n_shuffled() == 4
    assert (audit.rows_after, audit.n_null_key, audit.n_orphan) == (40_000, 2000, 80)


@pytest.mark.usefixtures("nothing_is_small")
def test_bucketed_encounter_sort_merge_join_has_no_exchange(spark, bucketed):
    plan = executed_plan(join_records(read_records_for_join(spark, bucketed)))
    (join_subplan,) = re.findall(
        r"(?s)SortMergeJoin \[encounter#.*?FileScan.*?FileScan[^\n]*", plan
    )
    assert "Exchange" not in join_subplan and join_subplan.count("Bucketed: true") == 2


def test_null_and_skewed_encounter_keys_are_distributed_across_partitions(
    spark, tmp_path
):
    encounter_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN '7' ELSE string(id % 999) END AS encounter"
    observations = spark.range(0, 24_000, numPartitions=8).selectExpr(encounter_expr)
    observations.write.parquet(str(tmp_path / "observations.parquet"))
    write_table(tmp_path, ENCOUNTERS, ({"id": str(n), "code": n} for n in range(999)))
    write_table(tmp_path, PATIENTS, [])
    with overridden(spark, {HOT_KEY_ROWS: 1000, "spark.sql.files.minPartitionNum": 8}):
        report = bucket_records(
            spark, str(tmp_path), str(tmp_path), n_buckets=32
        ).collect()

    encounters, bucketed_df = read_join_inputs(
        spark, latest_version_path(spark, f"{tmp_path}/bucketed_records")
    )
    joined_df = lookup(bucketed_df, encounters, {"encounter": "id"})
    with track_shuffle_records(spark) as n_shuffled:
        actual = joined_df.select(
            F.spark_partition_id().alias("task"), encounters.code
        ).toPandas()
    assert (n_shuffled(), len(actual), actual.code.count()) == (0, 24_000, 16_000)
    assert actual.task.value_counts().max() == report[0].largest_bucket < 24_000 / 5
    with pytest.raises(ValueError, match="both with"):
        lookup(bucketed_df, encounters.select("id"), {"encounter": "id"})


def test_reports_are_computed_without_reading_output_tables(
    spark, odd_tables, tmp_path
):
    def fail_on_read(table, commit):
        return spark.range(1).where(F.raise_error("The output was read.").isNull())

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store.StoredTable, "read_commit", fail_on_read)
        denormalize_observations(spark, odd_tables, str(tmp_path))
        jobs()["flag_observations"](spark, odd_tables, str(tmp_path))
    outputs = JobOutputs(spark, str(tmp_path))
    audit = jobs()["join_audit"](spark, odd_tables).where(
        "join_name LIKE 'observations%'"
    )
    expected = audit.select(*audit.columns[:4], F.expr("n_null_key + n_orphan"))
    assert_rows(outputs.read("join_report"), expected)
    flags = (
        outputs.read("flagged_observations")
        .drop(*OBSERVATIONS.columns, "value_num")
        .toPandas()
    )
    assert_rows(
        outputs.read("flag_report"),
        zip(flags, flags.sum().tolist(), 100 * flags.mean()),
    )


def test_small_upsert_validates_only_affected_partitions(spark, tmp_path):
    job_args = spark, str(tmp_path), str(tmp_path / "out"), 64

    def upsert_revision(revision_id: int) -> None:
        revision = {
            "id": "e5",
            "revision_id": revision_id,
            "exported_at": at("2025-01-01"),
        }
        write_table(tmp_path, ENCOUNTER_REVISIONS, [revision])
        upsert_encounters(*job_args)

    write_table(tmp_path, ENCOUNTERS, ({"id": f"e{n}"} for n in range(20_000)))
    upsert_revision(1)
    with track_records_read(spark) as n_read:
        upsert_revision(2)
    assert n_read() < 20_000 / 20

    (affected_partition,) = tmp_path.glob(
        "out/current_encounters/*/*/*2-upsert/key_partition=*"
    )
    (base_file,) = affected_partition.parents[1].glob(
        f"*-full/{affected_partition.name}/*.parquet"
    )
    base_file.with_name("planted.parquet").write_bytes(base_file.read_bytes())
    with pytest.raises(DuplicateKeyError, match="the stored encounters"):
        upsert_revision(3)


def test_hash_partition_count_survives_compaction_and_reinitialization(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PENDING_WRITES", 2)

    def make_versioned_df(version: int, *range_args: int):
        return spark.range(*range_args).withColumn("v", F.lit(version))

    table = HashedTable(
        JobOutputs(spark, str(tmp_path)), "t", ["id"], make_versioned_df(0, 0).schema
    )
    table.start_from(make_versioned_df(0, 0), 4)
    table.start_from(make_versioned_df(0, 9000), 9)
    table.upsert(make_versioned_df(1, 5, 8))
    table.upsert(make_versioned_df(2, 7, 9))
    assert len(table.current_commits()) == 2
    assert len({path.name for path in tmp_path.glob("**/key_partition=*")}) == 4
    keys_df = spark.range(4, 8).select(F.col("id").cast("int"))
    assert_rows(table.read_matching(keys_df), [(4, 0), (5, 1), (6, 1), (7, 2)])


def test_version_is_visible_only_after_write_completes(spark, tmp_path):
    def write_version(text: str) -> None:
        with new_edition(spark, str(tmp_path)) as version_path:
            Path(version_path, "note").write_text(text.encode("ascii").decode())

    def read_latest() -> str:
        return Path(
            latest_version_path(spark, str(tmp_path)).removeprefix("file:"), "note"
        ).read_text()

    assert latest_version_path(spark, str(tmp_path)) == str(tmp_path)
    with pytest.raises(UnicodeError):
        write_version("é")
    with pytest.raises(FileNotFoundError, match="No run has finished"):
        read_latest()
    write_version("first")
    with pytest.raises(UnicodeError):
        write_version("é")
    assert read_latest() == "first"

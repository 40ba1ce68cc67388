"""Tests that joins shuffle each row once, before it is widened. All records are synthetic."""

import pytest
from pyspark.sql import functions as F

from chartloom.catalog import jobs
from chartloom.operators import lanes
from chartloom.operators.lookup import BROADCAST_BYTES, HOT_KEY_ROWS
from chartloom.operators.narrowing import anti_join_keys
from chartloom.plans.linkage import join_records
from chartloom.schemas import (
    ANALYTE_LIMITS,
    ENCOUNTER_REVISIONS,
    ENCOUNTERS,
    OBSERVATION_FEED,
    OBSERVATIONS,
    PATIENTS,
)
from chartloom.session import overridden
from chartloom.sources.folder import HealthRecords
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    track_shuffle_bytes,
    make_df,
    track_shuffle_records,
    write_table,
)

N_OBSERVATIONS = 40_000
BROADCAST_RULES_ONLY_CONF = {
    BROADCAST_BYTES: 1000,
    HOT_KEY_ROWS: 500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> str:
    """Write a dataset with duplicates, invalid and null join keys, and skew on both keys."""
    data_dir = tmp_path_factory.mktemp("site")
    timestamp = at("2025-01-01")
    observations = spark.range(0, N_OBSERVATIONS, numPartitions=8).selectExpr(
        "string(CASE id % 20 WHEN 0 THEN NULL WHEN 3 THEN 7 ELSE id % 200 END) AS encounter",
        "string(CASE id % 11 WHEN 0 THEN NULL WHEN 1 THEN 2 ELSE id % 100 END) AS patient",
        "string(IF(id % 40 < 4, 0, id)) AS value_text",
    )
    observations.to(OBSERVATIONS.schema).write.parquet(
        str(data_dir / "observations.parquet")
    )
    encounters = [
        {"id": str(n), "patient": str(n % 100) if n % 50 != 5 else None}
        for n in range(199)
    ]
    write_table(data_dir, ENCOUNTERS, encounters)
    write_table(data_dir, PATIENTS, ({"id": str(n), "income": n} for n in range(95)))
    write_table(data_dir, ANALYTE_LIMITS, [])
    write_table(
        data_dir,
        OBSERVATION_FEED,
        [{"batch_no": 1, "received_at": timestamp, "patient": "2"}],
    )
    revisions = (
        {"revision_id": n, "exported_at": timestamp, "id": str(n)} for n in (9, 199)
    )
    write_table(data_dir, ENCOUNTER_REVISIONS, revisions)
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "refresh_joined_table",
        "flag_observations",
        "denormalize_observations",
    ],
)
def test_observations_are_shuffled_once_without_broadcast_joins(spark, site, name):
    with overridden(spark, BROADCAST_RULES_ONLY_CONF), track_shuffle_records(
        spark
    ) as n_shuffled:
        result = jobs()[name](spark, site)
        actual = result.toArrow()
    assert n_shuffled() < 1.5 * N_OBSERVATIONS
    assert result.sparkSession is spark
    assert_matches_sql(actual, site, name)


@pytest.mark.parametrize("cited", ["string(id % 999)", "'7'", "string(NULL)"])
def test_skewed_patient_key_is_distributed_across_partitions(spark, cited):
    patients = spark.range(99).selectExpr("string(id) AS id")
    encounters = spark.range(999).selectExpr("string(id) AS id", "'1' AS patient")
    ids_df = spark.range(0, N_OBSERVATIONS, numPartitions=128)
    observations = ids_df.selectExpr("'1' AS patient", f"{cited} AS encounter")
    with overridden(spark, BROADCAST_RULES_ONLY_CONF):
        joined_df = join_records(HealthRecords(patients, encounters, observations))
        actual = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(actual) == N_OBSERVATIONS
    assert actual.id.equals(actual.encounter) and actual.id_patient.equals(
        actual.patient_obs
    )
    expected_rows_per_task = N_OBSERVATIONS / min(
        spark.sparkContext.defaultParallelism, 8
    )
    assert actual.task.value_counts().max() < 2.5 * expected_rows_per_task


@pytest.mark.usefixtures("nothing_is_small")
def test_join_preserves_common_rare_and_long_labels(spark, monkeypatch):
    monkeypatch.setattr(lanes, "MAX_LABELS", 3)
    labels = [("a", None), (None, None), ("", None), ("a", "long" * 999)] * 3
    labels += [("a", ""), (None, "a"), ("A", None)]
    ddl = "code string, units string, patient string, encounter string"
    observations = make_df(spark, ddl, [(*label, "p", "e") for label in labels])
    encounters = make_df(spark, "id string, patient string", [("e", "p")])
    joined_df = join_records(
        HealthRecords(encounters.select("id"), encounters, observations)
    )
    assert_rows(joined_df.select("code", "units"), labels)


@pytest.mark.parametrize("limit", [6000, 20_000])
def test_anti_join_avoids_shuffling_excluded_wide_rows(spark, limit):
    all_keys_df = spark.range(10_000).selectExpr("nullif(id, 0) AS k")
    wide_df = all_keys_df.selectExpr("k", "repeat(sha1(string(k)), 25) AS text")
    excluded_keys_df = all_keys_df.where("k IS NULL OR k % 2 = 0")
    conf = BROADCAST_RULES_ONLY_CONF | {BROADCAST_BYTES: limit}
    with overridden(spark, conf), track_shuffle_bytes(spark) as n_bytes:
        actual = anti_join_keys(wide_df, excluded_keys_df).toArrow()
    assert n_bytes() < 5000 * 1000 / 4
    assert_rows(actual, wide_df.where("k IS NULL OR k % 2 = 1"))

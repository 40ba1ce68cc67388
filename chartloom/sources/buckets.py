"""Tables bucketed by join key for shuffle-free joins.

Rows are bucketed by their key and the salt from ``lookup.with_salts``. Rows with a hot or null key
are therefore spread across buckets, each holding a replica of the row they join to.

Spark only reads bucketing metadata from its catalog. Tables are registered there temporarily and
the bucket count is encoded in the directory name, so reading them back needs no metastore.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom import filesystem
from chartloom.operators.lookup import BUCKET_SALT, bucket_salt_columns
from chartloom.schemas import ENCOUNTERS, OBSERVATIONS, Table
from chartloom.workspace import materialize

# The column by which each table is bucketed.
BUCKET_KEYS = {ENCOUNTERS: "id", OBSERVATIONS: "encounter"}


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. It must be external to keep its files."""
    table_name = f"chartloom_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def bucket_id(table: Table, n_buckets: int) -> Column:
    """Compute the bucket id that Spark assigns to a row."""
    return F.pmod(F.hash(BUCKET_KEYS[table], BUCKET_SALT), F.lit(n_buckets))


def write_buckets(rows: DataFrame, data_dir: str, table: Table, n_buckets: int) -> None:
    """Write rows with a ``BUCKET_SALT`` column as a table in ``data_dir``, one file per bucket."""
    keys = (BUCKET_KEYS[table], BUCKET_SALT)
    path = f"{data_dir}/{table.name}.{n_buckets}.buckets"
    writer = (
        rows.repartition(n_buckets, *keys)
        .write.bucketBy(n_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


def find_bucket_path(spark: SparkSession, data_dir: str, table: Table) -> str | None:
    """Return the path of the bucketed table in ``data_dir``, or ``None`` if there is none."""
    return next(iter(filesystem.find(spark, data_dir, f"{table.name}.*.buckets")), None)


def read_buckets(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a bucketed table, including ``BUCKET_SALT`` and the rows replicated for hot keys."""
    n_buckets = int(path.split(".")[-2])
    with _temporary_table_name(spark) as table_name:
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({table.schema.toDDL()}, {BUCKET_SALT} INT) USING parquet "
            f"CLUSTERED BY ({BUCKET_KEYS[table]}, {BUCKET_SALT}) INTO {n_buckets} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )
        return spark.table(table_name).withMetadata(
            BUCKET_SALT, {"n_buckets": n_buckets}
        )


def remove_salt(rows: DataFrame, table: Table) -> DataFrame:
    """Drop the salt column and replicated rows added by bucketing, if any."""
    has_replicas = table == ENCOUNTERS and bucket_salt_columns(rows)
    deduplicated_df = rows.filter(F.col(BUCKET_SALT) == 0) if has_replicas else rows
    return deduplicated_df.drop(BUCKET_SALT)


def split_for_grouping(
    encounters: DataFrame, observations: DataFrame
) -> list[tuple[DataFrame, DataFrame]]:
    """Split into (encounters, observations) pairs, keeping each encounter's observations together.

    Within a pair, grouping by encounter and any ``bucket_salt_columns`` yields complete groups.
    Observations whose encounter is in a single bucket stay bucketed and are grouped without a
    shuffle. Those with a hot or null key span several buckets, so they are returned unsalted in a
    separate pair with only their own encounters.
    """
    if not bucket_salt_columns(observations):
        return [(encounters, observations)]
    key_hash = F.xxhash64(BUCKET_KEYS[OBSERVATIONS])
    salt = F.col(BUCKET_SALT)
    salted_hashes = (
        observations.filter(salt > 0).select(key_hash.alias("_spread_hash")).distinct()
    )
    # Safe to broadcast: these are among the writer's ``hot_keys``, a few per shuffle partition.
    broadcast_hashes = F.broadcast(materialize(salted_hashes, "spread-keys"))
    is_salted = key_hash == F.col("_spread_hash")
    hot_key_dfs = encounters.filter(salt == 1), observations.join(
        broadcast_hashes, is_salted, "left_semi"
    )
    return [
        (encounters, observations.join(broadcast_hashes, is_salted, "left_anti")),
        tuple(df.drop(BUCKET_SALT) for df in hot_key_dfs),
    ]

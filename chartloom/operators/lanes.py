"""Co-partition a fact table and two dimensions so that one shuffle serves both joins.

A fact references a *parent* and an *owner*, e.g. an observation references its encounter and its
patient. All three tables are split by owner into logical partitions called *lanes*. A parent is
assigned to its owner's lane and replicated to any other lane where a fact references it. Both
lookups then run within lanes, so facts are never sorted and wide joined rows are never shuffled.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import all_of, column, present
from chartloom.operators.frames import bind_to_session
from chartloom.operators.lookup import (
    LANE,
    hot_key_limit,
    hot_keys,
    row_bytes,
    salted_lookup,
)
from chartloom.operators.narrowing import build_join_prefilter
from chartloom.session import clone_session
from chartloom.workspace import materialize, run_concurrently

# A task can group or sort this many joined rows in memory.
ROWS_PER_TASK = 200_000
# Keep a hot owner's lanes much smaller than a task, so several can share a partition without skew.
_LANES_PER_SALT = 16
# The most frequent sampled labels are dictionary-encoded. The dictionary is a few MB at most.
MAX_LABELS = 4096
_MAX_LABEL_BYTES = 1024
_SAMPLED_ROWS = 200_000

_SETTINGS = {
    # Allow tables partitioned by lane to be joined on lane and key without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Repetitive rows decompress to many times their file size, so large input splits would spill.
    "spark.sql.files.maxPartitionBytes": "8m",
    # Two wide joins in one generated method exceed the JVM's JIT compilation limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_N_LANES, _SHARE = "_n_lanes", "_share"


class JoinKeys(NamedTuple):
    """Join key columns of the fact, parent and owner tables."""

    parent: str
    owner: str
    parent_id: str
    parent_owner: str
    owner_id: str


def lane_session(spark: SparkSession) -> SparkSession:
    """Return a session configured for joins within lanes, with input splits sized to match."""
    if all(spark.conf.get(name) == value for name, value in _SETTINGS.items()):
        return spark
    session = clone_session(spark)
    for name, value in _SETTINGS.items():
        session.conf.set(name, value)
    return session


def _with_n_lanes(rows: DataFrame, owner: str, hot: DataFrame | None) -> DataFrame:
    if hot is None:
        return rows.withColumn(_N_LANES, F.lit(1))
    joined = rows.join(hot, F.xxhash64(column(owner)) == F.col("_hot_hash"), "left")
    n_lanes = F.coalesce(F.col("_n_salts") * _LANES_PER_SALT, F.lit(1))
    return joined.withColumn(_N_LANES, n_lanes).drop(*hot.columns)


def _assign_lanes(
    rows: DataFrame, owner: str, share: Column, hot: DataFrame | None
) -> DataFrame:
    """Add a ``LANE`` column, using ``share`` as the offset into the owner's lanes."""
    with_offset = _with_n_lanes(rows, owner, hot).withColumn(_SHARE, share)
    lane = F.hash(column(owner)).bitwiseXOR(F.col(_SHARE))
    return with_offset.withColumn(LANE, lane).drop(_N_LANES, _SHARE)


def _lane_offset(number: Column) -> Column:
    return F.pmod(number, F.col(_N_LANES))


def _explode_lane_offsets() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(_N_LANES) - 1))


def _with_copies(parents: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Replicate parents to each (``key``, lane) pair in ``wanted`` that they don't yet cover."""
    join_keys = [key, LANE]
    required = wanted.toDF(*join_keys).filter(present(key)).distinct()
    missing = materialize(
        required.join(parents.select(*join_keys), join_keys, "left_anti"),
        "distant-links",
    )
    candidates = build_join_prefilter(missing.select(key))(parents.drop(LANE))
    return parents.unionByName(salted_lookup(missing, candidates, [key], "inner"))


def _common_labels(labels: DataFrame, n_rows: int) -> DataFrame:
    """Return the most frequent label combinations in a sample, each with a unique ``_label_no``."""
    sample = labels.sample(fraction=_SAMPLED_ROWS / max(n_rows, _SAMPLED_ROWS), seed=0)
    counts = sample.groupBy(*map(column, labels.columns)).agg(
        F.count("*").alias("_n_rows")
    )
    eligible = counts.filter(row_bytes(labels) <= _MAX_LABEL_BYTES)
    top_labels = eligible.orderBy(F.desc("_n_rows")).limit(MAX_LABELS).drop("_n_rows")
    return materialize(
        top_labels.withColumn("_label_no", F.monotonically_increasing_id()), "labels"
    )


def _apply_with_encoded_labels(
    step: Callable[[DataFrame], DataFrame], rows: DataFrame, common_labels: DataFrame
) -> DataFrame:
    """Dictionary-encode common labels, apply ``step``, then decode. Rare labels stay unencoded."""
    aliases = {
        name: f"_label_{index}" for index, name in enumerate(common_labels.columns[:-1])
    }
    dictionary = F.broadcast(common_labels.toDF(*aliases.values(), "_label_no"))
    labels_match = all_of(
        column(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    rare_labels = F.when(~present("_label_no"), F.struct(*map(column, aliases)))
    encoded = rows.join(dictionary, labels_match, "left").withColumn(
        "_rare", rare_labels
    )
    decoded = step(encoded.drop(*aliases, *aliases.values())).join(
        dictionary, "_label_no", "left"
    )
    labels = {
        name: F.coalesce(alias, F.col("_rare")[name]) for name, alias in aliases.items()
    }
    return decoded.withColumns(labels).select(*map(column, rows.columns))


def copartition_by_lane(
    owners: DataFrame,
    parents: DataFrame,
    facts: DataFrame,
    keys: JoinKeys,
    label_columns: Sequence[str] = (),
    counted_in: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Co-partition the three tables by ``LANE`` so ``lookup`` joins them without another shuffle.

    A hot owner, including null, gets multiple lanes and its parents are distributed across them.
    Facts of a hot parent are spread over all of their owner's lanes. Join key types must match.

    Args:
        label_columns: Fact columns with few distinct combinations, encoded to shrink the shuffle.
        counted_in: If given, deduplicate the facts and store each row's count in this column.
    """
    spark = facts.sparkSession
    fact_columns = [column(name) for name in facts.columns]
    owner_keys = facts.select(keys.owner).union(parents.select(keys.parent_owner))
    n_rows, hot_owners, hot_parents = run_concurrently(
        spark,
        owner_keys.union(owners.select(keys.owner_id)).count,
        partial(hot_keys, owner_keys, hot_key_limit(spark)),
        partial(hot_keys, facts.select(keys.parent), hot_key_limit(spark)),
    )
    assign_lanes = partial(_assign_lanes, hot=hot_owners)

    is_hot = F.xxhash64(column(keys.parent)) == F.col("_hot_hash")
    regular_facts = (
        facts if hot_parents is None else facts.join(hot_parents, is_hot, "left_anti")
    )
    assigned_facts = assign_lanes(
        regular_facts, keys.owner, _lane_offset(F.hash(column(keys.parent)))
    )
    required_lanes = assigned_facts.select(keys.parent, LANE)
    if counted_in:
        assigned_facts = assigned_facts.withColumn(counted_in, F.lit(1).cast("long"))
    if hot_parents is not None:
        hot_facts = facts.join(hot_parents, is_hot, "left_semi")
        hot_pairs = hot_facts.select(keys.parent, keys.owner).distinct()
        required_lanes = required_lanes.union(
            assign_lanes(hot_pairs, keys.owner, _explode_lane_offsets()).drop(
                keys.owner
            )
        )
        if counted_in:
            # Deduplicate first, since identical hot rows could be assigned to different lanes.
            hot_facts = hot_facts.groupBy(*fact_columns).agg(
                F.count("*").alias(counted_in)
            )
        assigned_facts = assigned_facts.unionByName(
            assign_lanes(hot_facts, keys.owner, _lane_offset(F.spark_partition_id()))
        )

    assigned_parents = assign_lanes(
        parents, keys.parent_owner, _lane_offset(F.hash(column(keys.parent_id)))
    )
    session = lane_session(spark)
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )

    def repartition_by_lane(rows: DataFrame) -> DataFrame:
        return bind_to_session(session, rows).repartition(n_partitions, LANE)

    owners = repartition_by_lane(
        assign_lanes(owners, keys.owner_id, _explode_lane_offsets())
    )
    parents = repartition_by_lane(
        _with_copies(assigned_parents, keys.parent_id, required_lanes)
    )
    if label_columns:
        common_labels = _common_labels(
            facts.select(*map(column, label_columns)), n_rows
        )
        facts = _apply_with_encoded_labels(
            repartition_by_lane, assigned_facts, common_labels
        )
    else:
        facts = repartition_by_lane(assigned_facts)
    if counted_in:
        facts = facts.groupBy(*fact_columns, LANE).agg(
            F.sum(counted_in).alias(counted_in)
        )
    return owners, parents, facts

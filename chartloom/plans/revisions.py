"""Upsert and reconcile re-exported encounters.

The current version of an id is the one with the latest ``exported_at``, with ties broken by the
highest ``revision_id``. Duplicate and out-of-order messages therefore don't affect the result.
"""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import present
from chartloom.operators.aggregates import top_k_per_group
from chartloom.operators.frames import empty_frame, union_all
from chartloom.operators.joins import require_unique
from chartloom.operators.reconcile import reconcile
from chartloom.plans.encounters import money_total
from chartloom.schemas import ENCOUNTER_REVISIONS, ENCOUNTERS
from chartloom.sources.folder import read_keyed, read_table
from chartloom.sources.hashed import HashedTable
from chartloom.sources.store import JobOutputs
from chartloom.workspace import materialize, run_concurrently

_VERSION_COLUMNS = ["exported_at", "revision_id"]
_ONE_CENT = Decimal("0.01")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each id."""
    return top_k_per_group(
        revisions, ["id"], [F.desc(name) for name in _VERSION_COLUMNS]
    ).drop("rank_no")


def _as_initial_revisions(encounters: DataFrame) -> DataFrame:
    return encounters.select(
        "*",
        F.lit(None).cast("timestamp").alias("exported_at"),
        F.lit(None).cast("long").alias("revision_id"),
        F.lit(None).cast(ENCOUNTERS.schema).alias("original"),
    )


class CurrentEncounters:
    """Stored table with the current row for each encounter, hash-partitioned by id.

    Id uniqueness is checked across the whole table on the initial load. A batch of revisions can
    only change the partitions containing its ids, so only those are rechecked after an upsert.
    """

    def __init__(self, outputs: JobOutputs):
        schema = _as_initial_revisions(
            empty_frame(outputs.spark, ENCOUNTERS.schema)
        ).schema
        self._table = HashedTable(outputs, "current_encounters", ["id"], schema)

    def start_from(self, data_dir: str, n_partitions: int | None = None) -> None:
        """Initialize the table from the encounters in ``data_dir``, unless it already exists."""
        if not self._table.exists():
            encounters = read_table(self._table.spark, data_dir, ENCOUNTERS)
            require_unique(encounters, ["id"], ENCOUNTERS.name)
            self._table.start_from(_as_initial_revisions(encounters), n_partitions)

    def apply(self, revisions: DataFrame) -> None:
        """Upsert revisions newer than the stored rows, keeping the initial row in ``original``."""
        original = F.when(present("revision_id"), F.col("original")).otherwise(
            F.struct(*ENCOUNTERS.columns)
        )
        stored = self._table.read_matching(revisions).select(
            "id",
            F.struct(*_VERSION_COLUMNS).alias("stored"),
            original.alias("original"),
        )
        is_newer = F.col("stored").isNull() | (
            F.struct(*_VERSION_COLUMNS) > F.col("stored")
        )
        updates = (
            latest_revisions(revisions).join(stored, "id", "left").filter(is_newer)
        )
        self._table.upsert(
            updates.select(*ENCOUNTERS.columns, *_VERSION_COLUMNS, "original")
        )
        require_unique(
            self._table.partitions_of(revisions).read(), ["id"], "the stored encounters"
        )

    def version(self) -> int:
        """Return the latest commit number, which increases with every change."""
        return self._table.current_commits()[-1].number

    def revised_since(self, version: int) -> DataFrame:
        """Return a superset of the ids revised after ``version``, reading only later commits."""
        later_commits = [
            commit
            for commit in self._table.current_commits()
            if commit.number > version
        ]
        empty_df = _as_initial_revisions(
            empty_frame(self._table.spark, ENCOUNTERS.schema)
        )
        committed_rows = union_all(
            [empty_df, *map(self._table.read_commit, later_commits)]
        )
        return committed_rows.filter(present("revision_id")).select("id").distinct()

    def matching(self, ids: DataFrame) -> DataFrame:
        """Return a superset of the current encounters for ``ids``, with their ``revision_id``."""
        return self._table.read_matching(ids).select(*ENCOUNTERS.columns, "revision_id")

    def read(self) -> DataFrame:
        """Return all current encounters, with their ``revision_id`` and ``row_status``."""
        status = (
            F.when(F.col("revision_id").isNull(), "kept")
            .when(F.col("original").isNull(), "inserted")
            .when(F.col("original") == F.struct(*ENCOUNTERS.columns), "kept")
            .otherwise("updated")
        )
        current = self._table.read()
        return current.select(
            *ENCOUNTERS.columns, "revision_id", status.alias("row_status")
        )


def upsert_encounters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Upsert re-exported encounters into the stored table, keeping one current row per id.

    ``row_status`` compares each row with the initial load: ``inserted``, ``updated`` or ``kept``.
    Id uniqueness is checked after the upsert, since every join relies on it. The partition count
    is fixed on the first run and is derived from the table size by default.
    """
    encounters = CurrentEncounters(JobOutputs(spark, output_dir))
    encounters.start_from(data_dir, n_partitions)
    encounters.apply(read_table(spark, data_dir, ENCOUNTER_REVISIONS))
    return encounters.read()


def _totals_per_patient(encounters: DataFrame) -> DataFrame:
    return (
        encounters.filter(present("patient"))
        .groupBy("patient")
        .agg(F.count("*").alias("n"), money_total("total_claim_cost").alias("cost"))
    )


def reconcile_encounter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients whose revisions change their encounter count, or total cost by over a cent."""
    encounters = read_keyed(spark, data_dir, ENCOUNTERS)
    revisions = read_table(spark, data_dir, ENCOUNTER_REVISIONS)
    latest = latest_revisions(revisions).select(*ENCOUNTERS.columns)
    unrevised = encounters.join(revisions.select("id").distinct(), "id", "left_anti")
    merged = unrevised.unionByName(latest)
    tasks = (
        partial(materialize, _totals_per_patient(df), "totals")
        for df in (encounters, merged)
    )
    return reconcile(*run_concurrently(spark, *tasks), ["patient"], {"cost": _ONE_CENT})

"""Incremental refresh of the denormalized table of observations, encounters and patients.

A refresh is a single upsert of new observations and of updated versions of the stored rows whose
encounter was revised. Each row records its batch and revision, so pending work is derived from the
table itself, and reruns and restarts are idempotent.

An updated row also keeps the match labels it was last reported with. Each report is therefore the
previous one, plus the rows written since, minus those labels, so only one full count is needed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import present
from chartloom.operators.aggregates import top_k_per_group
from chartloom.operators.frames import empty_frame, union_all
from chartloom.operators.joins import require_unique
from chartloom.operators.lanes import lane_session
from chartloom.operators.lookup import lookup
from chartloom.plans.linkage import (
    INDICATORS,
    join_metric_aggregates,
    join_records,
    join_report,
    join_metrics_from_report,
    require_unique_ids,
)
from chartloom.plans.revisions import CurrentEncounters
from chartloom.schemas import (
    ENCOUNTER_REVISIONS,
    ENCOUNTERS,
    OBSERVATION_FEED,
    OBSERVATIONS,
    PATIENTS,
)
from chartloom.sources.folder import HealthRecords, read_records_for_join, read_table
from chartloom.sources.measured import compute_metrics
from chartloom.sources.store import JobOutputs
from chartloom.sources.writers import PARQUET_WRITE_OPTIONS
from chartloom.workspace import materialize, scratch_scope

# A stored row's id, the refresh that last wrote it, and its match labels before that refresh.
_METADATA_COLUMNS = ["row_id", "written_in", "labels_before"]
_CHANGE_COUNT_COLUMNS = ["n_delivered", "n_corrected"]


def _new_row_metadata() -> dict[str, Column]:
    """Return the metadata columns for new rows, including a surrogate key.

    Observations have no natural key. Each batch is ingested only once, so the batch number plus an
    id within the batch is unique.
    """
    row_id = F.concat_ws("/", "batch_no", F.monotonically_increasing_id())
    label_fields = ", ".join(f"{name}: string" for name in INDICATORS.values())
    return {
        "row_id": row_id,
        "labels_before": F.lit(None).cast(f"struct<{label_fields}>"),
    }


def _observation_columns() -> list[Column]:
    encounter_columns = set(ENCOUNTERS.columns)
    return [
        F.col(name + "_obs" * (name in encounter_columns)).alias(name)
        for name in OBSERVATIONS.columns
    ]


def _is_current() -> Column:
    return present("shown") & F.equal_null("shown.revision_id", "revision_id")


def _needs_refresh(pending: DataFrame, encounters: DataFrame) -> bool:
    """Return whether any pending row is new or is not at its encounter's current revision."""
    if not pending.filter(~present("shown")).isEmpty():
        return True
    stored_revisions = pending.select(
        F.col("encounter").alias("id"), "shown"
    ).distinct()
    compared = stored_revisions.join(
        encounters.select("id", "revision_id"), "id", "left"
    )
    return not compared.filter(~_is_current()).isEmpty()


class JoinedTable:
    """The joined rows, a batch log, and two report rows per refresh. The initial load is refresh 0."""

    def __init__(self, outputs: JobOutputs):
        # A row is only ever rewritten to apply a revision.
        self._rows = outputs.table(
            "current_joined",
            keys=["row_id"],
            sorted_by="encounter",
            replacing=present("revision_id"),
        )
        self._batches = outputs.table("joined_batches")
        self._reports = outputs.table("refresh_report")

    def start_from(self, data_dir: str) -> None:
        """Write the initial load and its report, skipping any step an earlier run completed."""
        spark = self._rows.spark
        if not self._rows.exists():
            records = read_records_for_join(spark, data_dir)
            require_unique_ids(records)
            lineage = {
                "batch_no": F.lit(None).cast("int"),
                "revision_id": F.lit(None).cast("long"),
            }
            history = (
                join_records(records)
                .withColumns(lineage)
                .withColumns(_new_row_metadata())
            )
            initial_rows = history.withColumn("written_in", F.lit(0))
            self._rows.replace(initial_rows, in_place=True, **PARQUET_WRITE_OPTIONS)
        if not self._reports.exists():
            metrics = compute_metrics(
                self._rows.read(), join_metric_aggregates()
            ) | dict.fromkeys(_CHANGE_COUNT_COLUMNS, 0)
            n_observations = read_table(spark, data_dir, OBSERVATIONS).count()
            if metrics["rows_after"] != n_observations:
                raise RuntimeError(
                    f"Joining {n_observations} rows gained or lost some: {metrics}"
                )
            self._report(0, metrics, encounters_at=0)

    def refresh(
        self, feed: DataFrame, encounters: CurrentEncounters, patients: DataFrame
    ) -> None:
        """Ingest new batches and update the rows of revised encounters."""
        checkpoint, *_ = last_report = self._last_report()
        refresh_no = checkpoint.refresh_no + 1
        encounters_at = encounters.version()
        new_rows = self._unseen(
            feed.select(*OBSERVATIONS.columns, "batch_no"), checkpoint
        )
        stale_rows = self._rows_citing(
            encounters.revised_since(checkpoint.encounters_at), refresh_no
        )
        pending = union_all([stale_rows, new_rows.withColumns(_new_row_metadata())])
        pending = materialize(pending, "pending-rows")

        encounter_ids = pending.filter(present("encounter")).select(
            F.col("encounter").alias("id")
        )
        current_encounters = materialize(
            encounters.matching(encounter_ids.distinct()), "cited-encounters"
        )
        if _needs_refresh(pending, current_encounters):
            joined = join_records(HealthRecords(patients, current_encounters, pending))
            upserts = joined.filter(~_is_current()).withColumn(
                "written_in", F.lit(refresh_no)
            )
            self._rows.upsert(upserts.select(*self._no_rows().columns), surely_any=True)
        if (self._version(), encounters_at) != (
            checkpoint.rows_at,
            checkpoint.encounters_at,
        ):
            written_rows = materialize(self._written_after(checkpoint), "written-rows")
            require_unique(written_rows, ["row_id"], "the refreshed rows")
            self._enter_batches(written_rows, feed, refresh_no)
            metrics = _updated(join_metrics_from_report(last_report), written_rows)
            self._report(refresh_no, metrics, encounters_at)

    def read(self) -> DataFrame:
        """Return the current rows, each with its source ``batch_no`` and ``revision_id``."""
        return (
            self._rows.read().select(*self._no_rows().columns).drop(*_METADATA_COLUMNS)
        )

    def _no_rows(self) -> DataFrame:
        latest = self._rows.read_commit(self._rows.current_commits()[-1])
        return empty_frame(self._rows.spark, latest.schema)

    def _last_report(self) -> list[Row]:
        return self._reports.read().orderBy(F.desc("refresh_no")).take(len(INDICATORS))

    def _written_after(self, report: Row) -> DataFrame:
        """Return the batch and latest labels of unreported rows, reading only later commits."""
        new_commits = [
            commit
            for commit in self._rows.current_commits()
            if commit.number > report.rows_at
        ]
        writes = enumerate([self._no_rows(), *map(self._rows.read_commit, new_commits)])
        numbered = union_all(
            [rows.withColumn("write_no", F.lit(n)) for n, rows in writes]
        )
        versions = numbered.filter(F.col("written_in") > report.refresh_no).select(
            "row_id", "write_no", "batch_no", "labels_before", *INDICATORS.values()
        )
        # Duplicates are only possible if a refresh was interrupted before writing its report.
        if len(new_commits) > 1:
            return top_k_per_group(versions, ["row_id"], [F.desc("write_no")])
        return versions

    def _unseen(self, feed: DataFrame, report: Row) -> DataFrame:
        """Return feed rows whose batch is neither in the batch log nor written since the report."""
        ingested_batches = self._written_after(report).select("batch_no")
        if self._batches.exists():
            ingested_batches = ingested_batches.union(
                self._batches.read().select("batch_no")
            )
        return lookup(feed, ingested_batches.distinct(), ["batch_no"], "left_anti")

    def _version(self) -> int:
        return self._rows.current_commits()[-1].number

    def _rows_citing(self, ids: DataFrame, refresh_no: int) -> DataFrame:
        """Return the stored observations for the given encounters, pruning the other joined columns."""
        encounter_ids = materialize(ids.toDF("encounter"), "revised-ids")
        labels = F.when(
            F.col("written_in") < refresh_no, F.struct(*INDICATORS.values())
        )
        candidates = self._rows.read_matching(encounter_ids).select(
            *_observation_columns(),
            "batch_no",
            "row_id",
            labels.otherwise(F.col("labels_before")).alias("labels_before"),
            F.struct("revision_id").alias("shown"),
        )
        return lookup(candidates, encounter_ids, ["encounter"], "left_semi")

    def _enter_batches(
        self, written_rows: DataFrame, feed: DataFrame, refresh_no: int
    ) -> None:
        """Check the row counts of newly ingested batches against the feed, then log the batches."""
        new_rows = written_rows.filter(~present("labels_before"))
        batch_counts = new_rows.groupBy("batch_no").agg(F.count("*").alias("n_rows"))
        feed_counts = feed.groupBy("batch_no").agg(F.count("*").alias("n_fed"))
        if (
            mismatch := batch_counts.join(feed_counts, "batch_no")
            .filter("n_rows != n_fed")
            .first()
        ):
            raise RuntimeError(
                f"A refresh gained or lost rows of a batch: {mismatch.asDict()}"
            )
        if self._batches.exists():
            batch_counts = batch_counts.join(
                self._batches.read(), "batch_no", "left_anti"
            )
        self._batches.append_any(
            batch_counts.withColumn("refresh_no", F.lit(refresh_no))
        )
        self._batches.fold_if_fragmented()

    def _report(
        self, refresh_no: int, metrics: Mapping[str, int], encounters_at: int
    ) -> None:
        rows_before = metrics["rows_after"] - metrics["n_delivered"]
        report = join_report(self._rows.spark, rows_before, metrics).select(
            F.lit(refresh_no).alias("refresh_no"),
            "*",
            *(
                F.lit(metrics[name]).cast("long").alias(name)
                for name in _CHANGE_COUNT_COLUMNS
            ),
            F.lit(self._version()).alias("rows_at"),
            F.lit(encounters_at).alias("encounters_at"),
        )
        self._reports.append(report)
        self._reports.fold_if_fragmented()


def _updated(metrics: Mapping[str, int], written_rows: DataFrame) -> dict[str, int]:
    """Return the join metrics updated for the written rows, plus insert and update counts."""
    previous_labels = written_rows.filter(present("labels_before")).select(
        "labels_before.*"
    )
    added, removed = (
        compute_metrics(rows, join_metric_aggregates())
        for rows in (written_rows, previous_labels)
    )
    n_corrected = removed["rows_after"]
    change_counts = {
        "n_delivered": added["rows_after"] - n_corrected,
        "n_corrected": n_corrected,
    }
    return {
        name: n + added[name] - removed[name] for name, n in metrics.items()
    } | change_counts


def refresh_joined_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the ``denormalize_observations`` table from the feed and revisions.

    The first run loads the history. Every run then ingests new batches, which must be complete,
    and updates rows whose encounter has a later revision. Each refresh records its counts in
    ``refresh_report``. Fails on duplicate ids or a row count mismatch.
    """
    outputs = JobOutputs(spark, output_dir)
    session = lane_session(spark)
    session_outputs = JobOutputs(session, outputs.path)
    table = JoinedTable(session_outputs)
    encounters = CurrentEncounters(session_outputs)
    with scratch_scope(spark, "refresh"):
        table.start_from(data_dir)
        encounters.start_from(data_dir)
        encounters.apply(read_table(session, data_dir, ENCOUNTER_REVISIONS))
        patients = read_table(session, data_dir, PATIENTS)
        require_unique(patients, ["id"], PATIENTS.name)
        table.refresh(
            read_table(session, data_dir, OBSERVATION_FEED), encounters, patients
        )
    return JoinedTable(outputs).read()

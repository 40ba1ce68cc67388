"""A stored table of daily vital signs that supports incremental updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.clinical import VITAL_COLUMNS
from chartloom.functions.columns import zero_if_null, total
from chartloom.operators.reshape import pivot_aggregates
from chartloom.plans.readings import (
    PATIENT_DAY_KEYS,
    with_observation_day,
    numeric,
    filter_vital_signs,
    sign_columns,
)
from chartloom.sources.store import JobOutputs
from chartloom.workspace import materialized_briefly

_SUM_COLUMNS = sign_columns(suffix="_sum")
_COUNT_COLUMNS = sign_columns(suffix="_count")
_ADDITIVE_COLUMNS = [*_SUM_COLUMNS, *_COUNT_COLUMNS]


def _sums_and_counts(observations: DataFrame, *extra_keys: Column) -> DataFrame:
    return (
        numeric(with_observation_day(filter_vital_signs(observations)))
        .groupBy(*PATIENT_DAY_KEYS, *extra_keys)
        .agg(
            *pivot_aggregates(total, "code", "value_num", _SUM_COLUMNS),
            *pivot_aggregates(F.count, "code", "value_num", _COUNT_COLUMNS),
        )
    )


def _with_means(totals: DataFrame) -> DataFrame:
    means = {
        name: F.try_divide(f"{name}_sum", f"{name}_count") for name in VITAL_COLUMNS
    }
    return totals.withColumns(means)


class DailyVitalsTable:
    """A table with one row per patient and day, holding each vital sign's sum, count and mean.

    The sums and counts let late-arriving data update a mean exactly without rereading the history.
    Each row also tracks its applied batch ids in ``deliveries``, which makes upserts idempotent.
    """

    def __init__(self, outputs: JobOutputs, name: str):
        self._stored = outputs.table(name, keys=PATIENT_DAY_KEYS, sorted_by="obs_day")

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self._stored.exists()

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table from the observations in ``history``, which may be empty."""
        lineage_cols = {
            "in_history": F.lit(True),
            "deliveries": F.array().cast("array<bigint>"),
        }
        self._stored.replace(
            _with_means(_sums_and_counts(history).withColumns(lineage_cols))
        )

    def add(self, observations: DataFrame, delivery: Column) -> None:
        """Upsert the patient-days affected by these rows. ``delivery`` is each row's batch id."""
        totals = _sums_and_counts(observations, delivery.cast("long").alias("delivery"))
        with materialized_briefly(totals, "new-days") as incoming:
            self._stored.upsert(_with_means(self._changed_days(incoming)))

    def _changed_days(self, incoming: DataFrame) -> DataFrame:
        existing = self._stored.read_matching(incoming).select(
            *PATIENT_DAY_KEYS, F.struct("*").alias("old")
        )
        is_applied = F.array_contains("old.deliveries", F.col("delivery"))
        unapplied = incoming.join(existing, PATIENT_DAY_KEYS, "left").filter(
            ~F.coalesce(is_applied, F.lit(False))
        )
        applied_batches = F.coalesce(F.first("old.deliveries"), F.array())
        return unapplied.groupBy(*PATIENT_DAY_KEYS).agg(
            *(
                (F.sum(name) + zero_if_null(F.first(f"old.{name}"))).alias(name)
                for name in _ADDITIVE_COLUMNS
            ),
            F.coalesce(F.first("old.in_history"), F.lit(False)).alias("in_history"),
            F.array_sort(F.concat(applied_batches, F.collect_list("delivery"))).alias(
                "deliveries"
            ),
        )

    def means(self) -> DataFrame:
        """Return daily means, ``n_numeric`` counts and ``row_status`` since the initial load."""
        status = (
            F.when(F.size("deliveries") == 0, "kept")
            .when(F.col("in_history"), "updated")
            .otherwise("inserted")
        )
        return self._stored.read().select(
            *PATIENT_DAY_KEYS,
            *VITAL_COLUMNS,
            sum(map(F.col, _COUNT_COLUMNS), F.lit(0)).alias("n_numeric"),
            status.alias("row_status"),
        )

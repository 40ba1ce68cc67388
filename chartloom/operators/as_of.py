"""As-of join: look up the last known value before a timestamp.

Probe rows are never range-joined to their history. Each key's timeline is split into time buckets
that are scanned independently, which spreads a hot key across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import present
from chartloom.operators.frames import union_all
from chartloom.operators.lookup import lookup
from chartloom.workspace import materialize

# Each time bucket spans 2**39 microseconds, about six days.
_TIME_BUCKET_BITS = 39


def with_previous_value(
    probes: DataFrame, history: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Add ``previous_at`` and ``previous_value``: the key's latest value strictly before ``time``.

    Timestamp ties resolve to the maximum value. Probe rows with a null key or time get nulls.
    ``probes`` is scanned several times, so it should be materialized.
    """
    keys_and_time = [*keys, time]
    probe_times = probes.filter(present(*keys_and_time)).select(
        *keys_and_time, F.lit(True).alias("asked")
    )
    matching_history = lookup(
        history.filter(present(*keys_and_time)).select(*keys_and_time, value),
        probe_times.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    timeline = (
        union_all([matching_history, probe_times])
        .groupBy(*keys_and_time)
        .agg(F.max(value).alias(value), F.max("asked").alias("asked"))
        .withColumn("piece", F.shiftright(F.unix_micros(time), _TIME_BUCKET_BITS))
    )
    observation = F.when(
        present(value),
        F.struct(
            F.col(time).alias("previous_at"), F.col(value).alias("previous_value")
        ),
    )

    # Forward-fill within each bucket, then keep only its probe rows and its last row.
    bucket_window = Window.partitionBy(*keys, "piece").orderBy(time)
    previous = F.last(observation, True).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    filled = timeline.withColumns(
        {
            "known": observation,
            "earlier": previous,
            "is_last": F.lead(time).over(bucket_window).isNull(),
        }
    )
    bucket_results = materialize(
        filled.filter(F.col("asked") | F.col("is_last")), "timeline"
    )

    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = F.last(F.coalesce("known", "earlier"), True).over(prior_buckets_window)
    carryovers = bucket_results.filter("is_last").select(
        *keys, "piece", carryover.alias("carried")
    )
    previous_values = (
        bucket_results.filter("asked")
        .join(carryovers, [*keys, "piece"])
        .select(*keys_and_time, F.coalesce("earlier", "carried").alias("previous"))
    )
    return lookup(
        probes, previous_values.select(*keys_and_time, "previous.*"), keys_and_time
    )

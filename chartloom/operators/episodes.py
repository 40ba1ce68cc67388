"""Merge overlapping intervals into episodes, for any number of intervals per key.

A sweep line counts each key's open intervals: an episode starts when the count rises above 0 and
ends when it returns to 0. The running sums are range-partitioned, so a key's timeline never has
to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import total
from chartloom.operators.numbering import with_position, with_running_sums


def _episode_boundaries(
    intervals: DataFrame, key: str, start: str, end: str, amount: str
) -> DataFrame:
    """Return the start and end ``instant`` of each episode, with the running totals at each."""
    is_start = F.col("side") == 0
    events = (
        intervals.select(
            key, amount, F.posexplode(F.array(start, end)).alias("side", "instant")
        )
        .groupBy(key, "instant")
        .agg(
            F.count_if(is_start).alias("n_opened"),
            (F.count_if(is_start) - F.count_if(~is_start)).alias("change"),
            total(amount, is_start).alias("added"),
        )
    )
    sum_columns = {"n_open": "change", "n_so_far": "n_opened", "amount_so_far": "added"}
    cumulative = with_running_sums(events, [key], ["instant"], sum_columns)

    # Negate the prior totals on start rows, so that start + end gives the episode's totals.
    start_row = F.struct(
        F.lit(False).alias("is_end"),
        (F.col("n_opened") - F.col("n_so_far")).alias("n"),
        (F.col("added") - F.col("amount_so_far")).alias("amount"),
    )
    end_row = F.struct(
        F.lit(True).alias("is_end"),
        F.col("n_so_far").alias("n"),
        F.col("amount_so_far").alias("amount"),
    )
    n_open = F.col("n_open")
    boundaries = F.array(
        F.when(n_open == F.col("change"), start_row), F.when(n_open == 0, end_row)
    )
    return cumulative.select(key, "instant", F.inline(F.array_compact(boundaries)))


def merge_intervals(
    intervals: DataFrame, key: str, start: str, end: str, amount: str
) -> DataFrame:
    """Merge each key's transitively overlapping intervals into one row per episode.

    Bounds are inclusive. Keys and bounds must be non-null, and ``end`` must not precede ``start``.

    Returns:
        The key; ``episode_no``, numbered chronologically from 1; ``episode_start`` and
        ``episode_end``; ``n_intervals``; ``total_amount``, treating nulls as 0; and
        ``next_start``, the start of the key's next episode.
    """
    boundaries = _episode_boundaries(intervals, key, start, end, amount)
    numbered = with_position(
        boundaries, ["instant", "is_end"], "position", within=[key]
    )

    # Starts and ends alternate. Copy each start to the previous episode to supply its next_start.
    is_end = F.col("is_end")
    is_current_episode = F.col("n_back") == 0
    copy_to_previous = ~is_end & (F.col("position") > 0)
    exploded = numbered.withColumn(
        "n_back", F.explode(F.sequence(F.lit(0), copy_to_previous.cast("int")))
    )
    episode_no = F.shiftright("position", 1) + 1 - F.col("n_back")
    return exploded.groupBy(key, episode_no.alias("episode_no")).agg(
        F.min("instant").alias("episode_start"),
        F.max(F.when(is_end, F.col("instant"))).alias("episode_end"),
        total("n", is_current_episode).alias("n_intervals"),
        total("amount", is_current_episode).alias("total_amount"),
        F.max(F.when(~is_current_episode, F.col("instant"))).alias("next_start"),
    )

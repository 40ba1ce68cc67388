"""Point-in-interval lookups without a range join.

Each interval is binned on a grid whose cell size matches its length, and each cell is swept once.
Cost therefore scales with row count rather than interval length or overlap, and a hot key's
timeline is distributed across many tasks.

Internally, a span is an integer range from ``first`` to ``last``. It represents ``n_covering``
intervals, of which ``best`` is the preferred match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import zero_if_null, present
from chartloom.operators.frames import union_all
from chartloom.operators.lookup import lookup
from chartloom.workspace import materialize

# A period is 2**39 microseconds, about six days.
_PERIOD_BITS = 39
# Cell size grows by a factor of 2**3 at each grid level.
_GRID_STEP_BITS = 3


def _aggregate_coverage(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("n_covering").alias("n_covering"), F.min("best").alias("best")
    )


def _split_at_periods(first: Column, last: Column) -> Column:
    """Split a long interval into a head, a middle span measured in whole periods, and a tail.

    This keeps microsecond cells no longer than a period, and leaves few positions per period cell.
    """

    def make_span(unit_bits: int, low: Column, high: Column) -> Column:
        return F.struct(
            F.lit(unit_bits).alias("unit_bits"), low.alias("first"), high.alias("last")
        )

    next_period = F.shiftright(first, _PERIOD_BITS) + 1
    last_period = F.shiftright(last, _PERIOD_BITS)
    split_spans = F.array(
        make_span(0, first, F.shiftleft(next_period, _PERIOD_BITS) - 1),
        make_span(_PERIOD_BITS, next_period, last_period - 1),
        make_span(0, F.shiftleft(last_period, _PERIOD_BITS), last),
    )
    return F.when(next_period < last_period, split_spans).otherwise(
        F.array(make_span(0, first, last))
    )


def _cell_index(position: Column) -> Column:
    return F.call_function("shiftright", position, F.col("grid"))


def _grid_of_span() -> Column:
    """Return the coarsest grid whose cells are no longer than the span."""
    length_bits = F.length(F.bin(F.col("last") - F.col("first") + 1)) - 1
    return length_bits - length_bits % _GRID_STEP_BITS


def _split_spans_by_cell(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each span into segments at the cell boundaries of its grid.

    A span is at least one cell long, so every segment touches a boundary. A segment that reaches
    the cell's end covers all positions from its start onward and uses the forward sweep (1). Any
    other segment covers all positions up to its end and uses the backward sweep (-1).
    """
    first, last = F.col("first"), F.col("last")
    segments = spans.withColumn(
        "cell", F.explode(F.sequence(_cell_index(first), _cell_index(last)))
    )
    reaches_end = _cell_index(last + 1) > F.col("cell")
    return segments.select(
        *keys,
        "grid",
        "cell",
        F.when(reaches_end, 1).otherwise(-1).alias("direction"),
        F.when(reaches_end, first).otherwise(-last).alias("met_at"),
        "n_covering",
        "best",
    )


def _sweep(
    positions: DataFrame, spans: DataFrame, keys: Sequence[str], grids: list[int]
) -> DataFrame:
    """Compute ``n_covering`` and ``best`` for each ``_position`` covered by a span of its key."""
    position = F.col("_position")
    probes = (
        positions.withColumn("grid", F.explode(F.lit(grids)))
        .withColumn("direction", F.explode(F.lit([1, -1])))
        .withColumns(
            {"cell": _cell_index(position), "met_at": position * F.col("direction")}
        )
    )
    window = (
        Window.partitionBy(*keys, "grid", "cell", "direction")
        .orderBy("met_at", position.isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative = union_all([_split_spans_by_cell(spans, keys), probes]).withColumns(
        {
            "n_covering": F.sum("n_covering").over(window),
            "best": F.min("best").over(window),
        }
    )
    return _aggregate_coverage(
        cumulative.filter(present(position, "best")), [*keys, "_position"]
    )


def _build_spans(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    label: str,
) -> DataFrame:
    """Build distinct spans from the intervals that overlap the time range of their key's points."""
    start, stop = (F.unix_micros(bound) for bound in bounds)
    time_ranges = points.groupBy(*keys).agg(
        F.min("_time").alias("_from"), F.max("_time").alias("_to")
    )
    overlapping = lookup(
        intervals.select(*keys, *bounds, label), time_ranges, keys, "inner"
    ).filter((start <= stop) & (start <= F.col("_to")) & (stop >= F.col("_from")))
    spans = overlapping.select(
        *keys,
        F.inline(_split_at_periods(start, stop)),
        F.lit(1).alias("n_covering"),
        F.struct((-start).alias("recency"), F.col(label).alias("label")).alias("best"),
    )
    return _aggregate_coverage(spans, [*keys, "unit_bits", "first", "last"]).withColumn(
        "grid", _grid_of_span()
    )


def with_covering_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    bounds: tuple[str, str],
    label: str,
) -> DataFrame:
    """Add the count of the key's intervals covering ``time`` and the latest-starting one's label.

    The new columns are ``n_covering`` and ``latest_covering``; ties go to the smallest label.
    Bounds are inclusive, and a null or reversed interval covers nothing. ``points`` is scanned
    several times, so it should be materialized.
    """
    timed_points = points.withColumn("_time", F.unix_micros(time))
    spans = materialize(
        _build_spans(timed_points, intervals, keys, bounds, label), "spans"
    )
    null_best = F.lit(None).cast(spans.schema["best"].dataType)
    result = timed_points.withColumns({"_n": F.lit(0).cast("long"), "_best": null_best})

    # Sweep once in microseconds, and once in periods if any interval is long enough.
    for unit_bits, grids in (
        spans.groupBy("unit_bits").agg(F.collect_set("grid")).collect()
    ):
        position = F.shiftright("_time", unit_bits).alias("_position")
        probes = timed_points.select(*keys, position)
        unit_spans = spans.filter(F.col("unit_bits") == unit_bits)
        coverage = materialize(
            _sweep(probes.dropna().distinct(), unit_spans, keys, grids), "covered"
        )
        joined = lookup(
            result.select("*", position), coverage, probes.columns, fact_keys=probes
        )
        result = joined.withColumns(
            {
                "_n": F.col("_n") + zero_if_null("n_covering"),
                "_best": F.least("_best", "best"),
            }
        ).drop("_position", "n_covering", "best")

    latest_label = F.col("_best")["label"].alias("latest_covering")
    return result.select(*points.columns, F.col("_n").alias("n_covering"), latest_label)

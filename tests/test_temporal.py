"""Test as-of and interval joins against brute-force reference implementations."""

import datetime
import random

import pytest

from chartloom.operators.as_of import with_previous_value
from chartloom.operators.intervals import with_covering_interval
from tests.support import assert_rows, at, make_df

MICROSECOND = datetime.timedelta(microseconds=1)
KEYS = ["busy", "busy", "busy", "other", None]


def timestamp_near_epoch(rng: random.Random) -> datetime.datetime:
    """Return a random timestamp microseconds to decades from the epoch, often on a bucket boundary."""
    offset_micros = rng.choice([2 ** rng.randrange(50), int(2 ** rng.uniform(0, 50))])
    return (
        at("1970-01-01")
        + (rng.choice([-1, 1]) * offset_micros + rng.randint(-1, 1)) * MICROSECOND
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_as_of_join_finds_previous_value_across_any_gap(spark, seed):
    rng = random.Random(seed)
    timestamps = [timestamp_near_epoch(rng) for _ in range(150)] + [None]
    history = [
        (rng.choice(KEYS), rng.choice(timestamps), rng.random()) for _ in range(200)
    ]
    probes = [(rng.choice([*KEYS, "new"]), rng.choice(timestamps)) for _ in range(400)]

    def find_previous_value(key, ts):
        candidates = [
            (t, v) for k, t, v in history if key and ts and t and k == key and t < ts
        ]
        return max(candidates, default=(None, None))

    result = with_previous_value(
        make_df(spark, "k string, t timestamp", probes),
        make_df(spark, "k string, t timestamp, v double", history),
        ["k"],
        "t",
        "v",
    )
    assert_rows(result, [(*probe, *find_previous_value(*probe)) for probe in probes])


def run_interval_join(spark, points, intervals):
    return with_covering_interval(
        make_df(spark, "k string, t timestamp", points),
        make_df(
            spark, "k string, start timestamp, stop timestamp, id string", intervals
        ),
        ["k"],
        "t",
        ("start", "stop"),
        "id",
    )


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_interval_join_handles_any_interval_length(spark, seed):
    rng = random.Random(seed)
    starts = [timestamp_near_epoch(rng) for _ in range(120)]
    intervals = [
        ("busy", at("1900-01-01"), at("9999-12-31"), "open"),
        ("busy", None, None, "null"),
    ]
    for n in range(300):
        start = rng.choice(starts)
        length = rng.choice(
            [-1, 0, 8 ** rng.randrange(16) - 1, int(2 ** rng.uniform(0, 46))]
        )
        intervals.append(
            (rng.choice(KEYS), start, start + length * MICROSECOND, f"i{n}")
        )
    boundaries = [ts for interval in intervals[2:] for ts in interval[1:3]]
    timestamps = [ts + rng.randint(-1, 1) * MICROSECOND for ts in boundaries] + [None]
    points = [(rng.choice([*KEYS, "new"]), rng.choice(timestamps)) for _ in range(800)]

    def match_by_brute_force(key, ts):
        matches = [
            (ts - start, id_)
            for k, start, stop, id_ in intervals
            if key and ts and start and k == key and start <= ts <= stop
        ]
        return len(matches), min(matches)[1] if matches else None

    expected = [(*point, *match_by_brute_force(*point)) for point in points]
    assert_rows(run_interval_join(spark, points, intervals), expected)


def test_interval_join_preserves_unmatched_points(spark):
    points = [("a", at("2020-01-01"))] * 2
    assert_rows(
        run_interval_join(spark, points, []), [("a", at("2020-01-01"), 0, None)] * 2
    )


@pytest.mark.parametrize("gap", [1, 100_000])
def test_counts_heavily_overlapping_intervals_without_join_explosion(spark, gap):
    timestamps = [
        at("2020-01-01") + datetime.timedelta(seconds=n * gap) for n in range(20_000)
    ]
    intervals = [
        ("a", ts, at("9999-12-31"), f"i{n}") for n, ts in enumerate(timestamps)
    ]
    expected = [("a", ts, n + 1, f"i{n}") for n, ts in enumerate(timestamps)]
    assert_rows(
        run_interval_join(spark, [("a", ts) for ts in timestamps], intervals), expected
    )

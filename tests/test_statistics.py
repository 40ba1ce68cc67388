"""Test quantiles, row numbering, partial aggregates and sigma clipping against NumPy and plain Python."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartloom.operators.aggregates import merge_stats, most_frequent, partial_stats
from chartloom.operators.clipping import sigma_clipped_limits
from chartloom.operators.correlation import pairwise_correlation
from chartloom.operators.numbering import with_position
from chartloom.operators.quantiles import (
    DENSE_VALUES,
    describe,
    rank_values,
    value_counts,
)
from chartloom.plans.analytes import clipped_analyte_limits
from chartloom.session import overridden
from tests.support import assert_rows, make_df, numeric_values_by_code, rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(scope="module")
def samples() -> dict[str | None, list[float]]:
    rng = random.Random(1)
    return {
        "one": [7.0],
        "even": [1.0, 2.0, 3.0, 10.0],
        "constant": [0.1] * 7,
        "signs": [-1e9, -2.5, -1e-300, -0.0, 0.0, 5e-324, 2.5, 2.5, 1e9],
        "one band": [1e6 + rng.random() for _ in range(200)],
        "ties": [float(rng.randrange(5)) for _ in range(301)],
        "long tail": [rng.lognormvariate(0, 2) for _ in range(400)],
        "typo": [rng.gauss(100, 5) for _ in range(60)] + [1e15],
        "one stray": [5.0] * 20 + [6.0],
        None: [3.0, 4.0],
    }


def make_samples_df(spark, samples):
    data = [(key, value) for key, group in samples.items() for value in group]
    return make_df(spark, "k string, v double", data).repartition(5)


def numpy_summary_stats(values):
    stddev = float(np.std(values, ddof=1)) if len(values) > 1 else None
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
    return len(values), float(np.mean(values)), stddev, *quantiles


def reference_clipped_stats(values):
    inliers = np.array(values)
    for _ in range(10):
        if inliers.min() < inliers.max():
            inliers = inliers[abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)]
    margin = 3 * inliers.std(ddof=1) if inliers.min() < inliers.max() else 0
    return (
        len(values),
        len(inliers),
        float(inliers.mean() - margin),
        float(inliers.mean() + margin),
    )


def test_describe_matches_numpy(spark, samples):
    expected = [(key, *numpy_summary_stats(values)) for key, values in samples.items()]
    assert_rows(describe(make_samples_df(spark, samples), ["k"], "v"), expected)


def test_describe_matches_numpy_for_dense_values(spark, samples):
    dense = samples["one band"]
    mixed_samples = samples | {
        None: [*dense, *dense[:50], 1.0, 3e6],
        "negative": [-v for v in dense],
    }
    expected = [
        (key, *numpy_summary_stats(values)) for key, values in mixed_samples.items()
    ]
    with overridden(spark, {DENSE_VALUES: True}):
        assert_rows(
            describe(make_samples_df(spark, mixed_samples), ["k"], "v"), expected
        )


def test_ranking_dense_values_at_large_offset_avoids_partition_skew(spark):
    df = spark.range(4000).select((1e6 + F.col("id") / 2**16).alias("v"))
    with overridden(spark, NO_COALESCE_CONF):
        ranked_df = rank_values(value_counts(df, [], "v"), [], dense=True)
        ranked_rows = sorted(
            ranked_df.select("value", "n_below", F.spark_partition_id()).collect()
        )
    assert [n_below for _, n_below, _ in ranked_rows] == list(range(4000))
    assert (
        max(Counter(partition_id for *_, partition_id in ranked_rows).values()) < 1000
    )


def test_describe_without_grouping_keys(spark, samples):
    df = make_samples_df(spark, {"all": samples["long tail"]})
    assert_rows(describe(df, [], "v"), [numpy_summary_stats(samples["long tail"])])


@pytest.mark.parametrize(
    "values_per_task", [100, 1000], ids=["split groups", "whole groups"]
)
def test_sigma_clipping_matches_reference(spark, samples, monkeypatch, values_per_task):
    monkeypatch.setattr(
        "chartloom.operators.clipping.MAX_VALUES_PER_TASK", values_per_task
    )
    expected = [
        (key, *reference_clipped_stats(values))
        for key, values in samples.items()
        if key
    ]
    assert_rows(
        sigma_clipped_limits(make_samples_df(spark, samples), ["k"], "v"), expected
    )


def test_clipped_analyte_limits_match_reference(spark, medium_tables):
    values_by_code = numeric_values_by_code(medium_tables)
    expected = [
        (code, *reference_clipped_stats(values))
        for code, values in values_by_code.items()
    ]
    assert_rows(clipped_analyte_limits(spark, medium_tables), expected)


def test_positions_are_contiguous_when_group_spans_range_partitions(spark):
    rng = random.Random(2)
    groups = {"big": rng.sample(range(10**6), 900), "small": [4, 2], "single": [9]}
    data = [(key, value) for key, group in groups.items() for value in group]
    with overridden(spark, NO_COALESCE_CONF):
        numbered_df = with_position(
            make_df(spark, "k string, v int", data), [F.desc("v")], "n", ["k"]
        )
    expected = [
        (key, value, position)
        for key, group in groups.items()
        for position, value in enumerate(sorted(group, reverse=True))
    ]
    assert_rows(numbered_df, expected)


def test_merged_mean_is_weighted_by_count(spark):
    data = [
        (1, "a", 1.0),
        (2, "a", 2.0),
        (2, "a", 6.0),
        (1, "text", None),
        (1, None, 5.0),
    ]
    chunks_df = make_df(spark, "chunk int, k string, v double", data)
    merged_df = merge_stats(partial_stats(chunks_df, ["chunk", "k"], F.col("v")), ["k"])
    assert_rows(merged_df, [("a", 3, 9.0, 3.0), ("text", 0, 0.0, None)])


def test_most_frequent_breaks_ties_by_key_and_skips_null(spark):
    keys_df = make_df(
        spark, "k string", [(key,) for key in [*"ccbbaz", None, None, None]]
    )
    assert most_frequent(keys_df, ["k"], 3).collect() == [("b", 2), ("c", 2), ("a", 1)]


def test_correlation_is_null_for_constant_columns_or_no_complete_pairs(spark):
    data = [(1.0, 5.0, 0.1, None), (2.0, 3.0, 0.1, None), (3.0, 1.0, 0.1, None)]
    df = make_df(
        spark, "a double, b double, flat double, gone double", data
    ).repartition(3)
    correlations_with_a = [
        row[1:] for row in rows(pairwise_correlation(df)) if row[0] == "a"
    ]
    assert_rows(
        correlations_with_a, [("b", 3, -1.0), ("flat", 3, None), ("gone", 0, None)]
    )

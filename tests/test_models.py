"""Tests that validate models against NumPy references and on held-out dates."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartloom.operators.clustering import with_cluster
from chartloom.operators.regression import fit_least_squares, fit_logistic
from chartloom.plans import models
from chartloom.schemas import OBSERVATIONS, PATIENTS
from chartloom.session import overridden
from chartloom.sources.folder import read_table
from chartloom.sources.store import JobOutputs
from tests.support import assert_rows, at, day, make_df, reference_observations


def pairwise_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    score_diffs = np.subtract.outer(
        scores[is_positive].to_numpy(), scores[~is_positive].to_numpy()
    )
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def distances_to_centroids(
    points: np.ndarray, clusters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's squared distances to its assigned centroid and its nearest centroid."""
    centroids = np.array(
        [points[clusters == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return squared_distances[np.arange(len(points)), clusters], squared_distances.min(
        axis=1
    )


def test_least_squares_matches_numpy_and_skips_incomplete_rows(spark):
    data = np.random.default_rng(0).normal([120, 20_000, 80], [15, 8000, 10], (50, 3))
    df = make_df(
        spark, "a double, b double, y double", [*data.tolist(), (1.0, 1.0, None)]
    )
    model = fit_least_squares(df, ["a", "b"], "y")
    expected = np.linalg.lstsq(np.c_[np.ones(50), data[:, :2]], data[:, 2])[0]
    assert [model.intercept, *model.weights.values()] == pytest.approx(expected)


@pytest.mark.parametrize(
    "data",
    [
        [],
        [(1.0, 2.0, 3.0), (2.0, 7.0, 1.0)],
        [(0.1, float(n), float(n)) for n in range(9)],
        [(0.1 * n, 0.3 * n + 20_000, float(n % 2)) for n in range(9)],
    ],
    ids=["no rows", "two rows", "constant feature", "dependent features"],
)
def test_least_squares_returns_none_for_rank_deficient_data(spark, data):
    df = make_df(spark, "a double, b double, y double", data)
    assert fit_least_squares(df, ["a", "b"], "y") is None


@pytest.mark.parametrize(("labels", "rate"), [([], 0.5), ([False] * 8, 0.1)])
def test_logistic_fit_predicts_smoothed_base_rate_for_single_class(spark, labels, rate):
    df = make_df(spark, "x double, y boolean", [(1.0, label) for label in labels])
    assert_rows(
        spark.range(1).select(fit_logistic(df, ["x"], "y").probability()), [(rate,)]
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_vital_profiles_match_medians_and_clusters_converge(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = models.vital_profile_clusters(spark, data_dir).toPandas()
    medians = reference_observations(data_dir).pivot_table(
        "value_num", "patient", "code", aggfunc="median"
    )
    expected = medians[[sign.code for sign in models.PROFILE_SIGNS]].dropna()
    assert_rows(
        actual.drop(columns="cluster_no").itertuples(index=False), expected.itertuples()
    )

    actual = actual.sort_values(["systolic_bp", "patient"])
    features = actual.drop(columns=["patient", "cluster_no"]).to_numpy()
    points = features / features.std(axis=0)
    assert set(actual.cluster_no) == {0, 1, 2, 3}
    assigned_dist, nearest_dist = distances_to_centroids(
        points, actual.cluster_no.to_numpy()
    )
    baseline_dist, _ = distances_to_centroids(
        points, np.arange(len(points)) * 4 // len(points)
    )
    assert (assigned_dist <= nearest_dist + 1e-9).mean() >= 0.95
    assert assigned_dist.sum() < baseline_dist.sum()


def test_empty_cluster_reinitialization_is_independent_of_partitioning(spark):
    values = [0.0] * 90 + [float(n * n) for n in range(1, 21)]
    df = make_df(spark, "id int, x double", enumerate(values)).withColumn(
        "flat", F.lit(1.0)
    )
    clustered_df = with_cluster(df, ["x", "flat"], 4, ["x", "id"])
    assert {row.cluster_no for row in clustered_df.collect()} == {0, 1, 2, 3}
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_rows(
            with_cluster(df.repartition(5), ["x", "flat"], 4, ["x", "id"]), clustered_df
        )


def test_clustering_raises_when_not_converged(spark):
    df = make_df(spark, "id int, x double", [(n, float(n**4)) for n in range(50)])
    with pytest.raises(RuntimeError, match="not settled within 1 passes"):
        with_cluster(df, ["x"], 4, ["id"], max_passes=1)


def test_risk_model_beats_previous_value_baseline_on_held_out_years(
    spark, large_tables, tmp_path
):
    scored_df = models.high_systolic_risk(spark, large_tables, str(tmp_path))
    systolic = reference_observations(large_tables).query(
        "code == '8480-6' and 40 <= value_num <= 300"
    )
    daily_means = systolic.groupby(
        ["patient", "obs_day"], as_index=False
    ).value_num.mean()
    daily_means["previous"] = daily_means.groupby("patient").value_num.shift()
    held_out = daily_means[daily_means.obs_day >= day("2023-01-01")].dropna()
    eval_df = held_out.merge(scored_df.toPandas(), validate="1:1")
    assert len(eval_df) == len(held_out) == scored_df.count()
    assert (
        eval_df.is_high == (eval_df.value_num >= 140)
    ).all() and eval_df.risk.between(0, 1).all()

    model_auc, baseline_auc = (
        pairwise_auc(eval_df[name], eval_df.is_high) for name in ("risk", "previous")
    )
    assert model_auc > baseline_auc
    assert eval_df.risk.mean() == pytest.approx(eval_df.is_high.mean(), abs=0.03)

    outputs = JobOutputs(spark, str(tmp_path))
    metrics = outputs.read("risk_quality").first()
    assert (metrics.roc_auc, metrics.n_examples) == (
        pytest.approx(model_auc),
        len(eval_df),
    )
    input_dfs = (
        read_table(spark, large_tables, table) for table in (OBSERVATIONS, PATIENTS)
    )
    rescored_df = models.score_risk(
        models.risk_examples(*input_dfs), outputs.read("risk_model")
    )
    assert_rows(
        rescored_df.where("obs_day >= '2023-01-01'").select(*scored_df.columns),
        scored_df,
    )


def test_risk_features_do_not_leak_same_day_or_future_values(spark):
    def get_second_day_features(*values: str):
        readings = [
            ("p", at(f"2020-01-0{n + 1}"), "8480-6", v) for n, v in enumerate(values)
        ]
        ddl = "patient string, observed_at timestamp, code string, value_text string"
        empty_patients = make_df(spark, "id string, birthdate date, gender string", [])
        examples = models.risk_examples(make_df(spark, ddl, readings), empty_patients)
        return examples.orderBy("obs_day").select(*models.RISK_FEATURES).first()

    features = get_second_day_features("120", "100", "110")
    assert None not in features
    assert features == get_second_day_features("120", "190", "200")

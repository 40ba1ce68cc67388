"""Collect table metrics during a write to avoid scanning the table again."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

Metrics = Mapping[str, Column]


def _alias_metrics(metrics: Metrics) -> list[Column]:
    return [metric.alias(name) for name, metric in metrics.items()]


def write_with_metrics[Written](
    write_fn: Callable[[DataFrame], Written], df: DataFrame, metrics: Metrics
) -> tuple[Written, dict[str, Any]]:
    """Call ``write_fn`` on the DataFrame and return its result with the observed metrics.

    ``write_fn`` must write all rows in its first action, without an additional shuffle. Spark
    counts each result-stage task's metrics exactly once, even if an executor is lost; upstream
    stages have no such guarantee.
    """
    observation = Observation()
    result = write_fn(df.observe(observation, *_alias_metrics(metrics)))
    return result, observation.get


def compute_metrics(df: DataFrame, metrics: Metrics) -> dict[str, Any]:
    """Compute metrics for previously written data. Requires a scan."""
    return df.agg(*_alias_metrics(metrics)).first().asDict()

"""Spark session helpers and tuned defaults. Job results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Prefer a shuffled hash join to a sort-merge join if every build-side partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A full analysis generates more than the default 100 classes, and streams reuse cached classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "chartloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_enabled(spark: SparkSession, key: str) -> bool:
    """Return whether a boolean session setting is enabled, defaulting to false."""
    return spark.conf.get(key, "false").lower() == "true"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with an independent copy of the given session's settings."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    # A builder can set options on a running session that conf.set rejects, e.g. for checkpoints.
    sql_conf = new_session._jsparkSession.sessionState().conf()
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            sql_conf.setConfString(key, value)
    return new_session

"""Compare another site's export with the stored observations before merging the two."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import present, total
from chartloom.functions.numbers import to_number
from chartloom.operators.aggregates import add_up
from chartloom.operators.distances import ks_distance, total_variation_distance
from chartloom.operators.frames import union_all
from chartloom.schemas import OBSERVATIONS
from chartloom.sources.folder import open_export, read_table
from chartloom.sources.records import parse_typed_records
from chartloom.sources.store import JobOutputs
from chartloom.workspace import leaves_no_scratch, materialize

_SOURCE_COUNT_COLUMNS = ("n_stored", "n_export")


def _value_counts(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Count stored rows, accepted export rows and rejected export rows by code and value."""
    export_label = F.when(present("reason"), "n_rejected").otherwise("n_export")
    labeled = union_all(
        df.select("code", "value_text", label.alias("side"))
        for df, label in [(stored, F.lit("n_stored")), (exported, export_label)]
    )
    count_exprs = (
        F.count_if(F.col("side") == label).alias(label)
        for label in (*_SOURCE_COUNT_COLUMNS, "n_rejected")
    )
    counts = labeled.groupBy("code", "value_text").agg(*count_exprs)
    return counts.withColumn("number", to_number("value_text"))


def _mean(count_column: str) -> Column:
    return F.try_divide(
        F.sum(F.col("number") * F.col(count_column)),
        total(count_column, present("number")),
    )


@leaves_no_scratch
def compare_site_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Compare the value distributions of exported and stored observations for each code.

    Uses the Kolmogorov-Smirnov distance for numeric values and the total variation distance for
    categorical values. The export is read from ``export_dir``, which defaults to ``data_dir``.
    Rejected records are excluded from the comparison, and their count is written separately.
    """
    exported = parse_typed_records(
        open_export(spark, export_dir or data_dir, OBSERVATIONS), OBSERVATIONS
    )
    stored = read_table(spark, data_dir, OBSERVATIONS)
    all_counts = materialize(_value_counts(stored, exported), "site-counts")
    counts = all_counts.filter(
        present("code") & (F.col("n_stored") + F.col("n_export") > 0)
    )

    numeric_counts = counts.filter(present("number")).select(
        "code", "number", *_SOURCE_COUNT_COLUMNS
    )
    categorical_counts = counts.filter(present("value_text") & F.col("number").isNull())
    counts_by_number = add_up(numeric_counts, ["code", "number"])
    distances = {
        "number_distance": ks_distance(
            counts_by_number, ["code"], "number", *_SOURCE_COUNT_COLUMNS
        ),
        "answer_distance": total_variation_distance(
            categorical_counts, ["code"], *_SOURCE_COUNT_COLUMNS
        ),
    }
    comparison = counts.groupBy("code").agg(
        *(
            F.sum(count_column).alias(count_column)
            for count_column in _SOURCE_COUNT_COLUMNS
        ),
        _mean("n_stored").alias("mean_stored"),
        _mean("n_export").alias("mean_export"),
    )
    for name, distance in distances.items():
        comparison = comparison.join(
            distance.withColumnRenamed("distance", name), "code", "left"
        )

    report, _ = JobOutputs(spark, output_dir).publish_together(
        site_comparison=comparison,
        site_export_records=all_counts.agg(
            total("n_export").alias("n_accepted"),
            total("n_rejected").alias("n_rejected"),
        ),
    )
    return report

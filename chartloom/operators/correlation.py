"""Correlations between columns, with pairwise deletion of missing values."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import column, present
from chartloom.operators.frames import constant_rows, union_all


def pairwise_correlation(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    ``n_rows`` counts those rows. Every pair is returned, with ``column_a`` sorting first. The
    correlation is null unless both columns have non-zero variance over those rows.
    """
    pairs = list(combinations(sorted(df.columns), 2))
    stack_args = [
        expr for a, b in pairs for expr in (F.lit(a), F.lit(b), column(a), column(b))
    ]
    stacked = F.stack(F.lit(len(pairs)), *stack_args).alias(
        "column_a", "column_b", "x", "y"
    )
    complete_rows = df.select(stacked).filter(present("x", "y"))
    all_pairs = constant_rows(
        df.sparkSession, ({"column_a": a, "column_b": b} for a, b in pairs)
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return (
        union_all([complete_rows, all_pairs])
        .groupBy("column_a", "column_b")
        .agg(
            F.count("x").alias("n_rows"),
            F.when(both_vary, coefficient).alias("correlation"),
        )
    )

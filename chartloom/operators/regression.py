"""Linear and logistic models that are fitted on Spark and applied as column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import all_of, column, present
from chartloom.operators.frames import constant_rows
from chartloom.operators.quantiles import rank_values

_INTERCEPT = "(intercept)"
# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-11
# Keeps the weights finite when the classes are perfectly separable.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (column(name) * weight for name, weight in sorted(self.weights.items()))
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the prediction from log odds to a probability."""
        return 1 / (1 + F.exp(-self.prediction()))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per ``term`` and its ``weight``."""
        terms = {_INTERCEPT: self.intercept, **self.weights}
        return constant_rows(
            spark, ({"term": term, "weight": w} for term, w in terms.items())
        )

    @classmethod
    def from_frame(cls, terms: DataFrame) -> "LinearModel":
        """Load a model from the output of ``to_frame``."""
        weights = dict(terms.select("term", "weight").collect())
        return cls(weights.pop(_INTERCEPT), weights)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Fit least squares with an intercept on complete rows; return None if the fit is not unique.

    One aggregation computes the covariances, so the driver only solves a model-sized system.
    Spark ML would silently pick one of many solutions for collinear features.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    features_vary, means, covariances = (
        df.filter(present(*columns))
        .agg(
            all_of(F.min(name) < F.max(name) for name in features),
            F.array(*map(F.avg, columns)),
            F.array(
                *(F.covar_pop(columns[row], columns[col]) for row, col in index_pairs)
            ),
        )
        .first()
    )
    if not features_vary:
        return None

    cov_matrix = np.zeros((len(columns), len(columns)))
    for (row, col), covariance in zip(index_pairs, covariances):
        cov_matrix[row, col] = cov_matrix[col, row] = covariance
    stddevs = np.sqrt(np.diag(cov_matrix)[:-1])
    corr_matrix = cov_matrix[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(corr_matrix)[0] < _RANK_TOLERANCE:
        return None
    weights = np.linalg.solve(corr_matrix, cov_matrix[:-1, -1] / stddevs) / stddevs
    intercept = means[-1] - weights @ means[:-1]
    return LinearModel(float(intercept), dict(zip(features, weights.tolist())))


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a logistic regression on a boolean label and non-null features.

    If either class is absent, return an intercept-only model of the smoothed base rate.
    """
    n_true, n_false = df.agg(
        F.count_if(column(label)), F.count_if(~column(label))
    ).first()
    if not (n_true and n_false):
        return LinearModel(math.log((n_true + 1) / (n_false + 1)), {})
    training_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df.select(*features, column(label).cast("double").alias("label")))
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(training_df)
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, weights)))


def roc_auc(df: DataFrame, score_cols: Sequence[str], label: str) -> DataFrame:
    """Compute the exact ROC AUC of each non-null score column from the positives' mid-ranks.

    Returns ``score`` and ``roc_auc``, which is null unless both classes occur.
    """
    counts = (
        df.unpivot([label], list(score_cols), "score", "value")
        .groupBy("score", "value")
        .agg(F.count("*").alias("weight"), F.count_if(column(label)).alias("n_true"))
    )
    mid_rank = F.col("n_below") + (F.col("weight") + 1) / 2
    n_true = F.sum("n_true").cast("double")
    u_statistic = F.sum(mid_rank * F.col("n_true")) - n_true * (n_true + 1) / 2
    auc = F.try_divide(u_statistic, n_true * (F.sum("weight") - n_true))
    return (
        rank_values(counts, ["score"], dense=True)
        .groupBy("score")
        .agg(auc.alias("roc_auc"))
    )

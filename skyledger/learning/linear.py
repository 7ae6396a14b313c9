"""Linear models trained with MLlib and applied as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = [F.col(name) * weight for name, weight in self.weights.items()]
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert `value()` from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit ordinary least squares using the normal equations. Return `None` for empty input."""
    return _fit(LinearRegression(labelCol=label), train_df, features)


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit a logistic regression on a boolean label. Return `None` for empty input.

    Duplicate examples are first aggregated into one weighted row, so each solver iteration scans
    only the distinct values of discrete features instead of the full table.
    """
    weighted_df = train_df.groupBy(
        *features, F.col(label).cast("double").alias(label)
    ).count()
    estimator = LogisticRegression(labelCol=label, weightCol="count", family="binomial")
    return _fit(estimator, materialize(weighted_df), features)


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
) -> LinearModel | None:
    if train_df.isEmpty():
        return None
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=estimator.getFeaturesCol()
    )
    model = estimator.fit(assembler.transform(train_df))
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )

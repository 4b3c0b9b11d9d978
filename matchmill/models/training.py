"""Shared model utilities: time-based train/test splits, and logistic regression training, persistence and scoring."""

import datetime
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, expr, greatest, least, lit

from matchmill.functions.clock import DAY_MS

# Models train on events logged before 00:00 UTC on this date, unless a job overrides the cutoff.
DEFAULT_CUTOFF = datetime.date(2025, 4, 7)


def utc_midnight_sql(cutoff: datetime.date, plus_days: int = 0) -> str:
    """Return a SQL expression for 00:00 UTC on the date ``plus_days`` days after ``cutoff``."""
    return f"timestamp_millis({((cutoff - datetime.date(1970, 1, 1)).days + plus_days) * DAY_MS})"


def filter_before_cutoff(log: DataFrame, cutoff: datetime.date) -> DataFrame:
    return log.filter(f"logged_at < {utc_midnight_sql(cutoff)}")


def filter_week_from_cutoff(log: DataFrame, cutoff: datetime.date) -> DataFrame:
    return log.filter(
        f"logged_at >= {utc_midnight_sql(cutoff)} AND logged_at < {utc_midnight_sql(cutoff, 7)}"
    )


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features",
        array_to_vector(expr(f"cast(array({', '.join(features)}) AS array<double>)")),
    )


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    path: str,
    intercept: bool = True,
) -> None:
    """Fit a logistic regression on SQL feature expressions and a boolean label, and save it to ``path``.

    One all-zero example per class acts as a prior, so the fit is defined even for empty or single-class input.
    """
    zero_vector = array_to_vector(array_repeat(lit(0.0), len(features)))
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        zero_vector, col("id").cast("double")
    )
    training_data = (
        _with_feature_vector(examples, features)
        .selectExpr("features", f"double({label}) AS label")
        .union(prior)
    )
    estimator = LogisticRegression(
        regParam=0.003, maxIter=50, tol=1e-4, fitIntercept=intercept
    )
    estimator.fit(training_data).write().overwrite().save(path)


def with_probability(
    df: DataFrame, features: Sequence[str], path: str, output_col: str
) -> DataFrame:
    """Add a saved model's predicted probability as ``output_col``, clipped to lie strictly between 0 and 1."""
    scored = LogisticRegressionModel.load(path).transform(
        _with_feature_vector(df, features)
    )
    probability = greatest(
        least(vector_to_array("probability")[1], lit(1 - 1e-6)), lit(1e-6)
    )
    return scored.select(*df.columns, probability.alias(output_col))

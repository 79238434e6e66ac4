"""One-week-ahead forecasts per source, with one pooled model for case counts and one for surge risk."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, least, lit, log, sqrt

from epilake.models.examples import (
    FEATURES,
    TEST_START_DATE,
    PRIOR_CASES,
    log_ratio,
    build_weekly_examples,
)
from epilake.schemas import CASES_DEATHS, SOURCE_KEY
from epilake.sources.feeds import read_feed

# A surge is a week with at least this many cases and at least this multiple of the previous week's count.
SURGE_CASES = 20
SURGE_FACTOR = 1.25

RIDGE_PENALTY = 1e-4
# Clip forecasts to within a factor of e^3 (about 20) of the previous week, even if a source's history is anomalous.
MAX_LOG_GROWTH = 3.0


def forecast_cases(examples: DataFrame) -> DataFrame:
    """Forecast the test weeks by regressing log growth; without training data, fall back to the previous count.

    Larger sources get more weight in the fit, since their growth is measured with less noise.
    """
    previous = col("previous_cases")
    labelled = examples.withColumns(
        {
            "label": log_ratio(col("cases"), previous),
            "weight": sqrt(col("steady") + PRIOR_CASES),
        }
    )
    growth = _fit_linear_score(
        LinearRegression(solver="normal", regParam=RIDGE_PENALTY, weightCol="weight"),
        labelled,
        FEATURES,
    )
    clipped_growth = greatest(least(growth, lit(MAX_LOG_GROWTH)), lit(-MAX_LOG_GROWTH))
    forecast = greatest(
        (previous + PRIOR_CASES) * exp(clipped_growth) - PRIOR_CASES, lit(0.0)
    )
    return labelled.filter(_is_test_week()).select(
        *SOURCE_KEY, "week_start", previous, "cases", forecast.alias("forecast")
    )


def warn_of_surges(examples: DataFrame) -> DataFrame:
    """Predict each test week's surge `risk` by logistic regression; without training data, default to 0.5."""
    threshold = greatest(lit(SURGE_CASES), SURGE_FACTOR * col("previous_cases"))
    is_surge = col("cases") >= threshold
    labelled = examples.withColumns(
        {
            "label": is_surge.cast("double"),
            "needed_growth": log(threshold / (col("previous_cases") + 1)),
        }
    )
    estimator = LogisticRegression(family="binomial", regParam=RIDGE_PENALTY, tol=1e-4)
    risk = 1 / (
        1 + exp(-_fit_linear_score(estimator, labelled, [*FEATURES, "needed_growth"]))
    )
    return labelled.filter(_is_test_week()).select(
        *SOURCE_KEY, "week_start", is_surge.alias("surged"), risk.alias("risk")
    )


def weekly_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-week-ahead forecasts of each source's cases for the test period, alongside the actual counts.

    The model is trained on the weeks before `TEST_START_DATE`. Returns one row per source and complete test week
    that follows two complete weeks; `previous_cases` is the naive baseline.
    """
    return forecast_cases(
        build_weekly_examples(read_feed(spark, data_dir, CASES_DEATHS))
    )


def case_surge_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's one-week-ahead surge risk for the test period, alongside the actual outcome.

    The model is trained on the weeks before `TEST_START_DATE`, with features from only the two preceding weeks.
    Returns one row per source and complete test week that follows two complete weeks.
    """
    return warn_of_surges(
        build_weekly_examples(read_feed(spark, data_dir, CASES_DEATHS))
    )


def _is_test_week() -> Column:
    return col("week_start") >= TEST_START_DATE


def _fit_linear_score(
    estimator: LinearRegression | LogisticRegression,
    labelled: DataFrame,
    features: list[str],
) -> Column:
    """Fit on the training weeks and return the linear score as a column expression, or zero without training data."""
    training = labelled.filter(~_is_test_week())
    if training.isEmpty():
        return lit(0.0)
    model = estimator.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(training)
    )
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray(), strict=True)
    )
    return sum(terms, lit(model.intercept))

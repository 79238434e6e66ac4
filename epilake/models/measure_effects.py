"""Regression of weekly case growth on response measures, adjusted for covariates.

The estimates are associations in observational data. Measures tend to be introduced when cases are already rising;
earlier growth is controlled for, but that does not make the estimates causal.
"""

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expm1,
    log,
    sequence,
    stddev_pop,
    unix_date,
)

from epilake.functions.arithmetic import NORMAL_QUANTILE_95, PERCENT, rate
from epilake.functions.evaluation import evaluate_once
from epilake.functions.weeks import label_monday
from epilake.models.examples import (
    PRIOR_CASES,
    aggregate_complete_weeks,
    log_ratio,
    value_at_week_offset,
)
from epilake.operators.joins import join_lookup, join_periods
from epilake.operators.pivot import get_pivot_values, pivot_sums
from epilake.operators.series import drop_null_rows
from epilake.plans.testing import with_numeric_tests
from epilake.reports.age_structure import compute_country_older_shares
from epilake.reports.measures import build_measure_timeline
from epilake.schemas import (
    CASES_DEATHS,
    COUNTRY_LOOKUP,
    COUNTRY_RESPONSE,
    POPULATION_BY_AGE,
    TESTING,
)
from epilake.sources.feeds import read_feeds
from epilake.workspace import materialize

COUNTRY_WEEK_KEYS = ["country", "week_start"]
CONTROLS = ["earlier_growth", "testing_growth", "share_65_plus"]

# Approximate lag before a measure affects reported cases.
DELAY_WEEKS = 2
# Variance floor for weekly log growth, regardless of case count; it caps a week's weight.
GROWTH_VARIANCE = 0.01
# Just enough regularization to keep collinear measures from making the fit singular.
RIDGE_PENALTY = 1e-6

_EFFECTS_SCHEMA = pa.schema(
    {
        "response_measure": pa.string(),
        "effect": pa.float64(),
        "standard_error": pa.float64(),
    }
)


def build_growth_panel(
    cases: DataFrame, testing: DataFrame, population: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return log case `growth`, its `weight` and the `CONTROLS` (null where unknown) per country and week.

    Growth compares only sources that completed both weeks, so sources joining or leaving don't distort it.
    """
    week_pairs = drop_null_rows(
        aggregate_complete_weeks(cases).withColumn(
            "before", value_at_week_offset("steady", -1)
        ),
        "before",
    )
    current_cases = F.sum("steady")
    previous_cases = F.sum("before")
    variance = (
        GROWTH_VARIANCE
        + 1 / (current_cases + PRIOR_CASES)
        + 1 / (previous_cases + PRIOR_CASES)
    )
    weekly_growth = (
        week_pairs.groupBy(*COUNTRY_WEEK_KEYS)
        .agg(
            log_ratio(current_cases, previous_cases).alias("growth"),
            (1 / variance).alias("weight"),
        )
        .withColumn(
            "earlier_growth", value_at_week_offset("growth", -DELAY_WEEKS, ["country"])
        )
        .join(_testing_growth(testing), COUNTRY_WEEK_KEYS, "left")
    )
    return join_lookup(
        weekly_growth, compute_country_older_shares(population, lookup), ["country"]
    )


def compute_measure_exposure(panel: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute `exposure` per panel week and measure: the fraction of days it was active `DELAY_WEEKS` earlier."""
    first_day = unix_date("week_start") - 7 * DELAY_WEEKS
    days = panel.select(
        *COUNTRY_WEEK_KEYS, explode(sequence(first_day, first_day + 6)).alias("day")
    )
    return (
        join_periods(
            days, build_measure_timeline(responses), ["country"], col("day"), "inner"
        )
        .select(*COUNTRY_WEEK_KEYS, explode("measures").alias("response_measure"))
        .groupBy(*COUNTRY_WEEK_KEYS, "response_measure")
        .agg((count("*") / 7).alias("exposure"))
    )


def estimate_effects(panel: DataFrame, responses: DataFrame) -> DataFrame:
    """Fit a weighted regression of growth on all exposures and controls, and return one row per measure.

    `effect` is the change in weekly log growth, and the percentages restate it and its 95% interval as a change
    in the week-on-week factor. They are null if the panel has too few weeks for the number of measures.
    """
    panel = materialize(panel)
    exposure = materialize(compute_measure_exposure(panel, responses))
    usage = exposure.groupBy("response_measure").agg(
        count_distinct("country").alias("countries"), count("*").alias("country_weeks")
    )
    effects = panel.sparkSession.createDataFrame(_fit_regression(panel, exposure))
    effect = col("effect")
    margin = NORMAL_QUANTILE_95 * col("standard_error")
    return usage.join(effects, "response_measure", "left").withColumns(
        {
            "growth_change_percent": PERCENT * expm1(effect),
            "low_percent": PERCENT * expm1(effect - margin),
            "high_percent": PERCENT * expm1(effect + margin),
        }
    )


def measure_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each response measure's effect on case growth, controlling for other measures, testing rate and age.

    Returns one row per measure, with the change in week-on-week growth two weeks later and its 95% confidence
    interval. Negative values mean slower growth. The estimates are associations and do not establish causation.
    """
    panel = build_growth_panel(
        *read_feeds(
            spark, data_dir, CASES_DEATHS, TESTING, POPULATION_BY_AGE, COUNTRY_LOOKUP
        )
    )
    return estimate_effects(panel, *read_feeds(spark, data_dir, COUNTRY_RESPONSE))


def _testing_growth(testing: DataFrame) -> DataFrame:
    """Compute the weekly log change in tests per person covered. Week labels are parsed only after aggregation."""
    valid_reports = with_numeric_tests(testing).filter(
        (col("tests_done") > 0) & (col("population") > 0)
    )
    log_testing_rate = log(rate(col("tests_done"), col("population")))
    totals_by_label = (
        valid_reports.groupBy("country", "year_week")
        .agg(F.sum(log_testing_rate).alias("total"), count("*").alias("reports"))
        .withColumn("week_start", evaluate_once(label_monday(col("year_week"))))
    )
    return (
        drop_null_rows(totals_by_label, *COUNTRY_WEEK_KEYS)
        .groupBy(*COUNTRY_WEEK_KEYS)
        .agg((F.sum("total") / F.sum("reports")).alias("effort"))
        .select(
            *COUNTRY_WEEK_KEYS,
            (col("effort") - value_at_week_offset("effort", -1, ["country"])).alias(
                "testing_growth"
            ),
        )
    )


def _fit_regression(panel: DataFrame, exposure: DataFrame) -> pa.Table:
    measures = get_pivot_values(exposure, "response_measure")
    columns = {measure: f"measure_{index}" for index, measure in enumerate(measures)}
    # Impute null controls with zero and add missing-value indicators, so those weeks still contribute to the fit.
    missing_indicators = {
        f"{name}_unknown": col(name).isNull().cast("double") for name in CONTROLS
    }
    features = [*columns.values(), *CONTROLS, *missing_indicators]
    row_count, growth_stddev = panel.agg(count("*"), stddev_pop("growth")).first()
    if not measures or row_count <= len(features) + 1 or not growth_stddev:
        return _EFFECTS_SCHEMA.empty_table()
    pivoted = exposure.groupBy(*COUNTRY_WEEK_KEYS).agg(
        *pivot_sums("exposure", columns, by="response_measure")
    )
    design = (
        panel.join(pivoted, COUNTRY_WEEK_KEYS, "left")
        .withColumns(missing_indicators)
        .fillna(0, features)
    )
    estimator = LinearRegression(
        labelCol="growth", weightCol="weight", solver="normal", regParam=RIDGE_PENALTY
    )
    model = estimator.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(
            materialize(design)
        )
    )
    effects = model.coefficients.toArray()
    standard_errors = model.summary.coefficientStandardErrors
    return pa.table(
        [measures, effects[: len(measures)], standard_errors[: len(measures)]],
        _EFFECTS_SCHEMA,
    )

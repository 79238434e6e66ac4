"""Weekly training and test examples: a source's features as of the start of a week, and that week's case count."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    least,
    log,
    log1p,
    sort_array,
    unix_date,
    when,
)

from epilake.functions.weeks import week_start
from epilake.operators.joins import join_lookup
from epilake.operators.series import drop_null_rows, filter_reports
from epilake.schemas import CONFIRMED_CASES, REPORT_KEY, SOURCE_KEY
from epilake.workspace import materialize

# Train/test split: models are trained on data before this Monday and tested on the rest.
TEST_START_DATE = date(2021, 1, 4)

# Pseudocount added to both counts in a ratio, so that a rise from one case to three is not treated as a tripling.
PRIOR_CASES = 5

FEATURES = ["growth", "late_growth", "country_growth", "backlog", "level"]

_WEEKDAY_COLUMNS = [f"day_{index}" for index in range(7)]


def log_ratio(numerator: Column, denominator: Column) -> Column:
    return log((numerator + PRIOR_CASES) / (denominator + PRIOR_CASES))


def aggregate_complete_weeks(cases: DataFrame) -> DataFrame:
    """Aggregate each source's weeks with seven reported days, using the maximum non-negative count per day.

    `cases` is the weekly total. `steady` is the total with backlog spikes capped at about twice the median
    daily count, and `late` is the capped total for Friday to Sunday.
    """
    count = col("daily_count").cast("bigint")
    weekday = F.weekday("date")
    weeks = (
        filter_reports(cases, [CONFIRMED_CASES], *REPORT_KEY)
        .filter(col("daily_count") >= 0)
        .groupBy(*SOURCE_KEY, week_start("date").alias("week_start"))
        .agg(
            *(
                F.max(when(weekday == index, count)).alias(name)
                for index, name in enumerate(_WEEKDAY_COLUMNS)
            )
        )
    )
    capped = [least(name, "ceiling") for name in _WEEKDAY_COLUMNS]
    return (
        drop_null_rows(weeks, *_WEEKDAY_COLUMNS)
        .withColumn("ceiling", 2 * sort_array(array(*_WEEKDAY_COLUMNS))[3] + 3)
        .select(
            *SOURCE_KEY,
            "week_start",
            sum(map(col, _WEEKDAY_COLUMNS)).alias("cases"),
            sum(capped).alias("steady"),
            sum(capped[4:]).alias("late"),
        )
    )


def value_at_week_offset(
    column: str, weeks: int, keys: list[str] = SOURCE_KEY
) -> Column:
    """Return `column` exactly `weeks` weeks later (earlier if negative), or null if that week has no row."""
    series_window = Window.partitionBy(*keys).orderBy(unix_date("week_start"))
    return F.max(column).over(series_window.rangeBetween(7 * weeks, 7 * weeks))


def build_weekly_examples(cases: DataFrame) -> DataFrame:
    """Return one row per complete week that follows two complete weeks, with `FEATURES` from only those two.

    Country growth pools every source that completed the two prior weeks. Pooling only those that also
    completed the target week would leak that week into its own features.
    """
    capped_cases = col("steady")
    features = aggregate_complete_weeks(cases).select(
        *SOURCE_KEY,
        date_add("week_start", 7).alias("coming_week"),
        col("cases").alias("previous_cases"),
        value_at_week_offset("cases", 1).alias("coming_cases"),
        capped_cases,
        value_at_week_offset("steady", -1).alias("steady_before"),
        log_ratio(col("late"), value_at_week_offset("late", -1)).alias("late_growth"),
    )
    features = features.withColumnsRenamed(
        {"coming_week": "week_start", "coming_cases": "cases"}
    )
    features = materialize(drop_null_rows(features, "steady_before"))
    country_growth = features.groupBy("country", "week_start").agg(
        log_ratio(F.sum(capped_cases), F.sum("steady_before")).alias("country_growth")
    )
    return join_lookup(
        drop_null_rows(features, "cases"), country_growth, ["country", "week_start"]
    ).withColumns(
        {
            "growth": log_ratio(capped_cases, col("steady_before")),
            "backlog": log_ratio(col("previous_cases"), capped_cases),
            "level": log1p("previous_cases"),
        }
    )

"""Nowcasts of recent case counts, adjusted for late reports and corrections.

Deliveries are aggregated into a reporting triangle: the change in each country's daily count by day of receipt.
It has one row per country and pair of days regardless of the number of sources, and feeds all downstream steps.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from epilake.functions.arithmetic import coalesce_zero
from epilake.operators.series import filter_reports
from epilake.schemas import CASE_DELIVERIES, CONFIRMED_CASES, SOURCE_KEY
from epilake.sources.feeds import read_feed
from epilake.workspace import materialize

DAYS_PER_WEEK = 7
NOWCAST_DAYS = 14
# Counts this many days old are treated as complete and used to estimate completeness at each delay.
MATURE_AGES = range(21, 84)
# Weight of the pooled all-country completeness estimate, equivalent to this many of a country's own cases.
POOLED_CASES = 200
MIN_COMPLETENESS = 0.01
NEIGHBOURING_DAYS = 3


def build_reporting_triangle(deliveries: DataFrame) -> DataFrame:
    """Return the `change` in each country's cases by reported `day` and `received` day, both as epoch days."""
    report_key = [*SOURCE_KEY, "day"]
    latest_counts = (
        filter_reports(deliveries, [CONFIRMED_CASES], *CASE_DELIVERIES.columns)
        .withColumns(
            {
                "day": unix_date("date"),
                "received": unix_date(col("received_at").cast("date")),
            }
        )
        .groupBy(*report_key, "received")
        .agg(
            max_by("daily_count", struct("received_at", "delivery_id"))
            .cast("bigint")
            .alias("figure")
        )
    )
    change = col("figure") - lag("figure", 1, 0).over(
        Window.partitionBy(*report_key).orderBy("received")
    )
    changes = latest_counts.withColumn("change", change).groupBy(
        "country", "day", "received"
    )
    return changes.agg(F.sum("change").alias("change"))


def nowcast_weekly(triangle: DataFrame) -> DataFrame:
    """Compute the nowcast as of the latest day of receipt and every seventh day before it.

    Each estimate is the known count plus the expected unreported fraction times the level of the surrounding days
    (Bornhuetter and Ferguson, 1972). Unlike scaling up the known count, this also handles days with no reports yet.
    """
    age = col("age")
    known_count = col("known_count")
    age_window = Window.partitionBy("as_of", "age")
    country_window = Window.partitionBy("as_of", "country")
    pooled = coalesce(
        try_divide(F.sum("early").over(age_window), F.sum("mature").over(age_window)),
        lit(1),
    )
    completeness = (col("early") + POOLED_CASES * pooled) / (
        col("mature") + POOLED_CASES
    )
    rolling_window = country_window.orderBy("age").rangeBetween(
        -NEIGHBOURING_DAYS, NEIGHBOURING_DAYS
    )
    level = F.sum(known_count).over(rolling_window) / F.sum("completeness").over(
        rolling_window
    )
    return (
        _aggregate_counts_by_age(triangle)
        .withColumn(
            "completeness", least(greatest(completeness, lit(MIN_COMPLETENESS)), lit(1))
        )
        .withColumn(
            "nowcast",
            greatest(known_count + (1 - col("completeness")) * level, lit(0.0)),
        )
        .withColumn("is_reporting", bool_or("has_arrived").over(country_window))
        .filter("is_reporting")
        .select(
            date_from_unix_date("as_of").alias("as_of"),
            "country",
            date_from_unix_date(col("as_of") - age).alias("reported_date"),
            known_count,
            "final_count",
            "nowcast",
        )
    )


def case_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast each country's last 14 daily case counts, as of the latest receipt and at weekly intervals before it.

    Returns one row per `as_of`, country and day, for countries that had delivered any of those days by then.
    `nowcast` uses no data received after `as_of`. Each row also has the count known at the time and the final count
    after all deliveries, so earlier weeks serve as a rolling backtest.
    """
    return nowcast_weekly(
        materialize(
            build_reporting_triangle(read_feed(spark, data_dir, CASE_DELIVERIES))
        )
    )


def _aggregate_counts_by_age(triangle: DataFrame) -> DataFrame:
    """Return one row per `as_of`, country and `age` below 14 days.

    Each row has the counts for the day of that age, plus totals over mature days on the same weekday, both as
    known at that age (`early`) and as known at `as_of` (`mature`).
    """
    last_received = triangle.agg(coalesce_zero(F.max("received"))).first()[0]
    day = col("day")
    as_of = col("as_of")
    age = col("age")
    first_as_of = day + pmod(last_received - day, lit(DAYS_PER_WEEK))
    is_target_day = as_of - day == age
    has_arrived = col("received") <= as_of
    is_training_row = (
        has_arrived
        & (as_of - day >= MATURE_AGES.start)
        & ((as_of - day) % DAYS_PER_WEEK == age % DAYS_PER_WEEK)
    )

    def sum_changes(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("change"))))

    ages = when(as_of - day < NOWCAST_DAYS, sequence(lit(0), lit(NOWCAST_DAYS - 1)))
    same_weekday_ages = sequence(
        (as_of - day) % DAYS_PER_WEEK, lit(NOWCAST_DAYS - 1), lit(DAYS_PER_WEEK)
    )
    return (
        triangle.withColumn(
            "as_of",
            explode(sequence(first_as_of, day + MATURE_AGES[-1], lit(DAYS_PER_WEEK))),
        )
        .filter(as_of <= last_received)
        .withColumn("age", explode(ages.otherwise(same_weekday_ages)))
        .groupBy("as_of", "country", "age")
        .agg(
            sum_changes(is_target_day & has_arrived).alias("known_count"),
            sum_changes(is_target_day).alias("final_count"),
            bool_or(is_target_day & has_arrived).alias("has_arrived"),
            greatest(
                sum_changes(is_training_row & (col("received") - day <= age)), lit(0)
            ).alias("early"),
            greatest(sum_changes(is_training_row), lit(0)).alias("mature"),
        )
    )

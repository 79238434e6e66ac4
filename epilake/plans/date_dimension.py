"""The calendar dimension, extended to cover the dates referenced by reports."""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofyear,
    explode,
    lit,
    month,
    sequence,
    weekofyear,
    year,
)

from epilake.config import Lake
from epilake.functions.weeks import iso_year_week, label_monday, week_start
from epilake.operators.stacking import union_with_label
from epilake.schemas import (
    CASES_DEATHS,
    DIM_DATE,
    HOSPITAL_ADMISSIONS,
    TESTING,
    TESTING_REGIONAL,
)
from epilake.sinks.lake import write_table
from epilake.sources.feeds import read_feed

DATED_FEEDS = [CASES_DEATHS, HOSPITAL_ADMISSIONS, TESTING, TESTING_REGIONAL]
EXTENDED_TABLE = "dim_date_extended"


def with_calendar_columns(dates: DataFrame) -> DataFrame:
    """Derive the twelve calendar columns for each `date`. Weeks of the month start on the 1st, 8th, 15th and so on."""
    year_month = year("date") * 100 + month("date")
    return dates.select(
        (year_month.cast("bigint") * 100 + dayofmonth("date")).alias("date_key"),
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        dayofmonth("date").alias("day"),
        date_format("date", "EEEE").alias("day_name"),
        dayofyear("date").alias("day_of_year"),
        ceil(dayofmonth("date") / 7).cast("int").alias("week_of_month"),
        weekofyear("date").alias("week_of_year"),
        date_format("date", "MMMM").alias("month_name"),
        year_month.alias("year_month"),
        iso_year_week(col("date")).alias("year_week"),
    )


def get_reported_week_dates(reports: DataFrame) -> DataFrame:
    """Return every `date` in the ISO weeks that the reports reference by `date` or by `year_week` label."""
    weeks = reports.select(week_start("date").alias("monday"), "year_week").distinct()
    mondays = weeks.select(
        explode(array("monday", label_monday(col("year_week")))).alias("monday")
    )
    dates = mondays.select(
        explode(sequence("monday", date_add("monday", 6))).alias("date")
    )
    return dates.filter(year("date").between(MINYEAR, MAXYEAR)).distinct()


def extend_calendar(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the calendar, extended with the missing dates of every week that has a report.

    Reports outside the manually maintained calendar get no week dates and drop out of the weekly metrics. Returns
    the written table: the calendar's rows unchanged, and a generated row flagged `is_added` for each missing date.
    """
    calendar = read_feed(spark, data_dir, DIM_DATE)
    periods = {
        feed.name: read_feed(spark, data_dir, feed).select(
            sorted(feed.types.keys() & {"date", "year_week"})
        )
        for feed in DATED_FEEDS
    }
    missing_dates = get_reported_week_dates(union_with_label(periods, "feed")).join(
        calendar, "date", "left_anti"
    )
    added = with_calendar_columns(missing_dates).withColumn("is_added", lit(True))
    extended = calendar.withColumn("is_added", lit(False)).unionByName(added)
    return write_table(extended, lake or Lake.from_session(spark), EXTENDED_TABLE)

"""Hospital occupancy reports per source and per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    explode,
    lead,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
    unix_date,
    when,
)

from epilake.functions.arithmetic import rate
from epilake.operators.series import (
    daily_window,
    filter_valid_occupancy,
    aggregate_daily_source_occupancy,
)
from epilake.schemas import HOSPITAL_ADMISSIONS, SERIES_KEY
from epilake.sources.feeds import read_feed


def compare_latest_to_peak(hospital: DataFrame) -> DataFrame:
    """Return the latest and peak occupancy per source and daily indicator.

    A day's value is the maximum of its reports, so a single aggregation is enough.
    """
    value = col("value") + 0
    latest = F.max(struct("date", value.alias("value")))["value"]
    peak = F.max(value)
    return (
        filter_valid_occupancy(hospital)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("date").alias("latest_date"),
            latest.alias("latest_value"),
            max_by("date", struct(value, -unix_date("date"))).alias("peak_date"),
            peak.alias("peak_value"),
            rate(latest, peak).alias("share_of_peak"),
            size(collect_set("date")).cast("bigint").alias("days_reported"),
        )
    )


def forward_fill_occupancy(hospital: DataFrame, max_fill_days: int = 7) -> DataFrame:
    """Sum daily occupancy by country, forward-filling each source's gaps for up to `max_fill_days` days."""
    next_day = lead("day").over(daily_window(SERIES_KEY))
    # Pre-aggregate reports with the same start date and fill length before exploding them into daily rows.
    spans = (
        aggregate_daily_source_occupancy(hospital)
        .withColumn("last_age", least(next_day - col("day") - 1, lit(max_fill_days)))
        .groupBy("country", "indicator", "reported_date", "last_age")
        .agg(F.sum("occupancy").alias("occupancy"), count("*").alias("sources"))
    )
    age, source_count = col("age"), col("sources")
    return (
        spans.withColumn("age", explode(sequence(lit(0), "last_age")))
        .groupBy(
            "country",
            "indicator",
            date_add("reported_date", age).alias("reported_date"),
        )
        .agg(
            F.sum("occupancy").alias("occupancy"),
            F.sum(when(age == 0, source_count).otherwise(0)).alias("fresh_sources"),
            F.sum(when(age > 0, source_count).otherwise(0)).alias("carried_sources"),
        )
    )


def hospital_latest_and_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital source's latest occupancy with its peak.

    Returns one row per source and daily indicator. `share_of_peak` is the latest value relative to the all-time peak.
    Negative and non-finite values are ignored.
    """
    return compare_latest_to_peak(read_feed(spark, data_dir, HOSPITAL_ADMISSIONS))


def hospital_occupancy_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily occupancy, forward-filled to remove dips caused by sources skipping weekends.

    Returns one row per country, indicator and day. A source's last report is carried forward for up to a week.
    `fresh_sources` counts the sources that reported that day, and `carried_sources` those that were forward-filled.
    """
    return forward_fill_occupancy(read_feed(spark, data_dir, HOSPITAL_ADMISSIONS))

"""Enrich reports with the country and calendar dimensions. These joins never duplicate rows."""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, when

from epilake.functions.weeks import format_week_label, week_labels
from epilake.operators.joins import join_lookup, measure_for_broadcast

COUNTRY_CODES = ["country_code_2_digit", "country_code_3_digit"]


class WeekMatch(Enum):
    """Strategy for matching a week label to calendar dates."""

    CALENDAR_YEAR = "by calendar year and week number, so weeks are cut at New Year"
    ISO_YEAR = "by ISO year and week number, so weeks are whole"
    LITERAL = "by exact spelling without leading zeros, so W01 to W09 find no days"


def build_country_dimension(lookup: DataFrame) -> DataFrame:
    """Deduplicate the manually maintained lookup to one row per non-null country, taking each column's maximum."""
    attributes = [
        F.max(column).alias(column) for column in [*COUNTRY_CODES, "population"]
    ]
    return lookup.filter(col("country").isNotNull()).groupBy("country").agg(*attributes)


def with_country(
    df: DataFrame, lookup: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add the lookup's `columns` by exact country name. Unmatched rows get nulls, or are dropped if `how` is inner."""
    countries = build_country_dimension(lookup).select("country", *columns)
    return join_lookup(
        df, measure_for_broadcast(countries, reduced_from=lookup), ["country"], how
    )


def with_population(
    df: DataFrame, lookup: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Like `with_country`, but also add a `population` that is safe to divide by: positive or null."""
    enriched = with_country(df, lookup, "population", *columns, how=how)
    return enriched.withColumn(
        "population", when(col("population") > 0, col("population"))
    )


def filter_by_country_code(df: DataFrame, lookup: DataFrame, code: str) -> DataFrame:
    """Keep the rows whose country has the given two-letter code."""
    countries = (
        build_country_dimension(lookup)
        .filter(col("country_code_2_digit") == code)
        .select("country")
    )
    return join_lookup(
        df,
        measure_for_broadcast(countries, reduced_from=lookup),
        ["country"],
        "left_semi",
    )


def with_week_bounds(
    df: DataFrame,
    calendar: DataFrame,
    week_label: Column,
    match: WeekMatch = WeekMatch.CALENDAR_YEAR,
    prefix: str = "reported_",
) -> DataFrame:
    """Add `<prefix>week_start_date` and `<prefix>week_end_date`; null where the label matches no calendar dates.

    Each calendar week is exploded into all its label variants, so report labels can be joined without parsing.
    """
    labelled = calendar.withColumn("_week", explode(_week_label_variants(match)))
    weeks = measure_for_broadcast(
        labelled.groupBy("_week").agg(*date_bounds(f"{prefix}week_")),
        reduced_from=labelled,
    )
    return join_lookup(df.withColumn("_week", week_label), weeks, ["_week"]).drop(
        "_week"
    )


def date_bounds(prefix: str) -> list[Column]:
    """Return aggregate expressions for the first and last date in a group of calendar rows."""
    return [
        F.min("date").alias(f"{prefix}start_date"),
        F.max("date").alias(f"{prefix}end_date"),
    ]


def _week_label_variants(match: WeekMatch) -> Column:
    if match is WeekMatch.ISO_YEAR:
        return week_labels(floor(col("year_week") / 100), col("year_week") % 100)
    year, week = col("year"), col("week_of_year")
    return (
        array(format_week_label(year, week))
        if match is WeekMatch.LITERAL
        else week_labels(year, week)
    )

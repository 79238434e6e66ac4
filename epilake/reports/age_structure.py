"""Mortality and test positivity by the share of the population aged 65 or over."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, get, split, when

from epilake.functions.arithmetic import PER_100K, PERCENT, rate
from epilake.functions.population import KEY_PREFIX, plain_share
from epilake.operators.dimensions import build_country_dimension, with_population
from epilake.operators.joins import join_lookup
from epilake.operators.series import drop_null_rows, filter_reports
from epilake.schemas import (
    CASES_DEATHS,
    COUNTRY_LOOKUP,
    DEATHS,
    POPULATION_BY_AGE,
    TESTING_REGIONAL,
)
from epilake.sources.feeds import read_feeds

OLDER_GROUPS = ["Y65_79", "Y80_MAX"]
BAND_WIDTH = 5


def get_age_shares_by_place(
    population: DataFrame, groups: list[str], data_type: str
) -> DataFrame:
    """Return the maximum 2019 share per age group for each `place_code` with a parseable share for all `groups`."""
    key_parts = split("packed_key", ",", 2)
    parsed = population.select(
        get(key_parts, 0).alias("group"),
        get(key_parts, 1).alias("place_code"),
        plain_share(col("y2019"), data_type).alias("share"),
    ).filter(col("group").isin([KEY_PREFIX + group for group in groups]))
    shares = [
        F.max(when(col("group") == KEY_PREFIX + group, col("share"))).alias(group)
        for group in groups
    ]
    return drop_null_rows(
        parsed.groupBy("place_code").agg(*shares), "place_code", *groups
    )


def compute_older_shares(population: DataFrame, code_column: str) -> DataFrame:
    """Compute `share_65_plus` for each place, with the place code aliased to `code_column`."""
    share = sum(map(col, OLDER_GROUPS)).cast("decimal(5,2)")
    age_shares = get_age_shares_by_place(population, OLDER_GROUPS, "decimal(5,2)")
    return age_shares.select(
        col("place_code").alias(code_column), share.alias("share_65_plus")
    )


def compute_country_older_shares(population: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute `share_65_plus` for each lookup country whose two-letter code has age share data."""
    join_key = "country_code_2_digit"
    countries = build_country_dimension(lookup).select("country", join_key)
    return join_lookup(
        compute_older_shares(population, join_key), countries, [join_key], "inner"
    ).drop(join_key)


def deaths_by_age_share(
    cases: DataFrame, lookup: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute deaths per 100,000 people and per 100,000 people aged 65 or over for each country in the lookup."""
    deaths = (
        filter_reports(cases, [DEATHS], "daily_count")
        .groupBy("country")
        .agg(F.sum("daily_count").alias("deaths"))
    )
    countries = with_population(deaths, lookup, how="inner")
    deaths_per_100k = rate(col("deaths"), col("population"), PER_100K)
    return countries.join(
        compute_country_older_shares(population, lookup), "country", "left"
    ).select(
        "country",
        "population",
        "share_65_plus",
        "deaths",
        deaths_per_100k.alias("deaths_per_100k"),
        rate(deaths_per_100k, col("share_65_plus"), PERCENT).alias(
            "deaths_per_100k_older"
        ),
    )


def positivity_by_age_band(regional: DataFrame, population: DataFrame) -> DataFrame:
    """Aggregate regional tests, cases and positivity by week label and five-percentage-point band of the 65+ share."""
    band = (floor(col("share_65_plus") / BAND_WIDTH) * BAND_WIDTH).cast("int")
    bands = compute_older_shares(population, "region").select(
        "region", band.alias("age_band")
    )
    reports = drop_null_rows(regional, "year_week", "new_cases", "tests_done").filter(
        col("level") == "subnational"
    )
    return (
        join_lookup(
            reports.select("region", "year_week", "new_cases", "tests_done"),
            bands,
            ["region"],
            "inner",
        )
        .groupBy("year_week", "age_band")
        .agg(
            count_distinct("region").alias("region_count"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("tests_done").alias("tests_done"),
        )
        .withColumn("positivity", rate(col("new_cases"), col("tests_done"), PERCENT))
    )


def mortality_by_age_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's deaths relative to its population and its share of people aged 65 or over.

    Returns one row per lookup country with reported deaths. The rate per 100,000 people aged 65 or over makes
    countries with different age structures comparable. A rate is null if its denominator is unknown.
    """
    return deaths_by_age_share(
        *read_feeds(spark, data_dir, CASES_DEATHS, COUNTRY_LOOKUP, POPULATION_BY_AGE)
    )


def regional_positivity_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly test positivity for regions grouped by age structure.

    Returns one row per week label and five-percentage-point band of the share of people aged 65 or over. Only
    subnational reports for regions with a known share are included.
    """
    return positivity_by_age_band(
        *read_feeds(spark, data_dir, TESTING_REGIONAL, POPULATION_BY_AGE)
    )

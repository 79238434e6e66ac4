"""Data quality checks for the manually maintained country lookup and for unmatched country names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim, when

from epilake.functions.names import ascii_lower
from epilake.operators.dimensions import COUNTRY_CODES
from epilake.operators.joins import join_lookup
from epilake.operators.stacking import union_with_label
from epilake.schemas import (
    CASES_DEATHS,
    COUNTRY_LOOKUP,
    COUNTRY_RESPONSE,
    HOSPITAL_ADMISSIONS,
    TESTING,
    TESTING_REGIONAL,
)
from epilake.sources.feeds import read_feed

FEEDS_WITH_COUNTRIES = [
    CASES_DEATHS,
    HOSPITAL_ADMISSIONS,
    TESTING,
    TESTING_REGIONAL,
    COUNTRY_RESPONSE,
]


def find_invalid_keys(lookup: DataFrame) -> DataFrame:
    """Find key values that are `missing`, `repeated` in identical rows, or `conflicting` between different rows."""
    row_counts = lookup.groupBy(*lookup.columns).count()
    key_counts = (
        row_counts.unpivot(
            ["count"], ["country", *COUNTRY_CODES], "key_column", "key_value"
        )
        .groupBy("key_column", "key_value")
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
    )
    problem = (
        when(col("key_value").isNull() | (col("key_value") == ""), "missing")
        .when(col("distinct_rows") > 1, "conflicting")
        .when(col("row_count") > 1, "repeated")
    )
    classified = key_counts.select(
        "key_column",
        "key_value",
        problem.alias("problem"),
        "row_count",
        "distinct_rows",
    )
    return classified.filter(col("problem").isNotNull())


def find_unmatched_countries(
    tables: Mapping[str, DataFrame], lookup: DataFrame
) -> DataFrame:
    """Find each table's country names missing from the lookup, and suggest matches ignoring case and padding."""
    names = union_with_label(
        {name: df.select("country") for name, df in tables.items()}, "table_name"
    )
    name_counts = names.groupBy("table_name", "country").agg(
        count("*").alias("row_count")
    )
    unmatched = join_lookup(
        name_counts, lookup.select("country"), ["country"], "left_anti"
    )
    normalized_name = ascii_lower(trim("country")).alias("folded")
    suggestions = lookup.groupBy(normalized_name).agg(
        F.min("country").alias("suggested_country")
    )
    return join_lookup(
        unmatched.select("*", normalized_name), suggestions, ["folded"]
    ).drop("folded")


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lookup keys that would duplicate or drop reports in a plain join. The result is empty for a valid lookup.

    Returns one row per invalid value of the country name or either country code. The jobs tolerate these keys,
    but the lookup's maintainers should fix them.
    """
    return find_invalid_keys(read_feed(spark, data_dir, COUNTRY_LOOKUP))


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List country names in the feeds that have no lookup match, with row counts and suggested corrections.

    Returns one row per feed and unmatched name. A name is suggested only if it differs solely in padding or ASCII
    letter case.
    """
    tables = {
        feed.name: read_feed(spark, data_dir, feed) for feed in FEEDS_WITH_COUNTRIES
    }
    return find_unmatched_countries(tables, read_feed(spark, data_dir, COUNTRY_LOOKUP))

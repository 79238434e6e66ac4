"""Schemas of the input feeds, and the indicator values used in the long-format tables."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A named input with its columns in file order, each mapped to a Spark SQL type."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.types.items()
        )


CASES_DEATHS = Feed(
    "cases_deaths",
    {
        "country": "string",
        "country_code": "string",
        "continent": "string",
        "population": "bigint",
        "indicator": "string",
        "daily_count": "int",
        "date": "date",
        "rate_14_day": "double",
        "source": "string",
    },
)

CASE_UPDATES = Feed(
    "case_updates",
    {
        "update_id": "bigint",
        "received_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **CASES_DEATHS.types,
    },
)

CASE_DELIVERIES = Feed(
    "case_deliveries",
    {
        "delivery_id": "bigint",
        "received_at": "timestamp_ntz",
        "country": "string",
        "source": "string",
        "indicator": "string",
        "date": "date",
        "daily_count": "int",
    },
)

HOSPITAL_ADMISSIONS = Feed(
    "hospital_admissions",
    {
        "country": "string",
        "indicator": "string",
        "date": "date",
        "year_week": "string",
        "value": "double",
        "source": "string",
        "url": "string",
    },
)

TESTING = Feed(
    "testing",
    {
        "country": "string",
        "country_code": "string",
        "year_week": "string",
        "new_cases": "int",
        "tests_done": "string",
        "population": "bigint",
        "testing_rate": "double",
        "positivity_rate": "double",
        "testing_data_source": "string",
    },
)

TESTING_REGIONAL = Feed(
    "testing_regional",
    {
        "country": "string",
        "country_code": "string",
        "year_week": "string",
        "level": "string",
        "region": "string",
        "region_name": "string",
        "new_cases": "int",
        "tests_done": "int",
        "population": "bigint",
        "testing_rate": "double",
        "positivity_rate": "double",
        "testing_data_source": "string",
    },
)

POPULATION_YEARS = range(2008, 2020)

POPULATION_BY_AGE = Feed(
    "population_by_age",
    {"packed_key": "string", **{f"y{year}": "string" for year in POPULATION_YEARS}},
)

POPULATION_ARCHIVES = Feed(
    "population_archives",
    {"archive_id": "bigint", "uploaded_at": "timestamp_ntz", "content": "binary"},
)

FILE_LINES = Feed(
    "file_lines", {"relative_url": "string", "line_no": "bigint", "line": "string"}
)

FILE_MANIFEST = Feed("file_manifest", {"relative_url": "string", "file_name": "string"})

COUNTRY_LOOKUP = Feed(
    "country_lookup",
    {
        "country": "string",
        "country_code_2_digit": "string",
        "country_code_3_digit": "string",
        "continent": "string",
        "population": "bigint",
    },
)

DIM_DATE = Feed(
    "dim_date",
    {
        "date_key": "bigint",
        "date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_name": "string",
        "day_of_year": "int",
        "week_of_month": "int",
        "week_of_year": "int",
        "month_name": "string",
        "year_month": "int",
        "year_week": "int",
    },
)

COUNTRY_RESPONSE = Feed(
    "country_response",
    {
        "country": "string",
        "response_measure": "string",
        "date_start": "date",
        "date_end": "date",
    },
)

# A reporting source is keyed by country and name. It has one series per indicator, each with one report per day.
SOURCE_KEY = ["country", "source"]
SERIES_KEY = [*SOURCE_KEY, "indicator"]
REPORT_KEY = [*SERIES_KEY, "date"]

# Indicator values exactly as the publisher spells them, each mapped to its column in the wide tables.
CONFIRMED_CASES = "confirmed cases"
DEATHS = "deaths"
HOSPITAL_OCCUPANCY = "Daily hospital occupancy"
ICU_OCCUPANCY = "Daily ICU occupancy"
CASE_INDICATORS = {CONFIRMED_CASES: "confirmed_cases", DEATHS: "deaths"}
DAILY_HOSPITAL_INDICATORS = {
    ICU_OCCUPANCY: "daily_icu_occupancy",
    HOSPITAL_OCCUPANCY: "daily_hospital_occupancy",
}
WEEKLY_HOSPITAL_INDICATORS = {
    "Weekly new ICU admissions per 100k": "weekly_new_icu_admissions_per_100k",
    "Weekly new hospital admissions per 100k": "weekly_new_hospital_admissions_per_100k",
}

# Age groups as they appear in the population file's packed keys, each mapped to its column.
AGE_GROUPS = {
    "Y0_14": "age_group_0_14",
    "Y15_24": "age_group_15_24",
    "Y25_49": "age_group_25_49",
    "Y50_64": "age_group_50_64",
    "Y65_79": "age_group_65_79",
    "Y80_MAX": "age_group_80_max",
}

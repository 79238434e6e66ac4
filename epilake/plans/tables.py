"""Specifications of the five refreshed tables and how each is published."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epilake.config import Lake
from epilake.sinks.lake import register_table, restore_table, write_extract, write_table


@dataclass(frozen=True)
class LakeTableSpec:
    """Specification of a table in the preprocessed zone and its extract."""

    name: str
    extract_order: tuple[str, ...]
    in_catalog: bool = True

    def store(self, df: DataFrame, lake: Lake) -> DataFrame:
        """Overwrite the table without updating its extract, and return the stored rows.

        Each file is sorted by the extract's first sort column, so that filters on it can skip pages.
        """
        return self._registered(
            write_table(
                df.sortWithinPartitions(self.extract_order[0]), lake, self.name
            ),
            lake,
        )

    def deliver(self, df: DataFrame, lake: Lake) -> DataFrame:
        """Overwrite the table and its extract, and return the stored rows.

        The extract is exported from the stored table, so the raw input is read once and the two stay consistent.
        """
        stored_df = self.store(df, lake)
        write_extract(stored_df, lake, self.name, self.extract_order)
        return stored_df

    def restore(
        self, spark: SparkSession, lake: Lake, versions_back: int = 1
    ) -> DataFrame:
        """Roll back the table, catalog entry and extract to an earlier version, and return its rows."""
        restored_df = self._registered(
            restore_table(spark, lake, self.name, versions_back), lake
        )
        write_extract(restored_df, lake, self.name, self.extract_order)
        return restored_df

    def _registered(self, stored_df: DataFrame, lake: Lake) -> DataFrame:
        if self.in_catalog:
            register_table(stored_df, lake, self.name)
        return stored_df


CASES_TABLE = LakeTableSpec("cases_deaths", ("reported_date", "country"))
HOSPITAL_DAILY_TABLE = LakeTableSpec(
    "hospital_admissions_daily", ("reported_date", "country_code_2_digit")
)
HOSPITAL_WEEKLY_TABLE = LakeTableSpec(
    "hospital_admissions_weekly", ("reported_week_start_date", "country_code_2_digit")
)
TESTING_TABLE = LakeTableSpec(
    "testing", ("reported_week_start_date", "country_code_2_digit")
)
POPULATION_TABLE = LakeTableSpec("population_by_age", ("country",), in_catalog=False)
LAKE_TABLES = [
    CASES_TABLE,
    HOSPITAL_DAILY_TABLE,
    HOSPITAL_WEEKLY_TABLE,
    TESTING_TABLE,
    POPULATION_TABLE,
]

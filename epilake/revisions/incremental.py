"""Incremental refresh of the wide European cases and deaths table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from epilake.config import Lake
from epilake.operators.joins import join_lookup, measure_for_broadcast
from epilake.plans.cases import CONTINENT, WIDE_KEY, is_european, pivot_cases
from epilake.revisions.updates import NEW_YEAR_2021, is_withdrawn, received_before
from epilake.revisions.upsert import CaseReports
from epilake.schemas import (
    CASE_INDICATORS,
    CASE_UPDATES,
    CASES_DEATHS,
    REPORT_KEY,
    SOURCE_KEY,
)
from epilake.sinks.versioned import VersionedTable
from epilake.sources.feeds import read_feeds
from epilake.workspace import materialize, temporary_stages

CURRENT_TABLE = "cases_deaths_current"
WIDE_SCHEMA = (
    "country string, country_code_3_digit string, population bigint, source string, reported_date date, "
    "confirmed_cases bigint, deaths bigint, has_confirmed_cases boolean, has_deaths boolean"
)
SOURCE_DAY = [*SOURCE_KEY, "reported_date"]


class IncrementalCasesTable:
    """The wide table, built from `initial` on first use and then updated incrementally in batches.

    An update can change a report's population or continent, or remove the last report behind a wide row. Rows for
    each affected source and day are therefore unpivoted, updated and pivoted again. Two flags per row distinguish a
    null count from a missing report. A small state table stores what cannot be recovered from the wide rows: the
    updates seen so far, and the rare reports of other indicators, which affect no sum but still produce a row.
    """

    def __init__(self, folder: str, initial: DataFrame):
        others = (
            initial.filter(is_european() & _is_other_indicator())
            .drop("daily_count", "rate_14_day")
            .distinct()
        )
        self._wide = VersionedTable(
            initial.sparkSession, f"{folder}/wide", WIDE_SCHEMA, "reported_date"
        )
        if not self._wide.exists():
            self._wide.replace(_pivot(initial))
            others = materialize(others)
        self._beside = CaseReports(f"{folder}/reports", others)

    def apply(self, batch_id: str, updates: DataFrame) -> None:
        """Merge `updates` unless `batch_id` has already been applied. Safe to retry after a failure."""
        if not self._beside.has_applied(batch_id):
            with temporary_stages(updates.sparkSession):
                self._merge(batch_id, updates)

    def read(self) -> DataFrame:
        return self._wide.read().select(*WIDE_KEY, *CASE_INDICATORS.values())

    def _merge(self, batch_id: str, updates: DataFrame) -> None:
        changes = self._beside.news_among(updates)
        keys = measure_for_broadcast(
            changes.select(*SOURCE_KEY, col("date").alias("reported_date")),
            is_stored=True,
        )
        partitions = self._wide.parts_touched_by(keys.rows)
        existing = self._wide.read(partitions)

        unpivoted = _unpivot(join_lookup(existing, keys, SOURCE_DAY, "left_semi"))
        state_reports = self._beside.read(around=changes).withColumn(
            "reported_date", col("date")
        )
        others = join_lookup(
            state_reports.filter(_is_other_indicator()), keys, SOURCE_DAY, "left_semi"
        )
        # Duplicates were aggregated or dropped when the tables were built, so this join has no key skew.
        unchanged = unpivoted.unionByName(others, allowMissingColumns=True).join(
            changes, REPORT_KEY, "left_anti"
        )
        recomputed = _pivot(
            unchanged.unionByName(
                changes.filter(~is_withdrawn()), allowMissingColumns=True
            )
        )

        self._wide.patch(existing, keys, recomputed, partitions)
        # Store the updates last, because a retry treats stored updates as already applied.
        self._beside.store(changes, batch_id)


def cases_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: str = NEW_YEAR_2021,
) -> DataFrame:
    """Apply the updates received before `cutoff`, then the rest, to the stored wide table, and return it.

    The result matches a full rebuild from the corrected reports, but only the sources and days in each batch are
    recomputed, and only their partitions are rewritten. Batches that were already applied are skipped.
    """
    cases, updates = read_feeds(spark, data_dir, CASES_DEATHS, CASE_UPDATES)
    table = IncrementalCasesTable(
        (lake or Lake.from_session(spark)).table_path(CURRENT_TABLE), cases
    )
    # The batch ID is a fingerprint of its update IDs, so a rerun skips the batch unless it has gained new updates.
    is_before_cutoff = received_before(cutoff)
    fingerprint = concat_ws(
        "-", count("*"), F.sum(xxhash64("update_id").cast("decimal(20,0)"))
    )
    for is_early_batch, batch_id in sorted(
        updates.groupBy(is_before_cutoff).agg(fingerprint).collect(), reverse=True
    ):
        table.apply(batch_id, updates.filter(is_before_cutoff == is_early_batch))
    return table.read()


def _is_other_indicator() -> Column:
    return col("indicator").isNull() | ~col("indicator").isin(*CASE_INDICATORS)


def _pivot(reports: DataFrame) -> DataFrame:
    flags = {
        f"has_{name}": (bool_or, col("indicator") == label)
        for label, name in CASE_INDICATORS.items()
    }
    return pivot_cases(reports, **flags)


def _unpivot(wide_df: DataFrame) -> DataFrame:
    """Unpivot wide rows into reports, one for each indicator whose `has_*` flag is set."""
    indicator_structs = [
        when(
            col(f"has_{name}"),
            struct(lit(label).alias("indicator"), col(name).alias("daily_count")),
        )
        for label, name in CASE_INDICATORS.items()
    ]
    return wide_df.select(
        *SOURCE_KEY,
        col("country_code_3_digit").alias("country_code"),
        lit(CONTINENT).alias("continent"),
        "population",
        col("reported_date").alias("date"),
        inline(array_compact(array(*indicator_structs))),
    )

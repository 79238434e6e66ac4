"""Version history of corrected case reports, and diffs between two points in time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, max_by, struct, when

from epilake.operators.joins import (
    join_lookup,
    split_by_candidate_keys,
    measure_for_broadcast,
)
from epilake.operators.sequences import with_neighbours
from epilake.operators.series import drop_null_rows
from epilake.revisions.updates import (
    NEW_YEAR_2021,
    UPDATE_ORDER,
    addressed_updates,
    is_withdrawn,
    received_before,
)
from epilake.schemas import CASE_UPDATES, CASES_DEATHS, REPORT_KEY, SERIES_KEY
from epilake.sources.feeds import read_feed, read_feeds
from epilake.workspace import materialize


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per distinct update, numbered per report and valid until the next one."""
    versions = with_neighbours(
        _figures(updates), REPORT_KEY, UPDATE_ORDER, ["received_at", "daily_count"]
    )
    return versions.select(
        "update_id",
        *SERIES_KEY,
        col("date").alias("reported_date"),
        col("position").cast("int").alias("version"),
        col("received_at").alias("valid_from"),
        col("following.received_at").alias("valid_to"),
        "withdrawn",
        "daily_count",
        (col("daily_count") - col("previous.daily_count")).alias("count_change"),
    )


def find_changes_since(cases: DataFrame, updates: DataFrame, cutoff: str) -> DataFrame:
    """Return reports whose latest count differs from the count as of `cutoff`, without building full snapshots."""
    sort_key = struct(*UPDATE_ORDER)
    is_before_cutoff = received_before(cutoff)
    revised = materialize(
        _figures(updates)
        .groupBy(*REPORT_KEY)
        .agg(
            bool_or(is_before_cutoff).alias("revised_before"),
            max_by("daily_count", when(is_before_cutoff, sort_key)).alias(
                "earlier_count"
            ),
            max_by("daily_count", sort_key).alias("new_count"),
        )
        .filter(
            ~col("revised_before") | ~col("earlier_count").eqNullSafe(col("new_count"))
        )
    )
    # Only reports with no update before the cutoff need their original count, so filter for them at the scan.
    # The few false positives from `split_by_candidate_keys` have no match in the join below.
    lookup_keys = measure_for_broadcast(
        revised.filter(~col("revised_before")).select(*REPORT_KEY), is_stored=True
    )
    reports = drop_null_rows(cases, *REPORT_KEY)
    if lookup_keys.fits_broadcast:
        reports = join_lookup(reports, lookup_keys, REPORT_KEY, "left_semi")
    else:
        reports, _ = split_by_candidate_keys(reports, lookup_keys.rows)
    original_counts = reports.groupBy(*REPORT_KEY).agg(
        F.sum("daily_count").alias("first_count")
    )
    old = when(col("revised_before"), col("earlier_count")).otherwise(
        col("first_count")
    )
    new = col("new_count")
    # Both sides have one row per report, so the join has no key skew.
    return (
        revised.join(original_counts, REPORT_KEY, "left")
        .filter(~old.eqNullSafe(new))
        .select(
            *SERIES_KEY,
            col("date").alias("reported_date"),
            old.alias("old_count"),
            new,
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
        )
    )


def case_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each corrected case report with its validity interval.

    Returns one row per deduplicated update, with the change from the previous version. The result supports
    point-in-time lookups of a report's count.
    """
    return build_version_history(read_feed(spark, data_dir, CASE_UPDATES))


def cases_version_diff(
    spark: SparkSession, data_dir: str, cutoff: str = NEW_YEAR_2021
) -> DataFrame:
    """Return the case counts that were added, removed or changed since `cutoff`.

    Returns one row per differing report, with its old and new counts. Use it to reconcile the current dashboard
    with a snapshot taken at the cutoff.
    """
    return find_changes_since(
        *read_feeds(spark, data_dir, CASES_DEATHS, CASE_UPDATES), cutoff
    )


def _figures(updates: DataFrame) -> DataFrame:
    """Return each valid update with its effective count, which is null for a withdrawal."""
    return addressed_updates(updates).select(
        *REPORT_KEY,
        *UPDATE_ORDER,
        is_withdrawn().alias("withdrawn"),
        when(~is_withdrawn(), col("daily_count").cast("bigint")).alias("daily_count"),
    )

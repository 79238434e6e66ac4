"""A table that is appended to in daily loads and compacted into monthly partitions."""

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    create_map,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    split,
)

from epilake.operators.stacking import empty_dataframe
from epilake.sinks.history import VersionLog
from epilake.sinks.versioned import month_number

log = logging.getLogger(__name__)


class StorageStats(NamedTuple):
    files: int
    bytes: int


class CompactableTable:
    """A table partitioned by load date on ingestion, and by the month of `date_column` after compaction."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, date_column: str):
        self._spark = spark
        self._history = VersionLog(spark, folder)
        self._schema = schema
        self._month = month_number(col(date_column))

    def load(self, df: DataFrame, time_column: str) -> None:
        """Append `df`, partitioned by the date of `time_column`. Days that are already loaded are skipped."""
        loads, months, days = self._state()
        day = coalesce(col(time_column).cast("date").cast("string"), lit("undated"))
        new_df = df.withColumn("_day", day).filter(
            ~array_contains(split(lit(",".join(days)), ","), col("_day"))
        )
        if new_df.isEmpty():
            return
        change = self._history.new_change()
        new_df.hint("rebalance", "_day").write.parquet(
            self._history.path(change), partitionBy="_day"
        )
        self._commit(
            [*loads, change], months, [*days, *self._history.partitions(change, "_day")]
        )

    def compact(self, target_file_bytes: int) -> tuple[StorageStats, StorageStats]:
        """Compact the loads into monthly files of about `target_file_bytes`; return storage stats before and after.

        Months without new rows are not rewritten. Small input files inflate the output size estimate, so a month
        whose files average under half the target size is rewritten again using its measured size.
        """
        loads, months, days = self._state()
        before = self._footprint([*loads, *months.values()])
        if loads:
            affected_months = {
                str(month)
                for (month,) in self._scan(loads)
                .select(self._month)
                .distinct()
                .collect()
            }
            pending = [
                *loads,
                *(
                    folder
                    for month, folder in months.items()
                    if month in affected_months
                ),
            ]
            while pending:
                new_partitions = self._refile(pending, target_file_bytes)
                months |= new_partitions
                stats_by_month = self._footprints_by_month(
                    list(new_partitions.values())
                )
                pending = [
                    new_partitions[month]
                    for month, stats in stats_by_month.items()
                    if stats.files > 1
                    and 2 * stats.bytes < stats.files * target_file_bytes
                ]
            self._commit([], months, days)
        after = self._footprint(list(months.values()))
        log.info(
            "Compacted %d files of %d bytes into %d files of %d bytes", *before, *after
        )
        return before, after

    def read(self, month: int | None = None) -> DataFrame:
        """Read all rows, or only those of `month` (yyyymm), pruning the compacted partitions of other months."""
        loads, months, _ = self._state()
        df = self._scan(
            [
                *loads,
                *(
                    folder
                    for name, folder in months.items()
                    if month in (None, int(name))
                ),
            ]
        )
        return df if month is None else df.filter(self._month == month)

    def _refile(self, folders: list[str], target_file_bytes: int) -> dict[str, str]:
        """Rewrite `folders` by month, distributing rows round-robin across files of about `target_file_bytes`."""
        df = self._scan(folders)
        stats_by_month = self._footprints_by_month(folders)
        sizes = {month: stats.bytes for month, stats in stats_by_month.items()}
        if "" in stats_by_month:
            counts = dict(df.groupBy(self._month.cast("string")).count().collect())
            sizes = {
                month: sum(sizes.values()) * count / sum(counts.values())
                for month, count in counts.items()
            }

        num_files, map_entries = 0, []
        for month, size in sizes.items():
            map_entries += [
                lit(int(month)),
                lit([num_files, math.ceil(size / target_file_bytes)]),
            ]
            num_files += math.ceil(size / target_file_bytes)
        id_range = create_map(*map_entries)[self._month]
        # Rows are read directly from files, so the generated IDs are deterministic across task retries.
        indexed = df.drop("file").withColumn(
            "_row", monotonically_increasing_id() + spark_partition_id()
        )
        output = indexed.repartitionById(
            num_files, (id_range[0] + col("_row") % id_range[1]).cast("int")
        ).drop("_row")
        change = self._history.new_change()
        output.withColumn("_month", self._month).write.parquet(
            self._history.path(change), partitionBy="_month"
        )
        return self._history.partitions(change, "_month")

    def _state(self) -> tuple[list[str], dict[str, str], list[str]]:
        record = self._history.record()
        return record.get("loads", []), record.get("months", {}), record.get("days", [])

    def _commit(
        self, loads: list[str], months: dict[str, str], days: list[str]
    ) -> None:
        self._history.commit(
            [*loads, *months.values()], loads=loads, months=months, days=days
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        """Read `folders`, adding a `file` column with each row's source file path."""
        if not folders:
            return empty_dataframe(self._spark, f"{self._schema}, file string")
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self._history.path, folders)).withColumn(
            "file", col("_metadata.file_path")
        )

    def _footprint(self, folders: list[str]) -> StorageStats:
        monthly_stats = self._footprints_by_month(folders).values()
        return StorageStats(
            sum(stats.files for stats in monthly_stats),
            sum(stats.bytes for stats in monthly_stats),
        )

    def _footprints_by_month(self, folders: list[str]) -> dict[str, StorageStats]:
        """Return storage stats per month from a file listing. Uncompacted files are keyed by the empty string."""
        if not folders:
            return {}
        files = self._spark.read.load(
            list(map(self._history.path, folders)),
            "binaryFile",
            recursiveFileLookup=True,
        )
        stats = files.groupBy(regexp_extract("path", r"/_month=(-?\d+)/[^/]*$", 1)).agg(
            F.count("*"), F.sum("length")
        )
        return {month: StorageStats(*totals) for month, *totals in stats.collect()}

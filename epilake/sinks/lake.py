"""Full-refresh outputs in the three zones: raw CSV, lake tables and headerless extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from epilake import filesystem
from epilake.config import Lake
from epilake.settings import is_enabled
from epilake.sinks.catalog import create_database, declare_table
from epilake.sinks.history import VersionLog
from epilake.sources.feeds import CSV_DIALECT

# Multiline CSV is not splittable, so cap each file at a row count that a single task can handle.
CSV_ROWS_PER_FILE = 1_000_000

# Formats without a transaction log. Spark overwrites them by deleting first, and marks completion with `_SUCCESS`.
_PLAIN_FORMATS = ("parquet", "orc")

# Parquet's default 1 MiB dictionary fills up at about 25,000 source names, then falls back to plain encoding.
DICTIONARY_BYTES = 8 << 20


def storage_options(
    spark: SparkSession, table_format: str = "parquet"
) -> dict[str, str]:
    """Return writer options that keep tables compact as source cardinality grows. Respects the session's codec."""
    if table_format != "parquet":
        return {}
    codec = spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return {"compression": codec, "parquet.dictionary.page.size": str(DICTIONARY_BYTES)}


def write_table(
    df: DataFrame, lake: Lake, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a table in the preprocessed zone and return a DataFrame that reads the written data.

    The data is committed as a new snapshot in the table's `VersionLog`, so readers always see a complete table. Formats
    with their own transaction log are overwritten in place, as is any table if `spark.epilake.overwrite_in_place` is set.
    """
    spark = df.sparkSession
    is_plain_format = lake.table_format in _PLAIN_FORMATS
    if is_plain_format and not is_enabled(spark, "overwrite_in_place"):
        VersionLog(spark, lake.table_path(name)).commit(
            [write_staged_snapshot(df, lake, name, partition_by)]
        )
    else:
        writer = df.write.options(**storage_options(spark, lake.table_format))
        writer.save(lake.table_path(name), lake.table_format, "overwrite", partition_by)
    return spark.read.load(
        get_snapshot_path(spark, lake, name),
        lake.table_format,
        df.schema if is_plain_format else None,
    )


def write_staged_snapshot(
    df: DataFrame, lake: Lake, name: str, partition_by: str | None = None
) -> str:
    """Write `df` as an uncommitted snapshot and return the snapshot's name."""
    version_log = VersionLog(df.sparkSession, lake.table_path(name))
    snapshot_name = version_log.new_change()
    writer = df.write.options(**storage_options(df.sparkSession, lake.table_format))
    writer.save(
        version_log.path(snapshot_name), lake.table_format, partitionBy=partition_by
    )
    return snapshot_name


def restore_table(
    spark: SparkSession, lake: Lake, name: str, editions_back: int = 1
) -> DataFrame:
    """Roll back to an earlier snapshot and return its rows. No data is copied, and the rollback is reversible."""
    df = read_table(spark, lake, name, editions_back)
    version_log = VersionLog(spark, lake.table_path(name))
    version_log.commit(version_log.record(editions_back)["changes"])
    return df


def read_table(
    spark: SparkSession, lake: Lake, name: str, editions_back: int = 0
) -> DataFrame:
    """Read the current or an earlier snapshot of a table in the preprocessed zone."""
    return spark.read.load(
        get_snapshot_path(spark, lake, name, editions_back), lake.table_format
    )


def get_snapshot_path(
    spark: SparkSession, lake: Lake, name: str, editions_back: int = 0
) -> str:
    """Return the path of the table's current or an earlier snapshot. Raises if it is missing or partially written."""
    version_log = VersionLog(spark, path := lake.table_path(name))
    if log_entry := version_log.record(editions_back):
        path = version_log.path(log_entry["changes"][0])
    elif editions_back:
        raise FileNotFoundError(
            f"{path} has only {version_log.record().get('version', 1) - 1} earlier editions"
        )
    if lake.table_format in _PLAIN_FORMATS and not filesystem.exists(
        spark, f"{path}/_SUCCESS"
    ):
        raise FileNotFoundError(f"{path} holds no completely written table")
    return path


def register_table(stored_df: DataFrame, lake: Lake, name: str) -> None:
    """Register the current snapshot of a lake table in the catalog's preprocessed database."""
    spark = stored_df.sparkSession
    create_database(spark, lake.preprocessed_database, lake.preprocessed)
    table = f"{lake.preprocessed_database}.{name}"
    declare_table(
        spark,
        table,
        get_snapshot_path(spark, lake, name),
        lake.table_format,
        stored_df.schema,
    )


def write_extract(
    stored_df: DataFrame, lake: Lake, name: str, order_by: Sequence[str] = ()
) -> None:
    """Overwrite a presentation zone extract, headerless by default, sorted by `order_by` across files in name order.

    Stored row order is the tiebreaker, which lets the sort split a hot key across several files. `stored_df` must be
    read directly from files, otherwise a retried task may assign different row IDs.
    """
    if order_by:
        stored_df = (
            stored_df.withColumn("_place", monotonically_increasing_id())
            .orderBy(*order_by, "_place")
            .drop("_place")
        )
    write_csv(
        stored_df,
        lake.extract_path(name),
        header=_extracts_have_headers(stored_df.sparkSession),
    )


def read_extract(
    spark: SparkSession, lake: Lake, name: str, schema: StructType | str
) -> DataFrame:
    """Read an extract, matching columns to `schema` by position. Empty strings are read as null."""
    reader = spark.read.options(**CSV_DIALECT, header=_extracts_have_headers(spark))
    return reader.csv(lake.extract_path(name), schema, multiLine=True, lineSep="\n")


def write_csv(df: DataFrame, path: str, *, header: bool) -> None:
    """Overwrite a folder of CSV files. All fields are quoted so that a leading byte order mark is preserved."""
    writer = df.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    writer.csv(path, mode="overwrite", header=header, quoteAll=True, lineSep="\n")


def _extracts_have_headers(spark: SparkSession) -> bool:
    return is_enabled(spark, "extract_header")

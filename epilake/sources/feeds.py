"""Readers for feeds stored in a folder as Parquet or delimited text.

A feed resolves to `<name>.parquet` if that exists, else `<name>.csv`; either may be one file or a folder of files.
The raw zone uses this layout, so every job can run on either the raw zone or a Parquet snapshot.

CSV record boundaries are configured, never inferred. By default each non-blank line becomes exactly one row, so a
malformed line does not affect other rows and files of any size are splittable. Fields may contain line breaks only
where `spark.epilake.multiline` allows it, and in folders written by this library.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from epilake import filesystem
from epilake.functions.delimited import is_well_quoted
from epilake.operators.joins import join_lookup
from epilake.schemas import POPULATION_BY_AGE, Feed
from epilake.settings import get_setting

# The dialect of all delimited text in the lake: double quotes, backslash escapes, whitespace preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LANDED_FOLDER = "landed"
POPULATION_FOLDER = "population"
POPULATION_FILE = f"{POPULATION_BY_AGE.name}.tsv"
# Marks a folder of CSV files written by this library, which are correctly quoted, small, and may be multiline.
MULTILINE_CSV_MARKER = "_multiline.json"
DEFAULT_FILES_PER_BATCH = "1000"


class MalformedFileError(ValueError):
    """Raised when an input file cannot be parsed into records without data loss."""


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed with its declared schema, avoiding a schema inference pass."""
    path = locate_feed(spark, folder, feed)
    df = read_feed_at(spark, path, feed)
    return (
        _keep_latest_upload_per_key(df)
        if path == f"{folder}/{POPULATION_FOLDER}"
        else df
    )


def read_feed_at(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    return spark.read.load(path, schema=feed.ddl, **_reader_options(spark, path, feed))


def read_feeds(spark: SparkSession, folder: str, *feeds: Feed) -> list[DataFrame]:
    return [read_feed(spark, folder, feed) for feed in feeds]


def stream_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """The feed's files as a stream, `spark.epilake.files_per_batch` of them in each batch."""
    path = locate_feed(spark, folder, feed)
    # The file stream source accepts a folder or a glob but not a single file, so express the path as a glob.
    glob_pattern = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.option(
        "maxFilesPerTrigger",
        get_setting(spark, "files_per_batch", DEFAULT_FILES_PER_BATCH),
    )
    # Spark would otherwise skip a late-arriving file whose modification time is a week behind the newest one.
    reader = reader.option("maxFileAge", "36500d")
    return reader.load(
        glob_pattern, schema=feed.ddl, **_reader_options(spark, path, feed)
    )


def read_csv_without_schema(
    spark: SparkSession, path: str, infer_types: bool = False, feed: Feed | None = None
) -> DataFrame:
    """Read CSV with column names from its header. Columns are strings unless inferred, which costs an extra pass."""
    return spark.read.options(**get_csv_reader_options(spark, path, feed)).csv(
        path, inferSchema=infer_types
    )


def get_csv_reader_options(
    spark: SparkSession, path: str, feed: Feed | None = None
) -> dict[str, str]:
    """Return reader options for the raw CSV at `path`, shared by batch jobs, streams and catalog tables.

    A header that does not match the schema raises an error instead of misaligning columns. An unclosed quote also
    raises in multiline mode, where it would merge the following lines into one field.
    """
    options = {**CSV_DIALECT, "header": "true", "enforceSchema": "false"}
    if filesystem.exists(spark, f"{path}/{MULTILINE_CSV_MARKER}"):
        return options | {"multiLine": "true", "lineSep": "\n"}
    multiline_feeds = {
        name.strip() for name in get_setting(spark, "multiline", "").lower().split(",")
    }
    if "true" in multiline_feeds or (feed and feed.name in multiline_feeds):
        _validate_record_boundaries(spark, path, len(feed.columns) if feed else 2)
        return options | {"multiLine": "true", "unescapedQuoteHandling": "RAISE_ERROR"}
    return options | {"multiLine": "false"}


def find_badly_quoted_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file` and `line` of every CSV line that is truncated inside quotes or part of a multiline record."""
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )
    return lines_df.filter(~is_well_quoted(col("line")))


def locate_feed(spark: SparkSession, folder: str, feed: Feed) -> str:
    candidates = [f"{feed.name}.parquet", *_candidate_text_paths(feed)]
    for name in candidates:
        if filesystem.exists(spark, path := f"{folder}/{name}"):
            return path
    raise FileNotFoundError(f"{folder} holds none of {', '.join(candidates)}")


def _validate_record_boundaries(spark: SparkSession, path: str, columns: int) -> None:
    """Raise `MalformedFileError` if a multiline parser would silently merge records in any file."""
    line = col("value")
    quote_parity = regexp_count(regexp_replace(line, r"(?s)\\.", ""), lit('"')) % 2
    is_record = (quote_parity == 0) & (regexp_count(line, lit(",")) >= columns - 1)
    # A file's last record may have no line terminator.
    has_mixed_endings = bool_or(is_record & line.endswith("\r")) & (
        count_if(is_record & ~line.endswith("\r")) > 1
    )
    error_reason = when(F.sum(quote_parity) % 2 == 1, "an unclosed quote").when(
        has_mixed_endings, "both LF and CRLF line ends"
    )
    files_df = (
        spark.read.text(path, lineSep="\n")
        .groupBy("_metadata.file_path")
        .agg(error_reason.alias("fault"))
    )
    if malformed := files_df.dropna().first():
        raise MalformedFileError(
            f"{malformed.file_path} is declared as multi-line CSV but has {malformed.fault}"
        )


def _keep_latest_upload_per_key(df: DataFrame) -> DataFrame:
    """Keep each key's rows from the latest file containing that key, so overlapping uploads are not double-counted.

    Files are named `<upload time>_<number>.tsv`; other names are ordered lexicographically.
    """
    file_name = col("_metadata.file_name")
    upload_number = regexp_extract(file_name, r"(-?\d+)\.tsv", 1).try_cast("bigint")
    versioned_df = df.withColumn(
        "_upload",
        struct(regexp_extract(file_name, "(.*)_", 1), upload_number, file_name),
    )
    latest_df = versioned_df.groupBy("packed_key").agg(
        F.max("_upload").alias("_upload")
    )
    return join_lookup(
        versioned_df, latest_df, latest_df.columns, "left_semi", nulls_match=True
    ).drop("_upload")


def _candidate_text_paths(feed: Feed) -> list[str]:
    if feed != POPULATION_BY_AGE:
        return [f"{feed.name}.csv", f"{LANDED_FOLDER}/{feed.name}.csv"]
    file_names = [POPULATION_FILE, f"{POPULATION_FILE}.gz"]
    landed_paths = [f"{LANDED_FOLDER}/{name}" for name in file_names]
    return [
        *file_names,
        f"{POPULATION_FOLDER}/{POPULATION_FILE}",
        *landed_paths,
        POPULATION_FOLDER,
    ]


def _reader_options(spark: SparkSession, path: str, feed: Feed) -> dict[str, str]:
    if path.endswith(".parquet"):
        return {"format": "parquet"}
    if feed == POPULATION_BY_AGE:
        # This file's header has padded years and a composite key name, so columns are matched by position.
        return {
            "format": "csv",
            **CSV_DIALECT,
            "sep": "\t",
            "header": "true",
            "enforceSchema": "true",
        }
    return {"format": "csv", **get_csv_reader_options(spark, path, feed)}

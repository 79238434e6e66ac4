"""Decompress uploaded gzip population files into the raw zone, back them up and parse them."""

import hashlib
import logging
import posixpath
import shutil
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    format_string,
    isnotnull,
    lit,
    struct,
    when,
)

from epilake import filesystem
from epilake.config import Lake
from epilake.functions.delimited import cell_at, tab_cells
from epilake.functions.evaluation import evaluate_once
from epilake.functions.population import age_group, percentage, place_code
from epilake.operators.joins import join_lookup
from epilake.plans.population import country_age_shares
from epilake.plans.tables import POPULATION_TABLE
from epilake.schemas import AGE_GROUPS, POPULATION_ARCHIVES, POPULATION_BY_AGE
from epilake.sinks.files import TaskFolder, write_file_per_row
from epilake.sinks.lake import write_table
from epilake.sources.archives import (
    DamagedArchiveError,
    archive_lines,
    unpacked_blocks,
    unpacked_stream,
)
from epilake.sources.feeds import (
    POPULATION_FILE,
    POPULATION_FOLDER,
    read_feed,
    read_feed_at,
)

log = logging.getLogger(__name__)

# Backup folder and name prefix. Backup dates use India Standard Time.
BACKUP_FOLDER = "bkp"
BACKUP_PREFIX = "population_by_age.tsv.gz_"
BACKUP_UTC_OFFSET = timedelta(hours=5, minutes=30)

QUARANTINE_FOLDER = "set_aside"
UPLOADED_SHARES_TABLE = "population_by_age_from_uploads"


def unpack_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Decompress each archive to `<folder>/<uploaded_at>_<archive_id>.tsv`. Corrupt archives produce no file."""
    name = format_string(
        "%s_%d.tsv",
        date_format("uploaded_at", "yyyyMMdd'T'HHmmss.SSSSSS"),
        "archive_id",
    )
    schema = "archive_id bigint, status string, byte_count bigint, line_count bigint, sha256 string"
    return write_file_per_row(
        archives.select("archive_id", name.alias("name"), "content"),
        folder,
        _unpack_archive,
        schema,
    )


def back_up_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Copy each upload, including corrupt ones, to `<folder>/<backup_name>/<archive_id>.tsv.gz`.

    The date goes in the folder name because readers detect gzip only by file extension.
    """
    backup_date = (col("uploaded_at") + lit(BACKUP_UTC_OFFSET)).cast("date")
    uploads = archives.filter(col("content").isNotNull()).select(
        "archive_id",
        backup_date.alias("backup_date"),
        concat(lit(BACKUP_PREFIX), backup_date.cast("string")).alias("backup_name"),
        "content",
    )
    schema = "archive_id bigint, backup_date date, backup_name string, byte_count bigint, sha256 string"
    return write_file_per_row(uploads, folder, _back_up_archive, schema)


def ingest_population_upload(
    spark: SparkSession, upload_path: str, lookup: DataFrame, lake: Lake
) -> bool:
    """Overwrite the raw population file with the decompressed upload and refresh the country table from it.

    A corrupt upload is quarantined in the raw zone's `set_aside` folder and changes nothing else. Returns whether
    the upload was intact. Ingestion is idempotent, even after an interrupted run.
    """
    source_folder, name = posixpath.split(filesystem.qualify_path(spark, upload_path))
    path_df = spark.range(1, numPartitions=1).select(
        lit(source_folder).alias("folder"), lit(name).alias("name")
    )
    if (
        not write_file_per_row(
            path_df, lake.raw, _replace_landed_file, "is_intact boolean"
        )
        .first()
        .is_intact
    ):
        log.warning("%s is damaged and was set aside", upload_path)
        return False
    population = read_feed_at(
        spark, f"{lake.raw}/{POPULATION_FOLDER}/{POPULATION_FILE}", POPULATION_BY_AGE
    )
    POPULATION_TABLE.deliver(country_age_shares(population, lookup), lake)
    return True


def parse_archive_rows(archives: DataFrame) -> DataFrame:
    """Parse the data lines of all intact archives, mapping tab-separated fields to string columns by position."""
    lines = archive_lines(archives).filter(~col("is_first") & (col("line") != ""))
    columns = (
        cell_at("cells", index).alias(name)
        for index, name in enumerate(POPULATION_BY_AGE.columns)
    )
    return lines.withColumn("cells", evaluate_once(tab_cells(col("line")))).select(
        "archive_id", *columns
    )


def get_latest_age_shares(archives: DataFrame) -> DataFrame:
    """Return one row per place code, with each age group's 2019 share from the latest upload with a valid value."""
    key = col("packed_key")
    parsed_rows = parse_archive_rows(archives).select(
        "archive_id",
        age_group(key).alias("age_group"),
        place_code(key).alias("place_code"),
        evaluate_once(percentage(col("y2019"))).alias("share"),
    )
    valid_rows = parsed_rows.filter(
        col("age_group").isin(*AGE_GROUPS)
        & (col("place_code") != "")
        & isnotnull("share")
    )
    timestamped_rows = join_lookup(
        valid_rows,
        archives.select("archive_id", "uploaded_at"),
        ["archive_id"],
        "inner",
    )
    version = struct("uploaded_at", "archive_id", "share")
    latest_shares = [
        F.max(when(col("age_group") == group, version))["share"].alias(name)
        for group, name in AGE_GROUPS.items()
    ]
    return timestamped_rows.groupBy("place_code").agg(
        *latest_shares, F.max("uploaded_at").alias("uploaded_at")
    )


def land_population_archives(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Decompress uploads into the raw zone's population folder and return each one's status, size and digest.

    Returns one row per upload. The status is `landed` only if the entire gzip stream is valid; otherwise it is
    `damaged` and no file is written, so the population refresh never reads a partial upload. For each key, the
    refresh uses the latest upload in that folder that contains it.
    """
    lake = lake or Lake.from_session(spark)
    return unpack_archives(
        read_feed(spark, data_dir, POPULATION_ARCHIVES),
        f"{lake.raw}/{POPULATION_FOLDER}",
    )


def backup_population_archives(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write a dated backup of every compressed upload and return each backup's size and digest.

    Corrupt and empty uploads are included, since the backup is the audit trail of what was received. The backup date
    is the upload date in India Standard Time, and uploads with the same date share a folder.
    """
    lake = lake or Lake.from_session(spark)
    return back_up_archives(
        read_feed(spark, data_dir, POPULATION_ARCHIVES), f"{lake.raw}/{BACKUP_FOLDER}"
    )


def read_population_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all intact uploads into the population file's 13 string columns.

    Each upload's header (its first line) and empty lines are skipped. Fields keep their flags and padding,
    so the result can be used to inspect the raw values as submitted.
    """
    return parse_archive_rows(read_feed(spark, data_dir, POPULATION_ARCHIVES))


def population_uploads_to_lake(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild the table of 2019 age shares per place code from all uploads, keeping the latest values.

    Uploads overlap and contain corrections, so summing them would double count. Returns the written table, with
    one row per place code, one column per age group, and the timestamp of the latest contributing upload.
    Ties on upload time are broken by the highest archive id, then by the highest share within an upload.
    """
    shares = get_latest_age_shares(read_feed(spark, data_dir, POPULATION_ARCHIVES))
    return write_table(shares, lake or Lake.from_session(spark), UPLOADED_SHARES_TABLE)


def _unpack_archive(
    folder: TaskFolder, archive_id: int, name: str, content: bytes | None
) -> tuple:
    digest, line_count = hashlib.sha256(), 0
    try:
        with folder.create(name) as file:
            for block in unpacked_blocks(content):
                file.write(block)
                digest.update(block)
                line_count += block.count(b"\n") + (not block.endswith(b"\n"))
            byte_count = file.tell()
    except DamagedArchiveError:
        return archive_id, "damaged", None, None, None
    return archive_id, "landed", byte_count, line_count, digest.hexdigest()


def _replace_landed_file(raw: TaskFolder, source_folder: str, name: str) -> tuple[bool]:
    with TaskFolder(source_folder).open(name) as compressed_file:
        try:
            with raw.create(f"{POPULATION_FOLDER}/{POPULATION_FILE}") as file:
                file.writelines(unpacked_stream(compressed_file))
        except DamagedArchiveError:
            compressed_file.seek(0)
            with raw.create(f"{QUARANTINE_FOLDER}/{name}") as file:
                shutil.copyfileobj(compressed_file, file)
            return (False,)
    return (True,)


def _back_up_archive(
    folder: TaskFolder,
    archive_id: int,
    backup_date: date,
    backup_name: str,
    content: bytes,
) -> tuple:
    name = f"{backup_name}/{archive_id}.tsv.gz"
    with folder.create(name) as file:
        file.write(content)
    with folder.open(name) as file:
        stored_bytes = file.read()
    return (
        archive_id,
        backup_date,
        backup_name,
        len(stored_bytes),
        hashlib.sha256(stored_bytes).hexdigest(),
    )

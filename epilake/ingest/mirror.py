"""Mirror all published files into the raw zone and build an inventory of them."""

import re
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
)

from epilake.config import Lake
from epilake.sinks.files import write_text_files
from epilake.sources.folders import list_files
from epilake.sources.publisher import read_published_lines

MIRROR_FOLDER = "mirror"

# Applied in order to a percent-encoded URL. It contains no `~` or `!`, so `~` can pad a name and `!/!` can split one.
_PATH_RULES = [
    (
        r"\.(?=[^/]*+/)",
        "%2E",
    ),  # Folder names have no dots and file names always do, so they never collide.
    (
        r"(?<![^/])(?=[._/]|\Z)",
        "~",
    ),  # Empty names are invalid, and listings hide `.name` and `_name`.
    (r"(?<![^/])([^./]++)\Z", r"\1~.~"),
    (r"_\Z", "_~"),  # Listings also hide files with the `._COPYING_` suffix.
    (r"([^/]{200})(?=[^/])", r"\1!/!"),
]


def mirror_path(url: str) -> str:
    """A safe, listable path that no other URL gets. `testing/release-1/7.csv` and its like map to themselves."""
    path = quote(url).replace("~", "%7E")
    for pattern, replacement in _PATH_RULES:
        path = re.sub(pattern, replacement, path)
    return path


def mirror_path_to_url(path: Column) -> Column:
    """Decode a path produced by `mirror_path` back to its URL. Undecodable paths are returned unchanged."""
    rejoined_path = replace(path, lit("!/!"))
    return coalesce(
        try_url_decode(regexp_replace(rejoined_path, r"~\.~\z|~", "")), path
    )


def mirror_files(lines: DataFrame, folder: str) -> None:
    """Write one file per `relative_url` under `folder`."""
    write_text_files(
        lines.withColumnRenamed("relative_url", "name"), folder, mirror_path
    )


def feed_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List `folder` and aggregate file counts and sizes by feed (the first URL segment)."""
    feed = substring_index(mirror_path_to_url(col("path")), "/", 1)
    return (
        list_files(spark, folder)
        .groupBy(feed.alias("feed"))
        .agg(
            count("*").alias("file_count"),
            F.sum("byte_count").alias("total_bytes"),
            F.min("byte_count").alias("smallest_bytes"),
            F.max("byte_count").alias("largest_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def list_raw_zone(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Mirror every published file into the raw zone, and return the number and size of each feed's files.

    The statistics come from listing the zone after the write, so they reflect the files that readers will actually
    see. Marker and checksum files are excluded.
    """
    folder = f"{(lake or Lake.from_session(spark)).raw}/{MIRROR_FOLDER}"
    mirror_files(read_published_lines(spark, data_dir), folder)
    return feed_inventory(spark, folder)

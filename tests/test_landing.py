"""Tests for raw zone ingestion: line quarantine, file inventory and mirror paths."""

import itertools
import json
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, current_timestamp, expr
from epilake.ingest.mirror import list_raw_zone, mirror_path, mirror_path_to_url
from epilake.ingest.validation import VALIDATED_LINES, quarantine_bad_lines
from epilake.schemas import FILE_LINES, HOSPITAL_ADMISSIONS
from epilake.sinks.lake import read_table
from tests.support import (
    assert_same_rows,
    read_feed_rows,
    rows_in,
)


def published_bytes(data_dir: str) -> dict[str, bytes]:
    files = defaultdict(bytes)
    for row in sorted(
        read_feed_rows(data_dir, FILE_LINES), key=lambda row: row["line_no"]
    ):
        files[row["relative_url"]] += row["line"].encode() + b"\n"
    return files


def test_every_data_line_is_either_accepted_or_quarantined(spark, awkward_dir, lake):
    quarantined = rows_in(quarantine_bad_lines(spark, awkward_dir, lake).drop("reason"))
    accepted = rows_in(
        read_table(spark, lake, VALIDATED_LINES)
        .filter("outcome = 'accepted'")
        .drop("reason", "outcome")
    )
    lines = read_feed_rows(awkward_dir, FILE_LINES)
    header_line_no = min(row["line_no"] for row in lines)
    assert quarantined and accepted
    assert_same_rows(
        quarantined + accepted,
        [tuple(row.values()) for row in lines if row["line_no"] > header_line_no],
    )


@pytest.mark.parametrize("feeds", ["small_dir", "awkward_dir"])
def test_inventory_counts_every_mirrored_file(spark, request, lake, feeds):
    data_dir = request.getfixturevalue(feeds)
    sizes_by_feed = defaultdict(list)
    for url, content in published_bytes(data_dir).items():
        sizes_by_feed[url.partition("/")[0]].append(len(content))
    Path(lake.raw, "mirror/testing").mkdir(parents=True)
    for marker in ("_SUCCESS", "testing/.1.csv.crc"):
        Path(lake.raw, "mirror", marker).write_text("marker")

    inventory_df = list_raw_zone(spark, data_dir, lake)
    expected = [
        (feed, len(sizes), sum(sizes), min(sizes), max(sizes), True)
        for feed, sizes in sizes_by_feed.items()
    ]
    is_recent = col("last_modified") > current_timestamp() - expr("INTERVAL 1 HOUR")
    assert_same_rows(inventory_df.withColumn("last_modified", is_recent), expected)


def test_mirror_paths_are_visible_reversible_and_never_collide(spark):
    urls = [
        "".join(url)
        for length in range(5)
        for url in itertools.product("a/._~%!+", repeat=length)
    ]
    urls += [character * length for character in ".a" for length in range(195, 215)]
    urls += ["é" * 300 + "/" + "_" * 500, "testing/release-1/7.csv"]
    paths = [mirror_path(url) for url in urls]
    decoded_df = spark.createDataFrame(pa.table({"path": paths})).select(
        mirror_path_to_url(col("path"))
    )

    assert [url for (url,) in rows_in(decoded_df)] == urls
    assert "testing/release-1/7.csv" in paths
    assert all(
        0 < len(segment) <= 255 and segment[0] not in "._"
        for path in paths
        for segment in path.split("/")
    )
    assert not set(paths) & {
        str(parent) for path in paths for parent in Path(path).parents
    }

import gzip
import hashlib
import re
import zlib
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from epilake.cli import main
from epilake.ingest.archives import (
    backup_population_archives,
    land_population_archives,
    population_uploads_to_lake,
    read_population_archives,
)
from epilake.schemas import AGE_GROUPS, COUNTRY_LOOKUP, POPULATION_ARCHIVES
from epilake.session import session_settings
from epilake.sinks.lake import read_table
from tests.support import assert_same_rows, read_feed_rows, read_data_files, write_feed


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def decompress_archives(data_dir: str) -> dict[int, bytes | None]:
    def try_decompress(content):
        try:
            return gzip.decompress(content) if content else None
        except (OSError, EOFError, zlib.error):
            return None

    return {
        row["archive_id"]: try_decompress(row["content"])
        for row in read_feed_rows(data_dir, POPULATION_ARCHIVES)
    }


def test_lands_valid_archives_unchanged_and_skips_corrupt_archives(
    spark, data_dir, lake
):
    texts = decompress_archives(data_dir)
    line_pattern = re.compile(b"[^\n]*\n|[^\n]+")
    expected = [
        (
            (archive_id, "damaged", None, None, None)
            if text is None
            else (
                archive_id,
                "landed",
                len(text),
                len(line_pattern.findall(text)),
                hashlib.sha256(text).hexdigest(),
            )
        )
        for archive_id, text in texts.items()
    ]
    for _ in range(2):
        assert_same_rows(land_population_archives(spark, data_dir, lake), expected)
        landed = {
            re.sub(r"\d{8}T[\d.]+_", "", name): text
            for name, text in read_data_files(lake.raw).items()
        }
        assert landed == {
            f"population/{n}.tsv": text for n, text in texts.items() if text is not None
        }


def make_synthetic_upload(**shares: str) -> bytes:
    lines = [f"PC_{group},AA" + "\t" * 12 + share for group, share in shares.items()]
    return gzip.compress("\n".join(["header", *lines]).encode())


def test_valid_upload_overwrites_landed_file_and_corrupt_upload_is_quarantined(
    spark, tmp_path, lake
):
    write_feed(
        Path(lake.raw), COUNTRY_LOOKUP, [{"country": "A", "country_code_2_digit": "AA"}]
    )
    first = make_synthetic_upload(Y0_14="9", Y15_24="11")
    second = make_synthetic_upload(Y0_14="14.4")
    steps = [
        (first, 0, (9, 11)),
        (second[:-9], 1, (9, 11)),
        *[(second, 0, (Decimal("14.4"), None))] * 2,
    ]
    for content, exit_code, expected_shares in steps:
        (tmp_path / "upload.gz").write_bytes(content)
        with session_settings(
            spark, {"spark.epilake.root": str(Path(lake.raw).parent)}
        ):
            assert main(["upload", str(tmp_path / "upload.gz")]) == exit_code
        assert (
            read_table(spark, lake, "population_by_age").first()[3:5] == expected_shares
        )
    files = read_data_files(lake.raw)
    assert files["population/population_by_age.tsv"] == gzip.decompress(second)
    assert files["set_aside/upload.gz"] == second[:-9]


def reference_archive_rows(data_dir: str) -> list[tuple]:
    def parse_field(field):
        if re.fullmatch(r'"([^"\\]|\\.)*"', field):
            field = re.sub(r"\\(.)", r"\1", field[1:-1])
        return field or None

    return [
        (archive_id, *map(parse_field, (line.split("\t") + [""] * 13)[:13]))
        for archive_id, text in decompress_archives(data_dir).items()
        for line in (text or b"").decode().replace("\r\n", "\n").split("\n")[1:]
        if line
    ]


def test_archive_rows_match_reference_parser(spark, data_dir):
    assert_same_rows(
        read_population_archives(spark, data_dir), reference_archive_rows(data_dir)
    )


def test_uploaded_shares_match_sequential_replay(spark, medium_dir, lake):
    upload_times = {
        row["archive_id"]: row["uploaded_at"]
        for row in read_feed_rows(medium_dir, POPULATION_ARCHIVES)
    }
    updates = []
    for archive_id, key, *_, raw_share in reference_archive_rows(medium_dir):
        group, place, *_ = f"{key or ''},".split(",")
        group = group.replace("PC_", "")
        number = re.sub("[a-z]", "", raw_share or "").strip(" ")
        if (
            place
            and group in AGE_GROUPS
            and re.fullmatch(r"[0-9]{1,2}(\.[0-9]+)?", number)
        ):
            share = Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP)
            updates.append((upload_times[archive_id], archive_id, share, place, group))
    latest_by_place = defaultdict(lambda: dict.fromkeys(AGE_GROUPS))
    for uploaded_at, _, share, place, group in sorted(updates):
        latest_by_place[place] |= {group: share, "uploaded_at": uploaded_at}
    expected = [(place, *values.values()) for place, values in latest_by_place.items()]
    assert_same_rows(population_uploads_to_lake(spark, medium_dir, lake), expected)


def test_upload_upserts_only_parseable_shares(spark, tmp_path, lake):
    def make_upload(
        archive_id: int,
        day: int,
        shares: dict[str, str],
        truncate_at: int | None = None,
    ) -> dict:
        text = "header\n" + "".join(
            key + "\t" * 12 + f"{share}\n" for key, share in shares.items()
        )
        content = gzip.compress(text.encode())[:truncate_at]
        return {
            "archive_id": archive_id,
            "uploaded_at": datetime(2021, 1, day),
            "content": content,
        }

    uploads = [
        make_upload(
            9, 1, {"PC_Y0_14,A": "10", "PC_Y15_24,A": "20", "PC_Y25_49,A": "30"}
        ),
        make_upload(
            2,
            2,
            {
                "PC_Y0_14,A": "1.5 e",
                "PC_Y15_24,A": ": ",
                "PC_TOTAL,B": "1",
                "PC_Y0_14,": "1",
                "": "1",
            },
        ),
        make_upload(1, 2, {"PC_Y0_14,A": "7", '"PC_Y25_49,A"': "3"}),
        # Deliberately truncated to simulate a corrupt archive.
        make_upload(3, 3, {"PC_Y0_14,A": "99"}, truncate_at=-2),
    ]
    shares_df = population_uploads_to_lake(
        spark, write_feed(tmp_path, POPULATION_ARCHIVES, uploads), lake
    )
    assert_same_rows(
        shares_df,
        [
            (
                "A",
                *map(Decimal, ("1.50", "20.00", "3.00")),
                None,
                None,
                None,
                datetime(2021, 1, 2),
            )
        ],
    )


def test_backups_preserve_bytes_and_ignore_session_time_zone(spark, awkward_dir, lake):
    expected = {}
    for row in read_feed_rows(awkward_dir, POPULATION_ARCHIVES):
        backup_date = (row["uploaded_at"] + timedelta(minutes=330)).date()
        if row["content"] is not None:
            expected[
                f"bkp/population_by_age.tsv.gz_{backup_date}/{row['archive_id']}.tsv.gz"
            ] = row["content"]
    for time_zone in ("America/New_York", "Asia/Tokyo"):
        with session_settings(spark, {"spark.sql.session.timeZone": time_zone}):
            backup_population_archives(spark, awkward_dir, lake)
        assert read_data_files(lake.raw) == expected
    restored_df = spark.read.text(
        f"{lake.raw}/bkp/population_by_age.tsv.gz_2021-01-01/0.tsv.gz"
    )
    assert restored_df.first().value.startswith("indic_de")

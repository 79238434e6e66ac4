import gzip
import json
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from epilake.cli import main
from epilake.schemas import CASES_DEATHS, COUNTRY_RESPONSE, POPULATION_BY_AGE
from epilake.session import session_settings
from epilake.sources.feeds import (
    find_badly_quoted_lines,
    read_feed,
    read_csv_without_schema,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("multiline", ["true", "false"])
def test_reads_csv_with_bom_mixed_case_header_and_crlf(spark, tmp_path, multiline):
    text = '\ufeffCountry,Response_measure,date_start,date_end\r\n"A, \\"B\\"", x ,2020-03-01,\r\nC,,soon,\r\n'
    (tmp_path / "country_response.csv").write_bytes(text.encode())
    with session_settings(spark, {"spark.epilake.multiline": multiline}):
        df = read_feed(spark, str(tmp_path), COUNTRY_RESPONSE)
    assert_same_rows(
        df, [('A, "B"', " x ", date(2020, 3, 1), None), ("C", None, None, None)]
    )


def write_responses_csv(data_dir, lines: str, header_end: str = "\n") -> str:
    """Write a CSV with a valid header followed by synthetic, possibly malformed lines."""
    (data_dir / "country_response.csv").write_bytes(
        (",".join(COUNTRY_RESPONSE.columns) + header_end + lines).encode()
    )
    return str(data_dir)


@pytest.mark.parametrize("task_bytes", ["300", "128m"])
def test_reads_one_row_per_line_regardless_of_input_splits(spark, tmp_path, task_bytes):
    valid_lines = [
        f'"{i}, A",Masks,,' + ("\r\n" if i % 3 else "\n") for i in range(200)
    ]
    data_dir = write_responses_csv(
        tmp_path, 'B,"cut off\n' + "".join(valid_lines), header_end="\r\n"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        df = read_feed(spark, data_dir, COUNTRY_RESPONSE)
        assert (df.select(spark_partition_id()).distinct().count() > 1) == (
            task_bytes == "300"
        )
        expected = [("B", "cut off"), *((f"{i}, A", "Masks") for i in range(200))]
        assert_same_rows(df.select("country", "response_measure"), expected)
    assert_same_rows(
        find_badly_quoted_lines(spark, data_dir).select("line"), [('B,"cut off',)]
    )
    assert main(["quotes", data_dir]) == 1


def test_multiline_feed_preserves_quoted_line_breaks(spark, tmp_path):
    data_dir = write_responses_csv(
        tmp_path, '"three\n\\"short\nlines",Masks,,\nB,Masks,,'
    )
    with session_settings(
        spark, {"spark.epilake.multiline": "testing, country_response"}
    ):
        df = read_feed(spark, data_dir, COUNTRY_RESPONSE)
    assert_same_rows(df.select("country"), [('three\n"short\nlines',), ("B",)])


@pytest.mark.parametrize(
    ("lines", "header_end", "message"),
    [
        ('A,"cut\nB,Masks,,\n', "\n", "an unclosed quote"),
        ('A,"cut\nB,Masks,,\nC,"cut\n', "\n", "(?i)quote|malformed"),
        ("A,Masks,,\nB,Masks,,\n", "\r\n", "both LF and CRLF"),
    ],
)
def test_malformed_multiline_feed_fails_instead_of_merging_records(
    spark, tmp_path, lines, header_end, message
):
    with session_settings(spark, {"spark.epilake.multiline": "true"}), pytest.raises(
        Exception, match=message
    ):
        read_feed(
            spark, write_responses_csv(tmp_path, lines, header_end), COUNTRY_RESPONSE
        ).collect()


def test_header_mismatch_fails_instead_of_shifting_columns(spark, tmp_path):
    (tmp_path / "country_response.csv").write_text(
        "response_measure,country,date_start,date_end\nMasks,A,,\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_feed(spark, str(tmp_path), COUNTRY_RESPONSE).collect()


@pytest.mark.parametrize(
    "name", ["population_by_age.tsv", "population_by_age.tsv.gz", "population/1.tsv"]
)
def test_population_tsv_maps_columns_by_position(spark, tmp_path, name):
    content = b"indic_de,geo\\time\t2008 \t2009 \nPC_Y0_14,AT\t14.4 e\t: \n"
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    df = read_feed(spark, str(tmp_path), POPULATION_BY_AGE)
    assert_same_rows(df, [("PC_Y0_14,AT", "14.4 e", ": ", *[None] * 10)])


def test_missing_feed_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="country_response.csv"):
        read_feed(spark, str(tmp_path), COUNTRY_RESPONSE)


def test_csv_without_schema_is_read_as_strings_unless_types_are_inferred(
    spark, tmp_path
):
    (tmp_path / "lookup.csv").write_text(
        "country,population,since\nA,3000000000,2020-01-01\n"
    )
    assert_same_rows(
        read_csv_without_schema(spark, str(tmp_path)),
        [("A", "3000000000", "2020-01-01")],
    )
    assert_same_rows(
        read_csv_without_schema(spark, str(tmp_path), infer_types=True),
        [("A", 3 * 10**9, date(2020, 1, 1))],
    )

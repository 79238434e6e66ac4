"""Header-based validation of published files to detect schema drift and malformed lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    col,
    exists,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from epilake.config import Lake
from epilake.functions.delimited import comma_cells, is_well_quoted, normalized_header
from epilake.functions.parsing import parse_as
from epilake.schemas import (
    CASES_DEATHS,
    COUNTRY_RESPONSE,
    HOSPITAL_ADMISSIONS,
    TESTING,
    TESTING_REGIONAL,
)
from epilake.sinks.lake import write_table
from epilake.sources.publisher import (
    file_headers,
    lines_below_header,
    read_published_lines,
)

DECLARED_LAYOUTS = [
    CASES_DEATHS,
    HOSPITAL_ADMISSIONS,
    TESTING,
    TESTING_REGIONAL,
    COUNTRY_RESPONSE,
]

# Columns to validate in any file that contains them, and the required numeric formats.
COUNT_COLUMNS = ["population", "daily_count", "new_cases"]
MEASURE_COLUMNS = ["value"]
DATE_COLUMNS = ["date", "date_start", "date_end"]
COUNT_PATTERN = r"\A-?[0-9]{1,18}\z"
MEASURE_PATTERN = r"\A-?[0-9]{1,18}(?:\.[0-9]+)?\z"

VALIDATED_LINES = "validated_lines"


def classify_headers(headers: DataFrame) -> DataFrame:
    """Match each file to the declared layout with the most column names in common and report the differences.

    Ties are broken by fewest columns, then by layout name.
    """
    actual_names = col("names")
    expected_names = col("closest.names")
    match_count = col("closest.shared")
    candidates = [
        struct(
            size(array_intersect(actual_names, lit(layout.columns))).alias("shared"),
            lit(-rank).alias("preference"),
            lit(layout.name).alias("layout"),
            lit(layout.columns).alias("names"),
        )
        for rank, layout in enumerate(
            sorted(DECLARED_LAYOUTS, key=lambda feed: (len(feed.columns), feed.name))
        )
    ]
    status = (
        when(match_count == 0, "unknown")
        .when(actual_names == expected_names, "ok")
        .when(sort_array(actual_names) == sort_array(expected_names), "reordered")
        .otherwise("changed")
    )
    parsed_headers = headers.withColumn(
        "names", split(normalized_header(col("header")), ",")
    )
    return parsed_headers.withColumn("closest", greatest(*candidates)).select(
        "relative_url",
        when(match_count > 0, col("closest.layout")).alias("layout"),
        status.alias("status"),
        size(actual_names).alias("column_count"),
        when(match_count > 0, size(expected_names) - match_count).alias(
            "missing_count"
        ),
        when(match_count > 0, size(array_distinct(actual_names)) - match_count).alias(
            "extra_count"
        ),
        (col("line_count") - 1).alias("data_lines"),
    )


def add_rejection_reason(lines: DataFrame) -> DataFrame:
    """Return each data line with a `reason` column naming its first failed check, or null if it is valid."""
    header = normalized_header(col("header"))
    column_names = split(header, ",")
    data_lines = lines_below_header(
        lines,
        file_headers(lines),
        header.alias("header"),
        size(column_names).alias("width"),
        _column_positions(column_names, COUNT_COLUMNS).alias("counts"),
        _column_positions(column_names, MEASURE_COLUMNS).alias("measures"),
        _column_positions(column_names, DATE_COLUMNS).alias("dates"),
    )
    line, fields = col("line"), col("cells")

    def has_invalid_field(
        indices_col: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        return exists(
            indices_col,
            lambda index: (get(fields, index) != "") & ~is_valid(get(fields, index)),
        )

    reason = (
        when(line == "", "empty")
        .when(normalized_header(line) == col("header"), "header")
        .when(fields.isNull(), "quoting")
        .when(size(fields) < col("width"), "short")
        .when(size(fields) > col("width"), "long")
        .when(
            has_invalid_field("counts", lambda field: field.rlike(COUNT_PATTERN)),
            "number",
        )
        .when(
            has_invalid_field("measures", lambda field: field.rlike(MEASURE_PATTERN)),
            "number",
        )
        .when(
            has_invalid_field(
                "dates", lambda field: parse_as(field, "date").isNotNull()
            ),
            "date",
        )
    )
    parsed_lines = data_lines.withColumn(
        "cells", when(is_well_quoted(line), comma_cells(line))
    )
    return parsed_lines.select(
        "relative_url", "line_no", reason.alias("reason"), "line"
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every published file's header with the declared layouts, to catch drift before it shifts columns.

    Returns one row per file with the closest layout, the missing and extra column counts, and a status: `ok`,
    `reordered`, `changed`, or `unknown` if no column name matches any layout.
    """
    return classify_headers(file_headers(read_published_lines(spark, data_dir)))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write all published data lines to accepted and quarantined partitions and return the quarantined lines.

    The partitions are `outcome=accepted` and `outcome=quarantined` in `validated_lines`. A single write
    produces both, so every line ends up in exactly one.
    """
    validated_lines = add_rejection_reason(read_published_lines(spark, data_dir))
    labeled_lines = validated_lines.withColumn(
        "outcome", when(col("reason").isNull(), "accepted").otherwise("quarantined")
    )
    written_lines = write_table(
        labeled_lines,
        lake or Lake.from_session(spark),
        VALIDATED_LINES,
        partition_by="outcome",
    )
    return written_lines.filter(col("outcome") == "quarantined").drop("outcome")


def _column_positions(column_names: Column, target_names: list[str]) -> Column:
    return array_compact(
        transform(
            column_names, lambda name, index: when(name.isin(target_names), index)
        )
    )

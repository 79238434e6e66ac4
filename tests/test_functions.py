import itertools
import math
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from epilake.functions import arithmetic, parsing, weeks
from epilake.functions.names import unique_column_names
from tests.support import rows_in


def evaluate(spark, function, values) -> dict:
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return dict(rows_in(df.select("value", function(col("value")).alias("result"))))


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            parsing.parse_count,
            {
                " 12 ": 12,
                "+7": 7,
                "9" * 18: 10**18 - 1,
                "9" * 19: None,
                "1,200": None,
                "1\n": None,
            },
        ),
        (
            weeks.label_year,
            {
                "2021-W05": 2021,
                "2021-W5": 2021,
                "2021W05": None,
                "2021-w05": None,
                None: None,
            },
        ),
        (
            weeks.label_week,
            {
                "2021-W05": 5,
                "2021-W5": 5,
                "2021-W54": 54,
                "2021-W005": None,
                "2021-W05\n": None,
            },
        ),
        (
            weeks.label_monday,
            {
                "2020-W53": date(2020, 12, 28),
                "2020-W1": date(2019, 12, 30),
                "2021-W53": None,
            },
        ),
        (
            arithmetic.is_finite,
            {1e308: True, math.inf: False, -math.inf: False, None: None},
        ),
    ],
)
def test_known_values(spark, function, expected):
    assert evaluate(spark, function, expected) == expected


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "bigint",
            {
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "-007": -7,
                "+1": None,
                " 1": None,
                "1.0": None,
            },
        ),
        (
            "double",
            {"-1.50": -1.5, "3": 3.0, "1.": None, ".5": None, "1e3": None, "NaN": None},
        ),
        (
            "date",
            {
                "2020-02-29": date(2020, 2, 29),
                "2021-02-29": None,
                "2021-1-1": None,
                "0000-01-01": None,
            },
        ),
    ],
)
def test_parse_as_enforces_strict_formats(spark, data_type, expected):
    assert (
        evaluate(spark, lambda column: parsing.parse_as(column, data_type), expected)
        == expected
    )


def test_iso_week_labels_round_trip_to_week_start(spark):
    week_starts = {
        f"{(day := date(2014, 12, 29) + timedelta(weeks=week)):%G-W%V}": day
        for week in range(700)
    }
    assert evaluate(spark, weeks.label_monday, week_starts) == week_starts


def reference_split_line(line: str) -> list[str] | None:
    fields, text, state = [], "", "start"
    for character in line + ",":
        if state == "escaped":
            text, state = text + character, "quoted"
        elif state == "quoted":
            state = {"\\": "escaped", '"': "closed"}.get(character, state)
            text += character if state == "quoted" else ""
        elif character == ",":
            fields.append(text)
            text, state = "", "start"
        elif character == '"' and state == "start":
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            text, state = text + character, "plain"
    return fields if state == "start" else None


def test_colliding_column_names_get_numeric_suffixes():
    values = [None, "", "a b", "A_B", "a_b_2", "Country", "null"]
    assert unique_column_names(values, ["country"]) == [
        "null",
        "_2",
        "a_b",
        "A_B_2",
        "a_b_2_2",
        "Country_2",
        "null_2",
    ]

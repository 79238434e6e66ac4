"""Strict parsers for numeric and date strings. Values that do not match the expected format become null."""

from pyspark.sql import Column
from pyspark.sql.functions import when

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PADDED_COUNT_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"

_PATTERNS_BY_TYPE = {
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "date": ISO_DATE_PATTERN,
}


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` only if it matches `pattern`. Spark's casts also accept values like `1e3`, `NaN` and `2020-1`."""
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a raw field as `string`, `bigint`, `double` or `date`."""
    return (
        text
        if data_type == "string"
        else cast_if_matches(text, _PATTERNS_BY_TYPE[data_type], data_type)
    )


def parse_count(text: Column) -> Column:
    """Parse a manually entered count: up to 18 digits with optional sign and padding, but not `n/a` or `1,200`."""
    return cast_if_matches(text, PADDED_COUNT_PATTERN, "bigint")

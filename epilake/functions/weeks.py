"""Expressions for week labels such as `2021-W05` and for truncating dates to weeks and months."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    date_add,
    extract,
    format_string,
    lit,
    make_date,
    substring,
    trunc,
    weekofyear,
    when,
)

WEEK_LABEL_PATTERN = r"\A[0-9]{4}-W[0-9]{1,2}\z"


def label_year(label: Column) -> Column:
    """Return the year of a week label, or null if the label is malformed."""
    return when(label.rlike(WEEK_LABEL_PATTERN), substring(label, 1, 4).try_cast("int"))


def label_week(label: Column) -> Column:
    """Return the week number of a label, zero-padded or not, or null if the label is malformed."""
    return when(label.rlike(WEEK_LABEL_PATTERN), substring(label, 7, 2).try_cast("int"))


def format_week_label(year: Column, week: Column) -> Column:
    """Format a week label without zero padding, e.g. `2021-W5`."""
    return concat(year.cast("string"), lit("-W"), week.cast("string"))


def week_labels(year: Column, week: Column) -> Column:
    """Return a week's distinct unpadded and zero-padded labels, e.g. `2021-W5` and `2021-W05`."""
    variants = array(
        format_string("%04d-W%d", year, week), format_string("%04d-W%02d", year, week)
    )
    return when(year.between(0, 9999) & week.between(0, 99), array_distinct(variants))


def year_week_number(year: Column, week: Column) -> Column:
    """Encode year and week in the calendar table's integer format, e.g. 202105."""
    return year * 100 + week


def iso_year_week(date_col: Column) -> Column:
    return year_week_number(extract(lit("YEAROFWEEK"), date_col), weekofyear(date_col))


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def label_monday(label: Column) -> Column:
    """Return the Monday of a label's ISO week, or null if the label is malformed or the week does not exist."""
    year, week = label_year(label), label_week(label)
    # January 4 is always in ISO week 1.
    monday = date_add(week_start(make_date(year, lit(1), lit(4))), 7 * (week - 1))
    return when(iso_year_week(monday) == year_week_number(year, week), monday)

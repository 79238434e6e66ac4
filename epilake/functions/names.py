"""Helpers for deriving column names from values and normalizing names for comparison."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, translate

NULL_NAME = "null"


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def column_name(value: Column) -> Column:
    """Convert a pivot value to a column name, replacing spaces with underscores and null with `NULL_NAME`."""
    return coalesce(translate(value, " ", "_"), lit(NULL_NAME))


def unique_column_names(
    values: Iterable[str | None], taken: Iterable[str] = ()
) -> list[str]:
    """Return each value's `column_name`, suffixed on case-insensitive collisions: `a_b`, `A_B_2`, `a_b_3`."""
    used_names = {"", *(name.casefold() for name in taken)}
    names = []
    for value in values:
        name = NULL_NAME if value is None else value.replace(" ", "_")
        candidate, suffix = name, 1
        while candidate.casefold() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.casefold())
        names.append(candidate)
    return names

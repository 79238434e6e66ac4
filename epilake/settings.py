"""The library's settings. Each is a Spark setting under `spark.epilake.`; the README lists them."""

import re

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.epilake."


class ConfigurationError(ValueError):
    """Raised when a required setting is missing."""


def get_setting(
    spark: SparkSession, name: str, default: str | None = None
) -> str | None:
    return spark.conf.get(SETTING_PREFIX + name, default)


def is_enabled(spark: SparkSession, name: str) -> bool:
    """Return whether a boolean setting is true, defaulting to false if it is unset."""
    return get_setting(spark, name, "false").lower() == "true"


def get_byte_setting(spark: SparkSession, name: str) -> int:
    """Parse a built-in Spark size setting, such as `10MB`, into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)

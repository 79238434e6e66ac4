"""Storage configuration for the data lake."""

import logging
from dataclasses import dataclass, fields
from uuid import uuid4

from pyspark.sql import SparkSession

from epilake.settings import SETTING_PREFIX, ConfigurationError, get_setting
from epilake.workspace import allocate_scratch_folder

log = logging.getLogger(__name__)

ZONES = ("raw", "preprocessed", "presentation")


@dataclass(frozen=True)
class Lake:
    """Locations of the three lake zones: raw source files, refreshed tables, and CSV extracts for consumers."""

    raw: str
    preprocessed: str
    presentation: str
    raw_database: str = "epilake_raw"
    preprocessed_database: str = "epilake_preprocessed"
    table_format: str = "parquet"

    @classmethod
    def under(cls, root: str, **overrides: str) -> "Lake":
        """Create a lake whose zones are the `raw`, `preprocessed` and `presentation` folders under `root`."""
        return cls(**{zone: f"{root.rstrip('/')}/{zone}" for zone in ZONES} | overrides)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Lake":
        """The lake named by `spark.epilake.root` or by one setting per zone; without either, a trial lake."""
        settings = {
            field.name: value
            for field in fields(cls)
            if (value := get_setting(spark, field.name))
        }
        if root := get_setting(spark, "root"):
            return cls.under(root, **settings)
        missing = [SETTING_PREFIX + zone for zone in ZONES if zone not in settings]
        if len(missing) == len(ZONES):
            return cls.trial(spark)
        if missing:
            raise ConfigurationError(
                f"The lake is only partly configured; also set {', '.join(missing)}"
            )
        return cls(**settings)

    @classmethod
    def trial(cls, spark: SparkSession) -> "Lake":
        """Create a lake in scratch storage, with unique database names to isolate it from production."""
        root = allocate_scratch_folder(spark, "lake")
        db_prefix = f"epilake_trial_{uuid4().hex[:12]}"
        log.info("Using a trial lake in %s", root)
        return cls.under(
            root,
            raw_database=f"{db_prefix}_raw",
            preprocessed_database=f"{db_prefix}_preprocessed",
        )

    def table_path(self, name: str) -> str:
        return f"{self.preprocessed}/{name}"

    def extract_path(self, name: str) -> str:
        return f"{self.presentation}/{name}"

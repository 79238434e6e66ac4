"""A commit log for tables with immutable data folders. The latest commit record lists the active folders.

Each change is written to a new folder and becomes visible when its commit record is written atomically. A change
can therefore read the table it replaces, concurrent reads are unaffected, and a failure at any point leaves a
complete version readable. Only one writer per table is supported at a time.
"""

import logging
import time
from collections.abc import Iterable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from epilake import filesystem
from epilake.settings import get_setting
from epilake.workspace import allocate_owned_folder, remove_if_owned

log = logging.getLogger(__name__)

DEFAULT_RETENTION_HOURS = "168"


class VersionLog:
    """Manages the commit records in `<folder>/versions` and the change folders they reference in `<folder>/data`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def new_change(self) -> str:
        """Allocate and return a folder name for a new change."""
        return allocate_owned_folder(
            f"{self._folder}/data", f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        ).rpartition("/")[2]

    def path(self, change: str) -> str:
        return f"{self._folder}/data/{change}"

    def partitions(self, change: str, column: str) -> dict[str, str]:
        """Map each value of the partition column in a written change to its relative partition path."""
        names = filesystem.list_child_names(self._spark, self.path(change))
        return {
            name.partition("=")[2]: f"{change}/{name}"
            for name in names
            if name.startswith(f"{column}=")
        }

    def record(self, offset: int = 0) -> dict[str, Any]:
        """Return the commit record `offset` versions before the latest, or an empty dict if there is none."""
        names = filesystem.list_child_names(self._spark, f"{self._folder}/versions")
        if offset >= len(names):
            return {}
        return filesystem.read_json_record(
            self._spark, f"{self._folder}/versions/{names[-1 - offset]}"
        )

    def commit(self, active_paths: Iterable[str], **metadata: Any) -> None:
        """Commit a version that references the given change or partition paths, then apply the retention policy."""
        previous, now = self.record(), time.time()
        changes = sorted({path.partition("/")[0] for path in active_paths})
        unreferenced = set(
            filesystem.list_child_names(self._spark, f"{self._folder}/data")
        ).difference(changes)
        retired = previous.get("retired", {}) | dict.fromkeys(
            previous.get("changes", []), now
        )
        version = previous.get("version", 0) + 1
        record = {
            "version": version,
            "changes": changes,
            "retired": {
                change: retired_at
                for change, retired_at in retired.items()
                if change in unreferenced
            },
        }
        filesystem.write_record(
            self._spark,
            f"{self._folder}/versions/{version:012d}.json",
            record | metadata,
        )
        if unreferenced:
            self._remove_expired()

    def unused(self, min_age_hours: float = 0) -> list[str]:
        """List superseded and uncommitted change folders unused for at least `min_age_hours`, oldest first."""
        record, last_used = self.record(), {}
        for change in filesystem.list_child_names(self._spark, f"{self._folder}/data"):
            if change not in record.get("changes", []):
                folder = self.path(change)
                last_used[folder] = record.get("retired", {}).get(
                    change
                ) or filesystem.modified_at(self._spark, folder)
        return [
            folder
            for folder, timestamp in last_used.items()
            if time.time() - timestamp >= min_age_hours * 3600
        ]

    def _remove_expired(self) -> None:
        """Delete this run's folders that are past retention. Expired folders from other runs only log a warning."""
        expired = self.unused(
            float(get_setting(self._spark, "retention_hours", DEFAULT_RETENTION_HOURS))
        )
        if skipped := [
            folder for folder in expired if not remove_if_owned(self._spark, folder)
        ]:
            log.warning(
                "%d expired folders of other runs remain; see: epilake superseded %s",
                len(skipped),
                self._folder,
            )

"""Working storage in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from epilake import filesystem
from epilake.settings import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders allocated by this process. Only these are ever deleted.
_owned_folders: set[str] = set()
_temporary_stages: ContextVar[list[str] | None] = ContextVar(
    "temporary_stages", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def allocate_owned_folder(parent: str, prefix: str) -> str:
    """Return a new folder path under `parent`. The path is unique to this process, so it is safe to delete later."""
    folder = f"{parent}/{prefix}-{uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder if it came from `allocate_owned_folder` in this process, and return whether it did."""
    if folder not in _owned_folders:
        return False
    fs, path = filesystem.resolve_path(spark, folder)
    fs.delete(path, True)
    _owned_folders.discard(folder)
    return True


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new folder path accessible to all executors, without creating the folder."""
    return allocate_owned_folder(f"{_shared_root(spark).rstrip('/')}/epilake", prefix)


def allocate_staging_folder(spark: SparkSession) -> str:
    """Allocate a scratch folder for an intermediate result. An enclosing `temporary_stages` block cleans it up."""
    folder = allocate_scratch_folder(spark, "stage")
    if (staging_folders := _temporary_stages.get()) is not None:
        staging_folders.append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, so the result has truncated lineage and survives executor loss."""
    spark = df.sparkSession
    folder = allocate_staging_folder(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging folders allocated inside the block. Other threads' folders are unaffected.

    A job's result may still read from its staging folders, so it must be written or shown inside the block.
    """
    staging_folders: list[str] = []
    token = _temporary_stages.set(staging_folders)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        for folder in staging_folders:
            remove_if_owned(spark, folder)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_temp_root()


@cache
def _local_temp_root() -> str:
    return "file:" + tempfile.mkdtemp(prefix="epilake-")

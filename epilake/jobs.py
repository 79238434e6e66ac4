"""Job discovery. A job is a public function that requires only `(spark, data_dir)` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

AREAS = ["ingest", "plans", "quality", "reports", "revisions", "streaming", "models"]


def discover_jobs(area: str) -> dict[str, Job]:
    package = importlib.import_module(f"epilake.{area}")
    module_infos = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def discover_all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in discover_jobs(area).items()}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def load_expected_sql(job: Job) -> str | None:
    """Load the job's independent DuckDB reference query from its package's `sql` folder, if one exists."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")

"""Command-line interface for listing and running jobs, running the full refresh, and maintaining tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from epilake.config import Lake
from epilake.ingest.archives import ingest_population_upload
from epilake.jobs import AREAS, discover_all_jobs, discover_jobs, get_job_summary
from epilake.plans.comparison import compare_copies
from epilake.plans.full_refresh import (
    STEP_NAMES,
    RefreshError,
    reconcile,
    refresh_lake,
    run_refresh,
)
from epilake.plans.run_log import RunLog
from epilake.plans.tables import LAKE_TABLES
from epilake.schemas import COUNTRY_LOOKUP
from epilake.session import build_session
from epilake.settings import ConfigurationError
from epilake.sinks.history import VersionLog
from epilake.sinks.serving import ServingDatabase
from epilake.sources.feeds import MalformedFileError, find_badly_quoted_lines, read_feed
from epilake.workspace import temporary_stages

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("epilake").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (
        RefreshError,
        ConfigurationError,
        MalformedFileError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    for area in AREAS:
        print(f"{area}:")
        for name, job in discover_jobs(area).items():
            print(f"  {name:<31}{get_job_summary(job)}")


def _describe_job(arguments: argparse.Namespace) -> None:
    print(inspect.getdoc(discover_all_jobs()[arguments.job]))


def _run_job(arguments: argparse.Namespace) -> None:
    spark = build_session(dict(arguments.conf))
    with temporary_stages(spark):
        result = discover_all_jobs()[arguments.job](spark, arguments.data_dir)
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show(truncate=40)


def _refresh(arguments: argparse.Namespace) -> None:
    spark = build_session(dict(arguments.conf))
    lake = Lake.from_session(spark)
    data_dir = arguments.data_dir or lake.raw
    run_log = RunLog(spark, lake, arguments.run_id)
    log.info("Attempt %d of run %s", run_log.attempt, run_log.run_id)
    with temporary_stages(spark):
        if arguments.lake_only:
            refresh_lake(spark, data_dir, lake, run_log).show(truncate=False)
            return
        database = ServingDatabase.from_session(spark, resuming=run_log.attempt > 1)
        run_refresh(spark, data_dir, lake, database, run_log, arguments.only)
        if not arguments.only:
            reconcile(spark, lake, database).show(truncate=False)


def _list_superseded(arguments: argparse.Namespace) -> None:
    spark = build_session(dict(arguments.conf))
    for folder in VersionLog(spark, arguments.table).unused(arguments.hours):
        print(folder)


def _restore(arguments: argparse.Namespace) -> None:
    spark = build_session(dict(arguments.conf))
    (table,) = [table for table in LAKE_TABLES if table.name == arguments.table]
    table.restore(spark, Lake.from_session(spark), arguments.back)


def _compare(arguments: argparse.Namespace) -> None:
    spark = build_session(dict(arguments.conf))
    database = ServingDatabase.from_session(spark, resuming=True)
    with temporary_stages(spark):
        compare_copies(spark, Lake.from_session(spark), database).show(truncate=False)


def _upload(arguments: argparse.Namespace) -> None:
    spark = build_session(dict(arguments.conf))
    lake = Lake.from_session(spark)
    lookup = read_feed(spark, arguments.data_dir or lake.raw, COUNTRY_LOOKUP)
    with temporary_stages(spark):
        if not ingest_population_upload(spark, arguments.file, lookup, lake):
            raise RefreshError(
                f"{arguments.file} is damaged; the population table is unchanged"
            )


def _check_quotes(arguments: argparse.Namespace) -> None:
    malformed_lines = find_badly_quoted_lines(
        build_session(dict(arguments.conf)), arguments.path
    )
    if count := malformed_lines.count():
        malformed_lines.show(truncate=200)
        raise MalformedFileError(
            f"{count} lines are cut off, or belong to a feed that must be declared as multi-line"
        )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epilake", description=__doc__)
    commands = parser.add_subparsers(required=True)
    job = argparse.ArgumentParser(add_help=False)
    job.add_argument(
        "job", choices=discover_all_jobs(), metavar="job", help="a name from the list"
    )
    settings = argparse.ArgumentParser(add_help=False)
    settings.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, NAME=VALUE",
    )

    commands.add_parser("list", help="list all jobs").set_defaults(command=_list_jobs)
    commands.add_parser(
        "describe", parents=[job], help="say what one job does"
    ).set_defaults(command=_describe_job)

    run = commands.add_parser("run", parents=[job, settings], help="run one job")
    run.add_argument("data_dir", help="the folder that holds the feeds")
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run.set_defaults(command=_run_job)

    refresh = commands.add_parser(
        "refresh", parents=[settings], help="refresh and publish all tables"
    )
    refresh.add_argument(
        "data_dir",
        nargs="?",
        help="the folder that holds the feeds; by default the raw zone",
    )
    refresh.add_argument(
        "--run-id", help="name the run; giving the name of a stopped run resumes it"
    )
    scope_group = refresh.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--only",
        action="append",
        default=[],
        choices=STEP_NAMES,
        help="run just this step",
    )
    scope_group.add_argument(
        "--lake-only", action="store_true", help="leave the serving database alone"
    )
    refresh.set_defaults(command=_refresh)

    superseded = commands.add_parser(
        "superseded", parents=[settings], help="list a table's outdated folders"
    )
    superseded.add_argument("table", help="the table's folder")
    superseded.add_argument(
        "--hours",
        type=float,
        default=0,
        help="only those that have been out of use so long",
    )
    superseded.set_defaults(command=_list_superseded)

    restore = commands.add_parser(
        "restore", parents=[settings], help="put an earlier edition of a table in force"
    )
    restore.add_argument("table", choices=[table.name for table in LAKE_TABLES])
    restore.add_argument(
        "--back", type=int, default=1, help="how many editions to go back"
    )
    restore.set_defaults(command=_restore)

    compare = commands.add_parser(
        "compare", parents=[settings], help="compare the tables with their copies"
    )
    compare.set_defaults(command=_compare)

    upload = commands.add_parser(
        "upload", parents=[settings], help="replace the population file and its table"
    )
    upload.add_argument("file", help="the uploaded gzip file")
    upload.add_argument(
        "data_dir",
        nargs="?",
        help="the folder that holds the lookup; by default the raw zone",
    )
    upload.set_defaults(command=_upload)

    quotes = commands.add_parser(
        "quotes",
        parents=[settings],
        help="look for badly quoted lines in delivered CSV",
    )
    quotes.add_argument("path", help="a CSV file or a folder of them")
    quotes.set_defaults(command=_check_quotes)
    return parser

"""Command-line interface. Spark configuration comes from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from starloom.errors import StarloomError
from starloom.functions.dates import ISO_FORMAT
from starloom.jobs import discover_jobs, accepts_target
from starloom.plans.loading.refresh import refresh_database, refresh_star
from starloom.plans.loading.relational import SETTINGS_PREFIX, get_configured_database
from starloom.schemas import AS_OF
from starloom.session import build_session
from starloom.settings import (
    AS_OF_SETTING,
    DATE_FORMAT_SETTING,
    overridden,
    get_source_date_format,
)

log = logging.getLogger("starloom")


def _run_refresh(arguments: argparse.Namespace) -> None:
    spark = build_session()
    date_format = arguments.date_format or get_source_date_format(spark)
    refresh_star(
        spark, arguments.source_folder, arguments.target, arguments.as_of, date_format
    )


def _run_database_refresh(arguments: argparse.Namespace) -> None:
    database = get_configured_database(build_session())
    if database is None:
        raise StarloomError(f"set {SETTINGS_PREFIX}url to the database's JDBC address")
    date_format = arguments.date_format or get_source_date_format(database.spark)
    refresh_database(database, arguments.source_folder, arguments.as_of, date_format)


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs().get(arguments.job)
    if job is None:
        raise StarloomError(
            f"there is no job {arguments.job}; the command 'list' shows them all"
        )
    if arguments.target and not accepts_target(job):
        raise StarloomError(f"{arguments.job} keeps no tables in a warehouse")
    options = {"target": arguments.target} if arguments.target else {}
    conf_overrides = {
        AS_OF_SETTING: arguments.as_of,
        DATE_FORMAT_SETTING: arguments.date_format,
    }
    spark = build_session()
    with overridden(
        spark, {name: str(value) for name, value in conf_overrides.items() if value}
    ):
        result = job(spark, arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30} {job.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    date_options = argparse.ArgumentParser(add_help=False)
    date_options.add_argument(
        "--date-format",
        help=f"the Spark pattern of the sources' text dates; default: {ISO_FORMAT}",
    )

    source_options = argparse.ArgumentParser(add_help=False, parents=[date_options])
    source_options.add_argument(
        "source_folder", help="the folder that holds source_crm/ and source_erp/"
    )
    source_options.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[source_options],
        help="reload the star from CSV into a warehouse folder",
    )
    refresh_parser.add_argument("target", help="the warehouse folder")
    refresh_parser.set_defaults(action=_run_refresh)

    database_parser = subparsers.add_parser(
        "refresh-database",
        parents=[source_options],
        help="reload the star from CSV over JDBC",
    )
    database_parser.set_defaults(action=_run_database_refresh)

    run_parser = subparsers.add_parser(
        "run",
        parents=[date_options],
        help="run a named job on a folder of Parquet tables",
    )
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help=f"the day on which dates are judged; default: {AS_OF}",
    )
    run_parser.add_argument(
        "--target",
        help="the warehouse folder, for a job that stores tables; default: a new one",
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    run_parser.set_defaults(action=_run_job)

    subparsers.add_parser("list", help="list the named jobs").set_defaults(
        action=_list_jobs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if it raised a ``StarloomError``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except StarloomError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0

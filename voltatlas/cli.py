"""Command-line interface: run a full or incremental refresh, query the published tables, or run a single job."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from voltatlas.jobs import JOBS
from voltatlas.plans.gold.incremental import refresh_gold
from voltatlas.plans.refresh.run import STAGES, RefreshFailed, refresh, register_tables
from voltatlas.plans.silver.incremental import load_new_files
from voltatlas.plans.silver.revised import load_changed_files, read_revised_landing
from voltatlas.session import build_session
from voltatlas.storage.datasets import MissingTableError
from voltatlas.streaming.feeds import Pace

log = logging.getLogger("voltatlas")

_JOBS_BY_NAME = {job.__name__: job for job in JOBS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 if a stage fails or an input table is missing."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "jobs":
        for name, job in _JOBS_BY_NAME.items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if arguments.command == "run":
        try:
            inspect.signature(_JOBS_BY_NAME[arguments.job]).bind(
                None, arguments.location, **_parse_job_parameters(arguments)
            )
        except (TypeError, ValueError) as exc:
            parser.error(f"{arguments.job}: {exc}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.action(build_session(f"voltatlas {arguments.command}"), arguments)
    except (RefreshFailed, MissingTableError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    refresh(
        spark, arguments.base_dir, arguments.landing, arguments.resume, arguments.until
    )


def _load_new(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.revised:
        run_no = load_changed_files(
            read_revised_landing(spark, arguments.landing), arguments.silver_dir
        )
        log.info("Loaded new and revised files as run %d", run_no)
        return
    run_no = load_new_files(spark, arguments.landing, arguments.silver_dir)
    log.info(f"Loaded new files as run {run_no}" if run_no else "No new files")


def _update_gold(spark: SparkSession, arguments: argparse.Namespace) -> None:
    log.info(
        "Updated gold as run %d",
        refresh_gold(spark, arguments.silver_dir, arguments.gold_dir),
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    register_tables(spark, arguments.base_dir)
    spark.sql(arguments.statement).show(arguments.show, truncate=40)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = _JOBS_BY_NAME[arguments.job](
        spark, arguments.location, **_parse_job_parameters(arguments)
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.show, truncate=40)


def _parse_job_parameters(arguments: argparse.Namespace) -> dict[str, object]:
    trigger_kwargs = (
        {"pace": Pace(poll_every=arguments.poll_every)} if arguments.poll_every else {}
    )
    types = inspect.get_annotations(_JOBS_BY_NAME[arguments.job])
    return {
        name: _convert_parameter(text, types.get(name, str))
        for name, text in arguments.parameters
    } | trigger_kwargs


def _convert_parameter(text: str, annotation: object) -> object:
    """Parse ``text`` as the annotated type. Strings pass through, lists are comma-separated, datetimes are ISO 8601."""
    if get_origin(annotation) is Sequence:
        return [
            _convert_parameter(item, *get_args(annotation)) for item in text.split(",")
        ]
    allowed_types = get_args(annotation) or (annotation,)
    if str in allowed_types:
        return text
    if datetime in allowed_types and text != "null":
        timestamp = datetime.fromisoformat(text)
        return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    return json.loads(text)


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' is not of the form name=value")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltatlas", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs and what they are for")

    refresh_parser = subparsers.add_parser(
        "refresh", help="go from landed workbooks to published predictions"
    )
    refresh_parser.add_argument("base_dir", help="the folder that holds all layers")
    refresh_parser.add_argument(
        "--landing", help="the landing zone (default: BASE_DIR/landing)"
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="go on with the last run"
    )
    refresh_parser.add_argument(
        "--until", choices=STAGES, default="model", help="the last stage to run"
    )
    refresh_parser.set_defaults(action=_refresh)

    load_parser = subparsers.add_parser(
        "load-new", help="add newly landed workbooks to the silver datasets"
    )
    load_parser.add_argument("landing")
    load_parser.add_argument("silver_dir")
    load_parser.add_argument(
        "--revised",
        action="store_true",
        help="also reload workbooks whose content has changed",
    )
    load_parser.set_defaults(action=_load_new)

    gold_parser = subparsers.add_parser(
        "update-gold", help="rebuild the gold rows of the states that have changed"
    )
    gold_parser.add_argument("silver_dir")
    gold_parser.add_argument("gold_dir")
    gold_parser.set_defaults(action=_update_gold)

    sql_parser = subparsers.add_parser(
        "sql", help="register the tables of an earlier refresh and query them by name"
    )
    sql_parser.add_argument("base_dir", help="the folder that holds all layers")
    sql_parser.add_argument("statement", nargs="?", default="SHOW TABLES")
    sql_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    sql_parser.set_defaults(action=_sql)

    run_parser = subparsers.add_parser(
        "run", help="run one job and show or save its result"
    )
    run_parser.add_argument(
        "job",
        choices=_JOBS_BY_NAME,
        metavar="job",
        help="one of those that 'jobs' lists",
    )
    run_parser.add_argument("location", help="the folder with the job's input")
    run_parser.add_argument(
        "parameters",
        nargs="*",
        type=_name_and_value,
        metavar="name=value",
        help="job parameters",
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    run_parser.add_argument(
        "--poll-every",
        metavar="INTERVAL",
        help="keep a stream running, e.g. '1 minute'",
    )
    run_parser.set_defaults(action=_run)
    return parser

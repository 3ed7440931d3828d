"""Viewing profiles and audience analytics over video-playback logs."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchstats.jobs.event_store import EventStore
from watchstats.jobs.from_logs import event_detail_from_logs, viewing_profile_from_logs
from watchstats.jobs.restatement import RestatedProfile
from watchstats.plans.catalog import get_named_queries
from watchstats.reports import landing
from watchstats.schema import ANY_TYPE, REQUEST_TYPES
from watchstats.session import build_session
from watchstats.sources.log_files import DUPLICATE_NAME_POLICIES
from watchstats.sources.log_lines import read_log_lines
from watchstats.sources.tables import Table
from watchstats.streaming.ingest import IngestedPlays
from watchstats.streaming.sink import AVAILABLE_NOW_TRIGGER

_JOB_OPTIONS = (
    "start",
    "end",
    "content_type",
    "same_name",
    "align_by_name",
    "offset_minutes",
    "dialect",
    "strict",
)
_RANGE_AUDITS = {"files": landing.file_selection, "coverage": landing.day_coverage}
_FOLDER_AUDITS = {"headers": landing.header_drift, "ragged-lines": landing.ragged_lines}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"watchstats: {error}\n")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }
    _write_or_show(args.job(spark, args.project_dir, **options), args.output)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    loaded_dates = EventStore(spark, args.store).load_logs(args.project_dir)
    print("Loaded:", ", ".join(map(str, loaded_dates)) or "nothing new")


def _run_restate(spark: SparkSession, args: argparse.Namespace) -> None:
    outcome_counts = (
        RestatedProfile(spark, args.store)
        .load_logs(args.project_dir)
        .groupBy("outcome")
        .count()
        .collect()
    )
    print(
        "Pairs:",
        ", ".join(
            f"{pair_count} {outcome}" for outcome, pair_count in sorted(outcome_counts)
        )
        or "none",
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER
    IngestedPlays(spark, args.store).start(
        args.project_dir, trigger=trigger
    ).awaitTermination()


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    date_range = (args.start, args.end) if "start" in args else ()
    _write_or_show(
        args.audit(read_log_lines(spark, args.project_dir), *date_range), args.output
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(get_named_queries()[args.name](spark, args.data_dir), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        table = Table(df.sparkSession, output_path)
        table.replace(df)
        print("Stored:", *table.folders())
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    project, dates, output, store = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    project.add_argument(
        "project_dir", help="the folder that holds events/overall_events"
    )
    dates.add_argument(
        "--start",
        type=date.fromisoformat,
        required=True,
        help="first folder day, YYYY-MM-DD",
    )
    dates.add_argument(
        "--end",
        type=date.fromisoformat,
        required=True,
        help="last folder day, inclusive",
    )
    output.add_argument(
        "--output",
        help="store the result as a table here instead of showing its first rows",
    )
    store.add_argument(
        "store", help="the folder that holds the tables and their progress"
    )

    parser = argparse.ArgumentParser(prog="watchstats", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    for name, job, help_text in (
        (
            "profile",
            viewing_profile_from_logs,
            "build the viewing profile of a date range",
        ),
        (
            "detail",
            event_detail_from_logs,
            "label every play of a date range with its dominant language",
        ),
    ):
        command = commands.add_parser(
            name, parents=[project, dates, output], help=help_text
        )
        command.add_argument(
            "--content-type",
            default=ANY_TYPE,
            help=f"one of {', '.join(REQUEST_TYPES)}",
        )
        command.add_argument(
            "--same-name",
            choices=DUPLICATE_NAME_POLICIES,
            help="which files of one name to read",
        )
        command.add_argument(
            "--align-by-name",
            action=argparse.BooleanOptionalAction,
            help="accept other headers",
        )
        command.add_argument(
            "--offset-minutes",
            type=int,
            help="how far the audience's clock is ahead of UTC",
        )
        command.add_argument(
            "--dialect",
            choices=("python", "json"),
            help="how property bags are written",
        )
        command.add_argument(
            "--strict",
            action="store_true",
            help="fail on any unreadable number, time or bag",
        )
        command.set_defaults(run=_run_job, job=job)

    command = commands.add_parser(
        "load", parents=[project, store], help="load changed days into an event table"
    )
    command.set_defaults(run=_run_load)

    command = commands.add_parser(
        "restate", parents=[project, store], help="load, and correct the stored profile"
    )
    command.set_defaults(run=_run_restate)

    command = commands.add_parser(
        "ingest", parents=[project, store], help="append the plays of new log files"
    )
    command.add_argument(
        "--every", help="keep running and look this often, for example '1 minute'"
    )
    command.set_defaults(run=_run_ingest)

    audits = commands.add_parser(
        "audit", help="check the landing folder"
    ).add_subparsers(required=True)
    for parents, group in (
        ([project, dates, output], _RANGE_AUDITS),
        ([project, output], _FOLDER_AUDITS),
    ):
        for name, audit in group.items():
            audits.add_parser(name, parents=parents).set_defaults(
                run=_run_audit, audit=audit
            )

    command = commands.add_parser(
        "query", parents=[output], help="run a ready-made query over a data folder"
    )
    command.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    command.add_argument("data_dir", help="the folder that holds the input tables")
    command.set_defaults(run=_run_query)
    return parser

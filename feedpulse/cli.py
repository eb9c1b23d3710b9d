"""Command-line interface. See ``python -m feedpulse --help`` for usage."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame

from feedpulse import catalog
from feedpulse.jobs.database import extract_logs, publish_mart
from feedpulse.jobs.drilldown import DEFAULT_TOP_ACCOUNTS, query_drilldown
from feedpulse.jobs.erasure import erase_users
from feedpulse.jobs.mart import open_mart
from feedpulse.jobs.releases import release_mart
from feedpulse.jobs.runs import JOBS, run_jobs
from feedpulse.jobs.schedule import keep_schedule
from feedpulse.jobs.store import load_exports
from feedpulse.session import build_session
from feedpulse.sources.database import Database
from feedpulse.sources.tables import read_table
from feedpulse.storage import Folder, drop_scratch_tables
from feedpulse.streaming.alerts import AnomalyAlerts, IntradayMetrics, SeriesAlerts
from feedpulse.streaming.audience import DailyAudience, NewUsers
from feedpulse.streaming.delivery import DeliveryTracking
from feedpulse.streaming.feed import FeedSessions, FeedSlices, TrendingPosts
from feedpulse.streaming.ingest import ExportIngest, MessageIngest
from feedpulse.streaming.job import ClockDrivenJob, tick
from feedpulse.streaming.late_rows import LateRowRecovery
from feedpulse.streaming.silence import SilenceAlerts

STREAMING_JOBS = {
    job.name: job
    for job in (
        IntradayMetrics,
        AnomalyAlerts,
        SeriesAlerts,
        DailyAudience,
        NewUsers,
        FeedSlices,
        FeedSessions,
        TrendingPosts,
        MessageIngest,
        ExportIngest,
        LateRowRecovery,
        SilenceAlerts,
        DeliveryTracking,
    )
}
_TICK_INTERVAL_SECONDS = 60


class UsageError(ValueError):
    """Raised when a command-line argument is invalid or refers to something that does not exist."""


def utc_moment(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


_OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: utc_moment,
}


def parse_options(
    target: catalog.Query | type, settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments using the type hints of ``target``."""
    parsers = {
        parameter.name: _OPTION_PARSERS[param_type]
        for parameter in inspect.signature(target).parameters.values()
        for param_type in (
            parameter.annotation,
            *_get_optional_type_args(parameter.annotation),
        )
        if parameter.kind is parameter.KEYWORD_ONLY and param_type in _OPTION_PARSERS
    }
    options = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in parsers:
            raise UsageError(
                f"cannot set {name}; choose from: {', '.join(parsers) or 'nothing'}"
            )
        try:
            options[name] = parsers[name](raw_value)
        except ValueError as error:
            raise UsageError(f"cannot set {name}: {error}") from error
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.handler(arguments)
    except UsageError as error:
        parser.error(str(error))


def _cmd_list(arguments: argparse.Namespace) -> None:
    for name, query in sorted(catalog.queries().items()):
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0].replace('``', '')}")


def _cmd_query(arguments: argparse.Namespace) -> None:
    query = catalog.queries()[arguments.name]
    time_options = {"clock": arguments.clock, "run_date": arguments.clock.date()}
    options = {
        name: time_options[name]
        for name in inspect.signature(query).parameters
        if name in time_options
    }
    options |= parse_options(query, arguments.settings)
    spark = build_session()
    try:
        _show_or_save(query(spark, arguments.tables, **options), arguments.save)
    finally:
        drop_scratch_tables(spark)


def _run(arguments: argparse.Namespace) -> None:
    executed_jobs = run_jobs(
        build_session(),
        arguments.tables,
        arguments.output,
        arguments.clock,
        jobs=arguments.jobs,
        channel=arguments.channel,
        dashboard=arguments.dashboard,
        incremental=arguments.incremental,
    )
    print(f"ran: {', '.join(executed_jobs) or 'nothing was due'}")


def _cmd_schedule(arguments: argparse.Namespace) -> None:
    failed_runs = keep_schedule(
        build_session(),
        arguments.tables,
        arguments.output,
        arguments.clock,
        arguments.until,
        channel=arguments.channel,
        dashboard=arguments.dashboard,
        wait_until=lambda due: time.sleep(max((due - _now()).total_seconds(), 0)),
    )
    if failed_runs:
        raise SystemExit(
            f"failed: {', '.join(f'{job} at {run_time}' for job, run_time in failed_runs)}"
        )


def _cmd_load(arguments: argparse.Namespace) -> None:
    store = Folder(build_session(), arguments.output)
    lines_df = read_table(store.spark, arguments.tables, "export_lines")
    load_exports(store, lines_df, arguments.name, arguments.clock)


def _cmd_erase(arguments: argparse.Namespace) -> None:
    spark = build_session()
    try:
        _show_or_save(
            erase_users(
                spark.read.parquet(arguments.ids), arguments.tables, arguments.output
            )
        )
    finally:
        drop_scratch_tables(spark)


def _cmd_stream(arguments: argparse.Namespace) -> None:
    job_cls = STREAMING_JOBS[arguments.name]
    options = parse_options(job_cls, arguments.settings)
    if "now" in inspect.signature(job_cls).parameters:
        options["now"] = _now
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    if arguments.lag is not None and not issubclass(job_cls, ClockDrivenJob):
        raise UsageError(
            f"{job_cls.name} does not follow the clock, so it takes no --lag"
        )
    job = job_cls(build_session(), arguments.output, **options)

    def emit_clock_tick() -> None:
        if arguments.lag is not None:
            tick(
                Folder(job.spark, arguments.landing),
                _now() - timedelta(seconds=arguments.lag),
            )

    emit_clock_tick()
    query = job.watch(arguments.landing, arguments.batch_bytes, **trigger)
    while not query.awaitTermination(_TICK_INTERVAL_SECONDS):
        emit_clock_tick()


def _cmd_drill(arguments: argparse.Namespace) -> None:
    drilldown_df = query_drilldown(
        build_session(), arguments.tables, arguments.bucket, arguments.accounts
    )
    _show_or_save(drilldown_df, arguments.save)


def _cmd_release(arguments: argparse.Namespace) -> None:
    mart = open_mart(Folder(build_session(), arguments.output), arguments.name)
    release_mart(mart, arguments.tables, loaded_before=arguments.loaded_before)
    print(f"published release {max(mart.files.published())}")


def _cmd_withdraw(arguments: argparse.Namespace) -> None:
    mart = open_mart(Folder(build_session(), arguments.output), arguments.name)
    try:
        print(f"withdrew release {mart.withdraw()}")
    except LookupError as error:
        raise UsageError(error) from error


def _cmd_extract(arguments: argparse.Namespace) -> None:
    options = {
        "output_dir": arguments.output,
        **parse_options(extract_logs, arguments.settings),
    }
    date_range = arguments.first_day, arguments.last_day
    _show_or_save(
        extract_logs(build_session(), arguments.database, *date_range, **options)
    )


def _publish(arguments: argparse.Namespace) -> None:
    mart_df = open_mart(Folder(build_session(), arguments.output)).read()
    filtered_df = (
        mart_df.where(mart_df.event_date >= arguments.since)
        if arguments.since
        else mart_df
    )
    publish_mart(filtered_df, arguments.database, arguments.table)


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _show_or_save(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=40)


def _get_optional_type_args(annotation: object) -> tuple:
    return get_args(annotation) if type(None) in get_args(annotation) else ()


def _load_database_config(path: str) -> Database:
    try:
        return Database(**json.loads(Path(path).read_text()))
    except OSError as error:
        raise argparse.ArgumentTypeError(error) from error


def _build_parser() -> argparse.ArgumentParser:
    shared_options = {
        "--tables": {"required": True, "help": "folder with <table name>.parquet"},
        "--output": {"required": True, "help": "folder for everything that is stored"},
        "--clock": {
            "type": utc_moment,
            "default": _now(),
            "help": "the time of the run (default: now)",
        },
        "--save": {"help": "new folder for the whole result (default: show its head)"},
        "--name": {"help": "of the mart in the catalog (default: after its folder)"},
        "--channel": {"help": "chat that the messages are for"},
        "--dashboard": {"help": "link that ends every alert"},
        "--set": {
            "dest": "settings",
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
            "help": "a further keyword argument",
        },
        "--database": {
            "required": True,
            "type": _load_database_config,
            "help": 'JSON file with the JDBC "url" and any "properties", such as credentials',
        },
    }
    parser = argparse.ArgumentParser(
        prog="feedpulse", description="Feed and messenger analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for flag in flags:
            subparser.add_argument(flag, **shared_options[flag])
        return subparser

    add_command("list", _cmd_list, "list the queries")

    query = add_command(
        "query", _cmd_query, "run one query", "--tables", "--clock", "--set", "--save"
    )
    query.add_argument("name", choices=sorted(catalog.queries()), metavar="NAME")

    recurring_flags = ("--tables", "--output", "--clock", "--channel", "--dashboard")
    run = add_command(
        "run", _run, "run the recurring jobs that are due", *recurring_flags
    )
    run.add_argument(
        "--jobs", nargs="+", choices=JOBS, help="default: those that are due"
    )
    run.add_argument(
        "--incremental", action="store_true", help="do not rescan all history daily"
    )

    schedule = add_command(
        "schedule",
        _cmd_schedule,
        "keep each recurring job on its schedule",
        *recurring_flags,
    )
    schedule.add_argument("until", type=utc_moment, help="when to stop")

    load = add_command(
        "load",
        _cmd_load,
        "add raw exports to the logs",
        "--tables",
        "--output",
        "--clock",
    )
    load.add_argument(
        "name", help="of this delivery; a repeated name replaces the earlier one"
    )

    erase = add_command(
        "erase",
        _cmd_erase,
        "erase users from logs and directory",
        "--tables",
        "--output",
    )
    erase.add_argument("ids", help="Parquet table with a column user_id")

    stream = add_command(
        "stream", _cmd_stream, "run a live job on arriving files", "--output", "--set"
    )
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder with a sub-folder per input table"
    )
    stream.add_argument(
        "--every", help='such as "1 minute" (default: catch up and stop)'
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="input per batch (default: all there is)"
    )
    stream.add_argument(
        "--lag", type=float, help="tick the clock: rows land within these seconds"
    )

    drill = add_command(
        "drill", _cmd_drill, "look up a quarter hour's raw rows", "--tables", "--save"
    )
    drill.add_argument("bucket", type=utc_moment, help="any time in the quarter hour")
    drill.add_argument(
        "--accounts", type=int, default=DEFAULT_TOP_ACCOUNTS, help="histories to add"
    )

    mart_flags = ("--output", "--name")
    release = add_command(
        "release",
        _cmd_release,
        "rebuild the mart as one release",
        "--tables",
        *mart_flags,
    )
    release.add_argument(
        "--loaded-before", type=utc_moment, help="default: use all rows"
    )
    add_command(
        "withdraw", _cmd_withdraw, "undo the mart's last load or release", *mart_flags
    )

    extract = add_command(
        "extract",
        _cmd_extract,
        "pull the logs out of a database",
        "--database",
        "--output",
        "--set",
    )
    extract.add_argument("first_day", type=date.fromisoformat)
    extract.add_argument("last_day", type=date.fromisoformat)

    publish = add_command(
        "publish", _publish, "copy the mart to a database", "--database", "--output"
    )
    publish.add_argument("--table", default="dimension_mart")
    publish.add_argument(
        "--since", type=date.fromisoformat, help="first event date (default: all)"
    )
    return parser

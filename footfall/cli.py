"""Web traffic analytics on Spark: reports, loads and streaming jobs."""

import argparse
import dataclasses
import inspect
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from footfall import catalog
from footfall.functions.clock import Windows
from footfall.operators.audience import rolling_active_users
from footfall.operators.windows import FillMode
from footfall.plans import consumers, loads, pages
from footfall.session import build_session
from footfall.sinks.console import report
from footfall.sinks.tables import write_table
from footfall.sources.feeds import Feed, SocketFeed, TopicFeed
from footfall.sources.recordings import Recording
from footfall.sources.tables import ACCESS_LOG, ACTION_LOG
from footfall.sources.text import read_daily_logs, read_lines
from footfall.streaming.job import StreamJob
from footfall.streaming.registrations import RegistrationMonitor


def windows(text: str) -> Windows:
    length, _, slide = text.partition("/")
    return Windows(int(length), int(slide or length))


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def socket_address(text: str) -> SocketFeed:
    host, port = text.rsplit(":", 1)
    return SocketFeed(host, int(port))


LOG_TABLES = {table.name: table for table in (ACCESS_LOG, ACTION_LOG)}
BOOLEAN_FLAG = {"action": argparse.BooleanOptionalAction}
# CLI options for streaming jobs. Each job exposes only those that match its dataclass fields.
JOB_OPTIONS = {
    "folder": {
        "help": "home of the checkpoint and the output; give the same one to resume"
    },
    "trigger_seconds": {"type": int, "help": "time between micro-batches"},
    "echo_rows": {
        "type": int,
        "help": "rows printed of each batch; the tables keep all",
    },
    "strict": {**BOOLEAN_FLAG, "help": "stop at a malformed line"},
    "partitions": {
        "type": int,
        "help": "parallelism of the state, fixed at the first start",
    },
    "k": {"type": int, "help": "length of a ranking"},
    "windows": {
        "type": windows,
        "metavar": "LENGTH[/SLIDE]",
        "help": "window size in seconds",
    },
    "typed": {
        **BOOLEAN_FLAG,
        "help": "check all six fields, not only the position of the behavior",
    },
    "fill": {
        "choices": get_args(FillMode),
        "help": "which empty windows are published",
    },
    "group": {"help": "consumer group under which offsets are committed"},
    "earlier_commits": {
        "metavar": "LEDGER",
        "help": "Parquet ledger to take the position from",
    },
    "history": {"metavar": "LOGS", "required": True, "help": "access-log text files"},
    "idle_seconds": {"type": int, "help": "pause after which a page is forgotten"},
    "share": {"type": float, "help": "part of all hits that makes a page heavy"},
    "counters": {"type": int, "help": "rows carried between micro-batches"},
    "baseline_seconds": {"type": int, "help": "period that a window is compared with"},
    "factor": {
        "type": float,
        "help": "multiple of the baseline rate that raises an alert",
    },
    "minimum": {"type": int, "help": "fewest registrations that raise an alert"},
    "allowed_delay_seconds": {
        "type": int,
        "help": "delay beyond which a record is late",
    },
    "form_page": {"help": "page of the sign-up form"},
    "pause_seconds": {"type": int, "help": "longest pause within a session"},
    "within_seconds": {
        "type": int,
        "help": "period in which an equal line is a resend",
    },
    "quiet_seconds": {"type": int, "help": "longest pause that is no silence"},
    "fold_after_seconds": {
        "type": int,
        "help": "age at which a minute or hour is folded",
    },
    "patience_seconds": {
        "type": int,
        "help": "time after which an open form is abandoned",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(
        spark or build_session(args.master, {"spark.log.level": args.log_level}), args
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--log-level", default="ERROR", help="Spark's log level")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    command = _add_command(
        commands, "top-pages", _show_top_pages, logs="text file, folder or glob"
    )
    command.add_argument("-k", type=int, default=2, help="number of pages (default: 2)")
    command.add_argument(
        "--strict", action="store_true", help="stop at a malformed line"
    )

    report_commands = _add_command_group(commands, "report", _run_report)
    for name, report_fn in catalog.reports().items():
        command = _add_command(
            report_commands,
            name,
            _run_report,
            report_fn,
            data_dir="folder of the raw tables",
        )
        _add_output_options(command)

    stream_commands = _add_command_group(commands, "stream", _run_stream_job)
    result_commands = _add_command_group(commands, "result", _show_job_result)
    for name, job_cls in catalog.STREAM_JOBS.items():
        command = _add_command(stream_commands, name, _run_stream_job, job_cls)
        _add_feed_options(command)
        _add_job_options(command, job_cls)
        if job_cls.result is not StreamJob.result:
            command = _add_command(result_commands, name, _show_job_result, job_cls)
            _add_output_options(command)
            _add_job_options(command, job_cls)

    _add_load_commands(commands)
    return parser


def _add_output_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--output", help="write all rows to this new Parquet table")
    command.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )
    command.add_argument(
        "--sort", nargs="+", metavar="COLUMN", help="order of the printed rows"
    )


def _add_feed_options(command: argparse.ArgumentParser) -> None:
    feed_group = command.add_argument_group(
        "feeds", "Each --topic, --socket or --recording is a feed."
    )
    repeatable = {"action": "append", "default": []}
    feed_group.add_argument("--brokers", help="Kafka bootstrap servers")
    feed_group.add_argument(
        "--topic", **repeatable, help="Kafka topics, comma-separated"
    )
    feed_group.add_argument(
        "--broker-time-slack", type=int, help="use Kafka's times; seconds to wait"
    )
    feed_group.add_argument(
        "--kafka-option", **repeatable, type=assignment, metavar="NAME=VALUE"
    )
    feed_group.add_argument(
        "--topic-partitions",
        **repeatable,
        type=assignment,
        metavar="TOPIC=COUNT",
        help="for a takeover, a topic that has more partitions than the ledger knows",
    )
    feed_group.add_argument(
        "--socket", **repeatable, type=socket_address, metavar="HOST:PORT"
    )
    feed_group.add_argument(
        "--recording", **repeatable, help="Parquet records to replay in place of a feed"
    )
    command.add_argument(
        "--quiet", action="store_true", help="publish to the tables only"
    )


def _add_job_options(
    command: argparse.ArgumentParser, job_cls: type[StreamJob]
) -> None:
    for field in dataclasses.fields(job_cls):
        if field.name in JOB_OPTIONS:
            option = dict(JOB_OPTIONS[field.name])
            if field.default not in (None, dataclasses.MISSING):
                option["default"] = field.default
                option["help"] += " (default: %(default)s)"
            prefix = "-" if len(field.name) == 1 else "--"
            command.add_argument(prefix + field.name.replace("_", "-"), **option)


def _add_load_commands(commands) -> None:
    command = _add_command(commands, "import-logs", _import_logs)
    command.add_argument("name", choices=LOG_TABLES)
    command.add_argument("logs", help="text files with the day in their names")
    command.add_argument("data_dir", help="folder of the raw tables")

    paths = {"source": "raw Parquet table", "target": "table or folder to write"}
    for name, run in (("load-hits", _load_hits), ("load-actions", _load_actions)):
        command = _add_command(commands, name, run, **paths)
        command.add_argument(
            "--strict", action="store_true", help="stop at a malformed line"
        )
    _add_command(commands, "load-requests", _load_requests, **paths)
    _add_command(commands, "screen-access", _validate_access_log, **paths)
    _add_output_options(
        _add_command(commands, "update-path-hits", _update_path_hits, **paths)
    )
    _add_output_options(
        _add_command(commands, "update-daily-users", _update_daily_users, **paths)
    )
    _add_output_options(
        _add_command(commands, "update-page-totals", _update_page_totals, **paths)
    )
    command = _add_command(
        commands, "deliver", _deliver_unread_records, **paths, group="consumer group"
    )
    command.add_argument(
        "--earlier-commits", metavar="LEDGER", help="Parquet ledger to start from"
    )


def _add_command_group(commands, name: str, run):
    group = commands.add_parser(name, help=catalog.summary(run))
    return group.add_subparsers(required=True, metavar="NAME")


def _add_command(commands, name: str, run, subject=None, /, **positionals: str):
    """Add a subcommand that calls ``run``, with help from the ``subject`` or ``run`` docstring."""
    doc_source = subject or run
    description = inspect.getdoc(doc_source).replace("``", "")
    command = commands.add_parser(
        name, help=catalog.summary(doc_source), description=description
    )
    command.set_defaults(run=run, subject=subject, fail=command.error)
    for arg_name, help_text in positionals.items():
        command.add_argument(arg_name, help=help_text)
    return command


def _show_top_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the most visited pages in access-log text files."""
    pages.print_top_pages(spark, args.logs, args.k, args.strict)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report over the raw tables of a site."""
    _print_rows(catalog.summary(args.subject), args.subject(spark, args.data_dir), args)


def _run_stream_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on topics, sockets or recordings."""
    feeds = _resolve_live_feeds(args)
    job = _build_job(spark, args)
    job.echo = not args.quiet
    if isinstance(job, RegistrationMonitor):
        job.sources = tuple(feeds or args.recording)
    if feeds:
        job.start(*feeds.values()).awaitTermination()
    else:
        job.replay(*(Recording((path,)) for path in args.recording))


def _show_job_result(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export a streaming job's output; pass the same options the job ran with."""
    if not args.folder:
        args.fail("name the job's --folder")
    _print_rows(f"Published in {args.folder}", _build_job(spark, args).result(), args)


def _print_rows(caption: str, df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df = write_table(df, args.output)
    report(caption, df.orderBy(*args.sort) if args.sort else df, args.rows)


def _build_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    options = {name: value for name, value in vars(args).items() if name in JOB_OPTIONS}
    if options.get("history"):
        options["history"] = read_lines(spark, args.history)
    if options.get("earlier_commits"):
        options["earlier_commits"] = spark.read.parquet(args.earlier_commits)
    return args.subject(spark, **options)


def _resolve_live_feeds(args: argparse.Namespace) -> dict[str, Feed]:
    """Validate the feed arguments against the job's inputs and return the live feeds by name."""
    if args.topic and not args.brokers:
        args.fail("--topic needs --brokers")
    kafka_settings = {
        "broker_time_slack": args.broker_time_slack,
        "options": dict(args.kafka_option),
        "partition_counts": {
            topic: int(count) for topic, count in args.topic_partitions
        },
    }
    feeds = {
        topic: TopicFeed(args.brokers, topic, **kafka_settings) for topic in args.topic
    }
    feeds |= {f"{feed.host}:{feed.port}": feed for feed in args.socket}
    if bool(feeds) == bool(args.recording):
        args.fail(
            "give either live feeds (--topic, --socket) or recordings (--recording)"
        )
    signature = inspect.signature(args.subject.writer)
    try:
        signature.bind(None, *feeds, *args.recording)
    except TypeError:
        args.fail(
            f"this job takes exactly: {', '.join(list(signature.parameters)[1:])}"
        )
    return feeds


def _import_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import daily text files into a new raw log table, tagging lines with their day and server."""
    write_table(
        read_daily_logs(spark, args.logs), LOG_TABLES[args.name].path(args.data_dir)
    )


def _load_hits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract request, target and page from access-log lines into a new table."""
    loads.load_page_hits(spark.read.parquet(args.source), args.target, args.strict)


def _load_actions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse action-log lines into a new table of typed actions."""
    loads.load_user_actions(spark.read.parquet(args.source), args.target, args.strict)


def _load_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load access-log lines into a typed request table by day, replacing rows of reloaded files."""
    result = loads.load_requests(spark.read.parquet(args.source), args.target)
    print(f"Loaded {result.loaded} requests and left out {result.left_out} lines.")


def _validate_access_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate access-log lines and split them into new accepted and quarantine tables."""
    lines_df = spark.read.parquet(args.source)
    table_paths = f"{args.target}/accepted", f"{args.target}/quarantine"
    report(
        "Lines set aside",
        loads.quarantine_access_lines(lines_df, *table_paths).groupBy("reason").count(),
    )


def _update_path_hits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new access-log files into the table of daily hits per path."""
    summary = loads.daily_path_hits_table(spark, args.target)
    updated_days = summary.load(spark.read.parquet(args.source))
    _print_rows(
        f"Daily path hits after new files of {len(updated_days)} days",
        summary.table.read(),
        args,
    )


def _update_daily_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new action-log files into the table of daily user sketches."""
    summary = loads.daily_users_table(spark, args.target)
    updated_days = summary.load(spark.read.parquet(args.source))
    active_users_df = rolling_active_users(summary.table.read())
    _print_rows(
        f"Active users after new files of {len(updated_days)} days",
        active_users_df,
        args,
    )


def _update_page_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the unread records of a stored topic to a table of page totals."""
    totals = consumers.ResumableTotals(spark, args.target)
    changes_df = totals.catch_up(spark.read.parquet(args.source))
    _print_rows(
        f"Page totals after {changes_df.count()} changes", totals.table.read(), args
    )


def _deliver_unread_records(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver a consumer group's unread records from a stored topic, then commit their offsets."""
    consumer = consumers.Consumer(spark, args.target, args.group)
    if args.earlier_commits:
        consumer.take_over(spark.read.parquet(args.earlier_commits))
    report("Ranges delivered", consumer.deliver(spark.read.parquet(args.source)))

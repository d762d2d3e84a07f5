"""The command line: publish reports, run any query, load snapshots, or keep a streaming job running."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Sequence
from datetime import date

import pandas as pd
from pyspark.sql import SparkSession

from meterloom.operators.decisions import EXISTS, NO_DATA, PUBLISH
from meterloom.plans.landing import LandingZone
from meterloom.plans.publishing import (
    TABLES_FORMAT,
    WORKBOOKS_FORMAT,
    Publication,
    ReportArchive,
    build_utility_filter,
)
from meterloom.queries.catalog import QUERIES
from meterloom.session import build_session
from meterloom.settings import RunSettings
from meterloom.sinks.sheets import SheetOptions
from meterloom.sinks.tables import Table
from meterloom.sources import folders
from meterloom.sources.feed_files import further_usage_headers
from meterloom.sources.inputs import InputError, Inputs
from meterloom.sources.snapshots import load_snapshots
from meterloom.streaming.accounts import (
    AccountStatus,
    ResponseFollowUp,
    RfpReadiness,
    RosterJob,
)
from meterloom.streaming.deliveries import (
    DistinctReads,
    FeedArrivals,
    MonthlyHistory,
    WorkbookLanding,
)
from meterloom.streaming.job import StreamJob
from meterloom.streaming.reports import ReportPublishing
from meterloom.toolkit.joins import MAX_SMALL_TABLE_ROWS, materialize_small_table
from meterloom.toolkit.staging import temporary_staging

STREAM_JOBS = {
    job.name: job
    for job in (
        WorkbookLanding,
        DistinctReads,
        MonthlyHistory,
        FeedArrivals,
        AccountStatus,
        RfpReadiness,
        ResponseFollowUp,
        ReportPublishing,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("meterloom").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        with temporary_staging(spark):
            args.run(
                spark,
                args,
                RunSettings(args.lookback, args.run_date, tuple(args.date_forms)),
            )
    except InputError as error:
        print(f"meterloom: {error}", file=sys.stderr)
        return 1
    return 0


def _publish(
    spark: SparkSession, args: argparse.Namespace, settings: RunSettings
) -> None:
    if args.share:
        inputs = folders.load_inputs_from_folders(
            spark, args.share, args.submissions_folder, args.output
        )
    else:
        inputs = Inputs(spark, args.data)
    settings, usage_headers = settings.dated(), None
    if args.share or args.from_workbooks:
        zone = LandingZone(spark, f"{args.output}/landing")
        inputs, feeds = zone.load_for_run(
            inputs, settings, build_utility_filter(inputs, args.utility)
        )
        usage_headers = (
            materialize_small_table(further_usage_headers(feeds.files))
            if args.all_columns
            else None
        )
    elif args.all_columns:
        raise InputError(
            "--all-columns needs the workbooks: use --share or --from-workbooks"
        )
    archive = ReportArchive(spark, args.output)
    options = SheetOptions(usage_headers, args.real_dates)
    publish_log = Publication(
        inputs, settings, archive, args.utility, args.formats, options
    ).publish()
    counts = (
        publish_log.groupBy("utility")
        .pivot("decision", [PUBLISH, EXISTS, NO_DATA])
        .count()
    )
    counts.fillna(0).sort("utility").show(MAX_SMALL_TABLE_ROWS)


def _query(
    spark: SparkSession, args: argparse.Namespace, settings: RunSettings
) -> None:
    query = QUERIES[args.name]
    cli_options = {
        "output_root": args.output,
        "utility": args.utility,
        "store": args.store,
    }
    options = _filter_kwargs(
        query, settings=settings, date_forms=args.date_forms or None, **cli_options
    )
    result = query(spark, args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def _snapshot(spark: SparkSession, args: argparse.Namespace, _: RunSettings) -> None:
    rows, rejected = load_snapshots(
        _load_inputs(spark, args, folders.with_snapshot_folders)
    )
    Table(spark, f"{args.output}/snapshot_rows").replace(
        rows.where("file_ok").drop("file_ok")
    )
    Table(spark, f"{args.output}/rejected_snapshots").replace(rejected).show(
        MAX_SMALL_TABLE_ROWS, truncate=False
    )


def _watch(
    spark: SparkSession, args: argparse.Namespace, settings: RunSettings
) -> None:
    job_cls = STREAM_JOBS[args.name]
    if not _filter_kwargs(job_cls, settings=settings):
        _build_stream_job(spark, args, job_cls).start(
            None if args.once else args.every
        ).awaitTermination()
        return
    # Jobs that depend on submissions are restarted on each interval to pick up changes to them.
    while True:
        with temporary_staging(spark):
            _build_stream_job(
                spark, args, job_cls, settings=settings
            ).start().awaitTermination()
        if args.once:
            return
        time.sleep(pd.Timedelta(args.every).total_seconds())


def _build_stream_job(
    spark: SparkSession,
    args: argparse.Namespace,
    job_cls: type[StreamJob],
    **options: object,
) -> StreamJob:
    inputs = _load_inputs(spark, args, folders.with_watched_feeds)
    if args.share and job_cls is ReportPublishing:
        inputs = folders.with_submissions_and_reports(
            inputs, args.share, args.submissions_folder, args.output
        )
    elif args.share:
        # With --share, the other jobs stream the rows that the landing job writes under the same output root.
        inputs = LandingZone(
            spark, f"{args.output}/{WorkbookLanding.name}"
        ).with_feed_streams(inputs)
        if issubclass(job_cls, RosterJob):
            workbooks = folders.read_files(spark, args.share, [args.submissions_folder])
            zone = LandingZone(spark, f"{args.output}/{job_cls.name}")
            inputs = zone.with_submissions(inputs.replacing(master_workbooks=workbooks))
    return job_cls(inputs, args.output, **options)


def _load_inputs(
    spark: SparkSession,
    args: argparse.Namespace,
    add_folders: Callable[[Inputs, str], Inputs],
) -> Inputs:
    if args.data:
        return Inputs(spark, args.data)
    return add_folders(folders.read_configuration(spark, args.share), args.share)


def _filter_kwargs(func: Callable, **kwargs: object) -> dict[str, object]:
    parameters = inspect.signature(func).parameters
    return {
        name: value
        for name, value in kwargs.items()
        if name in parameters and value is not None
    }


def _parse_days(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError("expected a number of days, zero or more")
    return int(text)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--lookback",
        type=_parse_days,
        default=60,
        help="days before the latest submission (60)",
    )
    common.add_argument(
        "--run-date", type=date.fromisoformat, help="YYYY-MM-DD (follow the clock)"
    )
    common.add_argument(
        "--date-forms",
        nargs="+",
        default=[],
        help="further spellings of billing dates (M/d/yy)",
    )
    common.add_argument("--master", help="Spark master; leave out under spark-submit")
    common.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )

    job = argparse.ArgumentParser(add_help=False, parents=[common])
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of Parquet input tables")
    source.add_argument(
        "--share",
        help="root of real folders, with utility_profiles.csv and feed_patterns.csv",
    )
    job.add_argument(
        "--submissions-folder",
        default="desk",
        help="with --share: the submission workbooks (desk)",
    )
    job.add_argument(
        "--output", required=True, help="root of everything that the job stores"
    )

    parser = argparse.ArgumentParser(prog="meterloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    publish = commands.add_parser(
        "publish", parents=[job], help="publish the reports that are due"
    )
    publish.add_argument(
        "--from-workbooks",
        action="store_true",
        help="with --data: start from the file tables",
    )
    publish.add_argument("--utility", help="run only this utility")
    publish.add_argument(
        "--formats",
        nargs="+",
        choices=[WORKBOOKS_FORMAT, TABLES_FORMAT],
        default=[WORKBOOKS_FORMAT],
    )
    publish.add_argument(
        "--all-columns",
        action="store_true",
        help="show every usage column that a utility sent",
    )
    publish.add_argument(
        "--real-dates",
        action="store_true",
        help="write month-ends as dates instead of text",
    )
    publish.set_defaults(run=_publish)

    query = commands.add_parser("query", parents=[common], help="run one query")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", required=True, help="folder of Parquet input tables")
    query.add_argument("--output", help="root of the tables that the query stores")
    query.add_argument("--utility", help="the utility, for queries that take one")
    query.add_argument(
        "--store", help="root of a usage store, for queries that can start from one"
    )
    query.add_argument("--save", help="write the result to this new Parquet folder")
    query.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to show if the result is not saved (20)",
    )
    query.set_defaults(run=_query)

    snapshot = commands.add_parser(
        "snapshot",
        parents=[job],
        help="load the newest snapshots, and show rejected ones",
    )
    snapshot.set_defaults(run=_snapshot)

    watch = commands.add_parser(
        "watch", parents=[job], help="keep a streaming job running"
    )
    watch.add_argument("name", choices=STREAM_JOBS)
    watch.add_argument(
        "--once",
        action="store_true",
        help="process what has arrived since the last time, then stop",
    )
    watch.add_argument(
        "--every",
        default="5 minutes",
        help="how often to look for new files (5 minutes)",
    )
    watch.set_defaults(run=_watch)
    return parser

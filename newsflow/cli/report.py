"""Reporting and archiving commands for landing records."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.cli.options import (
    ARCHIVE_OPTION,
    LANDING_OPTION,
    REPORT_DATE_OPTION,
    REPORTS_OPTION,
    command,
    option,
    required_option,
)
from newsflow.functions.times import local_now
from newsflow.jobs.archive import Landing, archive_all, compact_finished_days
from newsflow.jobs.nightly import NightlyRun
from newsflow.jobs.report import save_all_reports, save_daily_report
from newsflow.operators.landing import union_archive_and_landing, parse_landing_files
from newsflow.schemas import LANDING_FILES
from newsflow.sources import layouts
from newsflow.sources.dataset import read_rows
from newsflow.sources.landing_folder import LandingFolder, read_landing_folder

LANDING_READ_FORMAT_OPTION = option(
    "--landing-form",
    "what --landing is: a landing table (default), a folder of one-article JSON files, or Parquet rows of such files",
    choices=("table", "json", "parquet"),
    default="table",
)
LANDING_OPEN_FORMAT_OPTION = option(
    "--landing-form",
    "what --landing is: a landing table (default), or a folder of JSON files; those are retired in ARCHIVE/_retired",
    choices=("table", "json"),
    default="table",
)


@command(
    "report",
    REPORT_DATE_OPTION,
    LANDING_OPTION,
    LANDING_READ_FORMAT_OPTION,
    REPORTS_OPTION,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Save and show the previous day's ten most frequent keywords."""
    reports = layouts.REPORTS.at(spark, args.reports)
    if save_daily_report(
        read_landing(spark, args.landing, args.landing_form), args.date, reports
    ):
        reports.read().filter(F.col("report_date") == args.date).orderBy("rank").show(
            truncate=False
        )


@command(
    "backfill",
    LANDING_OPTION,
    LANDING_READ_FORMAT_OPTION,
    ARCHIVE_OPTION,
    REPORTS_OPTION,
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all daily reports, including late-arriving articles."""
    archived = read_rows(spark, args.archive, layouts.ARCHIVE.schema)
    is_parquet = args.landing_form == "parquet"
    landing_records = (
        read_landing(spark, args.landing, "parquet")
        if is_parquet
        else open_landing(spark, args).read()
    )
    save_all_reports(
        union_archive_and_landing(archived, landing_records),
        layouts.REPORTS.at(spark, args.reports),
    )


@command("archive", LANDING_OPTION, LANDING_OPEN_FORMAT_OPTION, ARCHIVE_OPTION)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Move all landing records to the archive."""
    archive_all(
        open_landing(spark, args), layouts.ARCHIVE.at(spark, args.archive), local_now()
    )


@command(
    "archive-by-day",
    REPORT_DATE_OPTION,
    LANDING_OPTION,
    LANDING_OPEN_FORMAT_OPTION,
    ARCHIVE_OPTION,
    required_option("--compacted", "the typed archive"),
)
def archive_by_day(spark: SparkSession, args: Namespace) -> None:
    """Compact the archive and landing records for completed days into a typed table partitioned by day."""
    landing = open_landing(spark, args)
    compacted_table = layouts.COMPACT_ARCHIVE.at(spark, args.compacted)
    archived = read_rows(spark, args.archive, layouts.ARCHIVE.schema)
    compact_finished_days(landing, archived, compacted_table, args.date)


@command(
    "nightly",
    *(
        REPORT_DATE_OPTION,
        LANDING_OPTION,
        LANDING_OPEN_FORMAT_OPTION,
        ARCHIVE_OPTION,
        REPORTS_OPTION,
    ),
    option("--store", "the article store, to reconcile the index with"),
    option("--index", "the search index"),
    option(
        "--retry-delay",
        "seconds before a failed step is retried (default: %(default)s)",
        type=float,
        default=300,
    ),
)
def nightly(spark: SparkSession, args: Namespace) -> None:
    """Run the report, archive, notify and reconcile steps. Schedule for 01:00 Seoul time."""
    if bool(args.store) != bool(args.index):
        raise SystemExit("Give both --store and --index, or neither.")
    nightly_run = NightlyRun(
        args.date,
        landing=open_landing(spark, args),
        archive=layouts.ARCHIVE.at(spark, args.archive),
        reports=layouts.REPORTS.at(spark, args.reports),
        store=args.store and layouts.STORE.at(spark, args.store).existing(),
        index=args.index and layouts.INDEX.at(spark, args.index),
        deleted=args.index
        and layouts.DELETED_DOCUMENTS.at(spark, f"{args.index}/_deleted"),
        runs=layouts.NIGHTLY_RUNS.at(spark, f"{args.reports}/_runs/{args.date}"),
        retry_delay=timedelta(seconds=args.retry_delay),
    )
    nightly_run.run().show(truncate=False)


COMMANDS = (report, backfill, archive, archive_by_day, nightly)


def open_landing(spark: SparkSession, args: Namespace) -> Landing:
    if args.landing_form == "json":
        return LandingFolder(
            args.landing, layouts.RETIRED_FILES.at(spark, f"{args.archive}/_retired")
        )
    return layouts.LANDING.at(spark, args.landing).existing()


def read_landing(spark: SparkSession, path: str, source_format: str) -> DataFrame:
    if source_format == "table":
        return layouts.LANDING.at(spark, path).existing().read()
    return parse_landing_files(
        read_landing_folder(spark, path)
        if source_format == "json"
        else read_rows(spark, path, LANDING_FILES)
    )

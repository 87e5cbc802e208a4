"""Queries for the landing folder, keyword reports and the archive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.times import local_now
from newsflow.jobs.archive import archive_all, compact_finished_days
from newsflow.jobs.flow import collect_and_report
from newsflow.jobs.ingest import Sinks
from newsflow.jobs.nightly import NightlyRun
from newsflow.jobs.report import (
    merge_keyword_totals,
    save_all_reports,
    save_daily_report,
)
from newsflow.models.offline import OfflineModels
from newsflow.operators.landing import (
    union_archive_and_landing,
    find_unreported_records,
    with_day,
    with_parsed_fields,
)
from newsflow.operators.reports import count_keywords
from newsflow.queries.extract import read_polls, make_recorded_fetcher
from newsflow.queries.workspace import (
    REPORT_DATE,
    STORED_EMBEDDING_SIZE,
    Workspace,
    read_landing_records,
)
from newsflow.sources import layouts
from newsflow.sources.dataset import read_table

_REPORT_COLUMNS = ("report_date", "data_date", "rank", "keyword", "count")


def daily_keyword_report(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Save and return the top ten keywords for the day before ``report_date``, from the landing table or ``folder``."""
    reports = Workspace(spark, data_dir).table(layouts.REPORTS)
    save_daily_report(
        read_landing_records(spark, data_dir, folder), report_date, reports
    )
    return reports.read().select(*_REPORT_COLUMNS).orderBy("rank")


def landing_scan(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse the landing table or ``folder`` into typed records. ``readable`` is false for malformed files."""
    return with_parsed_fields(read_landing_records(spark, data_dir, folder)).select(
        "file_name",
        F.col("unreadable_text").isNull().alias("readable"),
        *("title", "writer", "write_date", "category", "content", "link", "keywords"),
        F.array_size("embedding").alias("embedding_size"),
    )


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every keyword in the landing folder, without the report's top-ten limit."""
    return count_keywords(read_landing_records(spark, data_dir))


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all daily reports from the archive and landing folder to include late-arriving articles."""
    reports = Workspace(spark, data_dir).table(layouts.REPORTS)
    records = union_archive_and_landing(
        read_table(spark, data_dir, "archive_records"),
        read_landing_records(spark, data_dir),
    )
    save_all_reports(records, reports)
    return reports.read().select(*_REPORT_COLUMNS)


def keyword_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily keyword totals from the archive, merge in new landing files and return each total with its action."""
    workspace = Workspace(spark, data_dir)
    totals = workspace.table(layouts.KEYWORD_TOTALS)
    counted_files = workspace.table(layouts.COUNTED_FILES)
    merge_keyword_totals(
        with_day(read_table(spark, data_dir, "archive_records")), totals, counted_files
    )
    deltas = merge_keyword_totals(
        read_landing_records(spark, data_dir), totals, counted_files
    ).withColumnRenamed("count", "added")
    merged = totals.read().join(deltas, ["day", "keyword"], "left").fillna(0, ["added"])
    action = F.when(F.col("added") == 0, "unchanged").when(
        F.col("added") == F.col("count"), "inserted"
    )
    return merged.select(
        "day", "keyword", "count", "added", action.otherwise("updated").alias("action")
    )


def report_missed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived articles that no nightly report counted: undated, late-arriving or archived too early."""
    return find_unreported_records(read_table(spark, data_dir, "archive_records"))


def archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landing files and return the contents of both folders. Files with colliding names stay in landing."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.copy_landing()
    archive = workspace.copy_archive()
    moved_files = archive_all(landing, archive, local_now()).select(
        "file_name", F.lit(True).alias("moved")
    )
    archived = (
        archive.read()
        .join(moved_files, "file_name", "left")
        .withColumn("folder", F.lit("archive"))
    )
    files = archived.unionByName(
        landing.read().withColumn("folder", F.lit("landing")), allowMissingColumns=True
    )
    return files.fillna(False, ["moved"]).select(
        "folder", "file_name", "moved", "landed_at", "link", "write_date"
    )


def archive_compact_by_day(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compact the archive and completed days' landing files into a typed table by day and return its rows."""
    workspace = Workspace(spark, data_dir)
    compacted = workspace.table(layouts.COMPACT_ARCHIVE)
    compact_finished_days(
        workspace.copy_landing(),
        read_table(spark, data_dir, "archive_records"),
        compacted,
        report_date,
    )
    keyword_count = F.array_size("keywords").alias("keyword_items")
    return compacted.read().select(
        "file_name", "day", "origin", "write_date", "link", keyword_count
    )


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    retry_delay: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """Run the report, archive, notify and reconcile steps in order, with one retry each, and return their counts."""
    workspace = Workspace(spark, data_dir)
    return NightlyRun(
        report_date,
        landing=workspace.copy_landing(),
        archive=workspace.copy_archive(),
        reports=workspace.table(layouts.REPORTS),
        store=workspace.copy_store(),
        index=workspace.copy_index(),
        deleted=workspace.table(layouts.DELETED_DOCUMENTS),
        runs=workspace.table(layouts.NIGHTLY_RUNS),
        retry_delay=retry_delay,
    ).run()


def feed_to_report(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Run the pipeline end to end with offline models: feeds and pages, messages, landing records, daily reports."""
    workspace = Workspace(spark, data_dir)
    outbox, quarantine, reports = map(
        workspace.table, (layouts.OUTBOX, layouts.QUARANTINE, layouts.REPORTS)
    )
    journal = workspace.table(layouts.JOURNAL)
    landing = workspace.table(layouts.LANDING)
    sinks = Sinks(
        journal, landing=landing, embedding_size=embedding_size, landing_key="link"
    )
    polls = read_polls(spark, data_dir)
    fetcher = make_recorded_fetcher(spark, data_dir)
    collect_and_report(
        polls,
        fetcher,
        OfflineModels(embedding_size=embedding_size),
        outbox,
        quarantine,
        sinks,
        reports,
    )
    return reports.read().drop("report_date")

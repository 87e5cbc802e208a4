"""Landing records: articles stored as eight string fields, with a file name derived from the date and title."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.json_text import (
    parse_embedding,
    parse_keywords,
    parse_json_strict,
)
from newsflow.functions.names import landing_file_name
from newsflow.functions.times import format_iso_time, parse_iso_time
from newsflow.plans.joins import first_seq_per_new_key
from newsflow.plans.staging import with_column_evaluated_once
from newsflow.schemas import RECORD

# The daily report runs at 01:00 on the following day.
REPORT_DELAY = timedelta(days=1, hours=1)


def with_file_name(articles: DataFrame) -> DataFrame:
    """Add each article's landing ``file_name``."""
    return articles.withColumn(
        "file_name", landing_file_name(F.col("title"), F.col("write_date"))
    )


def find_new_records(
    articles: DataFrame, landing: DataFrame, key: str = "file_name"
) -> DataFrame:
    """Return the first ``seq`` for each ``key`` (``'file_name'`` or ``'link'``) that is not yet in ``landing``."""
    return first_seq_per_new_key(
        articles.withColumnRenamed("url", "link"), landing, key
    )


def to_records(articles: DataFrame) -> DataFrame:
    """Convert enriched articles with a ``file_name`` to landing records.

    ``landed_at`` is taken from ``loaded_at`` because the producer's clock may lag.
    """
    return articles.select(
        "file_name",
        F.col("loaded_at").alias("landed_at"),
        "seq",
        "title",
        "writer",
        format_iso_time(F.col("write_date")).alias("write_date"),
        "category",
        "content",
        F.col("url").alias("link"),
        F.to_json("keywords").alias("keywords"),
        F.to_json("embedding").alias("embedding"),
        F.lit(None).cast("string").alias("unreadable_text"),
        F.col("write_date").cast("date").alias("day"),
    )


def parse_landing_files(files: DataFrame) -> DataFrame:
    """Parse ``(file_name, landed_at, body)`` rows into landing records.

    If a file is not a single JSON object, all eight fields are null and its raw text is kept in ``unreadable_text``.
    """
    parsed = with_column_evaluated_once(
        files, "record", parse_json_strict(F.col("body"), f"struct<{RECORD}>")
    )
    return with_day(
        parsed.select(
            "file_name",
            "landed_at",
            F.lit(None).cast("bigint").alias("seq"),
            "record.*",
            F.when(F.col("record").isNull(), F.col("body")).alias("unreadable_text"),
        )
    )


def with_day(records: DataFrame) -> DataFrame:
    """Add ``day``: the date part of ``write_date``, or null if it cannot be parsed."""
    return with_column_evaluated_once(
        records, "day", parse_iso_time(F.col("write_date")).cast("date")
    )


def with_parsed_fields(records: DataFrame) -> DataFrame:
    """Parse ``write_date``, ``keywords`` and ``embedding``. Malformed values become null."""
    return records.withColumns(
        {
            "write_date": parse_iso_time(F.col("write_date")),
            "keywords": parse_keywords(F.col("keywords")),
            "embedding": parse_embedding(F.col("embedding")),
        }
    )


def union_archive_and_landing(archive: DataFrame, landing: DataFrame) -> DataFrame:
    """Return one record per file, with its ``day``. The archive takes precedence if a file name is in both folders."""
    unarchived = landing.join(archive.select("file_name"), "file_name", "left_anti")
    return with_day(archive).unionByName(unarchived, allowMissingColumns=True)


def find_name_collisions(articles: DataFrame) -> DataFrame:
    """Return the file names shared by articles with different URLs, and the URL that is kept for each."""
    per_link = (
        with_file_name(articles)
        .groupBy("file_name", "url")
        .agg(F.count("*").alias("n"), F.min("seq").alias("seq"))
    )
    per_name = per_link.groupBy("file_name").agg(
        F.sum("n").alias("messages"),
        F.count("*").alias("links"),
        F.min("seq").alias("first_seq"),
        F.min_by("url", "seq").alias("kept_link"),
    )
    return per_name.filter(F.col("links") > 1)


def find_unreported_records(archive: DataFrame) -> DataFrame:
    """Return archived records that were not in the landing folder when their daily report ran, with the reason."""
    report_time = F.col("day").cast("timestamp_ntz") + REPORT_DELAY
    reason = (
        F.when(F.col("day").isNull(), "undated")
        .when(F.col("landed_at") >= report_time, "landed_late")
        .when(F.col("archived_at") < report_time, "archived_early")
    )
    classified = with_day(archive).select(
        "file_name", "link", F.col("day").alias("data_date"), reason.alias("reason")
    )
    return classified.filter(F.col("reason").isNotNull())

"""Schemas, file formats and partitioning of the jobs' output tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from newsflow import schemas
from newsflow.sources.table import Table


@dataclass(frozen=True)
class TableLayout:
    """A table definition. ``at`` opens a table with this layout; the table need not exist yet."""

    name: str
    schema: str
    file_format: str = "parquet"
    partition_by: str | None = None

    def at(self, spark: SparkSession, path: str) -> Table:
        return Table(spark, str(path), self.schema, self.file_format, self.partition_by)


POLLS = TableLayout("polls", f"{schemas.FEED_POLLS}, http_status int")
RESPONSES = TableLayout("responses", schemas.PAGE_RESPONSES)

# Published messages. The link column is also used to deduplicate incoming links.
OUTBOX = TableLayout("outbox", f"{schemas.TOPIC_MESSAGES}, link string, poll_id bigint")
RAW_ARTICLES = TableLayout(
    "raw_articles",
    ", ".join(f"{name} string" for name in (*schemas.MESSAGE_FIELDS, "file_name"))
    + ", fetch_day date",
    "json",
    "fetch_day",
)
QUARANTINE = TableLayout(
    "quarantine",
    "seq bigint, reason string, bad_field string, payload string, deliveries bigint",
)
REPLIES = TableLayout("replies", f"{schemas.MODEL_REPLIES}, errors array<string>")
# Hosted model responses keyed by input digest, and the mapping from each message to its digest.
MODEL_ANSWERS = TableLayout("model_answers", schemas.MODEL_ANSWERS)
MODEL_INPUTS = TableLayout(
    "model_inputs", "seq bigint, digest string, input_tokens int"
)

# Every loaded message and its outcome. The three sinks are written from this table.
JOURNAL = TableLayout(
    "journal",
    f"seq bigint, loaded_at timestamp_ntz, {schemas.ARTICLE_STORE}, "
    "store_status string, reject_reason string, file_name string, landed boolean, finished_as string",
)
CHECKED_ARTICLES = TableLayout(
    "checked_articles",
    f"seq bigint, {schemas.ARTICLE}, reject_reason string, verdict string",
    partition_by="verdict",
)
STORE = TableLayout("store", schemas.ARTICLE_STORE)
INDEX = TableLayout("index", schemas.SEARCH_INDEX)
DELETED_DOCUMENTS = TableLayout("deleted_documents", "index_id string, id bigint")
SHADOWED_ARTICLES = TableLayout("shadowed_articles", schemas.ARTICLE_STORE)
EXPORTS = TableLayout(
    "exports",
    "export_no bigint, action string, index_id string, id bigint, fingerprint bigint",
)
ENGINE_ACTIONS = TableLayout(
    "engine_actions", f"delivery bigint, action string, {schemas.SEARCH_INDEX}"
)
PURGED = TableLayout("purged", "sink string, item string, url string, data_date date")

# One JSON line per landing file name. If a file is not a JSON object, its raw text is stored in unreadable_text.
LANDING = TableLayout(
    "landing",
    f"file_name string, landed_at timestamp_ntz, seq bigint, {schemas.RECORD}, unreadable_text string, day date",
    "json",
    "day",
)
RETIRED_FILES = TableLayout("retired_files", "file_name string")
ARCHIVE = TableLayout("archive", f"{schemas.ARCHIVE_RECORDS}, unreadable_text string")
COMPACT_ARCHIVE = TableLayout(
    "compact_archive",
    "file_name string, landed_at timestamp_ntz, origin string, title string, writer string, write_date timestamp_ntz, "
    "category string, content string, link string, keywords array<string>, embedding array<float>, day date",
    partition_by="day",
)
UNRESTORABLE = TableLayout(
    "unrestorable", f"{schemas.ARCHIVE_RECORDS}, reject_reason string"
)

REPORTS = TableLayout(
    "reports",
    "data_date date, rank int, keyword string, count bigint, report_date date",
    partition_by="report_date",
)
KEYWORD_TOTALS = TableLayout(
    "keyword_totals",
    "day date, keyword string, count bigint, month date",
    partition_by="month",
)
COUNTED_FILES = TableLayout(
    "counted_files", "file_name string, day date, keywords string"
)
NIGHTLY_RUNS = TableLayout(
    "nightly_runs", "report_date date, step string, item string, n bigint"
)
KEYWORD_SKETCHES = TableLayout(
    "keyword_sketches", "day date, category string, articles bigint, sketch binary"
)

LINK_DEDUP_STATE = TableLayout(
    "remembered_links", "link string, polled_at timestamp_ntz"
)
DEDUPLICATED_FEED_ITEMS = TableLayout(
    "fresh_sightings",
    "poll_id bigint, item_no int, link string, polled_at timestamp_ntz, title string",
)
FEED_STATE = TableLayout(
    "feed_state",
    "feed_url string, polled_at timestamp_ntz, poll_id bigint, bad_polls bigint",
)
OUTAGES = TableLayout(
    "outages",
    "feed_url string, last_good_at timestamp_ntz, resumed_at timestamp_ntz, bad_polls bigint",
)
HOURLY_COUNTS = TableLayout(
    "hourly_counts",
    "hour_start timestamp_ntz, deliveries bigint, messages bigint, invalid bigint, no_author bigint, "
    "no_content bigint, bad_date bigint",
)
PREDICTIONS = TableLayout("predictions", "seq bigint, predicted string")

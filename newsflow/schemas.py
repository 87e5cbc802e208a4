"""Explicit schemas as Spark DDL strings. The library never infers a schema from data."""

REQUIRED_MESSAGE_FIELDS = ("title", "link", "summary", "published")
MESSAGE_FIELDS = (*REQUIRED_MESSAGE_FIELDS, "author", "content")
RECORD_FIELDS = (
    "title",
    "writer",
    "write_date",
    "category",
    "content",
    "link",
    "keywords",
    "embedding",
)
ARTICLE_FIELDS = (
    "title",
    "writer",
    "write_date",
    "category",
    "content",
    "url",
    "keywords",
    "embedding",
)

# Landing record for one article. The date, keywords and embedding are stored as strings.
RECORD = ", ".join(f"{name} string" for name in RECORD_FIELDS)

FEED_POLLS = "poll_id bigint, feed_url string, polled_at timestamp_ntz, feed_xml string"
PAGE_RESPONSES = "fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"
TOPIC_MESSAGES = "seq bigint, sent_at timestamp_ntz, payload string"
MODEL_REPLIES = "seq bigint, replied_at timestamp_ntz, category_reply string, keyword_reply string, embedding array<float>"
MODEL_ANSWERS = "digest string, task string, replied_at timestamp_ntz, reply string, embedding array<float>, error string"
ARTICLE = (
    "title string, writer string, write_date timestamp_ntz, category string, content string, url string, "
    "keywords array<string>, embedding array<float>"
)
ARTICLE_STORE = f"id bigint, {ARTICLE}"
DOCUMENT = ARTICLE.replace("write_date timestamp_ntz", "write_date string")
SEARCH_INDEX = f"index_id string, id bigint, doc struct<{DOCUMENT}>"
LANDING_FILES = "file_name string, landed_at timestamp_ntz, body string"
ARCHIVE_RECORDS = (
    f"file_name string, landed_at timestamp_ntz, archived_at timestamp_ntz, {RECORD}"
)
CATEGORY_TERMS = "term string, category string, weight int"
TOKEN_RANKS = "token_rank bigint, token_bytes binary"

DATASET_TABLES = {
    "feed_polls": FEED_POLLS,
    "page_responses": PAGE_RESPONSES,
    "topic_messages": TOPIC_MESSAGES,
    "model_replies": MODEL_REPLIES,
    "article_store": ARTICLE_STORE,
    "search_index": SEARCH_INDEX,
    "landing_files": LANDING_FILES,
    "archive_records": ARCHIVE_RECORDS,
    "category_terms": CATEGORY_TERMS,
    "token_ranks": TOKEN_RANKS,
}

"""Topic messages: validation, the error placeholder and defaults. Each step also supports streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.json_text import to_json_object
from newsflow.functions.text import default_if_empty
from newsflow.functions.times import parse_iso_time
from newsflow.plans.staging import with_column_evaluated_once
from newsflow.rules import PLACEHOLDER_SUMMARY, PLACEHOLDER_TITLE, UNKNOWN_WRITER
from newsflow.schemas import MESSAGE_FIELDS, REQUIRED_MESSAGE_FIELDS

_PLACEHOLDER = dict.fromkeys(MESSAGE_FIELDS, "") | {
    "title": PLACEHOLDER_TITLE,
    "summary": PLACEHOLDER_SUMMARY,
}


def encode(articles: DataFrame) -> DataFrame:
    """Add the ``payload``: a JSON object with all six message fields."""
    return articles.withColumn("payload", to_json_object(*MESSAGE_FIELDS))


def deserialize_messages(messages: DataFrame) -> DataFrame:
    """Expand ``payload`` into the six message fields without validation. This is the inverse of ``encode``."""
    fields = F.from_json(
        "payload", ", ".join(f"{name} string" for name in MESSAGE_FIELDS)
    )
    return (
        messages.withColumn("payload", fields).select("*", "payload.*").drop("payload")
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``seq``. Rows with the same ``seq`` are identical, so it does not matter which is kept."""
    return messages.dropDuplicates(["seq"])


def decode(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``is_valid`` and the six message fields. Invalid messages get placeholder values."""
    is_valid = F.col("fault").isNull()
    fields = (
        F.when(is_valid, F.variant_get("json", f"$.{name}", "string"))
        .otherwise(placeholder)
        .alias(name)
        for name, placeholder in _PLACEHOLDER.items()
    )
    passthrough_columns = (name for name in messages.columns if name != "payload")
    return _parse(messages).select(
        *passthrough_columns, is_valid.alias("is_valid"), *fields
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return one row per invalid message, with its ``reason``, first ``bad_field`` and delivery count."""
    invalid = (
        _parse(messages)
        .filter(F.col("fault").isNotNull())
        .select("seq", "fault.*", "payload")
    )
    return invalid.groupBy(*invalid.columns).agg(F.count("*").alias("deliveries"))


def fill_defaults(decoded: DataFrame) -> DataFrame:
    """Fill in defaults for the writer, content and date. An unparseable date falls back to ``sent_at``."""
    with_published_at = decoded.withColumn(
        "published_at", parse_iso_time(F.col("published"))
    )
    return with_published_at.select(
        "seq",
        "sent_at",
        "is_valid",
        "title",
        F.col("link").alias("url"),
        default_if_empty(F.col("author"), F.lit(UNKNOWN_WRITER)).alias("writer"),
        default_if_empty(F.col("content"), F.col("summary")).alias("content"),
        F.coalesce("published_at", "sent_at").alias("write_date"),
        F.col("published_at").isNull().alias("date_defaulted"),
    )


def to_articles(messages: DataFrame) -> DataFrame:
    """Return one article per ``seq``, with defaults filled. Decodes first so only the needed fields are shuffled."""
    return deduplicate_messages(
        fill_defaults(decode(messages.select("seq", "sent_at", "payload")))
    )


def _parse(messages: DataFrame) -> DataFrame:
    # VARIANT preserves each value's JSON type; from_json would coerce the number 1 to the title "1".
    parsed = with_column_evaluated_once(messages, "json", F.try_parse_json("payload"))
    return with_column_evaluated_once(parsed, "fault", _validation_error(F.col("json")))


def _validation_error(json: Column) -> Column:
    def make_error(reason: str, field: str | None = None) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            F.lit(field).cast("string").alias("bad_field"),
        )

    error = F.when(json.isNull(), make_error("not_json")).when(
        ~F.col("payload").rlike(r"\A\s*\{"), make_error("not_object")
    )
    for name in MESSAGE_FIELDS:
        value = F.variant_get(json, f"$.{name}", "variant")
        if name in REQUIRED_MESSAGE_FIELDS:
            error = error.when(
                value.isNull() | F.is_variant_null(value), make_error("missing", name)
            )
        error = error.when(
            ~F.schema_of_variant(value).isin("STRING", "VOID"),
            make_error("wrong_type", name),
        )
    return error

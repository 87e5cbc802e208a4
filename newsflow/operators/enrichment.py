"""Parse a hosted model's raw replies into a category, keywords and an embedding."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.replies import parse_reply_keywords, parse_reply_label
from newsflow.functions.vectors import is_valid_vector
from newsflow.rules import EMBEDDING_SIZE, KEYWORDS_PER_ARTICLE, UNCLASSIFIED

# Takes articles with ``seq`` and ``content``, and adds ``category``, ``keywords`` and ``embedding``.
Enricher = Callable[[DataFrame], DataFrame]

_REPLY_COLUMNS = {
    "category": "category_reply",
    "keywords": "keyword_reply",
    "embedding": "embedding",
}


@dataclass(frozen=True)
class RecordedReplies:
    """Enriches articles from a table of model replies. A missing row counts as three failed calls.

    Set ``small_batches`` when streaming, so that each micro-batch reads only the replies in its ``seq`` range.
    """

    replies: DataFrame
    trim_keywords: bool = False
    small_batches: bool = False

    def __call__(self, articles: DataFrame) -> DataFrame:
        replies = self.replies.select("seq", *_REPLY_COLUMNS.values())
        if self.small_batches:
            replies = replies.filter(
                F.col("seq").between(*articles.agg(F.min("seq"), F.max("seq")).first())
            )
        return parse_replies(articles.join(replies, "seq", "left"), self.trim_keywords)


def parse_replies(df: DataFrame, trim_keywords: bool = False) -> DataFrame:
    """Parse the three replies. Each failed call falls back to its own default and is counted in ``failed_calls``."""
    return df.withColumns(
        {
            "category": F.coalesce(
                parse_reply_label(F.col("category_reply")), F.lit(UNCLASSIFIED)
            ),
            "keywords": F.coalesce(
                parse_reply_keywords(F.col("keyword_reply"), trim_keywords), F.array()
            ),
            "embedding": F.coalesce("embedding", F.array()),
            "failed_calls": sum(
                F.col(reply).isNull().cast("int") for reply in _REPLY_COLUMNS.values()
            ),
        }
    ).drop("category_reply", "keyword_reply")


def summarize_call_health(
    replies: DataFrame, embedding_size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Count the calls, ``failed`` calls and malformed replies (``off_format``) per day and task."""
    keywords = parse_reply_keywords(F.col("keyword_reply"), trim=True)
    is_malformed = {
        "category": parse_reply_label(F.col("category_reply")).isNull(),
        "keywords": (F.size(keywords) != KEYWORDS_PER_ARTICLE)
        | F.array_contains(keywords, ""),
        "embedding": ~is_valid_vector(F.col("embedding"), embedding_size),
    }
    task_stats = (
        F.struct(
            F.lit(task).alias("task"),
            F.count("*").alias("calls"),
            F.count_if(F.col(reply).isNull()).alias("failed"),
            F.count_if(F.col(reply).isNotNull() & is_malformed[task]).alias(
                "off_format"
            ),
        )
        for task, reply in _REPLY_COLUMNS.items()
    )
    daily = replies.groupBy(F.col("replied_at").cast("date").alias("day")).agg(
        F.array(*task_stats).alias("tasks")
    )
    return daily.select("day", F.inline("tasks"))

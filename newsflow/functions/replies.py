"""Parse free-text chat model replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsflow.functions.text import strip
from newsflow.rules import CATEGORIES, CATEGORY_REPLY_PREFIX


def validate_label(text: Column) -> Column:
    """Return ``text`` if it exactly matches a known category, otherwise null."""
    return F.when(text.isin(*CATEGORIES), text)


def parse_reply_label(reply: Column) -> Column:
    """Extract a reply's category by stripping its prefix, quotes and surrounding whitespace; return null if unknown."""
    raw_label = F.coalesce(F.get(F.split(reply, CATEGORY_REPLY_PREFIX, 3), 1), reply)
    return validate_label(strip(F.translate(raw_label, "\"'", "")))


def parse_reply_keywords(reply: Column, trim: bool = False) -> Column:
    """Strip a reply and split it on commas. Whitespace around each keyword is preserved unless ``trim`` is set."""
    keywords = F.split(strip(reply), ",", -1)
    return F.transform(keywords, strip) if trim else keywords

"""Extract article text from HTML. Regex matching runs in the JVM; only the matched text is sent to Python."""

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from newsflow.rules import BODY_CLASS

_REST_OF_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_OTHER_ATTRIBUTE = (
    r"""(?!(?i:class)\s*=)[^\s>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+\s*+"""
)
_RAW_TEXT = "|".join(
    rf"(?i:{name}(?=[\s/>]){_REST_OF_TAG}.*?(?:</{name}\s*>|\z))"
    for name in ("script", "style")
)
# Matches an entire comment, script, style, tag or declaration, so its contents are not parsed as markup.
_MARKUP = rf"<(?s:!--.*?(?:-->|\z)|{_RAW_TEXT}|/?[A-Za-z]{_REST_OF_TAG}|[!?][^>]*+>)"
# Decodes to an empty string. Replacing tags with it prevents the surrounding text from merging into an HTML entity.
_EMPTY_ENTITY = "&#1;"


def extract_body_paragraphs(page: Column, css_class: str = BODY_CLASS) -> Column:
    """Extract ``p`` elements whose class is exactly ``css_class``, stripping inner tags and leaving entities encoded.

    The page is scanned left to right, one markup token at a time, with each match anchored to the end of the last.
    As in a browser, an unclosed paragraph ends where the next one starts.
    """
    class_pattern = rf"""(?i:class)\s*=\s*(?:"\Q{css_class}\E"|'\Q{css_class}\E')"""
    open_tag_pattern = (
        rf"<[pP]\s++(?:{_OTHER_ATTRIBUTE})*+{class_pattern}{_REST_OF_TAG}"
    )
    paragraph_pattern = (
        r"\G"
        + _skip_to_tag_pattern(open_tag_pattern)
        + open_tag_pattern
        + "("
        + _skip_to_tag_pattern(r"</?[pP][\s/>]")
        + ")"
    )
    return F.transform(
        F.regexp_extract_all(F.coalesce(page, F.lit("")), F.lit(paragraph_pattern), 1),
        lambda inner_html: F.regexp_replace(inner_html, _MARKUP, _EMPTY_ENTITY),
    )


def _skip_to_tag_pattern(tag_pattern: str) -> str:
    return rf"(?:[^<]++|(?!{tag_pattern})(?:{_MARKUP}|<))*+"


@F.pandas_udf(StringType())
def join_paragraphs(paragraphs: pd.Series) -> pd.Series:
    """Decode HTML entities (Spark has no built-in for this), strip each paragraph, and join with blank lines."""
    return paragraphs.map(
        lambda texts: "\n\n".join(html.unescape(text).strip() for text in texts)
    )


def extract_page_body(page: Column, css_class: str = BODY_CLASS) -> Column:
    """Return the article text, or ``''`` if the page is null or has no body paragraphs."""
    return join_paragraphs(extract_body_paragraphs(page, css_class))

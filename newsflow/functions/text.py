"""Column functions for text normalization, tokenization and keyword cleanup.

A *word* is a run of non-whitespace characters. A *term* is a run of two or more letters in lowercased text.
"""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from newsflow.functions.arrays import count_occurrences
from newsflow.rules import MODEL_INPUT_TOKENS

# Unicode whitespace plus the four ASCII separators; Spark's built-in trim only removes U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_NOT_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_whitespace(text: Column) -> Column:
    """Strip the text and collapse each run of whitespace into a single space."""
    return F.regexp_replace(strip(text), f"{_SPACE}+", " ")


def is_non_empty(text: Column) -> Column:
    """Return false for null and ``''``. Whitespace-only text counts as non-empty."""
    return F.coalesce(text != "", F.lit(False))


def default_if_empty(text: Column, default: Column) -> Column:
    """Return ``text``, falling back to ``default`` if it is null or empty."""
    return F.when(text != "", text).otherwise(default)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_NOT_SPACE}+"))


def model_input(text: Column, limit: int = MODEL_INPUT_TOKENS) -> Column:
    """Truncate text to its first ``limit`` words for model input. Text within the limit is returned unchanged."""
    truncate_pattern = (
        rf"(?s)\A((?:{_SPACE}*+{_NOT_SPACE}++){{{limit}}}+){_SPACE}++{_NOT_SPACE}.*"
    )
    return F.when(
        F.octet_length(text) > 2 * limit, F.regexp_replace(text, truncate_pattern, "$1")
    ).otherwise(text)


def terms(text: Column) -> Column:
    """Extract all terms in order, including duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{2,}"), 0)


def extract_model_terms(text: Column) -> Column:
    """Extract terms from the text after truncating it to the model input limit."""
    return terms(model_input(text))


def term_counts(term_array: Column) -> Column:
    """Count the terms in an array, returning ``array<struct<term, occurrences>>`` sorted by term."""
    return count_occurrences(term_array, "term")


def clean_keywords(keywords: Column) -> Column:
    """Strip and deduplicate keywords, dropping null and empty values. A null array becomes an empty array."""
    stripped = F.transform(F.coalesce(keywords, F.array()), strip)
    return F.array_distinct(F.filter(stripped, lambda keyword: keyword != ""))


@F.pandas_udf(StringType())
def normalize_unicode(text: pd.Series) -> pd.Series:
    """Normalize text to Unicode NFC. Uses a UDF because Spark has no built-in equivalent."""
    return text.astype("string").str.normalize("NFC")

"""Build file names and extract host names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsflow.functions.times import format_compact_date, format_compact_time


def _slug(title: Column, max_length: int) -> Column:
    return F.regexp_replace(
        F.substring(F.coalesce(title, F.lit("")), 1, max_length),
        r"[^\p{L}\p{N} _-]",
        "",
    )


def landing_file_name(title: Column, write_date: Column) -> Column:
    """Build the ``YYYYMMDD_<slug>.json`` file name that identifies an article in the landing folder."""
    return F.concat(
        format_compact_date(write_date),
        F.lit("_"),
        F.translate(_slug(title, 50), " ", "_"),
        F.lit(".json"),
    )


def raw_file_name(title: Column, fetched_at: Column) -> Column:
    """Build the ``YYYYMMDD_HHMMSS_<slug>.json`` file name for an article in the raw dump."""
    return F.concat(
        format_compact_time(fetched_at), F.lit("_"), _slug(title, 30), F.lit(".json")
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host, or ``''`` if the URL has no scheme. Unlike ``parse_url``, accepts malformed URLs."""
    return F.lower(F.regexp_extract(url, r"://([^/:?#]*)", 1))

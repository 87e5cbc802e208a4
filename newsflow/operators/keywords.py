"""Keyword analytics over stored articles. Keywords are trimmed and counted once per article."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.text import (
    clean_keywords,
    collapse_whitespace,
    normalize_unicode,
)
from newsflow.plans.joins import lookup_join
from newsflow.plans.ranking import top_k_per_key
from newsflow.plans.staging import materialize, task_count, with_column_evaluated_once
from newsflow.rules import REPORT_SIZE

_SEGMENT_SIZE = 256


def mentions(articles: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per article and cleaned ``keyword``, with the given columns."""
    return articles.select(
        *columns, F.explode(clean_keywords(F.col("keywords"))).alias("keyword")
    )


def weekly_top_by_category(articles: DataFrame, size: int = REPORT_SIZE) -> DataFrame:
    """Return the top keywords per week and category, with the ``share`` of that group's articles containing each."""
    day = F.col("write_date").cast("date")
    weekly = articles.withColumn("week_start", F.date_sub(day, F.weekday(day)))
    group_keys = ["week_start", "category"]
    counts = (
        mentions(weekly, *group_keys)
        .groupBy(*group_keys, "keyword")
        .agg(F.count("*").alias("articles"))
    )
    totals = weekly.groupBy(*group_keys).agg(F.count("*").alias("total"))
    top = top_k_per_key(counts, group_keys, [F.desc("articles"), "keyword"], size).join(
        totals, group_keys
    )
    return top.select(
        *group_keys,
        "rank",
        "keyword",
        "articles",
        (F.col("articles") / F.col("total")).alias("share")
    )


def find_trending_keywords(
    articles: DataFrame, size: int = REPORT_SIZE, days: int = 7, min_articles: int = 2
) -> DataFrame:
    """Return each day's top keywords by ``lift`` over their add-one smoothed daily mean in the preceding ``days``."""
    daily = mentions(articles, F.col("write_date").cast("date").alias("day"))
    counts = daily.groupBy("day", "keyword").agg(F.count("*").alias("articles"))
    # After aggregation each keyword has at most one row per day, so hot keys cannot skew the window.
    lookback_window = (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-days, -1)
    )
    lifts = (
        counts.withColumn(
            "prior", F.coalesce(F.sum("articles").over(lookback_window), F.lit(0))
        )
        .filter(F.col("articles") >= min_articles)
        .withColumn("lift", days * F.col("articles") / (F.col("prior") + days))
    )
    top = top_k_per_key(
        lifts, ["day"], [F.desc("lift"), F.desc("articles"), "keyword"], size
    )
    return top.select("day", "rank", "keyword", "articles", "prior", "lift")


def find_spelling_variants(articles: DataFrame) -> DataFrame:
    """Find keywords with multiple spellings that differ only in whitespace, case or Unicode normalization form."""
    spellings = (
        articles.select(F.explode("keywords").alias("spelling"))
        .dropna()
        .groupBy("spelling")
        .count()
    )
    normalized = with_column_evaluated_once(
        spellings,
        "canonical",
        collapse_whitespace(F.lower(normalize_unicode("spelling"))),
    )
    return (
        normalized.filter(F.col("canonical") != "")
        .groupBy("canonical")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("occurrences"),
            F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias(
                "top_spelling"
            ),
            F.max("count").alias("top_occurrences"),
        )
        .filter(F.col("spellings") > 1)
    )


def get_keyword_lists(articles: DataFrame) -> DataFrame:
    """Return each article's cleaned and sorted ``keywords``, dropping empty lists."""
    keyword_lists = with_column_evaluated_once(
        articles.select("keywords"),
        "keywords",
        F.sort_array(clean_keywords(F.col("keywords"))),
    )
    return keyword_lists.filter(F.size("keywords") > 0)


def count_keyword_pairs(
    keyword_lists: DataFrame, segment_size: int = _SEGMENT_SIZE
) -> DataFrame:
    """Count the ``articles`` in which each keyword pair co-occurs, given sorted lists of distinct ``keywords``.

    Pairs are generated within each article's list (normally five items) and aggregated map-side, avoiding a self-join.
    Oversized lists are split into segments that are paired in different tasks.
    """
    keywords = F.col("keywords")
    regular = keyword_lists.filter(F.size(keywords) <= segment_size).select(
        keywords.alias("lower"), keywords.alias("higher")
    )
    oversized = (
        keyword_lists.filter(F.size(keywords) > segment_size)
        .withColumn(
            "from_a",
            F.explode(F.sequence(F.lit(1), F.size(keywords), F.lit(segment_size))),
        )
        .withColumn(
            "from_b",
            F.explode(F.sequence("from_a", F.size(keywords), F.lit(segment_size))),
        )
        .select(
            F.slice(keywords, F.col("from_a"), segment_size),
            F.slice(keywords, F.col("from_b"), segment_size),
        )
        .repartition(task_count(keyword_lists.sparkSession))
    )
    return (
        regular.union(oversized)
        .select(F.explode("lower").alias("keyword_a"), "higher")
        .select("keyword_a", F.explode("higher").alias("keyword_b"))
        .filter(F.col("keyword_a") < F.col("keyword_b"))
        .groupBy("keyword_a", "keyword_b")
        .agg(F.count("*").alias("articles"))
    )


def compute_cooccurrence(articles: DataFrame, min_articles: int = 2) -> DataFrame:
    """Return co-occurring keyword pairs with their ``lift``, the ratio of observed to expected co-occurrences.

    A keyword in fewer than ``min_articles`` articles cannot be in a qualifying pair, so it is pruned before pairing.
    Totals are attached to the remaining keywords up front, which avoids a join on the much larger set of pairs.
    """
    exploded = materialize(mentions(articles, "id"))
    totals = (
        exploded.groupBy("keyword")
        .agg(F.count("*").alias("total"))
        .filter(F.col("total") >= min_articles)
    )
    keyword_lists = (
        lookup_join(exploded, totals, "keyword", spread_by="id")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("keyword", "total"))).alias("keywords")
        )
    )
    pairs = count_keyword_pairs(keyword_lists).filter(F.col("articles") >= min_articles)
    a, b = F.col("keyword_a"), F.col("keyword_b")
    lift = (
        F.col("articles")
        * float(get_keyword_lists(articles).count())
        / (a["total"].cast("double") * b["total"])
    )
    return pairs.select(a["keyword"], b["keyword"], "articles", lift).toDF(
        "keyword_a", "keyword_b", "articles", "lift"
    )

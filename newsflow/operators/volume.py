"""Article volume metrics by day, category and writer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import default_if_empty, strip
from newsflow.operators.keywords import mentions
from newsflow.plans.ranking import collect_in_rank_order, top_k_per_key
from newsflow.rules import UNKNOWN_WRITER


def volume_rollup(articles: DataFrame) -> DataFrame:
    """Return totals by day and category, by each alone, and overall. ``'*'`` marks a rolled-up dimension."""
    # Pre-aggregate by day, category and writer so the cube does not expand every article into four rows.
    per_writer = articles.groupBy(
        F.col("write_date").cast("date").alias("day"), "category", "writer"
    ).agg(
        F.count("*").alias("articles"),
        F.sum(F.length("content")).alias("characters"),
        F.count_if(F.coalesce(F.array_size("keywords"), F.lit(0)) == 0).alias(
            "without_keywords"
        ),
    )
    cube = per_writer.cube("day", "category").agg(
        F.lit(["day_category", "day", "category", "all"])[
            F.grouping_id().cast("int")
        ].alias("level"),
        F.sum("articles").alias("articles"),
        F.count_distinct(F.nullif("writer", F.lit(UNKNOWN_WRITER))).alias("writers"),
        F.sum("characters").alias("characters"),
        F.sum("without_keywords").alias("without_keywords"),
    )
    dimensions = (
        F.coalesce(F.col(name).cast("string"), F.lit("*")).alias(name)
        for name in ("day", "category")
    )
    return cube.select(
        "level", *dimensions, "articles", "writers", "characters", "without_keywords"
    )


def build_writer_profiles(articles: DataFrame, num_keywords: int = 3) -> DataFrame:
    """Return each writer's activity statistics, most frequent category and most frequent keywords."""
    normalized = articles.withColumn(
        "writer", default_if_empty(strip(F.col("writer")), F.lit(UNKNOWN_WRITER))
    )
    writer_stats = normalized.groupBy("writer").agg(
        F.count("*").alias("articles"),
        F.count_distinct(F.col("write_date").cast("date")).alias("active_days"),
        F.min("write_date").alias("first_written"),
        F.max("write_date").alias("last_written"),
    )
    categories = _top_values_per_writer(normalized, "category", 1).select(
        "writer", F.col("top")[0].alias("main_category")
    )
    keywords = _top_values_per_writer(
        mentions(normalized, "writer"), "keyword", num_keywords
    )
    profiles = writer_stats.join(categories, "writer").join(keywords, "writer", "left")
    return profiles.withColumn("top_keywords", F.coalesce("top", F.array())).drop("top")


def _top_values_per_writer(df: DataFrame, column: str, size: int) -> DataFrame:
    top_values = top_k_per_key(
        df.groupBy("writer", column).count(),
        ["writer"],
        [F.desc("count"), column],
        size,
    )
    return top_values.groupBy("writer").agg(collect_in_rank_order(column).alias("top"))

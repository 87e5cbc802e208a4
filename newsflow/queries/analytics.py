"""Analytics on stored articles: keywords, volume, similarity and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.operators import keywords, search, similarity, sketches, volume
from newsflow.operators.graph import pagerank
from newsflow.operators.nearest import approximate_neighbours
from newsflow.queries.extract import read_polls
from newsflow.queries.workspace import STORED_EMBEDDING_SIZE, Workspace
from newsflow.sources import layouts
from newsflow.sources.dataset import read_table


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_store")


def weekly_category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords per category and week."""
    return keywords.weekly_top_by_category(read_store(spark, data_dir))


def keyword_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten keywords by lift over the previous seven days."""
    return keywords.find_trending_keywords(read_store(spark, data_dir))


def keyword_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords whose report counts are split across whitespace, case or Unicode normalization variants."""
    return keywords.find_spelling_variants(read_store(spark, data_dir))


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword pairs that co-occur in at least two articles, with their lift."""
    return keywords.compute_cooccurrence(read_store(spark, data_dir))


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank keywords by weighted PageRank on the co-occurrence graph."""
    edges_df = keywords.count_keyword_pairs(
        keywords.get_keyword_lists(read_store(spark, data_dir))
    )
    return pagerank(edges_df).withColumnRenamed("node", "keyword")


def article_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard counts of articles, writers and characters by day and category, with subtotals."""
    return volume.volume_rollup(read_store(spark, data_dir))


def writer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each writer's article volume, main category and top keywords."""
    return volume.build_writer_profiles(read_store(spark, data_dir))


def report_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten indexed articles with the highest BM25 score for each of the top ten keywords."""
    top_keywords = search.get_top_keywords(read_table(spark, data_dir, "search_index"))
    return search.search_bm25(
        read_table(spark, data_dir, "search_index", spread=True), top_keywords
    )


def related_articles(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Return each article's five exact nearest neighbours in the same category from the preceding 72 hours."""
    neighbours_df = similarity.find_recent_neighbours(
        read_store(spark, data_dir), embedding_size
    )
    return neighbours_df.select("id", "rank", "related_id", "similarity")


def story_clusters(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Cluster articles into stories using the connected components of the similarity graph."""
    return similarity.cluster_stories(read_store(spark, data_dir), embedding_size)


def approx_related_articles(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Return up to five approximate nearest neighbours per article across the store, without comparing all pairs."""
    neighbours_df = approximate_neighbours(read_store(spark, data_dir), embedding_size)
    return neighbours_df.select("id", "related_id", "rank", "similarity")


def approx_link_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct link counts per feed and overall, without storing the links."""
    return sketches.estimate_distinct_links(read_polls(spark, data_dir))


def approx_weekly_distinct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a keyword sketch per day and category, then estimate weekly distinct counts from the sketches alone."""
    sketch_table = Workspace(spark, data_dir).table(layouts.KEYWORD_SKETCHES)
    sketch_table.replace(
        sketches.build_daily_keyword_sketches(read_store(spark, data_dir))
    )
    return sketches.estimate_rolling_distinct_keywords(sketch_table.read())


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter keywords across the archive in bounded memory."""
    return sketches.find_heavy_hitter_keywords(
        read_table(spark, data_dir, "archive_records")
    )


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of publication-to-landing delay, to help set the allowed lateness."""
    return sketches.landing_delay_quantiles(
        read_table(spark, data_dir, "archive_records")
    )

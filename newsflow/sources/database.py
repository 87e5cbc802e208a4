"""JDBC access to an article table whose keywords and embedding columns are stored or readable as JSON strings.

The database's JDBC driver must be installed on the cluster. ``options`` are passed through to Spark's JDBC source.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.json_text import parse_embedding, parse_keywords


def read_articles(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str],
    num_partitions: int = 16,
) -> DataFrame:
    """Read the table as store rows, split into ``num_partitions`` ID ranges."""
    reader = spark.read.format("jdbc").options(
        url=url, preferTimestampNTZ="true", **options
    )
    min_id, max_id = (
        reader.option(
            "dbtable", f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) ids"
        )
        .load()
        .first()
    )
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": min_id or 0,
        "upperBound": max_id or 0,
    }
    return from_database_rows(
        reader.options(
            dbtable=table, numPartitions=num_partitions, **partition_options
        ).load()
    )


def append_new_articles(
    articles: DataFrame, url: str, table: str, options: Mapping[str, str]
) -> None:
    """Insert store rows whose URL is not yet in the table. A retry after a failure inserts only the missing rows."""
    existing_urls = read_articles(articles.sparkSession, url, table, options).select(
        "url"
    )
    new_rows = to_database_rows(articles.join(existing_urls, "url", "left_anti"))
    new_rows.write.format("jdbc").options(url=url, dbtable=table, **options).mode(
        "append"
    ).save()


def from_database_rows(df: DataFrame) -> DataFrame:
    """Parse keywords and embedding into arrays. A vector column is read as ``[1,2,3]``, which is valid JSON."""
    keywords, embedding = (
        F.col(name).cast("string") for name in ("keywords", "embedding")
    )
    return df.withColumns(
        {"keywords": parse_keywords(keywords), "embedding": parse_embedding(embedding)}
    )


def to_database_rows(articles: DataFrame) -> DataFrame:
    return articles.withColumns(
        {"keywords": F.to_json("keywords"), "embedding": F.to_json("embedding")}
    )

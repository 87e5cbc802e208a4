"""BM25 ranking of indexed documents for a small set of search phrases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.arrays import let
from newsflow.functions.text import terms
from newsflow.operators.keywords import mentions
from newsflow.plans.joins import lookup_join
from newsflow.plans.ranking import top_k_per_key
from newsflow.plans.staging import materialize
from newsflow.rules import REPORT_SIZE


def get_top_keywords(index: DataFrame, size: int = REPORT_SIZE) -> list[str]:
    """Return the top ``size`` keywords by document frequency."""
    counts = mentions(index.select("doc.keywords")).groupBy("keyword").count()
    return [
        row.keyword for row in counts.orderBy(F.desc("count"), "keyword").take(size)
    ]


def search_bm25(
    index: DataFrame,
    phrases: Sequence[str],
    size: int = REPORT_SIZE,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top ``size`` documents per phrase by BM25 content score, as ``(keyword, rank, index_id, score)``.

    The text is scanned once, keeping only each document's length and its occurrences of the query terms.
    """
    queries = index.sparkSession.range(1).select(
        F.explode(F.lit(list(phrases)).cast("array<string>")).alias("keyword")
    )
    query_terms = queries.select(
        "keyword", F.explode(F.array_distinct(terms(F.col("keyword")))).alias("term")
    )
    term_set = {row.term for row in query_terms.collect()}

    doc_stats = let(
        terms(F.coalesce("doc.content", F.lit(""))),
        lambda tokens: F.struct(
            F.size(tokens).alias("length"),
            F.filter(tokens, lambda t: t.isin(term_set)).alias("hits"),
        ),
    )
    documents = materialize(index.select("index_id", F.inline(F.array(doc_stats))))
    num_docs, avg_doc_length = documents.agg(F.count("*"), F.avg("length")).first()

    postings = (
        documents.withColumn("term", F.explode("hits"))
        .groupBy("index_id", "length", "term")
        .count()
    )
    doc_frequencies = (
        documents.select(F.explode(F.array_distinct("hits")).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = F.log(1 + (num_docs - F.col("count") + 0.5) / (F.col("count") + 0.5))
    term_weights = (
        doc_frequencies.join(query_terms, "term")
        .groupBy("term", idf.alias("idf"))
        .agg(F.collect_list("keyword").alias("keywords"))
    )

    saturation = k1 * (1 - b + b * F.col("length") / (avg_doc_length or 1.0))
    term_scores = lookup_join(
        postings, term_weights, "term", spread_by="index_id"
    ).select(
        F.explode("keywords").alias("keyword"),
        "index_id",
        (
            F.col("idf") * (k1 + 1) * F.col("count") / (F.col("count") + saturation)
        ).alias("part"),
    )
    # Sum term scores in sorted order so identical documents tie exactly. This is cheap, as phrases have few terms.
    score = F.aggregate(
        F.sort_array(F.collect_list("part")), F.lit(0.0), lambda acc, x: acc + x
    )
    scores = term_scores.groupBy("keyword", "index_id").agg(score.alias("score"))
    top_docs = top_k_per_key(scores, ["keyword"], [F.desc("score"), "index_id"], size)
    return top_docs.select("keyword", "rank", "index_id", "score")

"""Supervised keyword extraction, trained on articles that already have keywords.

A term's score is the product of two estimates. The base rate is the probability that a term is a keyword, given its
frequency and the length of the text. The lift is how often that specific term was a keyword relative to the base rate.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.text import clean_keywords, extract_model_terms, term_counts
from newsflow.plans.joins import lookup_join
from newsflow.plans.ranking import top_k_per_key
from newsflow.plans.staging import materialize, with_column_evaluated_once
from newsflow.rules import KEYWORDS_PER_ARTICLE

_MAX_OCCURRENCES = 6
_LENGTH_CLASSES = 4


@dataclass(frozen=True)
class KeywordPicker:
    """Keyword extractor that scores terms by base rate and lift.

    ``rates`` has one row per length bucket and term count (at most 24) and is broadcast. ``lifts`` has one per term.
    """

    rates: DataFrame
    lifts: DataFrame

    @classmethod
    def fit(cls, articles: DataFrame, prior_strength: float = 0.5) -> "KeywordPicker":
        """Train on ``content`` and ``keywords``, skipping articles without keywords."""
        examples = with_known_keywords(articles).filter(F.size("known") > 0)
        term_stats = materialize(
            _extract_candidates(examples, "known")
            .groupBy("term", "prominence")
            .agg(
                F.count("*").alias("seen"),
                F.count_if(F.array_contains("known", F.col("term"))).alias("chosen"),
            )
        )
        rates = term_stats.groupBy("prominence").agg(
            ((F.sum("chosen") + 1) / (F.sum("seen") + 2)).alias("rate")
        )
        lift = (F.sum("chosen") + prior_strength) / (
            F.sum(F.col("seen") * F.col("rate")) + prior_strength
        )
        return cls(
            rates,
            term_stats.join(F.broadcast(rates), "prominence")
            .groupBy("term")
            .agg(lift.alias("lift")),
        )

    def pick(
        self, articles: DataFrame, key: str, size: int = KEYWORDS_PER_ARTICLE
    ) -> DataFrame:
        """Extract ``(key, rank, keyword)`` from ``content`` only. Unseen terms are scored by their base rate."""
        candidates = _extract_candidates(articles, key).join(
            F.broadcast(self.rates), "prominence", "left"
        )
        score = F.coalesce("rate", F.lit(0.5)) * F.coalesce("lift", F.lit(1.0))
        scored = lookup_join(candidates, self.lifts, "term", key, "left").withColumn(
            "score", score
        )
        top_terms = top_k_per_key(
            scored, [key], [F.desc("score"), F.desc("occurrences"), "term"], size
        )
        return top_terms.select(key, "rank", F.col("term").alias("keyword"))

    def save(self, path: str) -> None:
        self.rates.write.parquet(f"{path}/rates")
        self.lifts.write.parquet(f"{path}/lifts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeywordPicker":
        return cls(
            spark.read.schema("prominence bigint, rate double").parquet(
                f"{path}/rates"
            ),
            spark.read.schema("term string, lift double").parquet(f"{path}/lifts"),
        )


def with_known_keywords(articles: DataFrame) -> DataFrame:
    """Add a ``known`` column with the article's cleaned keywords, lowercased to match extracted terms."""
    return with_column_evaluated_once(
        articles,
        "known",
        F.transform(clean_keywords(F.col("keywords")), lambda k: F.lower(k)),
    )


def _extract_candidates(articles: DataFrame, passthrough_col: str) -> DataFrame:
    with_counts = with_column_evaluated_once(
        articles, "counts", term_counts(extract_model_terms(F.col("content")))
    )
    length_bucket = F.least(
        F.floor(F.log(8.0, F.size("counts") + 1)), F.lit(_LENGTH_CLASSES - 1)
    )
    exploded = with_counts.select(
        passthrough_col, length_bucket.alias("length_class"), "counts"
    ).select("*", F.inline("counts"))
    prominence = F.col("length_class") * _MAX_OCCURRENCES + F.least(
        "occurrences", F.lit(_MAX_OCCURRENCES)
    )
    return exploded.select(
        passthrough_col, "term", "occurrences", prominence.alias("prominence")
    )

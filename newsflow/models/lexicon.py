"""Article classification using a weighted lexicon."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import extract_model_terms
from newsflow.plans.joins import lookup_join
from newsflow.rules import CATEGORIES, UNCLASSIFIED

_LABELS = sorted(CATEGORIES)


def predict_labels(
    articles: DataFrame,
    key: str,
    weights: DataFrame,
    labels: Sequence[str],
    terms_col: str | None = None,
) -> DataFrame:
    """Return ``(key, category, score)`` for the label with the highest total term weight in each article.

    Terms are read from ``terms_col`` if given, and otherwise extracted from ``content``.
    ``weights`` has one row per ``term``, with one integer weight for each of ``labels``. Ties go to the earlier label.
    Weights are partially aggregated map-side, so only one row per article is shuffled.
    """
    occurrences = articles.select(
        key,
        F.explode_outer(terms_col or extract_model_terms(F.col("content"))).alias(
            "term"
        ),
    )
    sums_sql = ", ".join(f"coalesce(sum(weights[{i}]), 0)" for i in range(len(labels)))
    scores = (
        lookup_join(occurrences, weights, "term", key, "left")
        .groupBy(key)
        .agg(F.expr(f"array({sums_sql})").alias("sums"))
    )
    best_pos = F.array_position("sums", F.array_max("sums")).cast("int")
    return scores.select(
        key,
        F.lit(list(labels))[best_pos - 1].alias("category"),
        F.array_max("sums").alias("score"),
    )


@dataclass(frozen=True)
class Lexicon:
    """A manually curated ``(term, category, weight)`` table. Duplicates count once and rows with nulls are ignored."""

    entries: DataFrame

    def classify(
        self, articles: DataFrame, key: str, terms_col: str | None = None
    ) -> DataFrame:
        """Return ``(key, category, score)``. Articles with no positive label score are unclassified, with score 0."""
        valid_entries = (
            self.entries.dropna().filter(F.col("category").isin(_LABELS)).distinct()
        )
        weights = valid_entries.groupBy("term").pivot("category", _LABELS).sum("weight")
        predictions = predict_labels(
            articles,
            key,
            weights.select("term", F.array(*_LABELS).alias("weights")),
            _LABELS,
            terms_col,
        )
        return predictions.withColumns(
            {
                "category": F.when(F.col("score") > 0, F.col("category")).otherwise(
                    UNCLASSIFIED
                ),
                "score": F.greatest("score", F.lit(0)),
            }
        )

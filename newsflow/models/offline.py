"""Enrichment without a hosted model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import extract_model_terms
from newsflow.models.lexicon import Lexicon
from newsflow.models.term_weights import hashed_embedding, most_frequent_terms
from newsflow.plans.staging import materialize, with_column_evaluated_once
from newsflow.rules import EMBEDDING_SIZE, UNCLASSIFIED


@dataclass(frozen=True)
class OfflineModels:
    """Enrich articles with a category from an optional lexicon, term-frequency keywords and a hashed embedding.

    Each article is processed independently, so streaming and batch runs produce the same results.
    """

    lexicon: Lexicon | None = None
    embedding_size: int = EMBEDDING_SIZE

    def __call__(self, articles: DataFrame) -> DataFrame:
        tokenized = with_column_evaluated_once(
            articles, "terms", extract_model_terms(F.col("content"))
        )
        if self.lexicon:
            tokenized = materialize(tokenized)
            classified = tokenized.join(
                self.lexicon.classify(tokenized, "seq", "terms").drop("score"), "seq"
            )
        else:
            classified = tokenized.withColumn("category", F.lit(UNCLASSIFIED))
        return (
            classified.withColumn(
                "keywords", most_frequent_terms(F.col("terms"))["term"]
            )
            .withColumn(
                "embedding",
                hashed_embedding(F.col("terms"), self.embedding_size).cast(
                    "array<float>"
                ),
            )
            .drop("terms")
        )

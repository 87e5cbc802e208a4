"""A complement naive Bayes classifier (Rennie et al., 2003) that predicts categories from article text.

The model is a table with one row per term. Training is one aggregation and scoring is one join, so the vocabulary needs
no size limit and is never collected to the driver. The complement variant is robust to class imbalance.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.text import extract_model_terms
from newsflow.models.lexicon import predict_labels
from newsflow.plans.staging import materialize
from newsflow.rules import CATEGORIES, UNCLASSIFIED
from newsflow.sources.folder import Folder

# Weights are fixed-point integers (millionths), so scores and predictions do not depend on summation order.
_SCALE = 1_000_000


@dataclass(frozen=True)
class TextClassifier:
    """Text classifier. ``labels`` is sorted by descending frequency, so texts without known terms get the majority class."""

    labels: list[str]
    weights: DataFrame

    @classmethod
    def fit(cls, articles: DataFrame, smoothing: float = 1.0) -> "TextClassifier":
        """Train on the ``content`` of articles with a valid ``category``."""
        labelled = articles.filter(F.col("category").isin(*CATEGORIES))
        label_counts = dict(labelled.groupBy("category").count().collect())
        labels = sorted(
            label_counts, key=lambda label: (-label_counts[label], label)
        ) or [UNCLASSIFIED]

        occurrences = labelled.select(
            "category", F.explode(extract_model_terms(F.col("content"))).alias("term")
        )
        term_label_counts = (
            occurrences.groupBy("term").pivot("category", labels).count().fillna(0)
        )
        with_totals = term_label_counts.withColumn("anywhere", sum(map(F.col, labels)))
        complement_counts = materialize(
            with_totals.select(
                "term",
                F.transform(F.array(*labels), lambda n: F.col("anywhere") - n).alias(
                    "outside"
                ),
            )
        )
        totals = complement_counts.agg(
            *(F.sum(F.col("outside")[i] + smoothing) for i in range(len(labels)))
        ).first()
        weights = F.zip_with(
            "outside",
            F.lit([total or 1.0 for total in totals]),
            lambda n, total: F.round(F.log(total / (n + smoothing)) * _SCALE).cast(
                "bigint"
            ),
        )
        return cls(labels, complement_counts.select("term", weights.alias("weights")))

    def predict(self, articles: DataFrame, key: str) -> DataFrame:
        """Predict each article's category and return ``(key, predicted)``."""
        return predict_labels(articles, key, self.weights, self.labels).select(
            key, F.col("category").alias("predicted")
        )

    def save(self, path: str) -> None:
        self.weights.write.parquet(f"{path}/weights")
        Folder(self.weights.sparkSession, path).create_text(
            "labels.txt", "\n".join(self.labels)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        weights = spark.read.schema("term string, weights array<bigint>").parquet(
            f"{path}/weights"
        )
        return cls(Folder(spark, path).read_text("labels.txt").splitlines(), weights)

"""Article enrichment using the three locally trained models instead of the hosted model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.models.keyword_picker import KeywordPicker
from newsflow.models.text_classifier import TextClassifier
from newsflow.models.text_embedder import TextEmbedder
from newsflow.plans.ranking import collect_in_rank_order
from newsflow.plans.staging import materialize


@dataclass(frozen=True)
class TrainedModels:
    """Enriches articles with a category, keywords and an embedding.

    The embeddings have their own vector space and are not comparable with those of another model.
    """

    classifier: TextClassifier
    picker: KeywordPicker
    embedder: TextEmbedder

    @classmethod
    def fit(cls, store: DataFrame, embedding_size: int) -> "TrainedModels":
        return cls(
            TextClassifier.fit(store),
            KeywordPicker.fit(store),
            TextEmbedder.fit(store, embedding_size),
        )

    def __call__(self, articles: DataFrame) -> DataFrame:
        articles = materialize(articles)
        keywords = (
            self.picker.pick(articles, "seq")
            .groupBy("seq")
            .agg(collect_in_rank_order("keyword").alias("keywords"))
        )
        return (
            articles.join(
                self.classifier.predict(articles, "seq").withColumnRenamed(
                    "predicted", "category"
                ),
                "seq",
            )
            .join(self.embedder.embed(articles, "seq"), "seq")
            .join(keywords, "seq", "left")
            .withColumn("keywords", F.coalesce("keywords", F.array()))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.classifier.save(f"{path}/classifier")
        self.picker.save(f"{path}/picker")
        self.embedder.save(spark, f"{path}/embedder")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedModels":
        return cls(
            TextClassifier.load(spark, f"{path}/classifier"),
            KeywordPicker.load(spark, f"{path}/picker"),
            TextEmbedder.load(spark, f"{path}/embedder"),
        )

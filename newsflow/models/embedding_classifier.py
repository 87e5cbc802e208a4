"""A multinomial logistic regression classifier that predicts categories from embeddings.

Only the coefficients are stored. A fitted MLlib model also references the SparkSession through its training summary,
and the session cannot be serialized for tasks once it has observed any metrics.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.matrices import to_matrix, normalize_rows
from newsflow.functions.vectors import normalize_vector
from newsflow.rules import CATEGORIES, UNCLASSIFIED
from newsflow.sources.folder import Folder


@dataclass(frozen=True)
class EmbeddingClassifier:
    """Classifier for full embedding vectors. With two or more labels, each has a ``weights`` row and an intercept."""

    labels: list[str]
    weights: list[list[float]]
    intercepts: list[float]

    @classmethod
    def fit(
        cls, articles: DataFrame, reg_param: float = 0.03, max_iter: int = 25
    ) -> "EmbeddingClassifier":
        """Train on articles with a valid ``category``. L2 regularization (``reg_param``) guards against label noise."""
        labelled = articles.filter(F.col("category").isin(*CATEGORIES))
        labels = sorted(
            row.category for row in labelled.select("category").distinct().collect()
        )
        if len(labels) < 2:
            return cls(labels, [], [])
        examples = labelled.select(
            array_to_vector(normalize_vector(F.col("embedding"))).alias("features"),
            (F.array_position(F.lit(labels), F.col("category")) - 1).alias("label"),
        )
        model = LogisticRegression(
            family="multinomial", regParam=reg_param, maxIter=max_iter, tol=1e-4
        ).fit(examples)
        return cls(
            labels,
            model.coefficientMatrix.toArray().tolist(),
            model.interceptVector.toArray().tolist(),
        )

    def predict(self, articles: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and its probability as ``confidence``."""
        if len(self.labels) < 2:
            label, confidence = (
                (self.labels[0], 1.0) if self.labels else (UNCLASSIFIED, 0.0)
            )
            return articles.withColumns(
                {"predicted": F.lit(label), "confidence": F.lit(confidence)}
            )

        @F.arrow_udf("predicted string, confidence double")
        def predict_batch(embeddings: pa.Array) -> pa.Array:
            vectors = normalize_rows(to_matrix(embeddings, len(self.weights[0])))
            # Unlike matmul, einsum gives bit-identical results for equal rows at any position in the batch.
            logits = np.einsum("ad,ld->al", vectors, self.weights) + self.intercepts
            confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            predicted = pa.array(self.labels).take(logits.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predicted, confidence], ["predicted", "confidence"]
            )

        return articles.withColumn("answer", predict_batch("embedding")).select(
            *articles.columns, "answer.*"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).create_text("classifier.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EmbeddingClassifier":
        return cls(**json.loads(Folder(spark, path).read_text("classifier.json")))

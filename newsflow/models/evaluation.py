"""Time-based train/test splitting of stored articles, and classifier evaluation on the test set."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.replies import validate_label


def written_before(cutoff_date: date) -> Column:
    return F.col("write_date") < F.lit(cutoff_date).cast("timestamp_ntz")


def with_train_test_split(articles: DataFrame, test_start: date) -> DataFrame:
    """Add ``subset``: ``unlabelled`` without a valid category, ``train`` before ``test_start``, otherwise ``test``."""
    is_unlabelled = validate_label(F.col("category")).isNull()
    return articles.withColumn(
        "subset",
        F.when(is_unlabelled, "unlabelled")
        .when(written_before(test_start), "train")
        .otherwise("test"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return ``(category, articles, accuracy)`` for the test set, per label and overall (category ``'*'``)."""
    is_correct = (F.col("predicted") == F.col("category")).cast("double")
    results = predictions.filter(F.col("subset") == "test").select(
        "category", is_correct.alias("correct")
    )
    return (
        results.rollup("category")
        .agg(F.count("*").alias("articles"), F.avg("correct").alias("accuracy"))
        .fillna("*")
    )

"""Build token shards from raw documents: filter by quality, deduplicate, decontaminate, mix sources, tokenize.

    python corpus_pipeline.py DATA_FOLDER SHARD_FOLDER

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the shared checkpoint folder and read
back as the next stage's ``docs``. All stages except the last preserve their input columns, regardless of column names.
They drop rows with a null ``doc_id`` and deduplicate by id; only source mixing intentionally repeats documents, and the
last stage writes every copy. Null text is treated as an empty string, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from newsflow.llm.corpus import read_corpus, stage
from newsflow.llm.decontamination import drop_contaminated
from newsflow.llm.jaccard_join import drop_near_duplicates
from newsflow.llm.mixing import mix_sources
from newsflow.llm.quality import drop_low_quality
from newsflow.llm.queries import token_round_trip
from newsflow.plans.staging import scratch_folder
from newsflow.session import build_session

SHARD_FOLDER_SETTING = "spark.newsflow.corpus.shardFolder"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds for their language and source."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count."""
    return mix_sources(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards to the ``SHARD_FOLDER_SETTING`` path or a new shared scratch folder; return their manifest."""
    return token_round_trip(
        docs,
        spark.conf.get(SHARD_FOLDER_SETTING, None) or scratch_folder(spark, "tokens"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset and return the shard manifest: ``(doc_id, start, n_tokens, ids_crc32)``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="a new folder for the token shards")
    args = parser.parse_args()
    manifest = run(
        build_session("corpus-pipeline", {SHARD_FOLDER_SETTING: args.shards}), args.data
    )
    manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

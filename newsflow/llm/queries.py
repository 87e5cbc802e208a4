"""Queries that run each corpus operator on a dataset directory, with the signature ``(spark, data_dir)``.

Text outputs are returned as digests, which are cheap to store and to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import (
    chat,
    decontamination,
    jaccard_join,
    mixing,
    quality,
    secret_scan,
    substring_dedup,
    suffix_dedup,
    token_shards,
    toxicity,
)
from newsflow.llm.corpus import read_corpus
from newsflow.plans.staging import scratch_folder

TOXICITY_THRESHOLD = 0.3


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = quality.evaluate_quality(read_corpus(spark, data_dir))
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the rule-based findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_findings(filter_findings(*kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a temperature sampling plan that rebalances sources and matches the corpus size."""
    return mixing.plan_mix(read_corpus(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents, with each matched benchmark item and its supporting evidence."""
    return decontamination.find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join.cluster_near_duplicates(read_corpus(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_corpus(spark, data_dir)
    model = toxicity.train_toxicity(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards and return each document's offset and token id checksum as read back from them."""
    return token_round_trip(
        read_corpus(spark, data_dir), scratch_folder(spark, "tokens")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word sequences and return word counts and a digest of each remaining text."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = substring_dedup.remove_repeats(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings and return removal counts and a digest of each remaining text."""
    return suffix_dedup.remove_repeated_bytes(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write ``documents`` as token shards to ``output_dir`` and summarize each one using only the written files."""
    token_shards.write_token_shards(documents, output_dir)
    reloaded = token_shards.read_token_shards(documents.sparkSession, output_dir)
    return reloaded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and summarize each conversation using only the output, to verify that formatting is lossless.

    Digests cannot be computed incrementally here, so multi-part conversations must be collected into a single row.
    """

    def compute_digests(transcript: Column, loss_text: Column) -> Column:
        return F.struct(
            F.sha2(transcript, 256).alias("turns_sha256"),
            F.length(loss_text).cast("bigint").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
        )

    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    transcript = F.array_join(lines, "")
    loss_text = chat.unescape(
        F.array_join(F.filter("segments", lambda segment: segment["loss"])["text"], "")
    )
    is_single_part = F.expr("part = 0 AND is_last")
    part_texts = F.when(
        ~is_single_part,
        F.struct("part", transcript.alias("transcript"), loss_text.alias("learned")),
    )
    parts = chat.assemble_examples(chat.format_turns(turns)).withColumn(
        "turns", chat.parse_turns(F.col("text"))
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.max(F.when(is_single_part, compute_digests(transcript, loss_text))).alias(
            "digests"
        ),
        F.sort_array(F.collect_list(part_texts)).alias("pieces"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum("n_faults").alias("n_faults"),
    )
    multi_part_digests = compute_digests(
        F.array_join("pieces.transcript", ""), F.array_join("pieces.learned", "")
    )
    return conversations.withColumn(
        "digests", F.coalesce("digests", multi_part_digests)
    ).selectExpr(
        "conv_id",
        "n_turns",
        "digests.*",
        "formatted_chars",
        "n_faults = 0 AS valid",
        "n_faults",
    )

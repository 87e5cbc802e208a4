"""Jaccard similarity self-join on word n-grams, and near-duplicate removal.

Documents with identical n-gram sets enter the join once, represented by their lowest id. ``chosen_path`` groups the
distinct sets into candidates, and ``exact_links`` verifies which candidates meet the similarity threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm import chosen_path, words
from newsflow.llm.chosen_path import SimilaritySearchConfig
from newsflow.llm.corpus import (
    map_text_batches,
    deduplicate_by_id,
    stage,
    stage_temporarily,
    select_texts,
    exclude_ids,
)
from newsflow.llm.exact_links import find_links_within_groups, build_shingle_sets
from newsflow.operators.graph import connected_components
from newsflow.plans.joins import lookup_join_staged, broadcast_if_small


def cluster_near_duplicates(
    documents: DataFrame,
    search: SimilaritySearchConfig = SimilaritySearchConfig(),
    shingle_words: int = 5,
    block_size: int = 512,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, class_id, n_links)`` for each document.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``search.threshold``. Clusters are the connected components of these links. ``class_id`` is the lowest id in the
    cluster, and ``n_links`` counts a document's direct links, including exact duplicates. There are no false positives.
    Recall is at least ``search.target_recall`` for pairs at the threshold, and higher for more similar pairs.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts are duplicates of each other.
    The input is deduplicated with ``deduplicate_by_id``. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < search.threshold <= 1 and 0 < search.target_recall < 1):
        raise ValueError(
            "The threshold must lie in (0, 1], and the target recall in (0, 1)."
        )
    texts = select_texts(deduplicate_by_id(documents))
    schema = (
        f"doc_id bigint, digest binary, n_shingles bigint, {chosen_path.SKETCH_COLUMNS}"
    )
    with stage_temporarily(
        map_text_batches(
            texts, partial(_sketch_batch, shingle_words), schema, size=2**18
        )
    ) as sketches:
        sketch_aggs = (F.first(name).alias(name) for name in sketches.columns[2:])
        min_doc_id = F.min("doc_id").alias("set_id")
        copy_count = F.count("*").alias("copies")
        distinct_sets = stage(
            sketches.groupBy("digest").agg(min_doc_id, copy_count, *sketch_aggs)
        )
        digests = stage(sketches.select("doc_id", "digest"))

    groups = stage(
        connected_components(
            chosen_path.find_candidate_edges(distinct_sets, search)
        ).toDF("set_id", "group_id")
    )
    members = stage(
        distinct_sets.select("set_id", "copies", "n_shingles").join(
            broadcast_if_small(groups), "set_id"
        )
    )
    members = stage(
        texts.toDF("set_id", "text").join(broadcast_if_small(members), "set_id")
    )
    links = stage(
        find_links_within_groups(members, search.threshold, shingle_words, block_size)
    )

    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "root"
    )
    linked_sets = stage(
        links.groupBy("set_id")
        .agg(F.sum("partners").alias("partners"))
        .join(components, "set_id")
    )
    clusters = distinct_sets.join(
        broadcast_if_small(linked_sets), "set_id", "left"
    ).selectExpr(
        "digest",
        "nvl(root, set_id) AS class_id",
        "copies - 1 + nvl(partners, 0) AS n_links",
    )
    doc_clusters = lookup_join_staged(
        digests,
        stage(clusters.filter("n_links > 0")),
        "digest",
        spread_by="doc_id",
        how="left",
    )
    return doc_clusters.selectExpr(
        "doc_id", "nvl(class_id, doc_id) AS class_id", "nvl(n_links, 0) AS n_links"
    )


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Keep the lowest-id document of each cluster from ``cluster_near_duplicates``, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents,
        cluster_near_duplicates(documents, **kwargs)
        .filter("doc_id != class_id")
        .select("doc_id"),
    )


def _sketch_batch(shingle_words: int, batch: pa.RecordBatch) -> dict:
    shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
    digest = np.column_stack(
        [
            np.add.reduceat(hashes, offsets[:-1])
            for hashes in (shingles, words.mix64(shingles))
        ]
    )
    return {
        "doc_id": batch["doc_id"],
        "digest": words.rows_as_binary(digest),
        "n_shingles": np.diff(offsets),
        **chosen_path.sketch(shingles, offsets),
    }

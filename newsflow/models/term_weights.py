"""Keyword extraction and embeddings based on term frequencies. No training is required."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.arrays import let
from newsflow.functions.matrices import from_matrix, normalize_rows
from newsflow.functions.text import extract_model_terms, term_counts
from newsflow.plans.joins import lookup_join
from newsflow.plans.ranking import top_k_per_key
from newsflow.plans.staging import materialize
from newsflow.rules import EMBEDDING_SIZE, KEYWORDS_PER_ARTICLE


def most_frequent_terms(terms: Column, size: int = KEYWORDS_PER_ARTICLE) -> Column:
    """Return the ``size`` most frequent terms with their ``occurrences``, breaking ties by ascending term."""

    # Pack the count and index into one sort key, because Spark sorts numbers many times faster than structs.
    def select_top_terms(counts: Column) -> Column:
        sort_keys = F.sort_array(
            F.transform(
                counts, lambda item, i: i - F.shiftleft(item["occurrences"], 32)
            )
        )
        return F.transform(
            F.slice(sort_keys, 1, size),
            lambda key: counts[F.pmod(key, F.lit(2**32)).cast("int")],
        )

    return let(term_counts(terms), select_top_terms)


def hashed_embedding(terms: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Embed terms as a unit vector of ``size`` doubles using signed feature hashing (Weinberger et al., 2009).

    A term's MD5 determines its slot (first eight hex digits) and sign (ninth digit). The result is the zero vector if
    there are no terms or they cancel out. NumPy builds dense vectors about four times faster than Spark array functions.
    """

    @F.arrow_udf("array<double>")
    def embed(term_lists: pa.Array) -> pa.Array:
        flat_indices, signs = _hash_term_indices(term_lists, size)
        return from_matrix(
            normalize_rows(
                np.bincount(flat_indices, signs, len(term_lists) * size).reshape(
                    -1, size
                )
            )
        )

    return embed(terms)


def sparse_hashed_embedding(terms: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Return the non-zero ``(slot, weight)`` entries of ``hashed_embedding`` without building a dense vector."""

    @F.arrow_udf("array<struct<slot int, weight double>>")
    def embed(term_lists: pa.Array) -> pa.Array:
        flat_indices, signs = _hash_term_indices(term_lists, size)
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        sums = np.bincount(inverse, signs)
        (row, slot), sums = np.divmod(unique_indices[sums != 0], size), sums[sums != 0]
        weight = sums / np.sqrt(np.bincount(row, sums**2))[row]
        entries = pa.StructArray.from_arrays(
            [slot.astype(np.int32), weight], ["slot", "weight"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row, np.arange(len(term_lists) + 1)).astype(np.int32),
            entries,
        )

    return embed(terms)


def _hash_term_indices(
    term_lists: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's index in the flattened embedding matrix, and its sign."""
    encoded = pc.list_flatten(term_lists).dictionary_encode()
    digests = [
        int(hashlib.md5(term.encode()).hexdigest()[:9], 16)
        for term in encoded.dictionary.to_pylist()
    ]
    slot_hash, sign_digit = np.divmod(
        np.array(digests, dtype=np.int64)[encoded.indices.to_numpy()], 16
    )
    return pc.list_parent_indices(
        term_lists
    ).to_numpy() * size + slot_hash % size, np.where(sign_digit < 8, 1.0, -1.0)


def extract_tfidf_keywords(
    articles: DataFrame, size: int = KEYWORDS_PER_ARTICLE
) -> DataFrame:
    """Return ``(id, rank, keyword, score)`` for each article's top ``size`` terms by smoothed TF-IDF."""
    counts = materialize(
        articles.select(
            "id", term_counts(extract_model_terms(F.col("content"))).alias("counts")
        )
    )
    postings = counts.select("id", F.inline("counts"))
    idf = postings.groupBy("term").agg(
        (1 + F.log((1 + articles.count()) / (1 + F.count("*")))).alias("idf")
    )
    scores = lookup_join(postings, idf, "term", spread_by="id").select(
        "id",
        F.col("term").alias("keyword"),
        (F.col("occurrences") * F.col("idf")).alias("score"),
    )
    return top_k_per_key(scores, ["id"], [F.desc("score"), "keyword"], size).select(
        "id", "rank", "keyword", "score"
    )

"""Text embeddings learned by latent semantic analysis, with randomized subspace iteration (Halko et al., 2011).

The model is a table with one vector per term, so the vocabulary needs no cap and the only matrix collected to the
driver is the small Gram matrix. Articles are grouped into blocks, and each term vector is shuffled once per block,
however many of its articles use the term. The vectors are larger than the text, so blocks are as large as task memory
allows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.matrices import from_matrix, to_matrix, normalize_rows
from newsflow.functions.text import extract_model_terms
from newsflow.plans.joins import lookup_join
from newsflow.plans.staging import materialize, task_count
from newsflow.sources.folder import Folder

_TERM_SCHEMA = "term string, idf double, vector array<float>"
_OVERSAMPLING_DIMENSIONS = 16
_MIN_ARTICLES_PER_BLOCK = 2048
_NUMBERS_PER_BLOCK = 2**22
_TERMS_PER_BATCH = 4096


@dataclass(frozen=True)
class TextEmbedder:
    """LSA model. ``terms`` holds the ``idf`` and the ``size``-dimensional ``vector`` of each vocabulary term."""

    terms: DataFrame
    size: int

    @classmethod
    def fit(
        cls, articles: DataFrame, size: int, passes: int = 2, seed: int = 0
    ) -> "TextEmbedder":
        """Fit a ``size``-dimensional model on ``content``, using every term that occurs in at least two articles."""
        bags = _build_term_bags(articles)
        width = size + _OVERSAMPLING_DIMENSIONS
        num_articles, block_size = _compute_count_and_block_size(bags, width)
        postings = materialize(_build_postings(bags, block_size))
        block_doc_freq = F.size(F.array_distinct("uses"))
        doc_freqs = (
            postings.groupBy("term")
            .agg(F.sum(block_doc_freq).alias("articles"))
            .filter("articles > 1")
        )
        random_vector = F.expr(
            f"transform(sequence(1, {width}), at -> float(xxhash64(term, at, {seed}) / pow(2, 63)))"
        )
        idf = F.log((2 + num_articles) / (1 + F.col("articles")))
        terms = doc_freqs.select(
            "term", idf.alias("idf"), random_vector.alias("vector")
        )
        for remaining in reversed(range(passes)):
            partials = _per_block(
                postings,
                terms,
                partial(_power_iteration_step, width, block_size),
                _TERM_SCHEMA,
            )
            summed = materialize(
                partials.groupBy("term", "idf").agg(_sum_vectors("vector"))
            )
            terms = _rotate_term_vectors(
                summed,
                _compute_whitening_matrix(summed, width)[
                    :, : width if remaining else size
                ],
            )
        return cls(materialize(terms), size)

    def embed(self, articles: DataFrame, key: str) -> DataFrame:
        """Return ``(key, embedding)``: a unit vector per article, or zeros if all its terms are out of vocabulary."""
        bags = _build_term_bags(articles, key)
        schema = "article bigint, embedding array<float>"
        _, block_size = _compute_count_and_block_size(bags, self.size)
        embed_block = partial(_embed_block, self.size, block_size)
        embedded = _per_block(
            _build_postings(bags, block_size), self.terms, embed_block, schema
        )
        embedding = F.coalesce(
            "embedding", F.array_repeat(F.lit(0).cast("float"), self.size)
        )
        return bags.join(embedded, "article", "left").select(
            key, embedding.alias("embedding")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.terms.write.parquet(f"{path}/terms")
        Folder(spark, path).create_text("size.txt", str(self.size))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextEmbedder":
        return cls(
            spark.read.schema(_TERM_SCHEMA).parquet(f"{path}/terms"),
            int(Folder(spark, path).read_text("size.txt")),
        )


def _build_term_bags(articles: DataFrame, *extra_columns: str) -> DataFrame:
    """Tokenize each article and assign it an ``article`` id.

    Ids are consecutive within a partition, so integer division gives blocks of bounded size.
    """
    # A single joined string is far more compact than an array of strings.
    terms = F.array_join(extract_model_terms(F.col("content")), " ").alias("terms")
    return materialize(
        articles.select(
            *extra_columns, F.monotonically_increasing_id().alias("article"), terms
        )
    )


def _terms_as_array() -> Column:
    return F.split(F.nullif("terms", F.lit("")), " ")


def _compute_count_and_block_size(bags: DataFrame, width: int) -> tuple[int, int]:
    """Return the article count and a power-of-two block size, chosen so a block's terms and vectors fit in memory."""
    num_articles, avg_terms = bags.agg(
        F.count("*"), F.avg(F.array_size(_terms_as_array()))
    ).first()
    capacity = max(
        int(_NUMBERS_PER_BLOCK / max(width, avg_terms or 0)), _MIN_ARTICLES_PER_BLOCK
    )
    return num_articles, 2 ** (capacity.bit_length() - 1)


def _build_postings(bags: DataFrame, block_size: int) -> DataFrame:
    """Build a posting list per block and term. ``uses`` has the article's row index in the block per occurrence."""
    position_columns = F.expr(f"article div {block_size} AS block"), F.expr(
        f"int(article % {block_size}) AS row"
    )
    occurrences = bags.select(
        *position_columns, F.explode(_terms_as_array()).alias("term")
    )
    return occurrences.groupBy("block", "term").agg(F.collect_list("row").alias("uses"))


def _per_block(
    postings: DataFrame, terms: DataFrame, compute: Callable, schema: str
) -> DataFrame:
    """Join postings to their term vectors and stream each block through ``compute``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compute(batches)

    # Set the partition count explicitly: a block takes far more compute than its size in bytes suggests.
    joined = lookup_join(postings, terms, "term", spread_by="block")
    return (
        joined.repartition(task_count(postings.sparkSession), "block")
        .groupBy("block")
        .applyInArrow(apply, schema)
    )


def _project(
    batches: Iterator[pa.RecordBatch], width: int, block_size: int
) -> tuple[np.ndarray, list[pa.RecordBatch]]:
    """Return the block's TF-IDF matrix times the term vectors, and a copy of its postings without the vectors.

    Both factors are quantized to integers, so the sums are exact and identical texts get the same vector in any block.
    """
    product = np.zeros((block_size, width), order="F")
    postings = []
    for input_batch in batches:
        for offset in range(0, len(input_batch), _TERMS_PER_BATCH):
            batch = input_batch.slice(offset, _TERMS_PER_BATCH)
            vectors = np.rint(
                to_matrix(batch["vector"], width)
                * batch["idf"].to_numpy()[:, None]
                * 2**24
            )
            product += _sparse_product(
                *_sparse_term_frequencies(batch), vectors, block_size
            )
            postings.append(batch.drop_columns("vector").take(np.arange(len(batch))))
    return product / 2**24, postings


def _embed_block(
    size: int, block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    product, postings = _project(batches, size, block_size)
    rows = np.flatnonzero(product.any(axis=1))
    article_ids = postings[0]["block"][0].as_py() * block_size + rows
    yield pa.record_batch(
        {
            "article": article_ids,
            "embedding": from_matrix(normalize_rows(product[rows]).astype(np.float32)),
        }
    )


def _power_iteration_step(
    width: int, block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the block's contribution to ``A.T @ A @ vectors``, where ``A`` is the row-normalized TF-IDF matrix."""
    product, postings = _project(batches, width, block_size)
    entries = list(map(_tf_idf, postings))
    squared_norms = sum(
        np.bincount(article, weight**2, block_size) for article, _, weight in entries
    )
    product /= np.maximum(squared_norms, np.finfo(float).tiny)[:, None]
    for batch, (article, term, weight) in zip(postings, entries):
        vectors = _sparse_product(term, article, weight, product, len(batch)).astype(
            np.float32
        )
        yield pa.record_batch(
            {"term": batch["term"], "idf": batch["idf"], "vector": from_matrix(vectors)}
        )


def _sparse_term_frequencies(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert postings to a COO matrix ``(article, term, frequency)``, with log-scaled, quantized frequencies."""
    term = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["uses"]).to_numpy()
    )
    packed_keys, counts = np.unique(
        term * 2**32 + batch["uses"].flatten().to_numpy(), return_counts=True
    )
    return packed_keys % 2**32, packed_keys // 2**32, np.rint(np.log1p(counts) * 2**8)


def _tf_idf(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    article, term, frequency = _sparse_term_frequencies(batch)
    return article, term, frequency * batch["idf"].to_numpy()[term]


def _sparse_product(
    row: np.ndarray,
    column: np.ndarray,
    weight: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    columns = [
        np.bincount(row, weight * values[column], num_rows)
        for values in np.ascontiguousarray(dense.T)
    ]
    return np.stack(columns, dtype=float).T


def _sum_vectors(column: str) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column)))).alias(column)


def _compute_whitening_matrix(terms: DataFrame, width: int) -> np.ndarray:
    """Return the matrix that orthonormalizes the columns of the term vectors.

    Components are sorted by descending eigenvalue, and those beyond the numerical rank are zeroed.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            vectors = to_matrix(batch["vector"], width)
            gram += vectors.T @ vectors
        yield pa.record_batch({"row": np.arange(width), "numbers": from_matrix(gram)})

    partials = terms.select("vector").mapInArrow(
        compute_partial_gram, "row bigint, numbers array<double>"
    )
    gram_rows = partials.groupBy("row").agg(_sum_vectors("numbers")).toArrow()
    gram = np.zeros((width, width))
    gram[gram_rows["row"].to_numpy()] = to_matrix(gram_rows["numbers"], width)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return (
        eigenvectors
        / np.sqrt(np.where(eigenvalues > 1e-10 * eigenvalues[-1], eigenvalues, np.inf))
    )[:, ::-1]


def _rotate_term_vectors(terms: DataFrame, rotation: np.ndarray) -> DataFrame:
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = (to_matrix(batch["vector"], len(rotation)) @ rotation).astype(
                np.float32
            )
            yield batch.drop_columns("vector").append_column(
                "vector", from_matrix(vectors)
            )

    return terms.mapInArrow(rotate, _TERM_SCHEMA)

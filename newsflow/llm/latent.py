"""Latent semantic analysis of passages using hashed TF-IDF and a distributed randomised SVD.

The SVD follows Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011. The passage-term matrix is never
materialised: each task multiplies its rows by a basis whose size (term slots by rank) is independent of the corpus.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm import words
from newsflow.llm.corpus import share, slice_text_batches
from newsflow.llm.phrases import TripleIndex

# Number of hash buckets for terms. Slot 0 is reserved for padding and has zero weight.
TERM_SLOTS = 2**15
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
# Added to each term's relative document frequency to cap the IDF of the rarest terms.
_SMOOTHING = 0.02
# Added to the document count so that terms do not appear common in a very small corpus.
_PRIOR_DOCUMENTS = 20
_OVERSAMPLING = 8
_SLOTS_PER_SLAB = 512
_ROWS_PER_CHUNK = 64
_SLOTS_PER_CHUNK = 2**17
# Each task outputs a matrix the size of the basis, so its input should be several times larger.
_PASSAGES_PER_TASK = 2**20

# Given a basis, returns ``A.T @ A @ basis`` for a matrix ``A`` whose rows are distributed across the cluster.
GramOperator = Callable[[np.ndarray], np.ndarray]


class Passages(NamedTuple):
    """Sliding-window passages with 50% overlap.

    Passage ``k`` consists of the term slots in rows ``first[k]`` and ``first[k] + 1`` of ``strides``. It starts at word
    ``start[k]`` of text ``owner[k]``.
    """

    strides: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    start: np.ndarray

    def slots(self) -> np.ndarray:
        return np.hstack([self.strides[self.first], self.strides[self.first + 1]])

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Sum ``table`` over each passage's slots, looking up each word once rather than once per passage."""
        stride_sums = sum_rows(table, self.strides)
        return stride_sums[self.first] + stride_sums[self.first + 1]


def term_slots(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(TERM_SLOTS - 1) >> 32).astype(np.int32) + 1


def split_passages(hashes: np.ndarray, offsets: np.ndarray) -> Passages:
    """Split the texts delimited by ``offsets`` into passages that cover every word.

    Term frequency is damped by counting each term at most once per stride.
    """
    word_counts = np.diff(offsets)
    stride_counts = np.where(
        word_counts > 0, np.maximum(-(-word_counts // STRIDE), 2), 0
    )
    stride_offsets = words.counts_to_offsets(stride_counts)
    strides = np.zeros(stride_offsets[-1] * STRIDE, np.int32)
    strides[words.concat_ranges(stride_offsets[:-1] * STRIDE, word_counts)] = (
        term_slots(hashes)
    )
    text_ids, positions = words.enumerate_groups(np.maximum(stride_counts - 1, 0))
    strides = np.sort(strides.reshape(-1, STRIDE), axis=1)
    strides[:, 1:] *= strides[:, 1:] != strides[:, :-1]
    return Passages(
        strides, stride_offsets[text_ids] + positions, text_ids, positions * STRIDE
    )


def sum_rows(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Compute ``table[slots].sum(axis=1)`` in chunks that fit in the CPU cache."""
    sums = np.empty((len(slots), *table.shape[1:]), table.dtype)
    for start in range(0, len(slots), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        table.take(slots[chunk].T, axis=0).sum(axis=0, out=sums[chunk])
    return sums


def compute_idf(texts: DataFrame, query_triples: TripleIndex) -> tuple[np.ndarray, int]:
    """Return each slot's smoothed inverse document frequency over ``texts``, and the approximate passage count.

    Word occurrences that match one of the ``query_triples`` are excluded. Otherwise, every copy of a query passage
    would lower the IDF of its words until the surrounding words dominated its vector.
    """
    shared_triples = share(texts.sparkSession, query_triples)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Two extra slots hold the document count and the word count.
        counts = np.zeros(TERM_SLOTS + 2, np.int64)
        for batch in slice_text_batches(batches):
            terms = words.split_terms(batch["text"])
            hashes, text_ids = terms.hashes(), terms.owners()
            keys = np.sort(
                (text_ids * TERM_SLOTS + term_slots(hashes))[
                    ~shared_triples.value.cover(hashes, text_ids)
                ]
            )
            counts[:-2] += np.bincount(
                keys[words.differs_from_previous(keys)] & TERM_SLOTS - 1,
                minlength=TERM_SLOTS,
            )
            counts[-2:] += batch.num_rows, len(hashes)
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        texts.select("text")
        .mapInArrow(count_doc_frequencies, "slot bigint, n bigint")
        .groupBy("slot")
        .agg(F.sum("n"))
        .toArrow()
    )
    shared_triples.destroy()
    counts = np.zeros(TERM_SLOTS + 2)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    idf = np.log(
        (1 + _SMOOTHING) / (counts[:-2] / (counts[-2] + _PRIOR_DOCUMENTS) + _SMOOTHING)
    )
    idf[0] = 0
    return idf.astype(np.float32), int(counts[-1] // STRIDE)


def gaussian_test_matrix(
    rank: int, seed: int = 0, towards: GramOperator | None = None
) -> np.ndarray:
    """Return a Gaussian test matrix, optionally warm-started from the singular vectors of another matrix.

    ``towards`` is the Gram operator of that matrix and should be cheap to apply.
    """
    gaussian = np.random.default_rng(seed).standard_normal(
        (TERM_SLOTS, rank + _OVERSAMPLING), np.float32
    )
    if towards is None:
        return gaussian
    warm_start = randomised_svd(towards, gaussian, gaussian.shape[1], passes=2)
    return np.hstack([warm_start, gaussian[:, warm_start.shape[1] :] / TERM_SLOTS**0.5])


def randomised_svd(
    gram: GramOperator, test_matrix: np.ndarray, rank: int, passes: int = 3
) -> np.ndarray:
    """Return the leading right singular vectors as columns, after ``passes`` power iterations from ``test_matrix``.

    The Nystrom method recovers them from the last product, avoiding the extra pass over the data that the standard
    method needs. If the matrix's rank is below ``rank``, fewer vectors are returned.
    """
    if passes < 1:
        raise ValueError("The SVD needs at least one pass.")
    product = test_matrix
    for _ in range(passes):
        basis = _orthonormalize(product)
        if not basis.size:
            return basis
        product = gram(basis)
    return _orthonormalize(
        product @ _inverse_sqrt_factor(basis.T @ product, floor=1e-6)
    )[:, ::-1][:, :rank]


def row_gram_operator(rows: DataFrame, idf: np.ndarray) -> GramOperator:
    """Build the Gram operator for the L2-normalised TF-IDF vectors of the ``slots`` arrays in the staged ``rows``."""
    return partial(_gram_product, rows.select("slots"), _project_rows, idf)


def passage_gram_operator(
    texts: DataFrame, idf: np.ndarray, passages: int
) -> GramOperator:
    """Build the Gram operator for the L2-normalised TF-IDF vectors of all passages in ``texts``.

    ``passages`` is the approximate passage count, used to choose the number of partitions.
    """
    n_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        passages // _PASSAGES_PER_TASK,
    )
    return partial(
        _gram_product,
        texts.select("text").coalesce(n_partitions),
        _project_passages,
        idf,
    )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return the left singular vectors of ``matrix`` in ascending order of singular value."""
    matrix_f64 = matrix.astype(np.float64)
    return (
        matrix_f64 @ _inverse_sqrt_factor(matrix_f64.T @ matrix_f64, floor=1e-10)
    ).astype(np.float32)


def _inverse_sqrt_factor(matrix: np.ndarray, floor: float) -> np.ndarray:
    """Return the eigenvectors scaled by ``1 / sqrt(eigenvalue)``, for eigenvalues above ``floor`` times the largest."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    is_significant = eigenvalues > floor * eigenvalues.max(initial=0)
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def _gram_product(
    rows: DataFrame, project: Callable, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, summing the partial products on the executors by slab (a block of term slots)."""
    schema = "slab bigint, numbers binary"
    shared = rows.sparkSession.sparkContext.broadcast((idf, idf[:, None] * basis))
    partial_products = rows.mapInArrow(
        partial(_partial_gram_product, shared, project), schema
    )
    slabs = partial_products.groupBy("slab").applyInArrow(_sum_slabs, schema).toArrow()
    shared.destroy()
    product = np.zeros(
        (TERM_SLOTS // _SLOTS_PER_SLAB, _SLOTS_PER_SLAB * basis.shape[1]), np.float32
    )
    for slab_id, values in zip(*slabs.columns):
        product[slab_id.as_py()] = np.frombuffer(values.as_buffer(), np.float32)
    return product.reshape(basis.shape)


def _partial_gram_product(
    shared: Broadcast, project: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's contribution to the Gram product.

    ``project`` yields ``(slots, vectors)`` pairs. Each row's vector is added to the product at each of its slots.
    """
    idf, term_vectors = shared.value
    product = np.zeros_like(term_vectors)
    for slots, vectors in project(batches, idf, term_vectors):
        chunk_size = max(_SLOTS_PER_CHUNK // slots.shape[1], 1)
        for start in range(0, len(slots), chunk_size):
            _scatter_add(
                product,
                slots[start : start + chunk_size],
                vectors[start : start + chunk_size],
            )
    slabs = (idf[:, None] * product).reshape(TERM_SLOTS // _SLOTS_PER_SLAB, -1)
    nonzero_slab_ids = np.flatnonzero(slabs.any(axis=1))
    yield pa.record_batch(
        {
            "slab": nonzero_slab_ids,
            "numbers": words.rows_as_binary(slabs[nonzero_slab_ids]),
        }
    )


def _project_rows(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, term_vectors: np.ndarray
) -> Iterator[tuple]:
    for batch in batches:
        slots = to_padded_matrix(
            batch["slots"].flatten().to_numpy(),
            pc.list_value_length(batch["slots"]).to_numpy(),
        )
        yield slots, sum_rows(term_vectors, slots) / np.square(tfidf_norms(slots, idf))[
            :, None
        ]


def _project_passages(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, term_vectors: np.ndarray
) -> Iterator[tuple]:
    """Yield each stride with the summed projections of the passages containing it, so each word is visited once."""
    for batch in slice_text_batches(batches):
        terms = words.split_terms(batch["text"])
        passages = split_passages(terms.hashes(), terms.bounds)
        vectors = (
            passages.sums(term_vectors)
            / np.square(tfidf_norms(passages.slots(), idf))[:, None]
        )
        stride_vectors = np.zeros((len(passages.strides), vectors.shape[1]), np.float32)
        stride_vectors[passages.first] = vectors
        stride_vectors[passages.first + 1] += vectors
        yield passages.strides, stride_vectors


def _scatter_add(table: np.ndarray, slots: np.ndarray, vectors: np.ndarray) -> None:
    """Apply ``table[slot] += vectors[row]`` for every non-padding slot of every row.

    Slots are bucketed by frequency. Each bucket's row indices go into one padded matrix, which ``sum_rows`` reduces.
    """
    counts = np.bincount(slots.ravel())
    row_ids = np.argsort(slots.astype(np.uint16), None, "stable") // slots.shape[1]
    offsets = words.counts_to_offsets(counts)
    padded_vectors = np.vstack([np.zeros_like(vectors[:1]), vectors])
    used_slots = np.flatnonzero(counts[1:]) + 1
    bucket_ids = np.frexp(counts[used_slots] - 1)[1]
    for bucket_id in np.unique(bucket_ids):
        bucket = used_slots[bucket_ids == bucket_id]
        indices = to_padded_matrix(
            row_ids[words.concat_ranges(offsets[bucket], counts[bucket])] + 1,
            counts[bucket],
        )
        table[bucket] += sum_rows(padded_vectors, indices)


def _sum_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        slab_id = batch["slab"][:1]
        total += (
            words.to_byte_buffer(batch["numbers"])[0]
            .view(np.float32)
            .reshape(batch.num_rows, -1)
            .sum(0, np.float64)
        )
    yield pa.record_batch(
        {"slab": slab_id, "numbers": [total.astype(np.float32).tobytes()]}
    )


def to_padded_matrix(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Split ``values`` into groups of sizes ``counts`` and return them as the rows of a zero-padded matrix."""
    matrix = np.zeros((len(counts), counts.max(initial=1)), values.dtype)
    matrix[words.enumerate_groups(counts)] = values
    return matrix


def tfidf_norms(slots: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row's TF-IDF vector.

    Squared term counts are computed using the fact that ``n**2`` is the sum of the first ``n`` odd numbers.
    """
    sorted_slots = np.sort(slots, axis=1)
    positions = np.arange(slots.shape[1], dtype=np.int16)
    run_start = np.maximum.accumulate(
        (np.diff(sorted_slots, axis=1, prepend=np.int32(-1)) != 0) * positions, axis=1
    )
    return np.sqrt(
        (np.square(idf).take(sorted_slots) * (2 * (positions - run_start) + 1)).sum(
            axis=1
        )
    )

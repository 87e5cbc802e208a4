"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is projected into a latent space and compared with the benchmark by cosine similarity. This is
approximate, so verbatim copies are also found by exact lookup. Each candidate is then verified at the word level, using
the longest common subsequence and a search for the item's answer. The benchmark is broadcast in blocks of bounded size
to avoid shuffling the documents.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsflow.llm import latent, words
from newsflow.llm.corpus import (
    map_text_batches,
    deduplicate_by_id,
    share,
    stage,
    text_or_empty,
    select_texts,
    exclude_ids,
)
from newsflow.llm.phrases import PhraseIndex, index_phrases, index_triples

log = logging.getLogger(__name__)

_CHUNK_WORDS = 64
_TRAILING_WORDS = 5
_PASSAGES_PER_BATCH = 256
_LEAK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "item_id"), pa.int64()),
        **dict.fromkeys(("cosine", "overlap"), pa.float64()),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for benchmark leak detection.

    A passage is a candidate if its cosine similarity is at least ``min_cosine``, or if a contiguous match of
    ``min_overlap`` of the item's words (at least ``min_words``) starts in it. A candidate is a leak if the surrounding
    text contains ``min_overlap`` of the item's words in order, or ``min_overlap_with_answer`` of them plus the answer.

    An item shorter than ``min_words`` must match exactly and in full. If its words also total less than ``min_bytes``
    in UTF-8, its explicit answer must appear within 64 words of it. An item that meets neither minimum even with its
    answer is indistinguishable from a chance match, so it is skipped and counted in a warning.

    The latent space has ``rank`` dimensions. It is fitted on all benchmark chunks and all corpus passages, with both
    sources weighted equally. The corpus is scanned ``svd_passes`` times for the fit, and twice per ``block_size``
    benchmark chunks: once for document frequencies, which exclude copies of those chunks, and once for the search.
    """

    min_cosine: float = 0.25
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.45
    min_words: int = 6
    rank: int = 128
    svd_passes: int = 1
    block_size: int = 20_000
    seed: int = 0
    min_bytes: int = 16


class _BenchmarkBlock(NamedTuple):
    """Benchmark chunks (``pieces``) and short items, with the vectors and indexes a task needs to search for them."""

    term_vectors: np.ndarray
    idf: np.ndarray
    probes: np.ndarray
    runs: PhraseIndex
    pieces: list[dict]
    short_openings: PhraseIndex
    short_items: list[dict]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return ``(doc_id, item_id, cosine, overlap, answer_found)`` for each benchmark item found in each document.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the item's trailing words.
    Matching ignores case and punctuation. A long item is scored with a sliding window that moves one word at a time,
    sized by dividing the item into the fewest equal chunks of up to 64 words. A match on any window counts as a leak,
    and the best match's scores are reported. Items shorter than ``search.min_words`` are matched exactly and have a
    null ``cosine``.

    Null and empty texts never match. Rows with duplicate or null ids are all searched, and their results are grouped
    by id. Other columns are ignored, and the result is empty if either input is empty.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    items = _select_benchmark_items(benchmark)
    chunks = _chunk_items(items, search.min_words).withColumn("kind", F.lit("piece"))
    queries = stage(
        chunks.unionByName(_select_short_items(items, search), allowMissingColumns=True)
    )
    counts = Counter(dict(queries.groupBy("kind").count().collect()))
    if n_skipped := counts.pop("too_short", 0):
        log.warning(
            "%d benchmark items are too short to be told from chance and are not searched for.",
            n_skipped,
        )
    idf, term_vectors = _fit_lsa(
        texts, queries.where("kind = 'piece'"), counts["piece"], search
    )

    leak_dfs = []
    for block_rows in _collect_blocks(
        queries.where("kind != 'too_short'"), counts.total(), search.block_size
    ):
        block = share(spark, _build_block(block_rows, idf, term_vectors, search))
        leak_dfs.append(
            stage(
                map_text_batches(
                    texts,
                    partial(_find_batch_leaks, block, search),
                    from_arrow_schema(_LEAK_SCHEMA),
                    size=2**19,
                )
            )
        )
        block.destroy()
    best_match = F.max(F.struct("overlap", "answer_found", "cosine")).alias("best")
    leaks = (
        reduce(DataFrame.union, leak_dfs).groupBy("doc_id", "item_id").agg(best_match)
    )
    return leaks.select(
        "doc_id", "item_id", "best.cosine", "best.overlap", "best.answer_found"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Apply ``deduplicate_by_id``, then drop the documents flagged by ``find_leaks``. All columns are preserved."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents, find_leaks(documents, benchmark, search).select("doc_id").distinct()
    )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel algorithm (Hyyrö, 2004)."""
    match_masks: dict[int, int] = {}
    for position, item in enumerate(left):
        match_masks[item] = match_masks.get(item, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for mask in filter(None, map(match_masks.get, right)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(left) - unmatched.bit_count()


def _select_benchmark_items(benchmark: DataFrame) -> DataFrame:
    answer = (
        F.coalesce(F.col("answer").cast("string"), F.lit(""))
        if "answer" in benchmark.columns
        else F.lit("")
    )
    return benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty(), answer.alias("answer")
    )


def _chunk_items(items: DataFrame, min_words: int) -> DataFrame:
    """Split items into chunks ``(item_id, slots, words, stretch, answer)``, the last three as packed word hashes.

    Chunks of a long item overlap by half. ``stretch`` is the chunk padded with enough surrounding words that every
    chunk-sized window of the item falls within some ``stretch``.
    """

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        terms = words.split_terms(batch["text"])
        answer_terms = words.split_terms(batch["answer"])
        hashes, counts = terms.hashes(), terms.counts()
        n_parts = np.where(counts >= max(min_words, 1), -(-counts // _CHUNK_WORDS), 0)
        item, rank = words.enumerate_groups(np.maximum(2 * n_parts - 1, 0))
        sizes = counts[item] // n_parts[item]
        starts = terms.bounds[item] + (counts[item] - sizes) * rank // np.maximum(
            2 * n_parts[item] - 2, 1
        )
        ends, margins = starts + sizes, sizes // 4 + 1
        padded_bounds = np.clip(
            [starts - margins, ends + margins],
            terms.bounds[item],
            terms.bounds[item + 1],
        ).T
        answers = np.split(answer_terms.hashes(), answer_terms.bounds[1:-1])
        suffixes = [
            item_hashes[-_TRAILING_WORDS:]
            for item_hashes in np.split(hashes, terms.bounds[1:-1])
        ]
        chunks = [hashes[start:end] for start, end in zip(starts, ends)]
        return {
            "item_id": batch["item_id"].take(item),
            "slots": pa.array(
                [np.unique(latent.term_slots(chunk)) for chunk in chunks],
                pa.list_(pa.int32()),
            ),
            "words": pa.array([chunk.tobytes() for chunk in chunks], pa.binary()),
            "stretch": pa.array(
                [hashes[start:end].tobytes() for start, end in padded_bounds],
                pa.binary(),
            ),
            "answer": pa.array(
                [
                    (answers[i] if len(answers[i]) else suffixes[i]).tobytes()
                    for i in item
                ],
                pa.binary(),
            ),
        }

    return map_text_batches(
        items,
        chunk_batch,
        "item_id bigint, slots array<int>, words binary, stretch binary, answer binary",
    )


def _select_short_items(items: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Return ``(item_id, words, answer, kind)`` for items that have at least one word but are too short to chunk."""

    def encode_batch(batch: pa.RecordBatch) -> dict:
        counts, answer_counts = (
            words.split_terms(batch[column]).counts() for column in ("text", "answer")
        )
        terms = words.split_unspaced(batch["text"])
        answers = words.split_unspaced(batch["answer"])
        short_idx = np.flatnonzero((counts < search.min_words) & (terms.counts() > 0))
        valid_alone = terms.sizes() >= search.min_bytes
        valid_with_answer = terms.sizes() + answers.sizes() >= search.min_bytes
        valid_with_answer |= counts + answer_counts >= search.min_words
        text_hashes, answer_hashes = (
            np.split(field.hashes(), field.bounds[1:-1]) for field in (terms, answers)
        )
        return {
            "item_id": batch["item_id"].take(short_idx),
            "words": pa.array(
                [text_hashes[i].tobytes() for i in short_idx], pa.binary()
            ),
            "answer": pa.array(
                [answer_hashes[i].tobytes() for i in short_idx], pa.binary()
            ),
            "kind": pa.array(
                np.select(
                    [valid_alone, valid_with_answer],
                    ["alone", "with_answer"],
                    "too_short",
                )[short_idx],
                pa.string(),
            ),
        }

    return map_text_batches(
        items, encode_batch, "item_id bigint, words binary, answer binary, kind string"
    )


def _collect_blocks(
    queries: DataFrame, n_queries: int, block_size: int
) -> Iterator[list[dict]]:
    n_blocks = n_queries // block_size + 1
    for block_id in range(n_blocks):
        yield queries.where(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(n_blocks)) == block_id
        ).toArrow().to_pylist()


def _unpack_hashes(rows: list[dict], column: str) -> list[np.ndarray]:
    return [np.frombuffer(row[column], np.uint64) for row in rows]


def _fit_lsa(
    texts: DataFrame, chunks: DataFrame, n_chunks: int, search: LeakSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each term slot's IDF and latent vector. Initialising from the benchmark chunks saves corpus scans."""
    idf = np.zeros(latent.TERM_SLOTS, np.float32)
    for block_rows in _collect_blocks(chunks, n_chunks, search.block_size):
        block_idf, n_passages = latent.compute_idf(
            texts, index_triples(_unpack_hashes(block_rows, "words"))
        )
        idf = np.maximum(idf, block_idf)
    benchmark_gram = latent.row_gram_operator(chunks, idf)
    corpus_gram = latent.passage_gram_operator(texts, idf, n_passages)

    def combined_gram(basis: np.ndarray) -> np.ndarray:
        return benchmark_gram(basis) / max(n_chunks, 1) + corpus_gram(basis) / max(
            n_passages, 1
        )

    initial_basis = latent.gaussian_test_matrix(
        search.rank, search.seed, towards=benchmark_gram
    )
    return idf, idf[:, None] * latent.randomised_svd(
        combined_gram, initial_basis, search.rank, search.svd_passes
    )


def _build_block(
    queries: list[dict],
    idf: np.ndarray,
    term_vectors: np.ndarray,
    search: LeakSearchConfig,
) -> _BenchmarkBlock:
    """Build the probe vectors and phrase indexes for one block of benchmark queries.

    A chunk's probe is its latent vector, rescaled to compensate for what the projection loses. Its dot product with a
    passage's latent vector is then an unbiased estimate of their TF-IDF cosine similarity, so one threshold works
    regardless of how well the latent space represents an item.
    """
    chunks = [row for row in queries if row["kind"] == "piece"]
    short_items = [row for row in queries if row["kind"] != "piece"]
    slot_lists = [chunk.pop("slots") for chunk in chunks]
    slots = latent.to_padded_matrix(
        np.fromiter(chain.from_iterable(slot_lists), int),
        np.fromiter(map(len, slot_lists), int),
    )
    vectors = (
        latent.sum_rows(term_vectors, slots) / latent.tfidf_norms(slots, idf)[:, None]
    )
    probes = vectors / np.maximum(np.square(vectors).sum(axis=1, keepdims=True), 1e-6)
    match_lengths = [
        _min_match_length(len(chunk), search)
        for chunk in _unpack_hashes(chunks, "words")
    ]
    ngram_index = index_phrases(_unpack_hashes(chunks, "stretch"), match_lengths)
    prefixes = [
        item_hashes[:_CHUNK_WORDS]
        for item_hashes in _unpack_hashes(short_items, "words")
    ]
    prefix_index = index_phrases(prefixes, list(map(len, prefixes)))
    return _BenchmarkBlock(
        term_vectors,
        idf,
        np.ascontiguousarray(probes.T, np.float32),
        ngram_index,
        chunks,
        prefix_index,
        short_items,
    )


def _min_match_length(size: int, search: LeakSearchConfig) -> int:
    """Return the minimum number of consecutive matching words that counts as a leak of a ``size``-word chunk."""
    return next(
        (
            n
            for n in range(max(search.min_words, 1), size)
            if n / size >= search.min_overlap
        ),
        size,
    )


def _find_batch_leaks(
    shared: Broadcast, search: LeakSearchConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    block, terms, leaks = shared.value, words.split_terms(batch["text"]), []
    hashes = terms.hashes()
    passages = latent.split_passages(hashes, terms.bounds)
    exact_matches = block.runs.find(hashes, terms.bounds)
    for passage_idx, chunk_idx, cosine in _find_candidates(
        passages, exact_matches, block, search.min_cosine
    ):
        chunk = block.pieces[chunk_idx]
        doc_idx = passages.owner[passage_idx]
        start = passages.start[passage_idx]
        size = len(chunk["words"]) // 8
        text = hashes[terms.bounds[doc_idx] : terms.bounds[doc_idx + 1]]
        context = text[max(start - size, 0) :]
        length = latent.PASSAGE_WORDS + 2 * size
        answer_found = (
            chunk["answer"]
            in context[: length + _CHUNK_WORDS + len(chunk["answer"]) // 8].tobytes()
        )
        threshold = (
            search.min_overlap_with_answer if answer_found else search.min_overlap
        )
        overlap = _max_overlap(
            np.frombuffer(chunk["stretch"], np.uint64).tolist(),
            size,
            context[:length],
            threshold,
        )
        if overlap >= threshold:
            leaks.append(
                (
                    batch["doc_id"][doc_idx].as_py(),
                    chunk["item_id"],
                    round(cosine, 3),
                    overlap,
                    answer_found,
                )
            )
    if block.short_items:
        leaks += _find_short_item_leaks(block, batch)
    return pa.RecordBatch.from_pylist(
        [dict(zip(_LEAK_SCHEMA.names, leak)) for leak in leaks], _LEAK_SCHEMA
    )


def _find_short_item_leaks(block: _BenchmarkBlock, batch: pa.RecordBatch) -> set[tuple]:
    terms = words.split_unspaced(batch["text"])
    leaks = set()
    hashes = terms.hashes()
    for doc_idx, start, item_indices in block.short_openings.find(hashes, terms.bounds):
        text = hashes[terms.bounds[doc_idx] : terms.bounds[doc_idx + 1]]
        for item in (block.short_items[i] for i in item_indices):
            end = start + len(item["words"]) // 8
            radius = _CHUNK_WORDS + len(item["answer"]) // 8
            contexts = text[max(start - radius, 0) : start], text[end : end + radius]
            answer_found = any(
                item["answer"] in context.tobytes() for context in contexts
            )
            if text[start:end].tobytes() == item["words"] and (
                answer_found or item["kind"] == "alone"
            ):
                leaks.add(
                    (
                        batch["doc_id"][doc_idx].as_py(),
                        item["item_id"],
                        None,
                        1.0,
                        answer_found,
                    )
                )
    return leaks


def _max_overlap(
    padded_chunk: list[int], size: int, context: np.ndarray, threshold: float
) -> float:
    """Return the highest LCS ratio between ``context`` and any ``size``-word window of ``padded_chunk``.

    The result is exact at or above ``threshold``, and may be an upper bound below it.
    """
    text = context.tolist()
    upper_bound = min(lcs_length(padded_chunk, text), size)
    if len(padded_chunk) == size or upper_bound / size < threshold:
        return upper_bound / size
    best = start = 0
    while best < upper_bound and start + size <= len(padded_chunk):
        matched = lcs_length(padded_chunk[start : start + size], text)
        best = max(best, matched)
        # Shifting by one word adds at most one match, so skip windows that cannot beat the best so far.
        start += best - matched + 1
    return best / size


def _find_candidates(
    passages: latent.Passages,
    exact_matches: Iterator[tuple],
    block: _BenchmarkBlock,
    min_cosine: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(passage, chunk, cosine)`` if the pair reaches ``min_cosine`` or an exact match starts in the passage."""
    offsets = words.counts_to_offsets(np.bincount(passages.owner)).tolist()
    matches_by_batch = defaultdict(list)
    for doc_idx, word_idx, chunk_indices in exact_matches:
        passage_idx = min(
            offsets[doc_idx] + word_idx // latent.STRIDE, offsets[doc_idx + 1] - 1
        )
        matches_by_batch[passage_idx // _PASSAGES_PER_BATCH].append(
            (passage_idx % _PASSAGES_PER_BATCH, chunk_indices)
        )

    vectors = (
        passages.sums(block.term_vectors)
        / latent.tfidf_norms(passages.slots(), block.idf)[:, None]
    )
    for start in range(0, len(vectors), _PASSAGES_PER_BATCH):
        cosines = vectors[start : start + _PASSAGES_PER_BATCH] @ block.probes
        is_candidate = cosines >= min_cosine
        for row, chunk_indices in matches_by_batch[start // _PASSAGES_PER_BATCH]:
            is_candidate[row, chunk_indices] = True
        rows, chunk_indices = np.divmod(np.flatnonzero(is_candidate), len(block.pieces))
        yield from zip(
            (start + rows).tolist(),
            chunk_indices.tolist(),
            cosines[rows, chunk_indices].clip(-1, 1).tolist(),
        )

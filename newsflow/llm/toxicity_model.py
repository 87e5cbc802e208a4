"""Feature extraction and training for the toxicity model.

Each word is represented by a learned word embedding, the mean of its learned character n-gram embeddings, and two
evidence features: the word's class polarity, and the toxicity score of its most predictive n-gram. Labels are
document-level, so both scoring and training use each document's highest-scoring window.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from newsflow.llm import gru, words
from newsflow.llm.corpus import slice_text_batches

WINDOW_WORDS = 128
WINDOW_STRIDE = 104
_EVIDENCE_SLOTS = 2**20
_EMBEDDING_SLOTS = 2**16
_EMBEDDING_SIZE = 5
_HIDDEN_SIZE = 12
_ATTENTION_SIZE = 6
_EVIDENCE_SCALE = 6
_FOLDS = 5
_BATCH_WINDOWS = 64
_EMBEDDING_LEARNING_RATE = 0.1
_NETWORK_LEARNING_RATE = 0.02
_WINDOWS_PER_CHUNK = 256
_WORDS_PER_CHUNK = 20_000


class EncodedTexts(NamedTuple):
    """Dictionary-encoded texts: word ``k`` has vocabulary id ``ids[k]``, and ``bounds`` holds the text offsets.

    Entry ``v`` has the hashed ``features[offsets[v]:offsets[v + 1]]``: first the word, then its character n-grams.
    """

    ids: np.ndarray
    bounds: np.ndarray
    features: np.ndarray
    offsets: np.ndarray

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of sliding windows covering every word. Empty texts get one window."""
        window_counts = 1 + -(
            -np.maximum(np.diff(self.bounds) - WINDOW_WORDS, 0) // WINDOW_STRIDE
        )
        text_idx, window_idx = words.enumerate_groups(window_counts)
        return text_idx, self.bounds[text_idx] + window_idx * WINDOW_STRIDE

    def window_ids(self, text_idx: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return the vocabulary ids of the windows, one window per column, padded with -1 past the end of a text."""
        positions = start + np.arange(WINDOW_WORDS)[:, None]
        ids = np.full(positions.shape, -1)
        mask = positions < self.bounds[text_idx + 1]
        ids[mask] = self.ids[positions[mask]]
        return ids

    def features_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.offsets[entries + 1] - self.offsets[entries]
        return self.features[
            words.concat_ranges(self.offsets[entries], counts)
        ], words.counts_to_offsets(counts)

    def vocabulary_parts(self) -> list[np.ndarray]:
        return np.array_split(
            np.arange(len(self.offsets) - 1), len(self.offsets) // _WORDS_PER_CHUNK + 1
        )


class _FeatureTable:
    """A fixed-size hash table of feature values, 0 for unknown features. Collisions keep the larger magnitude."""

    def __init__(self, features: np.ndarray, values: np.ndarray):
        order = np.flatnonzero(values)[
            np.argsort(np.abs(values[values != 0]), kind="stable")
        ]
        slots = features[order] & _EVIDENCE_SLOTS - 1
        self._features = np.zeros(_EVIDENCE_SLOTS, np.int32)
        self._values = np.zeros(_EVIDENCE_SLOTS, np.float32)
        self._features[slots], self._values[slots] = features[order], values[order]

    def __getitem__(self, features: np.ndarray) -> np.ndarray:
        slots = features & _EVIDENCE_SLOTS - 1
        return self._values[slots] * (self._features[slots] == features)


class Evidence:
    """Target encoding of words and their n-grams, from the ``counts`` of clean and toxic texts per vocabulary entry.

    An n-gram is scored by how far the Wilson lower bound on its toxic rate exceeds the base rate over all words.
    """

    def __init__(self, encoded: EncodedTexts, counts: np.ndarray, z: float = 3.0):
        polarity = (counts[1] - counts[0]) / (counts.sum(axis=0) + z)
        self._leanings = _FeatureTable(encoded.features[encoded.offsets[:-1]], polarity)
        ngrams = pa.array(encoded.features).dictionary_encode()
        n_clean, n_toxic = ngram_counts = np.zeros(
            (2, len(ngrams.dictionary)), np.float32
        )
        for label in (0, 1):
            np.add.at(
                ngram_counts[label],
                ngrams.indices.to_numpy(),
                np.repeat(counts[label], np.diff(encoded.offsets)),
            )
        margin = z * np.sqrt(
            n_toxic * n_clean / np.maximum(n_toxic + n_clean, 1) + z**2 / 4
        )
        lower_bound = (n_toxic + z**2 / 2 - margin) / (n_toxic + n_clean + z**2)
        base_rate = counts[1].sum() / (counts.sum() + 1)
        self._marks = _FeatureTable(
            ngrams.dictionary.to_numpy(),
            np.maximum(lower_bound - base_rate, 0) / (1 - base_rate),
        )

    def on(self, encoded: EncodedTexts) -> np.ndarray:
        """Return the word polarity and the scaled maximum n-gram score of each vocabulary entry."""
        feature_starts = encoded.offsets[:-1]
        max_ngram_score = np.maximum.reduceat(
            self._marks[encoded.features], feature_starts
        )
        return np.column_stack(
            [
                self._leanings[encoded.features[feature_starts]],
                _EVIDENCE_SCALE * max_ngram_score,
            ]
        )


@dataclass
class ToxicityModel:
    """A trained toxicity classifier. Its arrays take about 20 MB regardless of the training set size."""

    weights: gru.Weights
    embeddings: np.ndarray
    evidence: Evidence

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over the windows of each text."""
        encoded = encode(texts)
        text_idx, start = encoded.windows()
        logits = self._logits(
            encoded, self._inputs(encoded, self.evidence.on(encoded)), text_idx, start
        )
        max_logits = np.maximum.reduceat(
            logits, np.flatnonzero(words.differs_from_previous(text_idx))
        )
        return gru.sigmoid(max_logits.astype(np.float64))

    def _inputs(self, encoded: EncodedTexts, evidence: np.ndarray) -> np.ndarray:
        """Return the input vector of each vocabulary entry, followed by a row of zeros for padding."""
        embedded = np.vstack(
            [
                self._embed(*encoded.features_of(chunk))
                for chunk in encoded.vocabulary_parts()
            ]
        )
        return np.pad(np.hstack([embedded, evidence]), ((0, 1), (0, 0)))

    def _embed(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        vectors = self.embeddings.take(features & _EMBEDDING_SLOTS - 1, axis=1)
        word_vectors = vectors[:, offsets[:-1]]
        ngram_means = (
            np.add.reduceat(vectors, offsets[:-1], axis=1) - word_vectors
        ) / (np.diff(offsets) - 1).astype(np.float32)
        return np.vstack([word_vectors, ngram_means]).T

    def _logits(
        self,
        encoded: EncodedTexts,
        inputs: np.ndarray,
        text_idx: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        logits = np.empty(len(text_idx), np.float32)
        for chunk_start in range(0, len(text_idx), _WINDOWS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + _WINDOWS_PER_CHUNK)
            ids = encoded.window_ids(text_idx[chunk], start[chunk])
            logits[chunk] = gru.forward(
                self.weights,
                np.ascontiguousarray(inputs.take(ids, axis=0).mT),
                ids >= 0,
            )[0]
        return logits

    def _descend(
        self,
        encoded: EncodedTexts,
        ids: np.ndarray,
        evidence: np.ndarray,
        labels: np.ndarray,
        learning_rate: float,
    ) -> gru.Weights:
        """Update the embeddings with one SGD step on these windows' log loss, and return the network's gradients."""
        mask = ids >= 0
        entries, inverse_idx = np.unique(ids[mask], return_inverse=True)
        features, offsets = encoded.features_of(entries)
        inputs = np.zeros((*ids.shape, 2 * _EMBEDDING_SIZE + 2), np.float32)
        inputs[mask] = np.hstack(
            [self._embed(features, offsets)[inverse_idx], evidence[mask]]
        )
        logits, backward = gru.forward(
            self.weights, np.ascontiguousarray(inputs.mT), mask, learn=True
        )
        gradients, d_inputs = backward(
            (gru.sigmoid(logits) - labels.astype(np.float32)) / len(labels)
        )

        d_embedded = np.array(
            [
                np.bincount(inverse_idx, column, len(entries))
                for column in d_inputs.mT[mask].T[:-2]
            ]
        )
        counts = np.diff(offsets)
        d_vectors = np.repeat(
            d_embedded[_EMBEDDING_SIZE:] / (counts - 1), counts, axis=1
        )
        d_vectors[:, offsets[:-1]] = d_embedded[:_EMBEDDING_SIZE]
        for row, d_row in zip(self.embeddings, d_vectors):
            row -= learning_rate * np.bincount(
                features & _EMBEDDING_SLOTS - 1, d_row, _EMBEDDING_SLOTS
            )
        return gradients


def encode(texts: pa.Array) -> EncodedTexts:
    word_chunks = [pa.array([], pa.large_binary()).dictionary_encode()]
    word_counts = [np.zeros(0, np.int64)]
    for batch in slice_text_batches([pa.record_batch({"text": texts})], 2**21):
        terms = words.split_terms(batch["text"])
        word_chunks.append(terms.to_arrow().dictionary_encode())
        word_counts.append(terms.counts())
    dict_encoded = pa.chunked_array(word_chunks).unify_dictionaries().combine_chunks()
    chunk_starts = range(0, len(dict_encoded.dictionary) + 1, _WORDS_PER_CHUNK)
    feature_chunks = (
        _features(dict_encoded.dictionary.slice(start, _WORDS_PER_CHUNK))
        for start in chunk_starts
    )
    features, feature_counts, word_counts = map(
        np.concatenate, (*zip(*feature_chunks), word_counts)
    )
    return EncodedTexts(
        dict_encoded.indices.to_numpy(),
        words.counts_to_offsets(word_counts),
        features,
        words.counts_to_offsets(feature_counts),
    )


def _features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word, its prefixes of 2 to 8 bytes, its suffixes of 2 to 5 bytes, and its inner 5-grams."""
    data, offsets = words.to_byte_buffer(vocabulary)
    byte_windows = words.sliding_uint64(data)
    starts = offsets[:-1, None]
    lengths = np.diff(offsets)[:, None]
    prefix_lengths = np.arange(2, 9)
    suffix_lengths = np.arange(2, 6)
    edge_keys = np.hstack(
        [
            words.hash_spans(data, offsets[:-1], offsets[1:])[:, None],
            byte_windows[starts] & words.LOW_BYTE_MASKS[prefix_lengths],
            ~(
                byte_windows[np.maximum(starts + lengths - suffix_lengths, 0)]
                & words.LOW_BYTE_MASKS[suffix_lengths]
            ),
        ]
    )
    edge_keys[:, 1] &= words.LOW_BYTE_MASKS[np.minimum(lengths[:, 0], 2)]
    is_valid = lengths >= np.concatenate([[1, 1], prefix_lengths[1:], suffix_lengths])
    edge_counts = is_valid.sum(axis=1)
    inner_counts = np.maximum(lengths[:, 0] - 5, 0)
    key_offsets = words.counts_to_offsets(edge_counts + inner_counts)
    keys = np.empty(key_offsets[-1], np.uint64)
    keys[words.concat_ranges(key_offsets[:-1], edge_counts)] = edge_keys[is_valid]
    keys[words.concat_ranges(key_offsets[:-1] + edge_counts, inner_counts)] = (
        byte_windows[words.concat_ranges(offsets[:-1] + 1, inner_counts)] << 24
    )
    return words.mix64(keys).astype(np.int32), edge_counts + inner_counts


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    phases: int = 3,
    steps: int = 100,
    seed: int = 0,
) -> ToxicityModel:
    """Train for ``phases`` of ``steps`` minibatches, reselecting each document's highest-scoring window every phase.

    Evidence features are computed out-of-fold, so the network learns how reliable they are on unseen text.
    """
    rng = np.random.default_rng(seed)
    encoded = encode(texts)
    fold_ids = np.arange(len(labels)) % _FOLDS
    counts = _count_document_frequencies(encoded, labels, fold_ids)
    oof_evidence = [
        Evidence(encoded, counts.sum(axis=0) - fold_counts).on(encoded)
        for fold_counts in counts
    ]
    oof_evidence = np.pad(oof_evidence, ((0, 0), (0, 1), (0, 0)))
    model = ToxicityModel(
        gru.init_weights(2 * _EMBEDDING_SIZE + 2, _HIDDEN_SIZE, _ATTENTION_SIZE, rng),
        np.zeros((_EMBEDDING_SIZE, _EMBEDDING_SLOTS), np.float32),
        Evidence(encoded, counts.sum(axis=0)),
    )
    model.weights["output_bias"] += np.log(
        (labels.sum() + 0.1) / ((~labels).sum() + 0.9)
    )
    if labels.all() or not labels.any():
        model.weights["output"] *= 0
        return model

    optimiser, (text_idx, start) = gru.Adam(model.weights), encoded.windows()
    for phase in range(phases):
        window_scores = np.empty(len(text_idx), np.float32)
        for fold, evidence in enumerate(oof_evidence):
            in_fold = fold_ids[text_idx] == fold
            if phase:
                window_scores[in_fold] = model._logits(
                    encoded,
                    model._inputs(encoded, evidence[:-1]),
                    text_idx[in_fold],
                    start[in_fold],
                )
            else:
                window_scores[in_fold] = (
                    np.square(evidence)
                    .sum(axis=1)[encoded.window_ids(text_idx[in_fold], start[in_fold])]
                    .sum(axis=0)
                )
        top_window_starts = start[
            np.lexsort((-window_scores, text_idx))[
                words.differs_from_previous(text_idx)
            ]
        ]
        for step in range(steps):
            lr_scale = 1 - (phase * steps + step) / (phases * steps)
            batch_idx = rng.integers(len(labels), size=_BATCH_WINDOWS)
            ids = encoded.window_ids(batch_idx, top_window_starts[batch_idx])
            gradients = model._descend(
                encoded,
                ids,
                oof_evidence[fold_ids[batch_idx], ids],
                labels[batch_idx],
                _EMBEDDING_LEARNING_RATE * lr_scale,
            )
            optimiser.step(gradients, _NETWORK_LEARNING_RATE * lr_scale)
    return model


def _count_document_frequencies(
    encoded: EncodedTexts, labels: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Count document frequencies by fold, label and vocabulary entry.

    A toxic text counts towards a word only if the word appears in a new trigram context. Otherwise, duplicates of the
    text would inflate the toxic counts of all its words.
    """
    counts = np.zeros((_FOLDS, 2, len(encoded.offsets) - 1), np.float32)
    seen_contexts = np.zeros(2**25, bool)
    for text_idx, is_toxic in enumerate(labels):
        ids = encoded.ids[encoded.bounds[text_idx] : encoded.bounds[text_idx + 1]]
        if is_toxic:
            context_hashes = (
                words.hash_grams(np.concatenate([[-1], ids, [-1]]).view(np.uint64), 3)
                >> 39
            )
            ids, seen_contexts[context_hashes] = (
                ids[~seen_contexts[context_hashes]],
                True,
            )
        counts[fold_ids[text_idx], int(is_toxic), np.unique(ids)] += 1
    return counts
